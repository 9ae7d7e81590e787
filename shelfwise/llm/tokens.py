"""Token ids by a byte-level vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: Different units remembered at a time, units encoded together, and characters of text handled together.
REMEMBERED = 1_000_000
TOGETHER = 10_000
CHARACTERS = 6_000_000

#: Kinds of bytes: white space, letters and digits, marks that end a word.
_BLANK, _LETTER, _MARK, _UNSURE = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[:33] = _KINDS[127] = _UNSURE
_KINDS[list(b" \t\n\v\f\r")] = _BLANK
_KINDS[[c for c in range(128) if chr(c).isalnum()]] = _LETTER
_KINDS[list(b".,;:!?")] = _MARK

#: One blank and a word without any other white space.
_PLAIN = r"^ [^\x00-\x20\x7F-\x{A0}\x{1680}\x{180E}\x{2000}-\x{206F}\x{3000}]+$"


def encoder(path: str) -> Callable[[str], list[int]]:
    """The function from a text to its ids, for a vocabulary file or the default one in a folder.

    The name of a special token in a text becomes that token; none are added.
    """
    tokenizer = Tokenizer.from_file(os.path.join(path, VOCABULARY) if os.path.isdir(path) else path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Whether a unit starts at each byte: at white space after a word, and at a mark after a letter or digit.

    The vocabulary's splitting rule always cuts there, so units can be encoded apart.
    """
    kinds = _KINDS[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = (kinds[1:] == _MARK) & (kinds[:-1] == _LETTER)
    after = np.flatnonzero((kinds[1:] == _BLANK) & (kinds[:-1] != _BLANK) & (kinds[:-1] != _UNSURE)) + 1
    last, middle, first = data[after - 1], data[after - 2], data[after - 3]
    # white space beyond ASCII, and some signs that share its leading bytes
    wide = (first >= 0xE1) & (first <= 0xE3) & np.isin(middle, [0x80, 0x81, 0x9A, 0xA0])
    starts[after[(last < 0x80) | ~(wide | (middle == 0xC2))]] = True
    return starts


def batch_encoder(path: str) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """Like ``encoder`` for many texts, as little-endian 32-bit ids: each different unit is encoded once.

    A unit is a word with the white space before it, or the marks after a word.  Holds for
    vocabularies with the usual byte-level splitting rule, without other changes to texts.
    """
    tokenizer = Tokenizer.from_file(os.path.join(path, VOCABULARY) if os.path.isdir(path) else path)
    vocabulary = tokenizer.get_vocab()
    opening = np.zeros(max(vocabulary.values()) + 1, bool)
    opening[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # Ġ stands for a blank
    known = pa.array([], pa.string())
    known_ids, known_sizes = np.empty(0, "<u4"), np.empty(0, np.int64)

    def learn(new: pa.Array) -> None:
        nonlocal known, known_ids, known_sizes
        plain = pc.match_substring_regex(new, _PLAIN)
        ids, sizes, units = [known_ids], [known_sizes], [known]
        for part, joined in (new.filter(plain), True), (new.filter(pc.invert(plain)), False):
            units.append(part)
            for i in range(0, len(part), TOGETHER):
                texts = part.slice(i, TOGETHER).to_pylist()
                found = tokenizer.encode_batch_fast(["".join(texts)] if joined else texts, add_special_tokens=False)
                ids += [np.array(one.ids, "<u4") for one in found]
                if joined:  # only the first token of each word opens with a blank
                    sizes.append(np.diff(np.flatnonzero(opening[ids[-1]]), append=len(ids[-1])))
                else:
                    sizes.append(np.array([len(one) for one in found]))
        known, known_ids, known_sizes = pa.concat_arrays(units), np.concatenate(ids), np.concatenate(sizes)

    def encode(texts: list[str]) -> Iterator[bytes]:
        nonlocal known, known_ids, known_sizes
        parts = [text.encode() for text in texts]
        ends = np.cumsum([0, *map(len, parts)])
        data = np.frombuffer(b"".join(parts), np.uint8)
        del parts
        starts = np.append(unit_starts(data), True)
        starts[ends] = True
        bounds = np.flatnonzero(starts).astype(np.int32)
        units = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        if len(known) > REMEMBERED:
            known, known_ids, known_sizes = known[:0], known_ids[:0], known_sizes[:0]
        learn(units.dictionary.filter(pc.invert(pc.is_in(units.dictionary, value_set=known))))
        places = pc.index_in(units.dictionary, value_set=known).to_numpy()[units.indices.to_numpy()]
        sizes = known_sizes[places]
        before = np.append(0, np.cumsum(sizes))
        from_ = (np.cumsum(known_sizes) - known_sizes)[places] - before[:-1]
        ids = known_ids[np.repeat(from_, sizes) + np.arange(before[-1])]
        cuts = before[np.searchsorted(bounds, ends)].tolist()
        for start, end in zip(cuts, cuts[1:]):
            yield ids[start:end].tobytes()

    def encoded(texts: Iterable[str]) -> Iterator[bytes]:
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size > CHARACTERS:
                yield from encode(waiting)
                waiting, size = [], 0
        if waiting:
            yield from encode(waiting)

    return encoded
