"""Near-duplicate groups and packed sequences against plain Python versions, on made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shelfwise.llm import packing, simhash, tokens
from shelfwise.llm.components import connected_components
from shelfwise.llm.tokens import batch_encoder, encoder


def plain_groups(values, distance):
    """Smallest index reachable from each value."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.mark.parametrize("bucket_rows", [4096, 3])
def test_links_connect_what_is_near(spark, bucket_rows):
    draw = random.Random(3)
    values = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(120):  # chains and crowds around the first few
        value = draw.choice(values[:60])
        for _ in range(draw.choice([1, 2, 3, 4])):
            value ^= 1 << draw.randrange(64)
        values.append(value)
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = dict(connected_components(simhash.fingerprint_links(prints, 3, bucket_rows)).collect())
    assert [found.get(v, v) for v in values] == [values[g] for g in plain_groups(values, 3)]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 90)] + [(7, 7), (6, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 90)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick Ünder the QUICK under the quick"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) & (1 << 64) - 1 == bits
    assert simhash.fingerprint("One") & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"one", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(4, text), (2, text), (2, text), (9, "another text altogether"), (7, None), (6, ""), (None, "nobody knows my number")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    assert sorted(simhash.one_per_group(docs).collect(), key=str) == sorted(
        [(2, text, "x"), (9, "another text altogether", "x"), (6, "", "x"), (None, "nobody knows my number", "x")], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_ids_equal_the_tokenizers_library():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ["a\n b", "a  b", " x ", "é’s don't\tx", "12 34\n56", "a b\x0bc", "", "Ünïcode — 東京"]:
        assert encoder(folder)(text) == plain.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["sea", "harbour", "tide", "x"]) for _ in range(draw.choice([0, 3, 50, 400, 3000]))) for _ in range(80)]
    texts += [None, texts[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    encode, pieces, sequences = encoder(os.environ["TOKENIZER_DIR"]), defaultdict(dict), defaultdict(dict)
    for row in packing.pack(docs, window=256).collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        pieces[row["doc_id"]][row["start"]] = ids
        sequences[row["sequence_id"]][row["offset"]] = len(ids)
    for doc, text in enumerate(texts):
        assert [i for _, ids in sorted(pieces[doc].items()) for i in ids] == encode(text or "") + [packing.END_TOKEN]
    for parts in sequences.values():
        ends = np.cumsum([size for _, size in sorted(parts.items())]).tolist()
        assert sorted(parts) == [0, *ends[:-1]] and ends[-1] <= 256
    filled = sum(sum(parts.values()) for parts in sequences.values())
    assert filled >= 0.9 * 256 * len(sequences)


def test_spread_is_nearly_equal():
    sizes = [random.Random(i).randint(1, 60) for i in range(200)]
    dealt = packing.spread(sizes, 8)
    sums = [sum(sizes[i] for i in members) for members in dealt]
    assert sorted(i for members in dealt for i in members) == list(range(200)) and max(sums) - min(sums) <= 2


def test_windows_are_full_and_few_documents_cut():
    for seed in range(30):
        rng = random.Random(seed)
        sizes = [rng.randint(1, 99) for _ in range(rng.randint(1, 80))]
        windows = packing.filled(sizes, 100)
        assert len(windows) <= -(-sum(sizes) // 100) and all(sum(b - a for _, a, b in w) <= 100 for w in windows)
        pieces = sorted(p for w in windows for p in w)
        assert [t for i, a, b in pieces for t in range(a, b)] == [t for size in sizes for t in range(size)]
        assert len(pieces) <= len(sizes) + 2 * len(windows)
    assert len(packing.filled([6, 6, 6], 10)) == 2


def test_batches_give_the_same_ids():
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(4)
    bits = ["sea", "don't", "\n", " ", "  ", "\t", "é", "12", "...", "<|endoftext|>", "\u00a0", "\u3000", "東京", "\x1c", "\x85", "'s"]
    texts = ["", " ", "a ", " a", "a  b", *["".join(rng.choice(bits) + rng.choice(["", " "]) for _ in range(rng.randrange(30))) for _ in range(400)]]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in batch_encoder(folder)(texts)] == [encoder(folder)(text) for text in texts]


def test_units_apart_give_the_same_ids():
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(5)
    bits = ["sea", "Don't", "x1", "7", "é", "東京", "😀", "”", "…", "«", "»", "\u0416", "'s", "'", ".", ",", "!", "?:", "<|endoftext|>", "_", "-",
            " ", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x0c", "\x00", "\x1c", "\x1f", "\x7f", "\x85", "\u00a0", "\u1680", "\u180e",
            "\u2003", "\u200b", "\u2028", "\u202f", "\u205f", "\u3000", "\ufeff"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(25))) for _ in range(6000)]
    encode, plain = batch_encoder(folder), encoder(folder)
    for part in texts[:3000], texts[3000:], ["", ""], []:  # later calls meet units already known
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(part)] == [plain(text) for text in part]


def test_words_are_encoded_once_and_not_all_together(monkeypatch):
    handed = []

    class Watched:
        """A tokenizer that notes the texts it is given."""

        def __init__(self, real):
            self.real = real

        @classmethod
        def from_file(cls, path):
            return cls(Tokenizer.from_file(path))

        def get_vocab(self):
            return self.real.get_vocab()

        def encode_batch_fast(self, texts, **options):
            handed.append("".join(texts))
            return self.real.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokens, "Tokenizer", Watched)
    encode = batch_encoder(os.environ["TOKENIZER_DIR"])
    list(encode(["the harbour. the harbour, the harbour; the harbour! the harbour"]))
    assert "".join(handed).count("harbour") == 1
    handed.clear()
    list(encode([" ".join(f"w{i}" for i in range(50_000))]))
    assert "".join(handed).count("w") == 50_000 and max(map(len, handed)) < 100_000
