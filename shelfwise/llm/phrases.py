"""Phrases whose words keep together, by best-first branch and bound over prefixes.

Per language, a phrase of 2 to LONGEST words with count ``a`` scores, cut in two parts with
counts ``l`` and ``r``, ``1000 a n / (l r)`` among ``n`` words; its worst cut counts.  A
phrase is never more frequent than a part of it, so no phrase that starts with a word can
score above ``1000 n / f``, ``f`` being the word's count.  Phrases grow from the words with
the highest bounds first: each round counts the extensions of one band of first words, one
word at a time and only after frequent prefixes.  It ends for a language once its
``best``-th surviving score is above the bounds of all words not yet grown.

Words are handled as 64-bit codes, held for the whole search as one compact table; that no
two words share a code is checked.  Frequent prefixes reach the tasks as a bit table of at
most FILTER_BITS bits: where it errs, a phrase is counted in vain, but none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import settle

LONGEST = 5
#: Bytes of text searched at a time, and codes in a stored row; both end at the end of a document or piece.
TEXT_BYTES = 8_000_000
ROW_CODES = 1024
#: Largest bit table of prefixes (128 MB); smaller sets get 16 bits per prefix.
FILTER_BITS = 30
#: First words grow up to this many times the least count, then in steps of the second factor.
FIRST_BAND, NEXT_BAND = 16, 64

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, joined by line breaks."""
    for batch in batches:
        rows = pd.DataFrame({"lang": batch.column("lang").to_pandas(), "text": batch.column("text").cast(pa.large_binary()).to_pandas()})
        for lang, texts in rows.groupby("lang", sort=False)["text"]:
            for _, part in texts.groupby(texts.str.len().cumsum() // TEXT_BYTES):
                yield lang, b"\n".join(part)


def _words(lang: str, text: bytes, seed: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Different words and their codes; which of them stands at each place, and the piece it lies in."""
    from xxhash import xxh64_intdigest
    data = np.frombuffer(text.translate(_PLAIN), np.uint8)
    letter = (data != 10) & (data != 32)
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])]).dictionary_encode()
    name = f"{len(lang)}:{lang}".encode()
    codes = np.fromiter((xxh64_intdigest(name + w, seed) or 1 for w in words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return words.dictionary, codes.view(np.int64), words.indices.to_numpy(), np.cumsum(data == 10)[starts]


def _mixed(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit mix of the codes of each phrase; a word's own code for one word."""
    mixed = codes[at].view(np.uint64)
    for j in range(1, length):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[at + j].view(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def _has(table: tuple[int, np.ndarray], mixed: np.ndarray) -> np.ndarray:
    shift, bits = table
    slots = mixed >> np.uint64(shift)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _prefix_filter(mixed: DataFrame) -> Broadcast:
    """Bit table of the phrases in column ``mixed``: at most FILTER_BITS bits, whatever their number."""
    size = min(FILTER_BITS, max(12, (16 * mixed.count()).bit_length()))
    words = mixed.select(F.shiftrightunsigned("mixed", 64 - size).alias("slot")).selectExpr(
        "shiftrightunsigned(slot, 6) word", "shiftleft(1L, cast(slot & 63 AS INT)) bit")
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(1 << (size - 6), np.int64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return mixed.sparkSession.sparkContext.broadcast((64 - size, bits.view(np.uint64)))


def _word_counter(seed: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts(batches):
            words, codes, places, _ = _words(lang, text, seed)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words.cast(pa.binary()).cast(pa.string()), pa.array(codes),
                                              pa.array(np.bincount(places, minlength=len(words)))], ["lang", "word", "code", "f"])
    return count


def _encoder(seed: int, frequent: Broadcast) -> Callable:
    """Codes of frequent words that stand beside another one; 0 where a phrase can't go on."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts(batches):
            _, codes, places, piece = _words(lang, text, seed)
            kept = np.where(_has(frequent.value, codes.view(np.uint64)), codes, 0)[places]
            new = np.flatnonzero(np.diff(piece)) + 1
            kept = np.concatenate([[0], np.insert(kept, new, 0), [0]])
            near = (kept[1:-1] != 0) & ((kept[:-2] != 0) | (kept[2:] != 0))
            kept = np.concatenate([[0], np.where(near, kept[1:-1], 0)])
            kept = kept[(kept != 0) | np.append(kept[1:] != 0, False)]
            if len(kept):
                ends = np.flatnonzero(kept == 0)
                cuts = np.unique(ends[np.searchsorted(ends, np.arange(0, ends[-1] + 1, ROW_CODES))])
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(np.append(cuts, len(kept)), pa.int32()), pa.array(kept))], ["codes"])
    return encode


def _grouped(codes: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of each phrase among its equals, and one place of each number."""
    ids = pd.factorize(codes[at])[0]
    for j in range(1, length):
        after, values = pd.factorize(codes[at + j])
        ids = pd.factorize(ids.astype(np.int64) * max(1, len(values)) + after)[0]
    places = np.zeros(ids.max() + 1 if len(ids) else 0, np.int64)
    places[ids[::-1]] = at[::-1]
    return ids, places


def _named(codes: np.ndarray, places: np.ndarray, length: int) -> pa.Array:
    """Phrases as the bytes of their codes."""
    data = codes[places[:, None] + np.arange(length)].astype(">i8")
    return pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(np.arange(len(places) + 1, dtype=np.int32) * 8 * length), pa.py_buffer(data.tobytes())])


def _starts(codes: np.ndarray, length: int) -> np.ndarray:
    """Places where so many words follow each other in one piece."""
    whole = codes != 0
    count = max(0, len(codes) - length)
    return np.flatnonzero(reduce(np.logical_and, [whole[j:count + j] for j in range(length)]))


def _flat(batch: pa.RecordBatch) -> np.ndarray:
    return np.append(batch.column(0).flatten().to_numpy(zero_copy_only=False), 0)


def _extension_counter(length: int, prefixes: Broadcast) -> Callable:
    """Counts of the phrases of this length whose prefix is in the table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _flat(batch)
            at = _starts(codes, length)
            at = at[_has(prefixes.value, _mixed(codes, at, length - 1))]
            ids, places = _grouped(codes, at, length)
            yield pa.RecordBatch.from_arrays([_named(codes, places, length), pa.array(_mixed(codes, places, length).view(np.int64)),
                                              pa.array(np.bincount(ids, minlength=len(places)).astype(np.int64))], ["phrase", "mixed", "f"])
    return count


def _part_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mixes of each phrase and of its endings of two words or more."""
    for batch in batches:
        phrases = batch.column(0).to_pylist()
        for length in range(2, LONGEST + 1):
            codes = np.frombuffer(b"".join(p for p in phrases if len(p) == 8 * length), ">i8").astype(np.int64)
            at = np.arange(0, len(codes), length)
            for start in range(length - 1):
                yield pa.RecordBatch.from_arrays([pa.array(_mixed(codes, at + start, length - start).view(np.int64))], ["mixed"])


def _neighbour_counter(wanted: Broadcast) -> Callable:
    """Counts of the phrases in the table, with the least and greatest word before and after them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _flat(batch)
            for length in range(2, LONGEST + 1):
                at = _starts(codes, length)
                at = at[_has(wanted.value, _mixed(codes, at, length))]
                ids, places = _grouped(codes, at, length)
                if len(at):
                    order = np.argsort(ids, kind="stable")
                    first = np.flatnonzero(np.diff(ids[order], prepend=-1))
                    around = [step.reduceat(codes[at[order] + shift], first) for shift in (-1, length) for step in (np.minimum, np.maximum)]
                    yield pa.RecordBatch.from_arrays([_named(codes, places, length), *map(pa.array, [np.bincount(ids).astype(np.int64), *around])],
                                                     ["phrase", "f", "before", "before_to", "after", "after_to"])
    return count


def _whole(value: str | int) -> Column:
    return (F.lit(value) if isinstance(value, int) else F.col(value)).cast("decimal(18,0)")


def _scored(candidates: DataFrame, counts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Score of each candidate by its worst cut, without those that a longer one covers."""
    parts = counts.select("phrase", "f").union(frequent.select("name", "f"))
    words = (F.octet_length("phrase") / 8).cast("int")
    cuts = candidates.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), words - 1)).alias("cut")).selectExpr(
        "phrase", "a", "cut", "substring(phrase, 1, 8 * cut) first", "substring(phrase, 8 * cut + 1) rest", "substring(phrase, 1, 8) word")
    cuts = cuts.join(parts.select(F.col("phrase").alias("first"), F.col("f").alias("l")), "first") \
        .join(parts.select(F.col("phrase").alias("rest"), F.col("f").alias("r")), "rest") \
        .join(frequent.select(F.col("name").alias("word"), "lang", "n"), "word") \
        .withColumn("top", _whole(1000) * _whole("a") * _whole("n")).withColumn("under", _whole("l") * _whole("r"))
    worst = cuts.groupBy("phrase", "a", "lang", "n").agg(F.min(F.struct(F.expr("top div under").alias("score"), "cut", "l", "r")).alias("w"))
    covered = ((F.col("before") != 0) & (F.col("before") == F.col("before_to"))) | ((F.col("after") != 0) & (F.col("after") == F.col("after_to")))
    alone = counts.where(~covered | (F.octet_length("phrase") == 8 * LONGEST)).select("phrase")
    return worst.join(alone, "phrase").select("lang", "phrase", "a", "w.l", "w.r", "n", "w.score")


def _leaders(scored: DataFrame, best: int) -> DataFrame:
    """The best phrases of each language, with all that tie with the last of them."""
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    return scored.withColumn("place", place).where(F.col("place") <= best).drop("place")


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Latin capitals are lower-cased; phrases don't cross ``. , ; : ! ?`` or line ends; words
    lie between blanks and tabs.  Phrases with fewer than ``least`` occurrences don't count,
    nor do those found only inside one longer phrase that does.  Of equal scores the more
    frequent phrase comes first, then the smaller text.  A NULL language is ``und``, a NULL
    text has no words; repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    seed, clear = 0, False
    while not clear:  # another seed if a frequent word shares its code
        words = settle(texts.mapInArrow(_word_counter(seed), "lang string, word string, code long, f long")
                       .groupBy("lang", "word", "code").agg(F.sum("f").alias("f")))
        frequent = words.where(F.col("f") >= least)
        clear = words.join(frequent.select("code"), "code", "left_semi").count() == frequent.select("code").distinct().count()
        seed += 1
    frequent = settle(frequent.join(words.groupBy("lang").agg(F.sum("f").alias("n")), "lang")
                      .withColumn("name", F.unhex(F.lpad(F.hex("code"), 16, "0"))))  # its code as a phrase of one word
    codes = settle(texts.mapInArrow(_encoder(seed - 1, _prefix_filter(frequent.select(F.col("code").alias("mixed")))), "codes array<long>"))

    leaders = spark.createDataFrame([], "lang string, phrase binary, a long, l long, r long, n long, score long")
    bands = settle(frequent.groupBy("lang", "n").agg(F.max("f").alias("most")).selectExpr("lang", "n", "most", "0L above", f"{least * FIRST_BAND}L upto"))
    while not bands.isEmpty():
        first = frequent.join(bands.select("lang", "above", "upto"), "lang").where("f > above AND f <= upto")
        prefixes, grown = first.select(F.col("code").alias("mixed")), []
        for length in range(2, LONGEST + 1):
            counted = codes.mapInArrow(_extension_counter(length, _prefix_filter(prefixes)), "phrase binary, mixed long, f long")
            grown.append(settle(counted.groupBy("phrase", "mixed").agg(F.sum("f").alias("f")).where(F.col("f") >= least)))
            prefixes = grown[-1].select("mixed")
        # a prefix table may let strangers through: keep what starts with a word of this band
        candidates = reduce(DataFrame.union, grown).join(first.select(F.col("name").alias("word")), F.expr("substring(phrase, 1, 8) = word"), "left_semi")
        wanted = _prefix_filter(candidates.select("phrase").mapInArrow(_part_names, "mixed long"))
        counts = settle(codes.mapInArrow(_neighbour_counter(wanted), "phrase binary, f long, before long, before_to long, after long, after_to long")
                        .groupBy("phrase").agg(F.sum("f").alias("f"), F.min("before").alias("before"), F.max("before_to").alias("before_to"),
                                               F.min("after").alias("after"), F.max("after_to").alias("after_to")))
        leaders = settle(_leaders(leaders.union(_scored(candidates, counts, frequent)), best))
        reached = leaders.groupBy("lang").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("score"))
        # words that may still start a phrase with the last leader's score: f <= 1000 n / score
        useful = F.when((F.col("found") >= best) & (F.col("score") > 0), F.expr("CAST(1000 * CAST(n AS DECIMAL(18,0)) AS DECIMAL(38,0)) div score"))
        bands = settle(bands.join(reached, "lang", "left").select(
            "lang", "n", F.least("most", F.coalesce(useful, "most")).alias("most"), F.col("upto").alias("above"), (F.col("upto") * NEXT_BAND).alias("upto"))
            .where("most > above").withColumn("upto", F.least("most", "upto")))

    spelled = leaders.withColumn("at", F.explode(F.sequence(F.lit(0), (F.octet_length("phrase") / 8 - 1).cast("int")))).withColumn(
        "name", F.expr("substring(phrase, 8 * at + 1, 8)")).join(frequent.select("name", "word"), "name")
    spelled = spelled.groupBy("lang", "phrase", "a", "l", "r", "n", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")).withColumn(
        "phrase", F.array_join(F.col("words.word"), " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
