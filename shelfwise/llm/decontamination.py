"""Benchmark decontamination by winnowed word fingerprints, in DataFrame functions only.

A document is contaminated where it repeats a window of 13 consecutive words of a
benchmark item (or all words of a shorter item).  Each window of a text is represented by
the smallest hash among its 5-word grams; neighbouring windows mostly share it, so a text
keeps few fingerprints.  Equal windows have equal minima, so every shared window is behind
a shared fingerprint.  Document and benchmark fingerprints are joined, and each hit is
extended to the windows that the fingerprint stands for, which are compared whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import let, settle, small_or_shuffled

WINDOW_WORDS = 13
GRAM_WORDS = 5
#: Windows that one kept fingerprint stands for, at most.
REACH = WINDOW_WORDS - GRAM_WORDS + 1

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _word_hashes(text: Column) -> Column:
    """Hashes of the words: runs of ASCII letters, digits and any non-ASCII characters, A-Z lowered."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.transform(F.array_remove(F.split(lowered, _SEPARATORS), ""), lambda w: F.xxhash64(w))


def _runs(hashes: Column, words: int) -> Column:
    """One hash per run of ``words`` consecutive words."""
    return F.transform(F.sequence(F.lit(0), F.size(hashes) - words),
                       lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(words)]))


def _long_windows(hashes: Column) -> Column:
    """Kept fingerprints of a text of at least 13 words.

    Structs ``fingerprint, start, windows``: the smallest gram hash of the window at word
    ``start``, and the hashes of that window and those after it.  One is kept where the
    minimum changes, and at every REACH-th window of a text that repeats itself.
    """
    def kept(grams: Column, windows: Column, minima: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(minima) - 1), lambda i: (i % REACH == 0) | (F.get(minima, i) != F.get(minima, i - 1)))
        return F.transform(starts, lambda i: F.struct(
            F.get(minima, i).alias("fingerprint"), i.alias("start"),
            F.array(*[F.get(windows, i + k) for k in range(REACH)]).alias("windows")))

    return let(_runs(hashes, GRAM_WORDS), lambda grams: let(
        F.transform(F.sequence(F.lit(0), F.size(grams) - REACH),
                    lambda i: F.xxhash64(F.get(grams, i), F.get(grams, i + GRAM_WORDS - 1), F.get(grams, i + REACH - 1))),
        lambda windows: let(
            F.transform(F.sequence(F.lit(0), F.size(grams) - REACH),
                        lambda i: F.least(*[F.get(grams, i + k) for k in range(REACH)])),
            lambda minima: kept(grams, windows, minima))))


def _kept(hashes: Column, short: list[int]) -> Column:
    """Fingerprints of a text with ``length``, the words of each window; whole runs for short items."""
    nothing = F.array().cast("array<struct<fingerprint:bigint,start:int,windows:array<bigint>,length:int>>")

    def of_length(found: Column, length: int) -> Column:
        return F.transform(found, lambda s: F.struct(s["fingerprint"].alias("fingerprint"), s["start"].alias("start"),
                                                     s["windows"].alias("windows"), F.lit(length).alias("length")))

    parts = [F.when(F.size(hashes) >= WINDOW_WORDS, of_length(_long_windows(hashes), WINDOW_WORDS)).otherwise(nothing)]
    for length in short:
        runs = let(_runs(hashes, length), lambda found: F.transform(found, lambda h, i: F.struct(
            h.alias("fingerprint"), i.alias("start"), F.array(h).alias("windows"))))
        parts.append(F.when(F.size(hashes) >= length, of_length(runs, length)).otherwise(nothing))
    return reduce(F.concat, parts)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document repeats benchmark items.

    ``docs`` needs ``doc_id, text``, ``benchmark`` needs ``item_id, text``; other columns are
    ignored and NULL texts have no words.  Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of an item's window) and ``items``
    (sorted ids, as strings, of the items with an occurring window).
    """
    items = settle(benchmark.select(F.col("item_id").cast("string").alias("item_id"), _word_hashes(F.col("text")).alias("words"))
                   .where(F.size("words") > 0))
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW_WORDS).select(F.size("words")).distinct().collect())
    # an item shorter than a window counts only whole, so its own length alone applies to it
    own = F.filter(_kept(F.col("words"), short), lambda s: s["length"] == F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    windows = items.select("item_id", F.explode(own).alias("k")).select("item_id", "k.fingerprint", "k.length", F.explode("k.windows").alias("window")) \
        .where("window IS NOT NULL")
    windows = small_or_shuffled(windows.select("length", "window", "item_id").distinct())
    prints = small_or_shuffled(items.select(F.explode(own).alias("k")).select("k.fingerprint", "k.length").distinct()
                               .withColumn("known", F.lit(True)))

    # every document also sends one row without a fingerprint, which carries its word count through the joins
    own_row = F.array(F.struct(F.lit(None).cast("bigint").alias("fingerprint"), F.lit(-1).alias("start"),
                               F.array(F.lit(None).cast("bigint")).alias("windows"), F.lit(0).alias("length")))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _word_hashes(F.col("text")).alias("words")) \
        .select("doc_id", "row", F.size("words").alias("n_words"), let(F.col("words"), lambda w: F.concat(own_row, _kept(w, short))).alias("kept")) \
        .select("doc_id", "row", "n_words", F.explode_outer("kept").alias("k")).select("doc_id", "row", "n_words", "k.*")
    hits = rows.join(prints, ["fingerprint", "length"], "left").where("known OR start < 0") \
        .select("doc_id", "row", "n_words", "length", "start", F.posexplode("windows").alias("ahead", "window")) \
        .join(windows, ["length", "window"], "left").where("item_id IS NOT NULL OR start < 0")
    span = F.when(F.col("item_id").isNotNull(), F.struct((F.col("start") + F.col("ahead")).alias("start"),
                                                         (F.col("start") + F.col("ahead") + F.col("length")).alias("end")))
    covered = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lambda done, s: F.struct(
        (done["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("words"),
        F.greatest(done["end"], s["end"]).alias("end")), lambda done: done["words"])
    return hits.groupBy("row", "doc_id", "n_words").agg(F.collect_set(span).alias("spans"), F.collect_set("item_id").alias("items")) \
        .select("doc_id", F.col("n_words").cast("long"), covered.cast("long").alias("n_hit"), F.array_sort("items").alias("items"))


def is_contaminated(percent: int = 5) -> Column:
    """The verdict on ``contamination``'s rows: at least ``percent`` of the words are hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
