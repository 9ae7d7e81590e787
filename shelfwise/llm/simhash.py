"""Near-duplicate documents by SimHash, with pivot distance tables to rule pairs out.

A document's fingerprint takes, bit by bit, the majority over the hashes of its word
shingles; documents whose fingerprints differ in few bits are near copies.  Pairs are
found among distinct fingerprints only, so any number of exact copies costs one row.

If two fingerprints differ in at most ``d`` bits and 64 bits are cut into ``d + 3``
blocks, at least three blocks agree.  Fingerprints meet once per choice of three blocks.
Where they meet, a table of their Hamming distances to fixed reference fingerprints
(pivots) is made first: by the triangle inequality the distances of a near pair to any
pivot differ by at most ``d``, so a pair with a larger difference in any coordinate is
discarded, and only the survivors are compared bit by bit.

A meeting place that holds more than ``BUCKET_ROWS`` fingerprints is divided again by
its free bits in the same way, after which it can hold no more than a few thousand
distinct values.  No pair is lost on the way.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.tables import row_key, settle

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_ROWS = 4096
HASH_SEED = 42
PIVOTS = np.array([random.Random(i).getrandbits(64) for i in range(16)], np.uint64)


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, HASH_SEED) for s in shingles]), np.uint8)
    total, ones = len(hashes) // 8, np.zeros(64, np.int64)
    for start in range(0, total, 255):  # 255 rows of single bits add up within a byte
        bits = np.unpackbits(hashes[8 * start:8 * (start + 255)]).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, of("text"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _masks(free: int, blocks: int, differing: int) -> list[int]:
    """Masks keeping all bits but those of ``differing`` blocks of the ``free`` bits."""
    places = [i for i in range(64) if free >> i & 1]
    parts = [sum(1 << p for p in places[b * len(places) // blocks:(b + 1) * len(places) // blocks])
             for b in range(blocks)]
    whole = (1 << 64) - 1
    return [whole & ~sum(left) for left in combinations(parts, differing)]


def near_pairs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join near fingerprints under equal keys, one fewer than each group's size at most.

    Rows come sorted by key and, within it, by distance to the first pivot, so a row's
    partners end where that distance has grown by more than ``distance``.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    parent = list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    left, found, step = np.arange(len(prints)), [], 1
    while True:
        left = left[left + step < len(prints)]
        left = left[(keys[left] == keys[left + step]).all(axis=1) & (table[left + step, 0] - table[left, 0] <= distance)]
        if not len(left):
            break
        close = left[np.abs(table[left] - table[left + step]).max(axis=1) <= distance]
        close = close[np.bitwise_count(prints[close] ^ prints[close + step]) <= distance]
        for i in close.tolist():
            a, b = root(i), root(i + step)
            if a != b:
                parent[b] = a
                found.append((i, i + step))
        step += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that connect every two distinct fingerprints within ``distance`` bits.

    A pair may be connected through others of its meeting place instead of directly;
    what is reachable is the same.
    """
    spark = prints.sparkSession
    blocks = distance + 3
    masks = _masks((1 << 64) - 1, blocks, distance)
    keyed = prints.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask")) \
        .withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    crowded = settle(keyed.groupBy("mask", "bits").count().where(F.col("count") > bucket_rows).select("mask", "bits"))
    if not crowded.isEmpty():
        finer = [(_signed(m), _signed(sub)) for m in masks
                 for sub in _masks((1 << 64) - 1 & ~m, 2 * distance + 2, distance)]
        finer = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))  # fixed by the distance
        inner = keyed.join(crowded, ["mask", "bits"], "left_semi").join(finer, "mask") \
            .select("fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("bits"))
        keyed = keyed.join(crowded, ["mask", "bits"], "left_anti").select("fingerprint", "mask", "bits").union(inner)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            values = rows["fingerprint"].to_numpy(np.int64)
            a, b = near_pairs(rows[["mask", "bits"]].to_numpy(np.int64), values.view(np.uint64), distance)
            return pd.DataFrame({"a": values[a], "b": values[b]})

        rest = None
        for frame in filter(len, frames):
            rows = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = rows.iloc[-1]
            open_group = ((rows["mask"] == last["mask"]) & (rows["bits"] == last["bits"])).to_numpy()
            rest = rows[open_group]
            yield links(rows[~open_group])
        if rest is not None:
            yield links(rest)

    first_pivot = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(int(PIVOTS[0])))))
    return keyed.repartition("mask", "bits").sortWithinPartitions("mask", "bits", first_pivot) \
        .mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Fingerprint and near-copy group of every document.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id, row, fingerprint,
    component_id, first_row``: ``component_id`` is the smallest doc_id that can be reached
    over links of at most ``distance`` bits, the document itself included, and ``first_row``
    names that document's row (``row`` is a hash of doc_id and text).  NULL and blank texts
    have fingerprint zero and are linked like any other; a NULL doc_id names a group only if
    the group has no other.  Repeated rows are returned as often as they come.
    """
    prints = settle(with_fingerprint(docs.select("doc_id", "text"), shingle)
                    .select("doc_id", row_key("doc_id", "text").alias("row"), "fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    distinct = settle(prints.groupBy("fingerprint").agg(first.alias("first")))
    groups = connected_components(fingerprint_links(distinct, distance, bucket_rows))
    named = settle(distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
                   .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    heads = named.groupBy("component").agg(F.min("first").alias("head"))
    named = named.join(heads, "component").select("fingerprint", "head")
    return prints.join(named, "fingerprint").select(
        "doc_id", "row", "fingerprint", F.col("head.doc_id").alias("component_id"), F.col("head.row").alias("first_row"))


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest doc_id stays.

    All columns are kept; of rows that are equal in doc_id and text one stays.
    """
    kept = near_duplicates(docs, **options).where("row = first_row").select(F.col("row").alias("_row")).distinct()
    rows = docs.withColumn("_row", row_key("doc_id", "text"))
    return rows.join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)
