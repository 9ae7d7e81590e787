"""Global shuffle of a corpus into equal shards, in two passes and DataFrame functions only.

The first pass scatters the records uniformly, by a seeded hash, into buckets that fit a
task's memory.  The second shuffles each bucket on its own (Fisher-Yates), places it behind
the buckets before it and writes it.  Buckets are counted beforehand from row numbers alone,
so whole records move only once.  Shards are consecutive stretches of that
order, so their row counts differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import settle, unused_name

BUCKET_BYTES = 64 << 20
SEED = 20240229


def shuffled(records: DataFrame, shards: int, size: str = "size", seed: int = SEED,
             bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Place every record in one of ``shards`` shards, in random order.

    ``size`` names a column with the record's bytes.  All columns are returned, with
    ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0); columns of those
    names are replaced.  Equal records are separate records.  ``records`` is read twice and
    must give the same partitions each time, as files and checkpoints do; these and the seed
    decide the order.
    """
    records = records.drop("shard", "slot")
    at, bucket = unused_name(records, "at"), "bucket"
    total = records.agg(F.sum(F.col(f"`{size}`"))).first()[0] or 0
    buckets = max(shards, math.ceil(total / bucket_bytes))
    record = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    numbered = records.select(record.alias("record"), F.monotonically_increasing_id().alias("nth"))
    scattered = numbered.select("record", F.pmod(F.xxhash64(F.lit(seed), "nth"), F.lit(buckets)).alias(bucket), F.xxhash64("nth", F.lit(seed)).alias("nth"))
    # one row per bucket
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = settle(scattered.groupBy(bucket).agg(F.count(F.lit(1)).alias("rows"))
                    .select(bucket, "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    count = starts.agg(F.sum("rows")).first()[0] or 0
    within = F.shuffle(F.array_sort(F.collect_list(F.struct("nth", "record"))), seed)
    placed = scattered.repartition(bucket).groupBy(bucket).agg(within.alias("records")) \
        .join(F.broadcast(starts.select(bucket, "first")), bucket) \
        .select("first", F.posexplode("records").alias("i", "r")).select((F.col("first") + F.col("i")).alias(at), "r.record.*")
    return placed.withColumn("shard", F.expr(f"cast({at} * {shards} div {max(1, count)} as int)")) \
        .withColumn("slot", F.expr(f"{at} - (cast(shard as bigint) * {count} + {shards - 1}) div {shards}")).drop(at)


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = SEED) -> DataFrame:
    """Write whole documents as one folder per shard and return them read back; ``slot`` orders them across files.

    A bucket is a stretch of the order, so each task writes to the few shards it touches.
    """
    size = unused_name(docs, "size")
    sized = docs.withColumn(size, F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    placed = shuffled(sized, shards, size, seed).drop(size)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
