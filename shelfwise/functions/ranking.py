"""Order-dependent numbering without a single-task window.

A window with no PARTITION BY runs in one task.  These helpers sort with a
range-partitioned ``orderBy`` (balanced across tasks, ties broken by the
caller's keys), checkpoint the sorted rows so partition boundaries are stable,
and turn per-partition positions into global ones with one small offset table
(one row per partition, so its size is bounded by the partition count and it
is safe to broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _sorted_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    stable = ordered.checkpoint(eager=True)
    return (stable
            .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
            .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
            .drop("_mid"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order)."""
    rows = _sorted_positions(df, order)
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (rows.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1))
            .drop("_part", "_pos", "_offset"))


def global_running_sum(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add the inclusive running sum of ``value`` in ``order`` (a total order)."""
    return _running_sum(_sorted_positions(df, order), value, name)


def _running_sum(rows: DataFrame, value: str, name: str) -> DataFrame:
    local = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.sum(value).over(local))
    totals = rows.groupBy("_part").agg(F.sum(value).alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.sum("_t").over(before).alias("_offset"))
    return (rows.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset") + F.col("_local"), F.col("_local")))
            .drop("_part", "_pos", "_offset", "_local"))


def ntile_of(position: Column, total: Column, buckets: int) -> Column:
    """SQL NTILE from a 1-based position among ``total`` rows.

    Buckets differ in size by at most one; earlier buckets take the remainder.
    """
    q = F.floor(total / F.lit(buckets)).cast("bigint")
    r = (total % F.lit(buckets)).cast("bigint")
    big = r * (q + F.lit(1))
    first = F.floor((position - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    later = r + F.floor((position - big - F.lit(1)) / F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(position <= big, first).otherwise(later).cast("int")


def exact_quantiles(values: DataFrame, column: str, probs: Sequence[float], weight: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation (the common definition).

    One row with ``q0, q1, ...`` as doubles (NULL when there are no non-NULL
    values).  Works on the histogram of distinct values, so no task holds all
    values: the distinct values are numbered by a distributed running count,
    and one pass picks the order statistics around each requested position.
    ``weight`` names a column that says how many values a row stands for.
    """
    v = F.col(column).cast("double")
    times = F.lit(1) if weight is None else F.col(weight)
    hist = (values.select(v.alias("_v"), times.alias("_c")).where(F.col("_v").isNotNull())
            .groupBy("_v").agg(F.sum("_c").alias("_c")))
    rows = _sorted_positions(hist, [F.col("_v").asc()])
    # the total count: one number, read once from the checkpointed histogram
    n = F.lit(rows.agg(F.sum("_c")).first()[0])
    cum = _running_sum(rows, "_c", "_cum")

    def holds(k):  # the value at 0-based position k is the one with cum - c <= k < cum
        return (F.col("_cum") - F.col("_c") <= k) & (k < F.col("_cum"))

    lookups = []
    for i, prob in enumerate(probs):
        p = (n - F.lit(1)) * F.lit(float(prob))  # 0-based position of the quantile
        lookups += [F.max(F.when(holds(F.floor(p)), F.col("_v"))).alias(f"_lo{i}"),
                    F.max(F.when(holds(F.ceil(p)), F.col("_v"))).alias(f"_hi{i}"),
                    F.max(p - F.floor(p)).alias(f"_f{i}")]
    return cum.agg(*lookups).select(
        *[(F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
          for i in range(len(probs))])
