"""Customers' visits from the stream of their online events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.streaming.batches import FILES_PER_BATCH, BatchTable, landed_stream, run_stream

EVENTS = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"


def visits(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Events of each user without a pause of ``pause_minutes`` or more, and the purchases among them.

    Rows equal in all columns are one event.  Events are first summed per span of the clock
    as long as a pause, whose events always share a visit, so a very busy user reaches the
    sorted pass as few rows.
    """
    clock = F.floor(F.unix_seconds(F.col("ts").cast("timestamp")) / (60 * pause_minutes))
    spans = events.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct().groupBy("user_id", clock.alias("span")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    by_time = Window.partitionBy("user_id").orderBy("span")
    starts = F.coalesce(F.col("first") >= F.lag("last").over(by_time) + F.expr(f"INTERVAL {pause_minutes} MINUTES"), F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(by_time))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("visit")


VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(ts >= lag(ts) OVER w + INTERVAL 30 MINUTES, true)::INT AS starts FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, event_id, starts DESC ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""


def customer_visits(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Store landed events batch by batch and return the visits they form so far.

    Visits are formed from all stored events, so one that lands late, however late, joins or
    merges its visits.  A restart goes on after the last stored batch.
    """
    schema = StructType.fromDDL(EVENTS)
    stored = BatchTable(spark, target, schema)

    def keep(rows: DataFrame, batch: int) -> None:
        stored.put(rows.distinct(), batch)

    run_stream(landed_stream(spark, source, schema, files_per_batch), keep, checkpoint)
    return visits(stored.read())
