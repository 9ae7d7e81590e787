"""Incremental jobs over the landed sales and stock-count feeds.

Each job reads landed Parquet files as a stream (oldest first) and stores every micro-batch,
reduced to its latest rows or to its changes, in tables of their own
(:mod:`shelfwise.streaming.batches`).  Results are merged from these on reading.  Progress is
kept in a checkpoint folder, so a restart resumes without losing or double-applying a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.dedup import latest_per_key
from shelfwise.sources.star import schema_of
from shelfwise.streaming.batches import FILES_PER_BATCH, BatchTable, landed_stream, run_stream


def current_lines(sales: DataFrame) -> DataFrame:
    """Per transaction_id, the latest landed version of the line."""
    return latest_per_key(sales, ["transaction_id"], ["recorded_at"])


def latest_counts(inv: DataFrame) -> DataFrame:
    """Per store and product, the latest stock count, whatever order rows landed in."""
    return latest_per_key(inv, ["store_id", "product_id"], ["date_id", "recorded_at", "inventory_id"])


def daily_store_mart(lines: DataFrame) -> DataFrame:
    """Revenue, units and line count per (date_id, store_id) over current lines."""
    return lines.groupBy("date_id", "store_id").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("quantity_sold").cast("bigint").alias("total_units"),
        F.count(F.lit(1)).alias("transactions"))


def reorder_alert_state(latest: DataFrame) -> DataFrame:
    """Alerts from the latest count per store and product: stock strictly below the level."""
    stock, level = F.col("stock_on_hand"), F.col("reorder_level")
    return (latest.where(stock.isNotNull() & level.isNotNull() & (stock < level))
            .select("store_id", "product_id", "date_id", "stock_on_hand", "reorder_level",
                    (level - stock).alias("units_short")))


def sales_current_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Upsert landed sales lines into the current-lines table keyed by transaction_id.

    A line replaces the stored one when its recorded_at is later; exact
    repeats change nothing.  Returns the table after all landed files.
    """
    lines = BatchTable(spark, target, schema_of("fact_sales"))

    def apply(rows: DataFrame, batch: int) -> None:
        lines.put(current_lines(rows), batch)

    run_stream(landed_stream(spark, source, schema_of("fact_sales"), files_per_batch), apply, checkpoint)
    return current_lines(lines.read())


#: Signed changes of a day and store: revenue, lines with a known revenue, units and lines.
MART_CHANGES = "date_id DATE, store_id BIGINT, revenue DECIMAL(38,2), priced BIGINT, units BIGINT, lines BIGINT"


def merge_changes(changes: DataFrame) -> DataFrame:
    """One row per day and store with the sum of its changes."""
    return changes.groupBy("date_id", "store_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("priced", "units", "lines")])


def mart_changes(incoming: DataFrame, previous: DataFrame) -> DataFrame:
    """What a batch changes in the mart: its lines as they are afterwards, less as they were before.

    ``previous`` holds the stored lines of the batch's transactions.  A line that the batch
    does not replace cancels out.
    """
    def contributions(lines: DataFrame, sign: int) -> DataFrame:
        return lines.select("date_id", "store_id", (F.col("revenue") * sign).alias("revenue"),
                            (F.col("revenue").isNotNull().cast("bigint") * sign).alias("priced"),
                            (F.col("quantity_sold").cast("bigint") * sign).alias("units"),
                            F.lit(sign).cast("bigint").alias("lines"))

    after = current_lines(previous.unionByName(incoming))
    return merge_changes(contributions(after, 1).unionByName(contributions(previous, -1)))


def sales_stream_daily_mart(spark: SparkSession, source: str, target: str, checkpoint: str,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Maintain daily revenue per store over current lines as the sales feed lands.

    Corrections replace earlier versions of a line and late lines count on their own business
    day.  ``target/lines`` holds each batch's lines, ``target/mart`` its signed changes of the
    mart, which are summed on reading.  Earlier versions are looked for only in the batch's
    range of transaction ids, so file statistics rule out most of what is stored.
    """
    lines = BatchTable(spark, os.path.join(target, "lines"), schema_of("fact_sales"))
    mart = BatchTable(spark, os.path.join(target, "mart"), StructType.fromDDL(MART_CHANGES))

    def apply(rows: DataFrame, batch: int) -> None:
        incoming = lines.put(current_lines(rows), batch)
        first, last = incoming.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        stored = lines.read(before=batch).where(F.col("transaction_id").between(first, last))
        previous = current_lines(stored.join(incoming.select("transaction_id"), "transaction_id", "left_semi"))
        mart.put(mart_changes(incoming, previous), batch)

    run_stream(landed_stream(spark, source, schema_of("fact_sales"), files_per_batch), apply, checkpoint)
    revenue = F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(28,2)")
    return merge_changes(mart.read()).where(F.col("lines") > 0).select(
        "date_id", "store_id", revenue.alias("total_revenue"), F.col("units").alias("total_units"),
        F.col("lines").alias("transactions"))


def reorder_alert_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the current reorder alert per store and product as stock counts land.

    Each batch stores its latest count per pair.  The alerts follow from the latest count of
    all batches; a pair whose latest count is not below its level has none.
    """
    counts = BatchTable(spark, target, schema_of("fact_inventory"))

    def apply(rows: DataFrame, batch: int) -> None:
        counts.put(latest_counts(rows), batch)

    run_stream(landed_stream(spark, source, schema_of("fact_inventory"), files_per_batch), apply, checkpoint)
    return reorder_alert_state(latest_counts(counts.read()))


SALES_CURRENT_LINES_SQL = """
SELECT * FROM fact_sales
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
"""

SALES_STREAM_DAILY_MART_SQL = f"""
WITH c AS ({SALES_CURRENT_LINES_SQL})
SELECT date_id, store_id, sum(revenue) AS total_revenue, CAST(sum(quantity_sold) AS BIGINT) AS total_units,
       count(*) AS transactions
FROM c GROUP BY 1, 2
"""

REORDER_ALERT_STREAM_SQL = """
WITH l AS (SELECT * FROM fact_inventory
           QUALIFY row_number() OVER (PARTITION BY store_id, product_id
                                      ORDER BY date_id DESC, recorded_at DESC, inventory_id DESC) = 1)
SELECT store_id, product_id, date_id, stock_on_hand, reorder_level, reorder_level - stock_on_hand AS units_short
FROM l WHERE stock_on_hand IS NOT NULL AND reorder_level IS NOT NULL AND stock_on_hand < reorder_level
"""
