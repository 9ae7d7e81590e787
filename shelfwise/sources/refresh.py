"""Load the raw star with declared schemas and replace the stored star.

Nothing is filtered, deduplicated or repaired.  Facts are stored partitioned
by month of ``date_id`` and sorted by date within each file, so date-range
filters prune whole folders and Parquet row groups.  Each table is replaced
with a static overwrite, so a rerun on the same input leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.concurrency import run_all
from shelfwise.sources.star import FACTS, TABLES, schema_of, table_path

MONTH_PARTITION = "ym"


class SchemaMismatch(ValueError):
    """A raw table is missing or does not carry its declared columns and types."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table, failing if it is missing or its schema differs from the declared one."""
    path = table_path(root, name)
    try:
        found = spark.read.parquet(path).schema
    except Exception as exc:
        raise SchemaMismatch(f"{name}: cannot read {path}: {exc}") from exc
    declared = schema_of(name)
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(f"{name}: found {_shape(found)}, declared {_shape(declared)}")
    return spark.read.schema(declared).parquet(path)


def write_table(df: DataFrame, dest_root: str, name: str, max_records_per_file: int = 5_000_000,
                fact_partitioning: str = "month") -> None:
    """Replace one stored table.

    Facts are partitioned by ``fact_partitioning``: ``"month"`` adds a ``ym``
    folder column (few, large folders; date filters prune Parquet row groups
    through the date-sorted files), ``"day"`` partitions by ``date_id`` itself,
    so any date filter prunes whole folders (the layout for large facts).  Rows are gathered
    by that column first, in parts of an even size, so a folder gets few files.
    """
    writer = df.write
    if name in FACTS:
        if fact_partitioning == "day":
            writer = df.hint("rebalance", F.col("date_id")).sortWithinPartitions("date_id", "store_id").write.partitionBy("date_id")
        elif fact_partitioning == "month":
            writer = (df.withColumn(MONTH_PARTITION, F.date_format("date_id", "yyyyMM").cast("int"))
                      .hint("rebalance", F.col(MONTH_PARTITION)).sortWithinPartitions(MONTH_PARTITION, "date_id", "store_id")
                      .write.partitionBy(MONTH_PARTITION))
        else:
            raise ValueError(f"fact_partitioning must be 'month' or 'day', not {fact_partitioning!r}")
    (writer.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", max_records_per_file).parquet(table_path(dest_root, name)))


def star_refresh(spark: SparkSession, src_root: str, dest_root: str, fact_partitioning: str = "month") -> DataFrame:
    """Validate all six raw tables, replace the stored copies, and count rows read back.

    All schemas are checked before anything is written, so a bad table stops
    the job with the stored star untouched.
    """
    frames = {name: read_checked(spark, src_root, name) for name in TABLES}

    def store(name: str):
        def task() -> int:
            write_table(frames[name], dest_root, name, fact_partitioning=fact_partitioning)
            return spark.read.parquet(table_path(dest_root, name)).count()
        return task

    counts = run_all({name: store(name) for name in TABLES}, max_workers=len(TABLES))
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


STAR_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLES)
