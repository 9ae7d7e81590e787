"""Delimited text in and out: CSV exports of dimensions and marts.

Quoting follows RFC 4180: fields holding the delimiter, a quote or a line
break are quoted and quotes are doubled, so names with commas survive a round
trip.  Reads use a declared schema and fail fast on a row that does not parse.
Writes run in parallel; every part file carries the header row, which the
reader skips per file.  NULL is written as an empty field, so an empty text
value also reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    # keep names that start or end with spaces exactly as they are
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_ingest(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with a header and a declared schema; a malformed row fails the read."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").option("enforceSchema", "false")
            .csv(path))


def csv_export(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header and no index column, replacing an earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
