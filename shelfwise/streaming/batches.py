"""Tables that grow by one folder of rows per micro-batch.

A batch writes its own rows once and never touches those of earlier batches, so its cost
follows its size.  The folder carries the batch's number: a batch that is replayed after a
stop overwrites its own rows, so nothing is lost or applied twice.  Readers merge the
batches, by the latest row per key or by summing signed changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

#: Landed files that one batch takes at most, so a first run over a long history stays in memory.
FILES_PER_BATCH = 64

#: The part that a table starts from: empty, or another table's merged history.
START = -1


class BatchTable:
    """Rows under ``root/batch=<number>``, of one schema."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.root}/batch={START}")

    def put(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store the rows of a batch, in place of what an earlier try left, and read them back."""
        path = f"{self.root}/batch={batch}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before one; other folders are not opened."""
        whole = StructType([*self.schema.fields]).add("batch", LongType())
        rows = self.spark.read.schema(whole).parquet(self.root)
        return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")

    def compact(self, root: str, merge: Callable[[DataFrame], DataFrame]) -> BatchTable:
        """The same table in a new folder, its history merged into one part.

        A feed can go on there with its old progress; this table stays as it is.
        """
        fresh = BatchTable(self.spark, root, self.schema)
        fresh.put(merge(self.read()), START)
        return fresh


def run_stream(source: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Drive a file stream through ``handle(rows, batch)`` until the landed files are consumed.

    Progress lives in ``checkpoint``, so a rerun after a stop resumes from the first
    uncommitted batch.
    """
    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def landed_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream over landed Parquet files (a folder or a glob), oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
