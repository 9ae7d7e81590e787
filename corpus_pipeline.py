"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the tables) and returns the documents that go
on to the next; ``run`` stores every stage's result in the shared folder before the next
one reads it.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, line_templates, packing, quality_model, simhash
from shelfwise.llm.tables import row_key
from shelfwise.session import work_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model takes for bad."""
    machine = quality_model.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality_model.with_quality_score(docs, machine, "_score")
    return scored.where(F.col("_score") >= quality_model.KEPT_FROM).select(*docs.columns)


def drop_templates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop template lines that recur across documents; the documents stay."""
    changed = line_templates.drop_template_lines(docs)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat benchmark items."""
    found = decontamination.contamination(docs.withColumn("doc_id", row_key("doc_id", "text")),
                                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    bad = found.where(decontamination.is_contaminated()).select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row_key("doc_id", "text")).join(bad, "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_templates),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name, unique=True)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
