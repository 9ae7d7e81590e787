"""One function per corpus job: (spark, folder of the tables) to its result.

Each reads whole tables and runs an operator of this package with its usual settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (chunk_dedup, decontamination, html_text, line_templates, packing, personal_data, phrases,
                           quality_model, quality_rules, secret_ledger, shuffling, simhash)
from shelfwise.session import work_path

SHARDS = 24


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length."""
    pages = _read(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model fitted on the labelled ones that are not held out."""
    docs = _read(spark, folder, "documents")
    machine = quality_model.fit_quality(docs, _read(spark, folder, "labels"))
    return quality_model.with_quality_score(docs, machine).select(
        "doc_id", quality_model.is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality_model.KEPT_FROM).cast("int").alias("predicted"))


def documents_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the template lines that recur across documents."""
    return line_templates.drop_template_lines(_read(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.apply_rules(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and the verdict."""
    found = decontamination.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle whole documents into shards of equal row counts, write these, and list what they hold."""
    written = shuffling.write_shards(_read(spark, folder, "documents"), work_path(spark, "shards", unique=True), SHARDS)
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    base = [kind.name for kind in personal_data.KINDS if kind.certain]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data.personal_data(_read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "found")
    return found.select("doc_id", *[of(kind) for kind in base],
                        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    found = chunk_dedup.drop_repeated_passages(_read(spark, folder, "documents").select("doc_id", "text"))
    return found


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in the packed training sequences."""
    pieces = packing.pack(_read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, found through a new ledger."""
    base = ["assign", "access", "hex"]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = secret_ledger.scan_versions(docs, work_path(spark, "secret_ledger", unique=True))
    return found.select("doc_id", *[of(kind) for kind in base],
                        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return phrases.collocations(_read(spark, folder, "documents"))
