"""Secrets in every version of a text, each distinct content scanned once per rule.

DataFrame functions only.  A version's content is named by its SHA-256.  The ledger, a
folder of Parquet files on shared storage, holds for each content the rules that have
scanned it and what they found.  A scan reads it first and searches only contents that
miss a current rule, with just the missing rules; its findings are appended, and all
versions of a content, under whatever path, get the findings of their content.

A rule whose pattern changes needs a new version number, so that it scans everything again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.spans import match_spans, searchable
from shelfwise.llm.tables import let, small_or_shuffled, unused_name

LEDGER = "blob string, rules array<string>, found array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """What a secret of one kind looks like, and which matches count."""

    kind: str
    version: int
    pattern: str
    confirmed: Callable[[Column], Column] = lambda match: F.lit(True)

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


_ASSIGNED = r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
RULES = (
    Rule("assign", 1, _ASSIGNED.replace("([", "(?:["), lambda m: F.length(F.regexp_extract(m, _ASSIGNED, 1)) >= 8),
    Rule("access", 1, "AKIA[A-Z0-9]+", lambda m: F.length(m) >= 16),
    Rule("hex", 1, "[0-9a-f]{32,}"),
    Rule("private_key", 1, "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hub_token", 1, "gh[opsur]_[A-Za-z0-9]{36,255}"),
    Rule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
    Rule("login_url", 1, r"://[^\s/:@]{1,100}:[^\s/:@]{1,100}@"),
)


def _findings(text: Column, rule: Rule) -> Column:
    return F.transform(match_spans(text, rule.pattern, rule.confirmed), lambda s: F.struct(
        F.lit(rule.key).alias("rule"), s["start"].alias("start"), s["end"].alias("end")))


def _search(text: Column, wanted: Column, rules: tuple[Rule, ...]) -> Column:
    """Findings of the wanted rules; the others aren't run."""
    nothing = F.array().cast("array<struct<rule:string,start:int,end:int>>")
    return let(searchable(text), lambda t: F.concat(*[
        F.when(F.array_contains(wanted, rule.key) & t.rlike(rule.pattern), _findings(t, rule)).otherwise(nothing) for rule in rules]))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text", name: str = "found") -> DataFrame:
    """Add the secrets of each version: an array of ``kind, start, end`` by start, then by rule as listed.

    Scans what the ledger lacks when called; the folder is created if there is none.  Rows
    and other columns stay as they are, an earlier column ``name`` is replaced.  Positions
    count characters from 0, ends are exclusive.  NULL is scanned as an empty text; texts
    without secrets and empty tables give empty arrays and tables.  A scan that is stopped
    leaves the ledger as it was.
    """
    spark = versions.sparkSession
    blob = unused_name(versions, "blob")
    named = versions.withColumn(blob, F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256))
    current = F.array(*[F.lit(rule.key) for rule in rules])

    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    texts = named.select(F.col(blob).alias("blob"), F.col(f"`{text}`").alias("text")).join(seen, "blob", "left").withColumn(
        "missing", F.array_except(current, F.coalesce("done", F.array().cast("array<string>"))))
    unseen = texts.where(F.size("missing") > 0).groupBy("blob").agg(F.first("text").alias("text"), F.first("missing").alias("rules"))
    unseen.select("blob", "rules", _search(F.col("text"), F.col("rules"), rules).alias("found")).write.mode("append").parquet(ledger)

    order = {rule.key: place for place, rule in enumerate(rules)}
    place = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    findings = spark.read.schema(LEDGER).parquet(ledger).where(F.size("found") > 0).select("blob", F.explode("found").alias("f")).where(
        F.col("f.rule").isin(*order)).groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
            "f.start", F.try_element_at(place, F.col("f.rule")).alias("place"), "f.end"))).alias("spans"))
    spans = F.transform("spans", lambda s: F.struct(F.get(kinds, s["place"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    findings = small_or_shuffled(findings.select(F.col("blob").alias(blob), spans.alias(unused_name(versions, "spans"))))
    added = F.coalesce(F.col(findings.columns[1]), F.array().cast("array<struct<kind:string,start:int,end:int>>"))
    return named.join(findings, blob, "left").withColumn(name, added).drop(*findings.columns)
