"""Secrets by a blob ledger: against a plain Python search, over several scans, and odd tables.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

from pyspark.sql import functions as F

from shelfwise.llm import personal_data, queries, secret_ledger
from tests.conftest import star_dir

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text):
    """Base kinds in the order of their starts."""
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def base(found):
    return [tuple(s) for s in found if s["kind"] in ("assign", "access", "hex")]


ODD = [None, "", "token: secret: abcdefghij", "é😀 Api_Key = 'abcDEF12+/' AKIAABCDEFGHIJKL", "AKIAAKIA AKIA1234567890123", "password\":\"x1234567yz",
       "token=" + "0123456789abcdef" * 3, "f" * 31 + " " + "a" * 32 + "G" + "b" * 40, "secret = short passwd:=longer_than_8"]


def test_spans_equal_a_plain_search(spark, scratch):
    rng = random.Random(7)
    bits = ["token", "SECRET", "api_key", "apikey", ": ", "=", "'", '"', " ", "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "0", "é", "𝄞", "abcdefgh", "\n", "-"]
    texts = ODD + ["".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secret_ledger.scan_versions(docs, os.path.join(scratch, "ledger")).collect()
    assert {r["doc_id"]: base(r["found"]) for r in rows} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_only_unseen_contents_and_rules_are_scanned(spark, scratch):
    ledger = os.path.join(scratch, "ledger")
    rules = {rule.kind: rule for rule in secret_ledger.RULES}
    first = spark.createDataFrame([("a", "token: 12345678"), ("b", "token: 12345678"), ("c", None)], "path string, text string")
    secret_ledger.scan_versions(first, ledger, (rules["assign"],)).collect()
    later = first.union(spark.createDataFrame([("a", "AKIAABCDEFGHIJKL")], "path string, text string"))
    got = secret_ledger.scan_versions(later, ledger, (rules["access"], rules["assign"])).collect()
    assert sorted((r["path"], [s["kind"] for s in r["found"]]) for r in got) == [("a", ["access"]), ("a", ["assign"]), ("b", ["assign"]), ("c", [])]
    scanned = spark.read.schema(secret_ledger.LEDGER).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
    assert scanned.count() == scanned.distinct().count() == 6  # three contents by two rules, none twice
    secret_ledger.scan_versions(later, ledger, (rules["access"], rules["assign"])).collect()
    assert spark.read.schema(secret_ledger.LEDGER).parquet(ledger).select(F.explode("rules")).count() == 6


def test_empty_table_and_clashing_columns(spark, scratch):
    docs = spark.createDataFrame([(1, "passwd=abcdefgh", 5, 6, 7)], "doc_id long, text string, _blob int, found int, `a.b` int")
    row = secret_ledger.scan_versions(docs, os.path.join(scratch, "one")).first()
    assert (row["_blob"], row["a.b"], base(row["found"])) == (5, 7, [("assign", 0, 15)])
    assert secret_ledger.scan_versions(docs.limit(0), os.path.join(scratch, "none")).count() == 0


def test_whole_table_against_plain_search(spark):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{star_dir()}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.secret_spans(spark, star_dir()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r["doc_id"]])
        assert [s for s in r["spans"].split(",") if s.split(":")[0] in ("assign", "access", "hex")] == [f"{k}:{a}:{b}" for k, a, b in want]


def test_many_matches_in_one_text_stay_cheap(spark, scratch):
    numbers = " ".join("%05d" % i for i in range(100_000))
    mails = " ".join("a%d@b.com" % i for i in range(100_000))
    keys = "token=12345678 " * 100_000
    docs = spark.createDataFrame([(1, numbers), (2, mails), (3, keys)], "doc_id long, text string")
    start = time.time()
    sizes = personal_data.personal_data(docs).select(F.size("found"), "found").orderBy("doc_id").collect()
    assert [r[0] for r in sizes][:2] == [0, 100_000]
    assert mails[sizes[1]["found"][-1]["start"]:] == "a99999@b.com"
    found = secret_ledger.scan_versions(docs, os.path.join(scratch, "ledger")).where("doc_id = 3").first()["found"]
    assert base(found)[-1] == ("assign", 15 * 99_999, 15 * 99_999 + 14) and len(found) == 100_000
    assert time.time() - start < 60
