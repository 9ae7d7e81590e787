"""Recurring lines against a plain Python count, odd columns, and texts of very many lines."""

from __future__ import annotations

import random
import time
from collections import defaultdict

from pyspark.sql import functions as F

from shelfwise.llm import line_templates


def test_short_lines_equal_a_plain_count(spark):
    """Lines of few words recur only as a whole, so a plain count tells which go."""
    rng = random.Random(8)
    common = ["Home", "All rights reserved", "Read more here", "Back"]
    texts = ["\n".join(rng.sample(common, rng.randrange(3)) + [f"own {i} {k} line" for k in range(20)]) for i in range(60)] + [None, ""]
    seen = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            seen[line].add(i)
    want = {i: None if t is None else "\n".join(x for x in t.split("\n") if not x or len(seen[x]) < line_templates.MIN_DOCUMENTS) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, i, i) for i, t in enumerate(texts)], "doc_id long, text string, _row int, _dropped int")
    got = line_templates.drop_template_lines(docs).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want and all(r["_row"] == r["_dropped"] == r["doc_id"] for r in got)


def test_texts_of_very_many_lines(spark):
    def letters(number):
        return F.translate(number.cast("string"), "0123456789", "abcdefghij")

    shared = F.transform(F.sequence(F.lit(1), F.lit(30_000)), lambda i: F.concat(F.lit("this line about "), letters(i), F.lit(" stands in every text")))
    own = F.transform(F.sequence(F.lit(1), F.lit(10_000)), lambda i: F.concat(F.lit("only "), letters(F.col("doc_id")), F.lit(" has "), letters(i)))
    docs = spark.range(12).select(F.col("id").alias("doc_id")).select("doc_id", F.array_join(F.concat(shared, own), "\n").alias("text"))
    start = time.time()
    got = line_templates.drop_template_lines(docs).select("dropped_lines", F.size(F.split("text", "\n"))).collect()
    assert [tuple(r) for r in got] == [(30_000, 10_000)] * 12 and time.time() - start < 60
