"""Written shards hold whole documents."""

from __future__ import annotations

import os
from collections import defaultdict

from shelfwise.llm import queries, shuffling


def test_shards_are_written_with_whole_documents(spark, scratch):
    texts = {i: None if i == 7 else f"text {i} " * (i % 50) for i in range(500)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    listed = queries.shuffled_shards(spark, scratch)
    folder = listed.inputFiles()[0].removeprefix("file:").rsplit("/shard=", 1)[0]
    written = spark.read.parquet(folder).collect()
    assert {r["doc_id"]: r["text"] for r in written} == texts and len(written) == 500
    slots = defaultdict(list)
    for row in listed.collect():
        slots[row["shard"]].append(row["slot"])
    assert len(slots) == queries.SHARDS and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_no_rows_and_of_clashing_columns(spark, scratch):
    docs = spark.createDataFrame([(i, None if i % 5 else "é" * i, i, i, i) for i in range(50)], "doc_id long, text string, at int, _size int, `a.b` int").repartition(3)
    kept = docs.select("doc_id", "text", "at", "_size", "`a.b`")
    got = shuffling.write_shards(docs, f"{scratch}/clash", 7)
    assert sorted(got.select("doc_id", "text", "at", "_size", "`a.b`").collect(), key=str) == sorted(kept.collect(), key=str)
    places = {}
    for row in got.collect():
        places.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(slots) == list(range(len(slots))) and len(slots) in (7, 8) for slots in places.values()) and len(places) == 7
    assert shuffling.write_shards(docs.limit(0), f"{scratch}/none", 7).count() == 0
