"""Repeated passages against a plain search, on texts made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from test_text_operators import prose, table

from shelfwise.llm import chunk_dedup


def test_passage_shared_by_many_goes_from_all_but_the_first(spark):
    passage = prose(7, 60)
    texts = [f"{prose(i, 12)} {chr(0x4E00 + i)}{passage}{chr(0x5E00 + i)} {prose(i + 500, 9)}" for i in range(150)]
    got = {r["doc_id"]: r for r in chunk_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    assert got[0]["text"] == texts[0] and got[0]["removed"] is None
    for i in range(1, 150):
        assert got[i]["text"] == texts[i].replace(passage, "")
        (span,) = got[i]["removed"]
        assert texts[i].encode()[span["start"]:span["end"]].decode() == passage


def test_rows_without_id_stay_whole_and_columns_keep_their_names(spark):
    texts = [prose(1, 90), prose(1, 90), prose(1, 90), None]
    docs = table(spark, texts, wanted=1, _row=2, part=3).withColumn("a.b", F.lit(4)) \
        .withColumn("doc_id", F.when(F.col("doc_id") != 0, F.col("doc_id")))
    done = chunk_dedup.drop_repeated_passages(docs)
    assert done.columns == [*docs.columns, "removed"]
    rows = done.collect()
    assert {(r["doc_id"], r["text"]) for r in rows} == {(None, texts[0]), (1, texts[0]), (2, ""), (3, None)}
    assert all((r["wanted"], r["_row"], r["part"], r["a.b"]) == (1, 2, 3, 4) for r in rows)
    assert chunk_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_texts_move_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        done = chunk_dedup.drop_repeated_passages(table(spark, [prose(1, 90)] * 3).select("doc_id", "text"))
        done.collect()
        plan = done._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ReusedExchange" in plan.split("Initial Plan")[0]
