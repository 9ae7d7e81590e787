"""Account numbers end where their country's length ends."""

from __future__ import annotations

from shelfwise.llm import personal_data


def test_account_followed_by_capitals_or_numbers(spark):
    # a widely used sample number, not a real account
    texts = ["IBAN: DE89 3704 0044 0532 0130 00 BIC: COBADEFFXXX", "IBAN: DE89370400440532013000 BIC X", "IBAN: DE89 3704 0044 0532 0130 00 2024"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [[s["text"] for s in r["found"] if s["kind"] == "account"] for r in personal_data.personal_data(docs).orderBy("doc_id").collect()]
    assert got == [["DE89 3704 0044 0532 0130 00"], ["DE89370400440532013000"], ["DE89 3704 0044 0532 0130 00"]]
