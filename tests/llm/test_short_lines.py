"""Short lines that recur are boilerplate too."""

from __future__ import annotations

from shelfwise.llm import line_templates


def test_recurring_short_lines_are_dropped(spark):
    own = [" ".join(f"w{chr(97 + i)}{chr(97 + k)}" for k in range(20)) for i in range(12)]
    docs = spark.createDataFrame([(i, f"{t}\nAll rights reserved.\n\nRoom {i}") for i, t in enumerate(own)], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in line_templates.drop_template_lines(docs).collect()}
    assert got == {i: (f"{t}\n\nRoom {i}", 1) for i, t in enumerate(own)}
