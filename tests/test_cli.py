"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

import os

from conftest import star_dir

from shelfwise.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "store_performance" in listed and "refresh_marts" in listed


def test_writes_a_job_result(spark, scratch):
    out = os.path.join(scratch, "scorecard")
    assert main(["store_performance", star_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["store_id", "store_name"] and written.count() > 0
