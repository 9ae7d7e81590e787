"""The seasonal model recovers a planted trend and season better than the weekday baseline.

The series here are synthetic, made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import forecast


def planted_series(spark, days=1000, seed=7):
    rng = np.random.default_rng(seed)
    start = dt.date(2022, 1, 1)
    rows = []
    for cat, base, slope in (("A", 1000.0, 0.8), ("B", 400.0, -0.1)):
        for i in range(days):
            d = start + dt.timedelta(days=i)
            trend = base + slope * i
            season = 0.25 * math.sin(2 * math.pi * i / 365.25) + 0.15 * math.cos(2 * math.pi * d.weekday() / 7)
            y = trend * (1 + season) * (1 + rng.normal(0, 0.03))
            if rng.random() < 0.05:
                continue  # a day without sales stays missing
            rows.append((cat, d, Decimal(f"{y:.2f}")))
    return spark.createDataFrame(rows, "category string, date_id date, revenue decimal(28,2)")


def test_planted_series_beats_weekday_baseline(spark):
    split = forecast.holdout_split(planted_series(spark))
    model = forecast.seasonal_forecast(split)
    frame = forecast.forecast_frame(split)
    assert model.count() == frame.count()
    assert model.join(frame, ["category", "date_id"], "left_anti").count() == 0
    bad = model.where((F.col("forecast_lower") > F.col("forecast_revenue"))
                      | (F.col("forecast_revenue") > F.col("forecast_upper")))
    assert bad.count() == 0
    baseline = forecast.weekday_baseline(split, frame)
    ours = {r["category"]: r["mape"] for r in forecast.forecast_mape(split, model).collect()}
    theirs = {r["category"]: r["mape"] for r in forecast.forecast_mape(split, baseline).collect()}
    for cat in ("A", "B"):
        assert ours[cat] < theirs[cat], (ours, theirs)
    assert ours["A"] < 8.0


def test_interval_covers_most_training_points(spark):
    split = forecast.holdout_split(planted_series(spark, seed=11))
    model = forecast.seasonal_forecast(split)
    train = split.where(~F.col("is_test")).join(model, ["category", "date_id"])
    inside = train.where((F.col("revenue") >= F.col("forecast_lower")) & (F.col("revenue") <= F.col("forecast_upper")))
    share = inside.count() / train.count()
    assert 0.7 <= share <= 0.9


def test_short_series_fall_back_to_training_mean(spark):
    rows = [("S", dt.date(2024, 1, 1) + dt.timedelta(days=i), Decimal(v)) for i, v in enumerate(["10.00", "20.00"])]
    rows.append(("S", dt.date(2024, 6, 1), Decimal("40.00")))
    split = forecast.holdout_split(spark.createDataFrame(rows, "category string, date_id date, revenue decimal(28,2)"))
    test = forecast.seasonal_forecast(split, predict="test").collect()
    assert [(r["date_id"], r["forecast_revenue"]) for r in test] == [(dt.date(2024, 6, 1), pytest.approx(15.0, rel=1e-3))]


def test_series_without_training_days_gets_no_score(spark):
    rows = [("S", dt.date(2024, 6, 1), Decimal("40.00")), ("S", dt.date(2024, 6, 2), Decimal("20.00")),
            ("T", dt.date(2024, 1, 1), Decimal("10.00")), ("T", dt.date(2024, 6, 1), Decimal("30.00"))]
    split = forecast.holdout_split(spark.createDataFrame(rows, "category string, date_id date, revenue decimal(28,2)"))
    fc = forecast.seasonal_forecast(split, predict="test")
    scores = {r["category"]: (r["test_days"], r["mape"]) for r in forecast.series_scores(split, fc, ["category"]).collect()}
    assert scores == {"S": (2, None), "T": (1, 66.67)}


def test_future_forecast_extends_past_the_last_day(spark):
    series = planted_series(spark, days=400)
    fc = forecast.future_forecast(series, days=30)
    last = series.agg(F.max("date_id")).first()[0]
    future = fc.where(F.col("date_id") > F.lit(last))
    assert future.count() == 2 * 30
    assert future.agg(F.max("date_id")).first()[0] == last + dt.timedelta(days=30)


def test_accuracy_by_segment_matches_brute_force(spark):
    import statistics
    scores = spark.createDataFrame([(1, "A", 90, 10.0), (1, "B", 90, 30.0), (2, "A", 90, None), (3, "A", 90, 20.0),
                                    (3, "B", 90, 26.0), (3, "C", 90, 40.0), (9, "A", 90, 5.0)],
                                   "store_id bigint, category string, test_days bigint, mape double")
    stores = spark.createDataFrame([(1, "North", "Metro"), (2, "North", "Metro"), (3, "South", "Rural")],
                                   "store_id bigint, region string, store_type string")
    got = {(r["region"], r["store_type"]): r for r in forecast.accuracy_by_segment(scores, stores).collect()}
    north, south = got[("North", "Metro")], got[("South", "Rural")]
    assert (north["series"], north["scored_series"], north["mean_mape"]) == (3, 2, 20.0)
    assert north["median_mape"] == statistics.median_low([10.0, 30.0]) and north["share_above_25"] == 0.5
    assert south["median_mape"] == 26.0 and south["share_above_25"] == pytest.approx(2 / 3)
    assert len(got) == 2  # store 9 has no store row
