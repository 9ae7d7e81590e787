"""Values of sketches, forecasts and dashboard datasets on small made-up stars."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators import quality
from shelfwise.plans import jobs
from starbuilder import count, make_star, sale


def test_approximate_quartiles_stay_within_their_rank_error(spark):
    star = make_star(spark, sales=[sale(i, "2024-01-01", 1, 10, revenue=f"{i}.00") for i in range(1, 2001)]
                     + [sale(0, "2024-01-01", 1, 10, revenue=None)])
    got = quality.approx_revenue_quartiles(star.sales, accuracy=100).first()
    assert abs(got[0] - 500) <= 21 and abs(got[1] - 1500) <= 21  # 2000 / 100 ranks, and one for the position


def test_approximate_distinct_products_ignore_repeats(spark):
    star = make_star(spark, sales=[sale(i, "2024-01-01", 1 + i % 2, i % 400, revenue="1.00") for i in range(4000)])
    got = {r[0]: r[1] for r in quality.approx_distinct_products_per_store(star.sales).collect()}
    assert set(got) == {1, 2} and all(abs(n - 200) <= 20 for n in got.values())


@pytest.fixture()
def constant_star(spark):
    """A year of days of 100.00 in one store, each fourth of unknown revenue."""
    start = dt.date(2024, 1, 1)
    return make_star(spark, inv=[count(1, "2024-12-29", 1, 10, 3)], sales=[
        sale(i, start + dt.timedelta(days=i), 1, 10, revenue=None if i % 4 == 1 else "100.00") for i in range(366)])


def test_forecast_jobs_hold_a_constant_level(spark, constant_star, scratch):
    accuracy = jobs.category_forecast_job(constant_star, f"{scratch}/c").collect()
    assert [r["category"] for r in accuracy] == ["Grocery"] and accuracy[0]["mape"] < 1
    coming = jobs.next_quarter_forecast(constant_star, f"{scratch}/n").collect()
    assert sorted(r["date_id"] for r in coming) == [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    assert all(r["forecast_lower"] <= r["forecast_revenue"] <= r["forecast_upper"] for r in coming)
    assert all(abs(r["forecast_revenue"] - 100) < 2 for r in coming)
    scores = jobs.store_category_forecast(constant_star, f"{scratch}/s").collect()
    assert [(r["store_id"], r["category"], r["test_days"]) for r in scores] == [(1, "Grocery", 90)]
    assert scores[0]["mape"] < 1


def test_dashboard_writes_every_dataset(spark, constant_star, scratch):
    rows = {(r["page"], r["dataset"]): r["row_count"] for r in jobs.dashboard_refresh(constant_star, scratch).collect()}
    assert {page for page, _ in rows} == {"executive", "sales", "inventory", "forecast", "stores", "pricing"}
    assert rows["executive", "monthly_revenue_trend"] == 12 and rows["stores", "store_performance"] == 1
    assert rows["inventory", "current_stock_value"] == 1 and rows["inventory", "reorder_alerts"] == 1
    stock = spark.read.parquet(f"{scratch}/inventory/current_stock_value").first()
    assert (stock["store_id"], stock["units"], float(stock["stock_value"])) == (1, 3, 18.0)
