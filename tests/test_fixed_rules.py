"""Hand-computed cases: class shares with a losing product, forecasts of constant series, reruns."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import numpy as np
import pytest
from starbuilder import D, make_star, sale

from shelfwise.operators import forecast, sales
from shelfwise.plans import jobs, queries


def test_abc_shares_count_negative_totals(spark):
    star = make_star(spark, [sale(1, "2024-01-01", 1, 10, revenue="75.00"), sale(2, "2024-01-01", 1, 11, revenue="35.00"),
                             sale(3, "2024-01-02", 1, 12, revenue="-10.00")])
    rows = sales.abc_classification(star.sales).collect()
    assert {r["product_id"]: (float(r["cumulative_pct"]), r["abc_class"]) for r in rows} == {
        10: (75.0, "B"), 11: (110.0, "C"), 12: (100.0, "C")}


def test_top_names_per_category_and_region_share_ranks(spark):
    products = [(i, name, category, D("10.00"), D("6.00"), D("0.400"), "low", 1) for i, name, category in
                [(1, "Tea", "Drinks"), (2, "Tea", "Drinks"), (3, "Milk", "Drinks"), (4, "Juice", "Drinks"), (5, "Pen", "Office")]]
    revenues = [(1, 2, "30.00"), (2, 3, "30.00"), (3, 2, "60.00"), (4, 2, "5.00"), (4, 1, "7.00"), (5, 2, None), (5, 9, "99.00")]
    star = make_star(spark, [sale(i, "2024-01-01", store, product, revenue=r) for i, (product, store, r) in enumerate(revenues)],
                     products=products)
    top = sales.top_products_by_category_region(star.sales, star.products, star.stores, k=2).collect()
    # both products named Tea count as one, and tie with Milk; store 9 is in no region
    assert sorted(tuple(r) for r in top if r["revenue"] is not None) == [
        ("Drinks", "Central", "Juice", D("7.00"), 1), ("Drinks", "North", "Milk", D("60.00"), 1), ("Drinks", "North", "Tea", D("60.00"), 1)]
    assert [tuple(r) for r in top if r["revenue"] is None] == [("Office", "North", "Pen", None, 1)]


@pytest.mark.parametrize("days", [1, 10, 27, 28, 400])
def test_constant_series_of_any_length_keeps_its_level(days):
    known, coming = np.arange(days) + 19000, np.arange(90) + 19000 + days
    yhat, low, high = forecast.fit_and_predict(known, np.full(days, 100.0), coming)
    assert np.allclose(yhat, 100, atol=2) and (low <= yhat).all() and (yhat <= high).all()


def test_coming_quarter_ignores_unknown_days(spark, scratch):
    start = dt.date(2023, 1, 1)
    lines = [sale(i, start + dt.timedelta(i), 1, 10, revenue=None if i % 4 == 3 else "100.00") for i in range(400)]
    lines.append(sale(999, "2023-01-01", 1, 11, revenue=None))  # a category without a known day has no forecast
    rows = jobs.next_quarter_forecast(make_star(spark, lines), f"{scratch}/forecast").orderBy("date_id").collect()
    assert [r["date_id"] for r in rows] == [start + dt.timedelta(400 + i) for i in range(90)]
    assert all(r["category"] == "Grocery" and abs(r["forecast_revenue"] - 100) < 3 for r in rows)


def test_feed_job_goes_on_where_an_earlier_run_stopped(spark, scratch):
    def land(name, *lines):
        make_star(spark, lines).sales.coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(Path(scratch, name).glob("part-*.parquet"))
        shutil.copy(part, f"{scratch}/feed/fact_sales-{name}.parquet")

    os.mkdir(f"{scratch}/feed")
    land("one", sale(1, "2024-01-01", 1, 10), sale(2, "2024-01-01", 1, 10))
    assert queries.sales_current_lines(spark, f"{scratch}/feed").count() == 2
    land("two", sale(2, "2024-01-01", 1, 10, qty=5, ts=dt.datetime(2024, 2, 1)), sale(3, "2024-01-02", 1, 10))
    later = queries.sales_current_lines(spark.newSession(), f"{scratch}/feed").collect()
    assert {r["transaction_id"]: r["quantity_sold"] for r in later} == {1: 1, 2: 5, 3: 1}
