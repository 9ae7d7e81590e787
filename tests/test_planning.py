"""Planning operators on small stars with hand-computed results (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators import planning
from shelfwise.sources.star import schema_of
from starbuilder import TS, D, count, day, make_star, sale

LATER = TS + dt.timedelta(days=1)


def orders(spark, rows):
    return spark.createDataFrame(
        [(i, day(o), r and day(r), store, product, supplier, units, ts) for i, o, r, store, product, supplier, units, ts in rows],
        schema_of("fact_delivery"))


def test_orders_cover_lead_time_beyond_stock_and_open_orders(spark):
    star = make_star(spark, inv=[
        count(1, "2024-01-07", 1, 10, 9), count(2, "2024-01-14", 1, 10, 2), count(2, "2024-01-14", 1, 10, 2),
        count(3, "2024-01-14", 2, 10, None), count(4, "2024-01-14", 2, 12, 0), count(5, "2024-01-14", 3, 10, 5)])
    coming = orders(spark, [
        (1, "2024-01-02", None, 1, 10, 1, 3, TS), (1, "2024-01-02", None, 1, 10, 1, 3, TS),
        (2, "2024-01-02", None, 1, 10, 1, 50, TS), (2, "2024-01-02", "2024-01-09", 1, 10, 1, 50, LATER),
        (3, "2024-01-03", None, 3, 10, 1, 2, TS)])
    got = planning.replenishment_orders(star.inv, coming, star.products, star.suppliers).orderBy("store_id").collect()
    # 7 / 7 * 14 + 1.4 - 5 = 10.4; store 3 has its level with the open order; product 12 has no known cost
    assert [tuple(r) for r in got] == [(1, 1, 10, 2, 3, 10, D("60.00")), (1, 2, 12, 0, 0, 15, None)]


def test_plan_buys_forecast_cost_beyond_stock(spark):
    star = make_star(spark, sales=[sale(1, "2024-01-01", 1, 10, revenue="10.00", cost="5.00"),
                                   sale(2, "2024-01-01", 1, 10, revenue=None, cost="9.00")],
                     inv=[count(1, "2024-01-07", 1, 10, 4), count(2, "2024-01-07", 1, 12, 100)])
    forecast = spark.createDataFrame([("Grocery", 60.0), ("Grocery", 40.0)], "category string, forecast_revenue double")
    got = planning.quarter_stock_plan(forecast, star.sales, star.inv, star.products).orderBy("category").collect()
    assert [tuple(r) for r in got] == [("Electronics", None, None, None, D("0.00"), None),
                                       ("Grocery", 100.0, 0.5, 50.0, D("24.00"), 26.0)]


def test_risk_and_dead_stock(spark):
    star = make_star(spark, sales=[sale(1, "2024-01-31", 1, 11, qty=70), sale(2, "2023-12-01", 1, 10, qty=500)],
                     inv=[count(1, "2024-01-07", 1, 10, 2), count(2, "2024-01-07", 1, 11, 2, supplier=2),
                          count(3, "2024-01-07", 9, 10, 2)])
    got = planning.revenue_at_risk(star.inv, star.sales, star.stores, star.products, star.suppliers) \
        .orderBy("category").collect()
    assert [tuple(r) for r in got] == [("Central", "Electronics", 0.0, D("0.00")), ("Central", "Grocery", 120.0, D("12.00"))]


def test_revenue_change_splits_into_range_volume_and_price(spark):
    star = make_star(spark, sales=[
        sale(1, "2023-10-01", 1, 10, qty=10, revenue="100.00"), sale(2, "2024-12-31", 1, 10, qty=12, revenue="108.00"),
        sale(3, "2024-11-01", 1, 11, qty=1, revenue="30.00"), sale(4, "2024-09-30", 1, 10, qty=5, revenue="50.00"),
        sale(5, "2023-12-31", 2, 10, qty=1, revenue="8.00"), sale(6, "2024-10-01", 2, 10, revenue=None)])
    got = planning.store_revenue_drivers(star.sales).orderBy("store_id").collect()
    assert [tuple(r) for r in got] == [(1, D("100.00"), D("138.00"), D("30.00"), 20.0, -12.0),
                                       (2, D("8.00"), D("0.00"), D("-8.00"), 0.0, 0.0)]


def test_discounts_against_normal_volume(spark):
    star = make_star(spark, sales=[
        sale(1, "2024-01-01", 1, 10, qty=2, revenue="20.00"), sale(2, "2024-01-02", 1, 10, qty=4, revenue="40.00"),
        sale(3, "2024-01-03", 1, 10, qty=5, disc="0.100", revenue="45.00"),
        sale(4, "2024-01-03", 2, 10, qty=5, disc="0.100", revenue="45.00"),
        sale(5, "2024-01-03", 1, 12, qty=5, disc="0.100", revenue="45.00")])
    got = planning.discount_payback(star.sales, star.products).collect()
    assert [tuple(r) for r in got] == [("Grocery", D("0.100"), 1, 5, 3.0, D("15.00"), 12.0, 3.0)]


def test_punctuality_counts_due_orders_once(spark):
    star = make_star(spark)
    received = orders(spark, [
        (1, "2024-01-01", "2024-01-15", 1, 10, 1, 5, TS), (2, "2024-01-01", "2024-01-16", 1, 10, 1, 5, TS),
        (3, "2024-01-02", None, 1, 10, 1, 5, TS), (3, "2024-01-02", "2024-01-10", 1, 10, 1, 5, LATER),
        (4, "2024-01-20", None, 1, 10, 1, 5, TS), (5, "2024-01-01", "2024-01-02", 1, 10, 2, 5, TS),
        (6, "2024-01-25", None, 1, 10, None, 5, TS)])
    got = planning.supplier_punctuality(received, star.suppliers).orderBy("supplier_id").collect()
    assert [tuple(r)[3:6] for r in got] == [(3, 2, 0.666667), (0, 0, None), (0, 0, None)]
    assert got[0]["rate_gap"] == pytest.approx(-0.233333)
