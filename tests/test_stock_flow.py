"""Stock flow and restated months by hand-computed values (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shelfwise.operators import sales, stock_flow
from shelfwise.sources.star import schema_of
from starbuilder import TS, count, day, make_star, sale


def orders(spark, *rows):
    """Orders as (id, ordered, received, store, product, supplier, units)."""
    return spark.createDataFrame([(i, day(a), day(b) if b else None, s, p, su, u, TS) for i, a, b, s, p, su, u in rows], schema_of("fact_delivery"))


def test_units_missing_between_counts(spark):
    came = orders(spark, (1, "2024-01-01", "2024-01-14", 1, 10, 1, 10), (2, "2024-01-01", "2024-01-07", 1, 10, 1, 99), (3, "2024-01-01", None, 1, 10, 1, 50))
    lines = [sale(1, "2024-01-08", 1, 10, 7), sale(2, "2024-01-14", 1, 10, 5), sale(3, "2024-01-07", 1, 10, 40), sale(4, "2024-01-20", 2, 10)]
    star = make_star(spark, lines, [count(1, "2024-01-07", 1, 10, 20), count(2, "2024-01-10", 1, 10, None), count(3, "2024-01-14", 1, 10, 15), count(4, "2024-01-21", 1, 10, 1)])
    got = [tuple(r) for r in stock_flow.stock_reconciliation(star.inv, came, star.sales, star.products).collect()]
    assert got == [(1, 10, day("2024-01-07"), day("2024-01-14"), 20, 10, 12, 15, 3, D("18.00"))]


def test_spare_units_meet_missing_ones_in_order(spark):
    stores = [(i, f"Store {i}", "North" if i < 8 else "South", "T", "Metro", None, None) for i in range(1, 10)]
    star = make_star(spark, [], [count(i, "2024-01-07", i, 10, 10 + gap, 10) for i, gap in ((1, 5), (2, 3), (3, -6), (4, -1), (5, 0), (8, 4), (9, 2))], stores=stores)
    got = sorted(tuple(r) for r in stock_flow.stock_transfers(star.inv, star.stores).collect())
    assert got == [("North", 10, 1, 3, 5), ("North", 10, 2, 3, 1), ("North", 10, 2, 4, 1)]


def test_reorder_level_from_demand_and_delivery_times(spark):
    came = orders(spark, (1, "2024-01-01", "2024-01-03", 1, 10, 1, 1), (2, "2024-01-01", "2024-01-05", 2, 10, 1, 1), (3, "2024-01-01", None, 1, 10, 1, 1))
    star = make_star(spark, [sale(1, "2024-06-01", 1, 10, 365), sale(2, "2023-06-02", 1, 10, 9), sale(3, "2024-05-01", 1, 12, 9)], [count(1, "2024-01-07", 1, 10, 5, 21)])
    got = [tuple(r) for r in stock_flow.recommended_reorder_levels(star.sales, came, star.inv, star.products).collect()]
    # mean 1 a day, variance 364; 3 days, variance 1: 3 + 1.645 x sqrt(3 x 364 + 1) = 57.4
    assert got == [(1, 10, 1.0, 3.0, 58, 21)]


def test_months_move_after_their_close(spark):
    def at(s):
        return dt.datetime.fromisoformat(s)

    lines = [sale(1, "2024-01-31", 1, 10, revenue="100.00", ts=at("2024-01-31T23:59:59")), sale(1, "2024-01-31", 1, 10, revenue="80.00", ts=at("2024-02-01T00:00:00")),
             sale(2, "2024-01-05", 2, 10, revenue="7.00", ts=at("2024-02-03T00:00:00")), sale(3, "2024-01-05", None, 10, revenue=None, ts=at("2024-01-05T10:00:00")),
             sale(4, "2024-01-05", 3, 10, revenue="5.00", ts=at("2024-01-06T00:00:00")), sale(4, "2024-02-05", 3, 10, revenue="6.00", ts=at("2024-02-06T00:00:00"))]
    got = {(r[0], r[2]): tuple(map(float, r[3:])) for r in sales.revenue_restatement(make_star(spark, lines + lines[:1]).sales).collect()}
    assert got == {(1, 1): (100, 80, -20), (2, 1): (0, 7, 7), (None, 1): (0, 0, 0), (3, 1): (5, 0, -5), (3, 2): (6, 6, 0)}
