"""Demand, assortment and visits by hand-computed values and exhaustive searches (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest

from conftest import star_dir
from shelfwise.operators import assortment, demand, forecast
from shelfwise.plans import queries as q
from shelfwise.sources.star import load_star
from shelfwise.streaming import visits
from starbuilder import TS, count, make_star, sale


def test_stock_takes_the_last_price_by_the_day_of_its_count(spark):
    later = TS + dt.timedelta(days=9)
    lines = [sale(1, "2024-01-01", 1, 10, 3, revenue="10.00"), sale(2, "2024-01-05", 1, 10, 1, revenue="9.00"), sale(2, "2024-01-05", 1, 10, 2, revenue="9.00", ts=later),
             sale(3, "2024-01-06", 1, 10, -1, revenue="-1.00"), sale(4, "2024-01-06", 1, 10, 1, revenue=None), sale(5, "2024-01-20", 1, 10, 1, revenue="1.00")]
    counts = [count(1, "2024-01-01", 1, 10, 4), count(2, "2024-01-07", 1, 10, 9), count(3, "2024-01-07", 1, 10, 4, ts=later),
              count(4, "2024-01-07", 2, 10, None), count(5, "2024-01-07", 1, 12, 4), count(6, "2024-01-07", 1, 99, 4)]
    star = make_star(spark, lines, counts)
    got = {(r[0], r[1], r[2].day): tuple(r)[5:] for r in demand.stock_valuation(star.inv, star.sales, star.products).collect()}
    assert got == {(1, 10, 1): (D("3.33"), D("13.32"), D("10.68")), (1, 10, 7): (D("4.50"), D("18.00"), D("6.00")),
                   (2, 10, 7): (None, None, None), (1, 12, 7): (None, None, None)}


def test_demand_behind_stockouts(spark):
    weeks = ["2024-01-07", "2024-01-14", "2024-01-21"]
    lines = [sale(i, d, store, 10, n) for i, (store, d, n) in enumerate(
        [(1, "2024-01-01", 4), (1, "2024-01-14", 6), (1, "2024-01-15", 5), (2, "2024-01-07", 3), (2, "2024-01-14", 4), (3, "2024-01-21", 2)])]
    counts = [count(10 * s + k, d, s, 10, stock) for s, stocks in ((1, (5, 5, 0)), (2, (5, 5, None)), (3, (0, -1, 0))) for k, (d, stock) in enumerate(zip(weeks, stocks))]
    star = make_star(spark, lines, [*counts, count(99, "2024-02-04", 1, 10, 0)])
    got = {r["store_id"]: tuple(r)[2:] for r in demand.unconstrained_demand(star.inv, star.sales).collect()}
    assert got[1][:3] == (3, 1, 15) and got[1][3] == pytest.approx(5.6369, abs=5e-5)
    assert got[2] == (2, 0, 7, 3.5) and got[3] == (3, 3, 2, None)


def test_likeliest_demand_has_the_greatest_likelihood():
    def loss(mean, full, cut):
        def log_pmf(k):
            return k * math.log(mean) - mean - math.lgamma(k + 1)
        return -sum(map(log_pmf, full)) - sum(math.log(sum(math.exp(log_pmf(k)) for k in range(c, c + 300))) for c in cut)

    for full, cut in (([3, 0, 7], [9, 2]), ([120], [160, 90]), ([0], [4]), ([1, 1], [0])):
        got = demand.likeliest_demand(np.array([sum(full)]), np.array([len(full)]), [np.array(cut)])[0]
        assert loss(got, full, cut) <= min(loss(got * f, full, cut) for f in (0.999, 1.001)) + 1e-12


def test_levels_equal_an_exhaustive_search():
    def penalised(shares, starts):
        c = math.log(len(shares)) * np.mean(np.diff(shares) ** 2)
        return sum(((p - p.mean()) ** 2).sum() + c for p in np.split(shares, starts[1:]))

    rng = np.random.default_rng(2)
    for trial in range(12):
        shares = rng.normal(0.3, 0.02, 21) + (0.1 * (np.arange(21) >= 9) if trial % 2 else 0)
        ways = [[0, *cuts] for k in range(4) for cuts in combinations(range(1, 21), k) if min(np.diff([0, *cuts, 21])) >= 5]
        assert demand.split_levels(shares, 5) == min(ways, key=lambda w: penalised(shares, w))
    assert demand.split_levels(np.full(60, 0.1)) == [0] and demand.split_levels(np.r_[np.zeros(12), np.ones(13)]) == [0]


def test_a_lasting_shift_gives_two_periods(spark):
    monday = dt.date(2024, 1, 1)
    lines = [sale(100 * w + s, monday + dt.timedelta(weeks=w, days=s), s, 10, 5 if s == 2 or w < 20 else 15) for w in range(40) for s in (1, 2)]
    star = make_star(spark, lines)
    got = demand.demand_levels(star.sales, star.stores, star.products, star.dates).orderBy("store_id", "from_week").collect()
    assert [tuple(r)[:5] for r in got] == [(s, "Grocery", a, b, 20) for s in (1, 2) for a, b in
                                           ((monday, monday + dt.timedelta(weeks=19)), (monday + dt.timedelta(weeks=20), monday + dt.timedelta(weeks=39)))]
    assert [round(r["mean_share"], 9) for r in got] == [0.5, 0.75, 0.5, 0.25]


def test_affinity_takes_each_store_by_itself(spark):
    days = [f"2024-01-{d:02}" for d in range(1, 11)]
    lines = [sale(0, d, 1, 12) for d in days] + [sale(1, d, 1, 10) for d in days[:5]] + [sale(2, d, 1, 11) for d in days[2:6]] + [sale(3, "2024-01-01", 2, 10)] * 2
    got = assortment.product_affinity(make_star(spark, lines).sales).where("product_a = 10 AND product_b = 11").first()
    assert tuple(got) == (10, 11, 6, 4, 3, 2.0, 1.5)


def test_range_is_near_the_exact_count_in_any_period(spark):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in q.range_by_period(spark, star_dir("sf0.01")).collect()}
    sold = load_star(spark, star_dir("sf0.01")).sales.where("store_id IS NOT NULL AND product_id IS NOT NULL").selectExpr(
        "store_id", "year(date_id) * 12 + month(date_id) - 1 AS month", "product_id").distinct().collect()
    held = {}
    for store, month, product in sold:
        held.setdefault((store, month), set()).add(product)
    assert set(got) == {(s, m // 12, m % 12 + 1) for s, m in held}
    for (s, m), month in held.items():
        year = set().union(*[held.get((s, m - k), set()) for k in range(12)])
        for value, exact in zip(got[s, m // 12, m % 12 + 1], (len(month), len(year))):
            assert abs(value - exact) <= (0.05 * exact if exact >= 100 else 5)


def test_levels_of_forecasts_add_up(spark):
    start = dt.date(2023, 1, 1)
    lines = [sale(k, start + dt.timedelta(days=k), s, 10, revenue=r) for k in range(400) for s, r in ((1, "50.00"), (2, "20.00"), (3, "5.00"))]
    lines += [sale(9000, "2024-02-04", 77, 10), sale(9001, "2023-05-05", None, 10)]
    star = make_star(spark, lines)
    coming = forecast.future_forecast(forecast.store_series(star.sales, star.stores), ["store_id"], predict="coming")
    rows = forecast.all_levels(coming, star.stores).collect()
    assert len(rows) == 90 * (3 + 2 + 1) and {r["date_id"] for r in rows} == {start + dt.timedelta(days=k) for k in range(400, 490)}
    values = {(r["level"], r["region"], r["store_id"]): r["forecast_revenue"] for r in rows if r["date_id"] == start + dt.timedelta(days=450)}
    assert values["store", "Central", 1] == pytest.approx(50, rel=0.01) and values["store", "North", 3] == pytest.approx(5, rel=0.01)
    assert values["region", "North", None] == pytest.approx(values["store", "North", 2] + values["store", "North", 3], rel=1e-9)
    assert values["chain", None, None] == pytest.approx(75, rel=0.01)


def test_late_events_merge_visits_over_restarts(spark, scratch):
    def land(name, *minutes):
        at = [dt.datetime(2024, 1, 1, 23) + dt.timedelta(minutes=m) for m in minutes]
        rows = [(1, t, 7, "purchase" if t.minute == 0 else "click", 1.0, None) for t in at] + [(2, None, 7, "click", 1.0, None), (3, at[0], None, "click", 1.0, None)]
        spark.createDataFrame(rows, visits.EVENTS).coalesce(1).write.parquet(os.path.join(scratch, "landed", name))

    def found():
        got = visits.customer_visits(spark, f"{scratch}/landed/*", f"{scratch}/out", f"{scratch}/progress", 1)
        return sorted((r["visit_start"].strftime("%d %H:%M"), r["visit_end"].strftime("%d %H:%M"), r["events"], r["purchases"]) for r in got.collect())

    land("first", 0, 0, 29, 59, 120)
    assert found() == [("01 23:00", "01 23:29", 2, 1), ("01 23:59", "01 23:59", 1, 0), ("02 01:00", "02 01:00", 1, 1)]
    land("late", 45, 0)
    assert found() == [("01 23:00", "01 23:59", 4, 1), ("02 01:00", "02 01:00", 1, 1)]
    assert found() == found()


