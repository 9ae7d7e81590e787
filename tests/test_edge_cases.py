"""Hand-built edge cases for the analytics operators (rows are made up for the tests)."""

from __future__ import annotations

import pytest
from starbuilder import D, count, day, make_star, sale

from shelfwise.functions.calendar import calendar_dim
from shelfwise.operators import exploration, forecast, inventory, model, quality, reports, sales


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_calendar_matches_given_dimension(spark):
    import os
    from conftest import star_dir
    from shelfwise.sources.star import read_table
    given = read_table(spark, star_dir("sf0.001"), "dim_date")
    built = calendar_dim(spark, "2023-01-01", "2025-12-31")
    assert built.count() == 1096
    assert built.exceptAll(given).count() == 0 and given.exceptAll(built).count() == 0
    assert os.path.isdir(star_dir("sf0.001"))


def test_ranks_with_ties(spark):
    star = make_star(spark, sales=[sale(1, "2024-01-01", 1, 10, revenue="10.00"),
                                   sale(2, "2024-01-01", 1, 11, revenue="10.00"),
                                   sale(3, "2024-01-01", 1, 12, revenue="5.00"),
                                   sale(4, "2024-01-01", 1, 13, revenue=None)])
    got = rows(sales.product_rank_in_store(star.sales), "product_id", "revenue_rank", "dense_revenue_rank")
    assert got == [(10, 1, 1), (11, 1, 1), (12, 3, 2), (13, 4, 3)]


def test_moving_average_steps_over_gaps_and_growth_after_zero(spark):
    star = make_star(spark, sales=[sale(1, "2024-01-01", 1, 10, revenue="10.00"),
                                   sale(2, "2024-01-05", 1, 10, revenue="20.00"),
                                   sale(3, "2024-02-03", 1, 10, revenue="0.00"),
                                   sale(4, "2024-04-03", 1, 10, revenue="30.00")])
    ma = rows(sales.revenue_moving_avg(star.sales), "date_id", "moving_avg_7day")
    assert ma[1] == (day("2024-01-05"), 15.0)
    growth = rows(sales.revenue_mom_growth(star.sales, star.dates), "month", "mom_growth_pct")
    # January 30 -> February 0 is -100%; growth after a zero month is NULL; March has no sales
    assert growth == [(1, None), (2, -100.0), (4, None)]


def test_running_total_does_not_reset(spark):
    star = make_star(spark, sales=[sale(1, "2023-12-31", 1, 10, revenue="10.00"),
                                   sale(2, "2024-01-01", 1, 10, revenue="5.00"),
                                   sale(3, "2024-01-01", 2, 10, revenue="7.00")])
    got = rows(sales.store_running_revenue(star.sales, 1), "date_id", "cumulative_revenue")
    assert got == [(day("2023-12-31"), D("10.00")), (day("2024-01-01"), D("15.00"))]


@pytest.mark.parametrize("revenues,classes", [((70, 20, 10), "ABC"), ((50, 20, 20, 10), "ABBC")])
def test_abc_classes(spark, revenues, classes):
    star = make_star(spark, sales=[sale(i, "2024-01-01", 1, 100 + i, revenue=f"{r}.00")
                                   for i, r in enumerate(revenues)])
    got = sales.abc_classification(star.sales).orderBy("product_id").collect()
    assert "".join(r["abc_class"] for r in got) == classes


def test_store_quartiles_bucket_sizes(spark):
    star = make_star(spark, sales=[sale(i, "2024-01-01", i, 10, revenue=f"{i}.00") for i in range(1, 56)])
    got = sales.store_quartiles(star.sales).groupBy("performance_quartile").count()
    assert rows(got, "performance_quartile", "count") == [(1, 14), (2, 14), (3, 14), (4, 13)]
    top = sales.store_quartiles(star.sales).where("performance_quartile = 1").agg({"store_id": "min"}).first()[0]
    assert top == 42


def test_slow_movers_window_is_31_dates_and_dead_stock_counts_no_sale_as_zero(spark):
    star = make_star(spark,
                     sales=[sale(1, "2024-03-31", 1, 10, qty=1), sale(2, "2024-03-01", 1, 11, qty=1),
                            sale(3, "2024-02-29", 2, 11, qty=50)],
                     inv=[count(1, "2024-03-31", 1, 10, 5), count(2, "2024-03-31", 1, 12, 4)])
    got = rows(inventory.slow_movers(star.sales, star.stores, star.products), "store_id", "product_id")
    assert got == [(1, 10), (1, 11)]  # the sale 31 days before the last date is outside the window
    dead = rows(inventory.dead_stock_value(star.sales, star.inv, star.products), "inventory_id", "dead_stock_value")
    assert dead == [(1, D("30.00")), (2, None)]  # product 12 has no unit cost


def test_stock_equal_to_level_is_not_an_alert(spark):
    star = make_star(spark, inv=[count(1, "2024-03-31", 1, 10, 7, 7), count(2, "2024-03-31", 1, 10, 6, 7),
                                 count(3, "2024-03-31", 1, 10, None, 7)])
    assert rows(inventory.reorder_alerts(star.inv, star.stores, star.products, star.suppliers),
                "inventory_id", "units_short") == [(2, 1)]
    rate = inventory.supplier_stockout_rate(star.inv, star.suppliers).first()
    assert (rate["stockout_events"], rate["total_snapshots"], rate["stockout_rate_pct"]) == (1, 3, 33.33)


def test_mismatch_ignores_null_keys(spark):
    star = make_star(spark, sales=[sale(1, "2024-01-01", 1, 10), sale(2, "2024-01-01", 1, None)],
                     inv=[count(1, "2024-01-07", 1, 11, 3)])
    got = rows(inventory.sales_inventory_mismatch(star.sales, star.inv), "product_id", "discrepancy_type")
    assert got == [(10, "in_sales_not_inventory"), (11, "in_inventory_not_sales")]


def test_reorder_quantity_golden_values_and_null_lead(spark):
    star = make_star(spark, inv=[count(1, "2024-01-07", 1, 10, 2, 7, supplier=1),
                                 count(2, "2024-01-07", 1, 10, 4, 7, supplier=3),
                                 count(3, "2024-01-07", 1, 10, 1, 7, supplier=2)])
    got = rows(inventory.reorder_quantity(star.inv, star.products, star.suppliers), "inventory_id",
               "suggested_reorder_qty")
    assert got == [(1, 13), (2, 0), (3, None)]


def test_reorder_calculator_golden_values(spark):
    snap = spark.createDataFrame(
        [(1, 10, 2, 7, 14), (2, 10, 4, 7, 3), (3, 10, 4, 7, 7), (4, 10, 5, 7, 3), (5, 10, 7, 7, 21),
         (6, 10, 8, 7, 21)],
        "inventory_id bigint, product_id bigint, stock_on_hand int, reorder_level int, lead_time_days int")
    got = rows(inventory.reorder_calculator(snap), "inventory_id", "suggested_reorder_qty", "action")
    assert got == [(1, 13, "Reorder Now"), (2, 0, "Reorder Now"), (3, 4, "Reorder Now"), (4, 0, "Reorder Now"),
                   (5, 15, "OK"), (6, 14, "OK")]
    assert inventory.reorder_count(inventory.reorder_calculator(snap)).first()[0] == 4


def test_turnover_aggregates_each_fact_before_joining(spark):
    star = make_star(spark, sales=[sale(1, "2024-01-01", 1, 10, qty=2), sale(2, "2024-01-02", 1, 10, qty=4)],
                     inv=[count(1, "2024-01-07", 1, 10, 1), count(2, "2024-01-14", 1, 10, 2),
                          count(3, "2024-01-21", 1, 10, 3)])
    r = inventory.inventory_turnover(star.sales, star.inv, star.products).first()
    assert (r["units_sold"], r["avg_stock_on_hand"], r["turnover_ratio"]) == (6, 2.0, 3.0)


def test_margin_null_on_zero_revenue_and_zero_in_reports(spark):
    star = make_star(spark, sales=[sale(1, "2024-11-01", 1, 10, revenue="0.00", cost="0.00")])
    v1 = sales.store_performance(star.sales, star.stores).first()
    assert v1["gross_margin_pct"] is None
    summary = reports.regional_summary(reports.quarter_slice(star))
    assert {r["region"]: r["margin"] for r in summary.collect()} == {"Central": 0.0, "TOTAL": 0.0}


def test_empty_quarter_gives_no_summary_rows_but_zero_kpis(spark):
    star = make_star(spark, sales=[sale(1, "2023-05-01", 1, 10)])
    sl = reports.quarter_slice(star)
    assert reports.regional_summary(sl).count() == 0
    k = reports.executive_kpis(sl).first()
    assert (k["total_revenue"], k["total_units"], k["overall_margin"]) == (D("0.00"), 0, 0.0)
    assert tuple(reports.top_performers(sl).first()) == (None, None)


def test_top_performers_tie_goes_to_first_name(spark):
    star = make_star(spark, sales=[sale(1, "2024-11-01", 2, 10, revenue="10.00"),
                                   sale(2, "2024-11-01", 1, 11, revenue="10.00")],
                     stores=[(1, "S1", "South", "c", "Metro", None, None), (2, "S2", "East", "c", "Metro", None, None)])
    assert tuple(reports.top_performers(reports.quarter_slice(star)).first()) == ("East", "Electronics")


def test_duplicate_keys_counts_extra_rows(spark):
    star = make_star(spark, sales=[sale(1, "2024-01-01", 1, 10), sale(1, "2024-01-01", 1, 10),
                                   sale(1, "2024-01-01", 1, 10), sale(2, "2024-01-01", 1, 10)])
    assert quality.duplicate_keys(model.sales_enriched(star)).first()[0] == 2


def test_checks_of_lines_leave_out_unknown_stores_without_moving_lines_to_stores(spark):
    star = make_star(spark, sales=[*[sale(i, "2024-01-01", 1, 10, revenue=f"{i}.00") for i in range(1, 9)],
                                   sale(8, "2024-01-01", 2, 10, revenue="900.00"),
                                   sale(8, "2024-01-01", 77, 10, revenue="901.00"), sale(8, "2024-01-01", None, 10, revenue="902.00")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeats, outliers = quality.sales_duplicate_keys(star), quality.sales_outliers(star)
        assert repeats.first()[0] == 1
        assert [(r["transaction_id"], r["store_id"], r["revenue"]) for r in outliers.collect()] == [(8, 2, D("900.00"))]
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (repeats, outliers)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not any("hashpartitioning(store_id" in plan for plan in plans)


def test_iqr_summary_small_example(spark):
    df = spark.createDataFrame([(D(v),) for v in ("1.00", "2.00", "3.00", "4.00", "100.00")], "revenue decimal(18,2)")
    r = quality.iqr_outlier_summary(df).first()
    assert (r["q1"], r["q3"], r["lower_bound"], r["upper_bound"], r["outlier_count"]) == (2.0, 4.0, -1.0, 7.0, 1)
    assert quality.iqr_outliers(df).first()["revenue"] == D("100.00")


def test_exact_quantiles_match_brute_force(spark):
    import numpy as np
    from shelfwise.functions.ranking import exact_quantiles
    values = [3, 3, 3, 1, 9, 7, 7, 2, 2, 2, 2, 11, 0, 5]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v int").repartition(5)
    got = exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.75, 0.9]).first()
    want = np.quantile(values, [0.1, 0.25, 0.5, 0.75, 0.9])
    assert list(got) == pytest.approx(list(want))


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(D("0.100"), 1), (D("0.100"), 5)], "discount_pct decimal(6,3), quantity_sold int")
    assert quality.discount_volume_corr(df).first()[0] is None


def test_mape_example_and_overall_mean(spark):
    split = spark.createDataFrame([("A", day("2024-01-01"), D("100.00"), True), ("A", day("2024-01-02"), D("0.00"), True),
                                   ("A", day("2024-01-03"), D("200.00"), True), ("B", day("2024-01-01"), D("5.00"), False)],
                                  "category string, date_id date, revenue decimal(28,2), is_test boolean")
    fc = spark.createDataFrame([("A", day("2024-01-01"), 110.0), ("A", day("2024-01-02"), 5.0),
                                ("A", day("2024-01-03"), 160.0)], "category string, date_id date, forecast_revenue double")
    got = rows(forecast.forecast_mape(split, fc), "category", "mape")
    assert got == [("A", 15.0), ("B", None)]
    scores = spark.createDataFrame([(v,) for v in (17.46, 19.86, 16.34, 12.36, 15.55, 15.41, 20.09)], "mape double")
    assert forecast.forecast_mape_overall(scores).first()[0] == 16.72


def test_holdout_split_per_series(spark):
    series = spark.createDataFrame([("A", day("2024-06-30"), D("1.00")), ("A", day("2024-01-01"), D("1.00")),
                                    ("B", day("2024-05-31"), D("1.00"))],
                                   "category string, date_id date, revenue decimal(28,2)")
    got = rows(forecast.holdout_split(series), "category", "date_id", "split_date", "is_test")
    assert got == [("A", day("2024-01-01"), day("2024-04-01"), False), ("A", day("2024-06-30"), day("2024-04-01"), True),
                   ("B", day("2024-05-31"), day("2024-03-02"), True)]


def test_reorder_levels_examples(spark):
    star = make_star(spark)
    got = rows(model.reorder_levels(star.stores), "store_id", "avg_daily_demand", "reorder_level")
    assert got == [(1, 5, 35), (2, 1, 7), (3, None, None)]


def test_category_summary_keeps_repeats_and_mean_discount(spark):
    star = make_star(spark, sales=[sale(1, "2024-01-01", 1, 10, disc="0.100"), sale(1, "2024-01-01", 1, 10, disc="0.100"),
                                   sale(2, "2024-01-01", 1, 10, disc=None), sale(3, "2024-01-01", 1, 10, disc="0.000")])
    r = exploration.category_summary(star).first()
    assert (r["total_units"], r["avg_discount"]) == (4, pytest.approx(0.2 / 3))


def test_limits_give_the_documented_top_rows(spark):
    star = make_star(spark, sales=[sale(i, "2024-01-01", 1 + i % 2, 100 + i, revenue=f"{10 * (i + 1)}.00")
                                   for i in range(6)])
    top = sales.abc_classification(star.sales, limit=2).collect()
    assert [r["product_id"] for r in top] == [105, 104]
    ranks = sales.product_rank_in_store(star.sales, limit=3).collect()
    assert [(r["store_id"], r["revenue_rank"]) for r in ranks] == [(1, 1), (1, 2), (1, 3)]


def test_as_of_window_matches_computed_window(spark):
    star = make_star(spark, sales=[sale(1, "2024-03-31", 1, 10, qty=1), sale(2, "2024-03-01", 1, 11, qty=1),
                                   sale(3, "2024-02-29", 2, 11, qty=50)])
    computed = inventory.slow_movers(star.sales, star.stores, star.products)
    literal = inventory.slow_movers(star.sales, star.stores, star.products, as_of="2024-03-31")
    assert rows(computed, "store_id", "product_id") == rows(literal, "store_id", "product_id") == [(1, 10), (1, 11)]


def test_generic_null_and_non_positive_counts(spark):
    df = spark.createDataFrame([(1, float("nan"), "a"), (None, 2.0, ""), (0, None, None), (-3, 1.0, "b")],
                               "quantity_sold int, revenue double, note string")
    assert rows(quality.null_counts(df), "column_name", "null_count") == [("note", 1), ("quantity_sold", 1),
                                                                          ("revenue", 2)]
    assert rows(quality.non_positive_counts(df), "column_name", "non_positive_count") == [("quantity_sold", 2),
                                                                                          ("revenue", 0)]


def test_snapshot_of_every_store_takes_each_latest_count(spark):
    star = make_star(spark, inv=[count(1, "2024-01-07", 1, 10, 5), count(2, "2024-01-14", 1, 11, 9),
                                 count(3, "2024-01-07", 2, 10, 3), count(4, "2023-12-31", 2, 11, 1)])
    snap = inventory.inventory_snapshot(star.inv, star.products, star.suppliers, store_id=None, limit=None)
    assert rows(snap, "inventory_id") == [(2,), (3,)]
    calc = inventory.reorder_calculator(snap)
    assert rows(calc, "inventory_id", "action") == [(2, "OK"), (3, "Reorder Now")]



def test_store_pairs_all_and_within_a_region(spark):
    star = make_star(spark, sales=[sale(1, "2024-01-01", 1, 10, revenue="10.00"),
                                   sale(2, "2024-01-01", 2, 10, revenue="4.00"),
                                   sale(3, "2024-01-01", 3, 10, revenue="7.00"),
                                   sale(4, "2024-01-01", None, 10, revenue="1.00")])
    pairs = rows(sales.store_pair_revenue_gap(star.sales), "store_a", "store_b", "revenue_diff")
    assert pairs == [(1, 2, D("6.00")), (1, 3, D("3.00")), (2, 3, D("-3.00"))]
    north = sales.store_pair_revenue_gap_by_region(star.sales, star.stores)
    assert rows(north, "store_a", "store_b", "revenue_diff") == [(2, 3, D("-3.00"))]
    place = sales.store_revenue_position(star.sales, star.stores)
    assert rows(place, "region", "store_id", "region_mean", "revenue_gap") == [
        ("Central", 1, 10.0, 0.0), ("North", 2, 5.5, -1.5), ("North", 3, 5.5, 1.5)]
