"""Physical plans: filters reach the scan, unused columns are pruned, no row-wise Python."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from conftest import star_dir

from shelfwise.plans import queries as q


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_date_range_reaches_the_scan(spark):
    text = plan_text(q.region_period_sales(spark, star_dir("sf0.01")))
    assert "GreaterThanOrEqual(date_id,2024-10-01)" in text
    assert "LessThanOrEqual(date_id,2024-11-30)" in text


def test_store_filter_reaches_the_scan(spark):
    text = plan_text(q.store_running_revenue(spark, star_dir("sf0.01")))
    assert "EqualTo(store_id,1)" in text


def test_marts_read_only_needed_columns(spark):
    text = plan_text(q.revenue_by_region(spark, star_dir("sf0.01")))
    fact = [s for s in scan_schemas(text) if "revenue" in s]
    assert fact and all("recorded_at" not in s and "transaction_id" not in s and "unit_price" not in s
                        for s in fact)


def test_fact_is_aggregated_before_meeting_stores(spark):
    text = plan_text(q.store_performance(spark, star_dir("sf0.01")))
    # the only exchange below the store join is the partial aggregate's shuffle
    assert text.index("HashAggregate") < text.index("Scan parquet")
    assert "SortMergeJoin" not in text


def test_correlation_moves_no_line_to_its_store(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        tree = plan_text(q.discount_volume_corr(spark, star_dir("sf0.01"))).split("\n\n")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # the last join, with the stores, stands above the aggregate of the lines
    joins = [i for i, line in enumerate(tree.splitlines()) if "Join" in line]
    grouped = [i for i, line in enumerate(tree.splitlines()) if "HashAggregate" in line and joins[0] < i < joins[1]]
    assert len(joins) == 3 and grouped


@pytest.mark.parametrize("name", ["store_performance", "daily_sales_mart", "reorder_alerts", "abc_classification",
                                  "sales_quality_report", "key_audit", "dead_stock_value", "late_arrivals_report"])
def test_no_row_wise_python(spark, name):
    text = plan_text(getattr(q, name)(spark, star_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_forecast_fits_one_group_per_series(spark):
    text = plan_text(q.seasonal_forecast(spark, star_dir("sf0.001")))
    assert "FlatMapGroupsInPandas" in text
    assert "BatchEvalPython" not in text


@pytest.mark.parametrize("name", ["abc_classification", "store_quartiles", "iqr_outlier_summary", "slow_movers",
                                  "dead_stock_value", "category_margin_scale", "top_performers",
                                  "inventory_snapshot"])
def test_one_value_lookups_are_not_joins(spark, name):
    text = plan_text(getattr(q, name)(spark, star_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
