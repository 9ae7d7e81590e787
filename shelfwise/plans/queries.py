"""Named analytics jobs over a star folder.

Each function takes a session and the folder holding the six star tables
(``<root>/<table>.parquet``), runs one operator with its default parameters
and returns the lazy result.  These are the entry points a scheduler or a
notebook calls; the operators themselves take DataFrames.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import assortment, demand, exploration, forecast, inventory, model, planning, quality, reports, sales, stock_flow
from shelfwise.plans import jobs
from shelfwise.session import work_path
from shelfwise.sources import refresh
from shelfwise.sources.star import load_star, read_table
from shelfwise.streaming import feeds, visits


def _outputs(spark: SparkSession, root: str, *parts: str) -> str:
    """Where a job over this source folder keeps its outputs and progress, in every session."""
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, source, *parts)


# ---------------------------------------------------------------- model

def sales_enriched(spark: SparkSession, root: str) -> DataFrame:
    return model.sales_enriched(load_star(spark, root))


def product_costing(spark: SparkSession, root: str) -> DataFrame:
    return model.product_costing(load_star(spark, root).products)


def sales_line_measures(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return model.sales_line_measures(s.sales, s.products)


def reorder_levels(spark: SparkSession, root: str) -> DataFrame:
    return model.reorder_levels(load_star(spark, root).stores)


def category_dim(spark: SparkSession, root: str) -> DataFrame:
    return model.category_dim(load_star(spark, root).products)


# ---------------------------------------------------------------- sales

def product_rank_in_store(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_rank_in_store(load_star(spark, root).sales)


def store_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return sales.store_quartiles(load_star(spark, root).sales)


def top_products_by_category_region(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.top_products_by_category_region(s.sales, s.products, s.stores)


def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    return sales.abc_classification(load_star(spark, root).sales)


def revenue_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_moving_avg(load_star(spark, root).sales)


def revenue_mom_growth(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.revenue_mom_growth(s.sales, s.dates)


def store_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.store_running_revenue(load_star(spark, root).sales)


def store_activity_cohort(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.store_activity_cohort(s.sales, s.dates)


def seasonal_demand(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.seasonal_demand(s.sales, s.dates, s.products)


def monthly_store_report(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.monthly_store_report(s.sales, s.stores, s.dates)


def region_period_sales(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.region_period_sales(s.sales, s.stores)


def region_annual_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.region_annual_revenue(s.sales, s.stores, s.dates)


def price_spread(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_spread(load_star(spark, root).sales)


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    return sales.discount_impact(load_star(spark, root).sales)


def weekend_performance(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.weekend_performance(s.sales, s.dates)


def festive_performance(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.festive_performance(s.sales, s.dates)


def top_margin_products(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_margin_products(load_star(spark, root).products)


def store_pair_revenue_gap(spark: SparkSession, root: str) -> DataFrame:
    return sales.store_pair_revenue_gap(load_star(spark, root).sales)


def store_pair_revenue_gap_by_region(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.store_pair_revenue_gap_by_region(s.sales, s.stores)


def store_revenue_position(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.store_revenue_position(s.sales, s.stores)


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.store_performance(s.sales, s.stores)


def product_profitability(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.product_profitability(s.sales, s.products)


def store_type_profitability(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return sales.store_type_profitability(s.sales, s.stores)


# ---------------------------------------------------------------- inventory

def slow_movers(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.slow_movers(s.sales, s.stores, s.products)


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.stockout_risk(s.inv, s.stores, s.products, s.suppliers)


def unsold_in_region(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.unsold_in_region(s.products, s.sales, s.stores)


def sales_inventory_mismatch(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.sales_inventory_mismatch(s.sales, s.inv)


def reorder_quantity(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.reorder_quantity(s.inv, s.products, s.suppliers)


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.inventory_turnover(s.sales, s.inv, s.products)


def supplier_stockout_rate(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.supplier_stockout_rate(s.inv, s.suppliers)


def dead_stock_value(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.dead_stock_value(s.sales, s.inv, s.products)


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.reorder_alerts(s.inv, s.stores, s.products, s.suppliers)


def inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.inventory_snapshot(s.inv, s.products, s.suppliers)


def inventory_latest_counts_frame(spark: SparkSession, root: str) -> DataFrame:
    """The collapsed stock counts as a lazy frame (``inventory_latest_counts`` also writes them)."""
    return inventory.inventory_latest_counts(load_star(spark, root).inv)


def reorder_calculator(spark: SparkSession, root: str) -> DataFrame:
    return inventory.reorder_calculator(inventory_snapshot(spark, root))


def reorder_count(spark: SparkSession, root: str) -> DataFrame:
    return inventory.reorder_count(reorder_calculator(spark, root))


# ---------------------------------------------------------------- planning

def revenue_at_risk(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return planning.revenue_at_risk(s.inv, s.sales, s.stores, s.products, s.suppliers)


def store_revenue_drivers(spark: SparkSession, root: str) -> DataFrame:
    return planning.store_revenue_drivers(load_star(spark, root).sales)


def discount_payback(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return planning.discount_payback(s.sales, s.products)


def supplier_punctuality(spark: SparkSession, root: str) -> DataFrame:
    return planning.supplier_punctuality(read_table(spark, root, "fact_delivery"), load_star(spark, root).suppliers)


# ---------------------------------------------------------------- demand and assortment

def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return demand.stock_valuation(s.inv, s.sales, s.products)


def unconstrained_demand(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return demand.unconstrained_demand(s.inv, s.sales)


def demand_levels(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return demand.demand_levels(s.sales, s.stores, s.products, s.dates)


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return stock_flow.stock_reconciliation(s.inv, read_table(spark, root, "fact_delivery"), s.sales, s.products)


def stock_transfers(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return stock_flow.stock_transfers(s.inv, s.stores)


def recommended_reorder_levels(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return stock_flow.recommended_reorder_levels(s.sales, read_table(spark, root, "fact_delivery"), s.inv, s.products)


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_restatement(load_star(spark, root).sales)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    return assortment.product_affinity(load_star(spark, root).sales)


def range_by_period(spark: SparkSession, root: str) -> DataFrame:
    return jobs.range_by_period(load_star(spark, root), _outputs(spark, root, "daily_range"))


def sales_levels(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return assortment.sales_levels(s.sales, s.stores, s.products, s.dates)


# ---------------------------------------------------------------- quality

def key_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_audit(load_star(spark, root))


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_shape(load_star(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.enriched_null_counts(load_star(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_duplicate_keys(load_star(spark, root))


def iqr_outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_outlier_summary(load_star(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_outliers(load_star(spark, root))


def non_positive_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.enriched_non_positive_counts(load_star(spark, root))


def discount_volume_corr(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_discount_volume_corr(load_star(spark, root))


def sales_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the checks, write the report table and return it read back."""
    return jobs.write_table(quality.sales_quality_report(load_star(spark, root)),
                            _outputs(spark, root, "quality_report"))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals_report(load_star(spark, root).sales)


def approx_revenue_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_revenue_quartiles(load_star(spark, root).sales)


def approx_distinct_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_products_per_store(load_star(spark, root).sales)


def calendar_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.calendar_audit(load_star(spark, root).dates)


def reorder_level_audit(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return quality.reorder_level_audit(s.inv, s.stores)


def stock_cover_alerts(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.stock_cover_alerts(s.inv, s.suppliers)


def current_stock_value(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return inventory.current_stock_value(s.inv, s.products)


# ---------------------------------------------------------------- exploration and marts

def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return exploration.revenue_by_category(load_star(spark, root))


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    return exploration.revenue_by_region(load_star(spark, root))


def weekend_avg_revenue(spark: SparkSession, root: str) -> DataFrame:
    return exploration.weekend_avg_revenue(load_star(spark, root))


def festive_revenue(spark: SparkSession, root: str) -> DataFrame:
    return exploration.festive_revenue(load_star(spark, root))


def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return exploration.monthly_revenue_trend(load_star(spark, root))


def daily_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the mart, write it as CSV with a header and return the export read back."""
    return jobs.write_mart(exploration.daily_sales_mart(load_star(spark, root)), _outputs(spark, root, "marts", "daily_sales_mart"))


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    """Build the mart, write it as CSV with a header and return the export read back."""
    return jobs.write_mart(exploration.store_summary(load_star(spark, root)), _outputs(spark, root, "marts", "store_summary"))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Build the mart, write it as CSV with a header and return the export read back."""
    return jobs.write_mart(exploration.category_summary(load_star(spark, root)), _outputs(spark, root, "marts", "category_summary"))


# ---------------------------------------------------------------- management reports

def quarter_slice(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarter_slice(load_star(spark, root))


def regional_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.regional_summary(quarter_slice(spark, root))


def low_margin_regions(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_margin_regions(regional_summary(spark, root))


def category_profitability(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_profitability(quarter_slice(spark, root))


def category_margin_scale(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_margin_scale(category_profitability(spark, root))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.executive_kpis(quarter_slice(spark, root))


def top_performers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_performers(quarter_slice(spark, root))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    star = load_star(spark, root)
    return reports.reconcile_totals(exploration.store_summary(star), exploration.category_summary(star),
                                    {"revenue": ("total_revenue", "total_revenue"),
                                     "units": ("total_units", "total_units")})


# ---------------------------------------------------------------- forecasting

def _category_split(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return forecast.holdout_split(forecast.daily_series(s.sales, s.products))


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return forecast.daily_series(s.sales, s.products)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return _category_split(spark, root)


def forecast_frame(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_frame(_category_split(spark, root))


def seasonal_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.seasonal_forecast(_category_split(spark, root))


def forecast_mape(spark: SparkSession, root: str) -> DataFrame:
    split = _category_split(spark, root)
    baseline = forecast.weekday_baseline(split, split.where("is_test").select("category", "date_id"))
    return forecast.forecast_mape(split, baseline)


def forecast_mape_overall(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_mape_overall(forecast_mape(spark, root))


def actual_vs_forecast(spark: SparkSession, root: str) -> DataFrame:
    split = _category_split(spark, root)
    baseline = forecast.weekday_baseline(split, forecast.forecast_frame(split))
    return forecast.actual_vs_forecast(split, baseline)


# ---------------------------------------------------------------- jobs that write outputs
# Outputs go under the shared folder (see shelfwise.session), apart for each source folder.

def category_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.category_forecast_job(load_star(spark, root), _outputs(spark, root, "category_forecast_job"))


def next_quarter_forecast(spark: SparkSession, root: str) -> DataFrame:
    return jobs.next_quarter_forecast(load_star(spark, root), _outputs(spark, root, "next_quarter_forecast"))


def forecast_all_levels(spark: SparkSession, root: str) -> DataFrame:
    return jobs.forecast_all_levels(load_star(spark, root), _outputs(spark, root, "forecast_all_levels"))


def quarter_stock_plan(spark: SparkSession, root: str) -> DataFrame:
    s = load_star(spark, root)
    return planning.quarter_stock_plan(next_quarter_forecast(spark, root), s.sales, s.inv, s.products)


def replenishment_orders(spark: SparkSession, root: str) -> DataFrame:
    return jobs.replenishment_orders(load_star(spark, root), read_table(spark, root, "fact_delivery"),
                                     _outputs(spark, root, "replenishment_orders"))


def store_category_forecast(spark: SparkSession, root: str) -> DataFrame:
    return jobs.store_category_forecast(load_star(spark, root), _outputs(spark, root, "store_category_forecast"))


def store_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return jobs.store_forecast_accuracy(load_star(spark, root), _outputs(spark, root, "store_forecast_accuracy"))


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.refresh_marts(spark, root, _outputs(spark, root, "refresh_marts"))


def star_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.star_refresh(spark, root, _outputs(spark, root, "star_refresh"))


def management_workbook(spark: SparkSession, root: str) -> DataFrame:
    return jobs.management_workbook(load_star(spark, root), _outputs(spark, root, "management_workbook"))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    return jobs.dashboard_refresh(load_star(spark, root), _outputs(spark, root, "dashboard_refresh"))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    return jobs.register_views(spark, load_star(spark, root))


def sales_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    base = _outputs(spark, root, "sales_validation")
    return jobs.sales_validation_quarantine(load_star(spark, root), f"{base}/clean", f"{base}/quarantine")


def inventory_latest_counts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.inventory_latest_counts(load_star(spark, root), _outputs(spark, root, "inventory_latest_counts"))


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    return jobs.write_mart(exploration.store_summary(load_star(spark, root)), _outputs(spark, root, "store_summary_csv"))


# ---------------------------------------------------------------- streaming feeds
# The given fact file is read as a landed feed; state and progress stay under the shared
# folder, so the next run goes on from there.

def _feed(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}*.parquet"


def sales_current_lines(spark: SparkSession, root: str) -> DataFrame:
    base = _outputs(spark, root, "sales_current_lines")
    return feeds.sales_current_lines(spark, _feed(root, "fact_sales"), f"{base}/batches", f"{base}/offsets")


def sales_stream_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    base = _outputs(spark, root, "sales_stream_daily_mart")
    return feeds.sales_stream_daily_mart(spark, _feed(root, "fact_sales"), f"{base}/batches", f"{base}/offsets")


def reorder_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _outputs(spark, root, "reorder_alert_stream")
    return feeds.reorder_alert_stream(spark, _feed(root, "fact_inventory"), f"{base}/batches", f"{base}/offsets")


def customer_visits(spark: SparkSession, root: str) -> DataFrame:
    base = _outputs(spark, root, "customer_visits")
    return visits.customer_visits(spark, _feed(root, "events"), f"{base}/batches", f"{base}/offsets")
