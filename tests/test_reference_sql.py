"""Each query against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import star_dir
from shelfwise.operators import assortment, demand, exploration, forecast, inventory, model, planning, quality, reports, sales, stock_flow
from shelfwise.plans import jobs
from shelfwise.plans import queries as q
from shelfwise.sources import refresh
from shelfwise.streaming import feeds, visits

CASES = [
    (q.sales_enriched, model.SALES_ENRICHED_SQL),
    (q.product_costing, model.PRODUCT_COSTING_SQL),
    (q.sales_line_measures, model.SALES_LINE_MEASURES_SQL),
    (q.reorder_levels, model.REORDER_LEVELS_SQL),
    (q.category_dim, model.CATEGORY_DIM_SQL),
    (q.product_rank_in_store, sales.PRODUCT_RANK_IN_STORE_SQL),
    (q.store_quartiles, sales.STORE_QUARTILES_SQL),
    (q.revenue_moving_avg, sales.REVENUE_MOVING_AVG_SQL),
    (q.revenue_mom_growth, sales.REVENUE_MOM_GROWTH_SQL),
    (q.store_running_revenue, sales.STORE_RUNNING_REVENUE_SQL),
    (q.store_activity_cohort, sales.STORE_ACTIVITY_COHORT_SQL),
    (q.seasonal_demand, sales.SEASONAL_DEMAND_SQL),
    (q.monthly_store_report, sales.MONTHLY_STORE_REPORT_SQL),
    (q.region_period_sales, sales.REGION_PERIOD_SALES_SQL),
    (q.region_annual_revenue, sales.REGION_ANNUAL_REVENUE_SQL),
    (q.price_spread, sales.PRICE_SPREAD_SQL),
    (q.discount_impact, sales.DISCOUNT_IMPACT_SQL),
    (q.weekend_performance, sales.WEEKEND_PERFORMANCE_SQL),
    (q.festive_performance, sales.FESTIVE_PERFORMANCE_SQL),
    (q.top_margin_products, sales.TOP_MARGIN_PRODUCTS_SQL),
    (q.store_pair_revenue_gap, sales.STORE_PAIR_REVENUE_GAP_SQL),
    (q.store_performance, sales.STORE_PERFORMANCE_SQL),
    (q.product_profitability, sales.PRODUCT_PROFITABILITY_SQL),
    (q.store_type_profitability, sales.STORE_TYPE_PROFITABILITY_SQL),
    (q.slow_movers, inventory.SLOW_MOVERS_SQL),
    (q.stockout_risk, inventory.STOCKOUT_RISK_SQL),
    (q.unsold_in_region, inventory.UNSOLD_IN_REGION_SQL),
    (q.sales_inventory_mismatch, inventory.SALES_INVENTORY_MISMATCH_SQL),
    (q.reorder_quantity, inventory.REORDER_QUANTITY_SQL),
    (q.inventory_turnover, inventory.INVENTORY_TURNOVER_SQL),
    (q.supplier_stockout_rate, inventory.SUPPLIER_STOCKOUT_RATE_SQL),
    (q.dead_stock_value, inventory.DEAD_STOCK_VALUE_SQL),
    (q.reorder_alerts, inventory.REORDER_ALERTS_SQL),
    (q.inventory_snapshot, inventory.INVENTORY_SNAPSHOT_SQL),
    (q.reorder_calculator, inventory.REORDER_CALCULATOR_SQL),
    (q.reorder_count, inventory.REORDER_COUNT_SQL),
    (q.store_pair_revenue_gap_by_region, sales.STORE_PAIR_REVENUE_GAP_BY_REGION_SQL),
    (q.replenishment_orders, planning.REPLENISHMENT_ORDERS_SQL),
    (q.revenue_at_risk, planning.REVENUE_AT_RISK_SQL),
    (q.store_revenue_drivers, planning.STORE_REVENUE_DRIVERS_SQL),
    (q.discount_payback, planning.DISCOUNT_PAYBACK_SQL),
    (q.supplier_punctuality, planning.SUPPLIER_PUNCTUALITY_SQL),
    (q.stock_valuation, demand.STOCK_VALUATION_SQL),
    (q.product_affinity, assortment.PRODUCT_AFFINITY_SQL),
    (q.sales_levels, assortment.SALES_LEVELS_SQL),
    (q.customer_visits, visits.VISITS_SQL),
    (q.stock_reconciliation, stock_flow.STOCK_RECONCILIATION_SQL),
    (q.stock_transfers, stock_flow.STOCK_TRANSFERS_SQL),
    (q.recommended_reorder_levels, stock_flow.RECOMMENDED_REORDER_LEVELS_SQL),
    (q.revenue_restatement, sales.REVENUE_RESTATEMENT_SQL),
    (q.key_audit, quality.KEY_AUDIT_SQL),
    (q.table_shape, quality.TABLE_SHAPE_SQL),
    (q.null_counts, quality.NULL_COUNTS_SQL),
    (q.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (q.iqr_outlier_summary, quality.IQR_OUTLIER_SUMMARY_SQL),
    (q.iqr_outliers, quality.IQR_OUTLIERS_SQL),
    (q.non_positive_counts, quality.NON_POSITIVE_COUNTS_SQL),
    (q.discount_volume_corr, quality.DISCOUNT_VOLUME_CORR_SQL),
    (q.sales_quality_report, quality.SALES_QUALITY_REPORT_SQL),
    (q.late_arrivals_report, quality.LATE_ARRIVALS_REPORT_SQL),
    (q.calendar_audit, quality.CALENDAR_AUDIT_SQL),
    (q.reorder_level_audit, quality.REORDER_LEVEL_AUDIT_SQL),
    (q.current_stock_value, inventory.CURRENT_STOCK_VALUE_SQL),
    (q.stock_cover_alerts, inventory.STOCK_COVER_ALERTS_SQL),
    (q.inventory_latest_counts_frame, inventory.INVENTORY_LATEST_COUNTS_SQL),
    (q.revenue_by_category, exploration.REVENUE_BY_CATEGORY_SQL),
    (q.revenue_by_region, exploration.REVENUE_BY_REGION_SQL),
    (q.weekend_avg_revenue, exploration.WEEKEND_AVG_REVENUE_SQL),
    (q.festive_revenue, exploration.FESTIVE_REVENUE_SQL),
    (q.monthly_revenue_trend, exploration.MONTHLY_REVENUE_TREND_SQL),
    (q.daily_sales_mart, exploration.DAILY_SALES_MART_SQL),
    (q.store_summary, exploration.STORE_SUMMARY_SQL),
    (q.category_summary, exploration.CATEGORY_SUMMARY_SQL),
    (q.quarter_slice, reports.QUARTER_SLICE_SQL),
    (q.regional_summary, reports.REGIONAL_SUMMARY_SQL),
    (q.low_margin_regions, reports.LOW_MARGIN_REGIONS_SQL),
    (q.category_profitability, reports.CATEGORY_PROFITABILITY_SQL),
    (q.category_margin_scale, reports.CATEGORY_MARGIN_SCALE_SQL),
    (q.executive_kpis, reports.EXECUTIVE_KPIS_SQL),
    (q.top_performers, reports.TOP_PERFORMERS_SQL),
    (q.reconcile_totals, reports.RECONCILE_TOTALS_SQL),
    (q.daily_series, forecast.DAILY_SERIES_SQL),
    (q.holdout_split, forecast.HOLDOUT_SPLIT_SQL),
    (q.forecast_frame, forecast.FORECAST_FRAME_SQL),
    (q.forecast_mape, forecast.FORECAST_MAPE_SQL),
    (q.forecast_mape_overall, forecast.FORECAST_MAPE_OVERALL_SQL),
    (q.actual_vs_forecast, forecast.ACTUAL_VS_FORECAST_SQL),
    (q.inventory_latest_counts, inventory.INVENTORY_LATEST_COUNTS_SQL),
    (q.sales_validation_quarantine, quality.SALES_VALIDATION_QUARANTINE_SQL),
    (q.csv_export, exploration.STORE_SUMMARY_SQL),
    (q.star_refresh, refresh.STAR_REFRESH_SQL),
    (q.management_workbook, jobs.MANAGEMENT_WORKBOOK_SQL),
    (q.refresh_marts, jobs.REFRESH_MARTS_SQL),
    (q.sales_current_lines, feeds.SALES_CURRENT_LINES_SQL),
    (q.sales_stream_daily_mart, feeds.SALES_STREAM_DAILY_MART_SQL),
    (q.reorder_alert_stream, feeds.REORDER_ALERT_STREAM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, run, sql, scale):
    folder = star_dir(scale)
    assert_same_rows(run(spark, folder), folder, sql)
