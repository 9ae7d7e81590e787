"""Batch jobs that write outputs: refreshes, marts, forecasts and report sheets.

Every job takes its source and destination folders as arguments, replaces its
outputs on each run (so a restart after a stop simply reruns), and reports
row counts read back from what it wrote.  Intermediate results that several
outputs share are written once and read back, which also cuts the lineage a
retry would have to recompute.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import assortment, exploration, forecast, inventory, model, planning, quality, reports, sales
from shelfwise.concurrency import run_all
from shelfwise.sources.refresh import star_refresh
from shelfwise.sources.star import TABLES, Star, load_star
from shelfwise.sources.text import csv_export, csv_ingest


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a Parquet table at ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)




def _counts(spark: SparkSession, rows: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, row_count bigint")


# ---------------------------------------------------------------- forecasting jobs

def category_forecast_job(star: Star, dest: str, horizon: int = 90) -> DataFrame:
    """Fit the seasonal model per category on all but the last ``horizon`` days and score it.

    Writes ``forecast`` (date_id, category, forecast_revenue, forecast_lower,
    forecast_upper), ``forecast_accuracy`` (category, mape) and
    ``forecast_accuracy_overall`` (avg_mape) under ``dest``; returns the
    accuracy table read back.
    """
    spark = star.sales.sparkSession
    split = write_table(forecast.holdout_split(forecast.daily_series(star.sales, star.products), horizon=horizon),
                   os.path.join(dest, "series"))
    fc = write_table(forecast.seasonal_forecast(split, horizon=horizon), os.path.join(dest, "forecast"))
    acc = write_table(forecast.forecast_mape(split, fc), os.path.join(dest, "forecast_accuracy"))
    write_table(forecast.forecast_mape_overall(acc), os.path.join(dest, "forecast_accuracy_overall"))
    return spark.read.parquet(os.path.join(dest, "forecast_accuracy"))


def store_category_forecast(star: Star, dest: str, horizon: int = 90) -> DataFrame:
    """Forecast every (store, category) series and score each on its held-out days.

    Series are spread across executors, one group each.  Writes the test-day
    forecasts to ``dest/forecast`` and returns (store_id, category, test_days, mape).
    """
    keys = ["store_id", "category"]
    series = forecast.daily_series(star.sales.where(F.col("store_id").isNotNull()), star.products, keys)
    split = write_table(forecast.holdout_split(series, keys, horizon), os.path.join(dest, "series"))
    fc = write_table(forecast.seasonal_forecast(split, keys, horizon, predict="test"), os.path.join(dest, "forecast"))
    return forecast.series_scores(split, fc, keys)


def next_quarter_forecast(star: Star, dest: str, days: int = 90) -> DataFrame:
    """Forecast each category's daily revenue for the ``days`` after its last sale, write and return it."""
    series = forecast.daily_series(star.sales, star.products)
    return write_table(forecast.future_forecast(series, days=days, predict="coming"), dest)


def forecast_all_levels(star: Star, dest: str, days: int = 90) -> DataFrame:
    """Forecast the daily revenue of every store, region and the chain so that they add up; write and return it."""
    coming = forecast.future_forecast(forecast.store_series(star.sales, star.stores), ["store_id"], days, predict="coming")
    return write_table(forecast.all_levels(coming, star.stores), dest)


def range_by_period(star: Star, dest: str) -> DataFrame:
    """Write one range summary per store and day, and count products per month and year from the written ones."""
    return assortment.range_by_period(write_table(assortment.daily_range(star.sales), dest))


def replenishment_orders(star: Star, deliveries: DataFrame, dest: str) -> DataFrame:
    """Write the chain's order lines, one folder per supplier, and return them read back."""
    lines = planning.replenishment_orders(star.inv, deliveries, star.products, star.suppliers)
    lines.hint("rebalance", F.col("supplier_id")).write.mode("overwrite").partitionBy("supplier_id").parquet(dest)
    return star.inv.sparkSession.read.schema(lines.schema).parquet(dest).select(*lines.columns)


def store_forecast_accuracy(star: Star, dest: str, horizon: int = 90) -> DataFrame:
    """Score every (store, category) series, write the scores, and summarise them by segment."""
    scores = write_table(store_category_forecast(star, dest, horizon), os.path.join(dest, "scores"))
    return forecast.accuracy_by_segment(scores, star.stores)


# ---------------------------------------------------------------- marts and refresh

def write_mart(df: DataFrame, path: str) -> DataFrame:
    """Write a mart as CSV with a header and read it back with its own schema."""
    csv_export(df, path)
    return csv_ingest(df.sparkSession, path, df.schema)


def refresh_marts(spark: SparkSession, src_root: str, dest: str) -> DataFrame:
    """The whole batch refresh, in order, stopping at the first failure.

    star -> quality report -> daily, store and category marts (CSV) ->
    category list -> category forecast and accuracy.  Each output is replaced,
    so a rerun after a stop leaves the same outputs.
    """
    star_dir = os.path.join(dest, "star")
    loaded = star_refresh(spark, src_root, star_dir)
    out = [("star", sum(r["row_count"] for r in loaded.collect()))]
    star = load_star(spark, star_dir)
    report = write_table(quality.sales_quality_report(star), os.path.join(dest, "quality_report"))
    out.append(("quality_report", report.count()))
    marts = os.path.join(dest, "marts")
    for name, build in (("daily_sales_mart", exploration.daily_sales_mart),
                        ("store_summary", exploration.store_summary),
                        ("category_summary", exploration.category_summary)):
        out.append((name, write_mart(build(star), os.path.join(marts, name)).count()))
    out.append(("category_dim", write_mart(model.category_dim(star.products),
                                           os.path.join(marts, "category_dim")).count()))
    fdir = os.path.join(dest, "forecast")
    acc = category_forecast_job(star, fdir)
    out.append(("forecast", spark.read.parquet(os.path.join(fdir, "forecast")).count()))
    out.append(("forecast_accuracy", acc.count()))
    return _counts(spark, out, "output_name")


# ---------------------------------------------------------------- management workbook

def management_workbook(star: Star, dest: str, year: int = 2024, quarter: int = 4, store_id: int = 1) -> DataFrame:
    """Write the ten report sheets for one quarter under ``dest`` and count their rows.

    The quarter slice and the reorder sheet are written first and read back as
    the input of the sheets built on them.
    """
    spark = star.sales.sparkSession

    def path(name: str) -> str:
        return os.path.join(dest, name)

    first = run_all({
        "quarter_slice": lambda: write_table(reports.quarter_slice(star, year, quarter), path("quarter_slice")),
        "inventory_snapshot": lambda: write_table(
            inventory.inventory_snapshot(star.inv, star.products, star.suppliers, store_id),
            path("inventory_snapshot")),
    })
    sl, snap = first["quarter_slice"], first["inventory_snapshot"]
    second = run_all({
        "regional_summary": lambda: write_table(reports.regional_summary(sl), path("regional_summary")),
        "category_profitability": lambda: write_table(reports.category_profitability(sl),
                                                      path("category_profitability")),
        "reorder_calculator": lambda: write_table(inventory.reorder_calculator(snap), path("reorder_calculator")),
        "executive_kpis": lambda: write_table(reports.executive_kpis(sl), path("executive_kpis")),
        "top_performers": lambda: write_table(reports.top_performers(sl), path("top_performers")),
    })
    third = run_all({
        "low_margin_regions": lambda: write_table(reports.low_margin_regions(second["regional_summary"]),
                                                  path("low_margin_regions")),
        "category_margin_scale": lambda: write_table(
            reports.category_margin_scale(second["category_profitability"]), path("category_margin_scale")),
        "reorder_count": lambda: write_table(inventory.reorder_count(second["reorder_calculator"]),
                                             path("reorder_count")),
    })
    sheets = {**first, **second, **third}
    order = ["quarter_slice", "regional_summary", "low_margin_regions", "category_profitability",
             "category_margin_scale", "inventory_snapshot", "reorder_calculator", "executive_kpis",
             "top_performers", "reorder_count"]
    counts = run_all({name: sheets[name].count for name in order})
    return _counts(spark, [(name, counts[name]) for name in order], "sheet_name")


# ---------------------------------------------------------------- dashboard

def dashboard_datasets(star: Star) -> dict[str, dict[str, DataFrame]]:
    """The datasets behind the six dashboard pages, by page and dataset name."""
    split = forecast.holdout_split(forecast.daily_series(star.sales, star.products))
    sl = reports.quarter_slice(star)
    return {
        "executive": {"executive_kpis": reports.executive_kpis(sl),
                      "monthly_revenue_trend": exploration.monthly_revenue_trend(star),
                      "revenue_by_region": exploration.revenue_by_region(star),
                      "store_quartiles": sales.store_quartiles(star.sales)},
        "sales": {"revenue_mom_growth": sales.revenue_mom_growth(star.sales, star.dates),
                  "weekend_performance": sales.weekend_performance(star.sales, star.dates),
                  "festive_performance": sales.festive_performance(star.sales, star.dates),
                  "seasonal_demand": sales.seasonal_demand(star.sales, star.dates, star.products)},
        "inventory": {"reorder_alerts": inventory.reorder_alerts(star.inv, star.stores, star.products,
                                                                 star.suppliers),
                      "stockout_risk": inventory.stockout_risk(star.inv, star.stores, star.products,
                                                               star.suppliers),
                      "dead_stock_value": inventory.dead_stock_value(star.sales, star.inv, star.products),
                      "current_stock_value": inventory.current_stock_value(star.inv, star.products)},
        "forecast": {"actual_vs_forecast": forecast.actual_vs_forecast(
                         split, forecast.seasonal_forecast(split)),
                     "category_dim": model.category_dim(star.products)},
        "stores": {"store_performance": sales.store_performance(star.sales, star.stores)},
        "pricing": {"category_profitability": reports.category_profitability(sl),
                    "discount_impact": sales.discount_impact(star.sales),
                    "price_spread": sales.price_spread(star.sales)},
    }


def dashboard_refresh(star: Star, dest: str) -> DataFrame:
    """Write every dashboard dataset under ``dest/<page>/<dataset>``; report (page, dataset, row_count)."""
    spark = star.sales.sparkSession
    tasks = {}
    for page, datasets in dashboard_datasets(star).items():
        for name, df in datasets.items():
            tasks[(page, name)] = (lambda d=df, p=os.path.join(dest, page, name): write_table(d, p).count())
    counts = run_all(tasks)
    rows = [(page, name, n) for (page, name), n in counts.items()]
    return spark.createDataFrame(rows, "page string, dataset string, row_count bigint")


# ---------------------------------------------------------------- ad hoc SQL

STANDING_VIEWS = ("store_performance", "product_profitability", "reorder_alerts")


def register_views(spark: SparkSession, star: Star) -> DataFrame:
    """Register the six tables and the three standing views for ad hoc SQL (replacing older ones)."""
    for name in TABLES:
        star.table(name).createOrReplaceTempView(name)
    sales.store_performance(star.sales, star.stores).createOrReplaceTempView("store_performance")
    sales.product_profitability(star.sales, star.products).createOrReplaceTempView("product_profitability")
    inventory.reorder_alerts(star.inv, star.stores, star.products, star.suppliers) \
        .createOrReplaceTempView("reorder_alerts")
    registered = [(n, "table") for n in TABLES] + [(n, "view") for n in STANDING_VIEWS]
    present = {t.name for t in spark.catalog.listTables()}
    missing = [n for n, _ in registered if n not in present]
    if missing:
        raise RuntimeError(f"not registered: {missing}")
    return spark.createDataFrame(registered, "name string, kind string")


# ---------------------------------------------------------------- validation and snapshots

def sales_validation_quarantine(star: Star, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split landed sales lines into a clean table and a quarantine table with the failed rule.

    Returns the quarantine table read back (transaction_id, recorded_at, reason).
    """
    classified = quality.classify_lines(star.sales, star.stores, star.products, star.dates)
    (classified.where(F.col("reason").isNull()).drop("reason")
     .write.mode("overwrite").parquet(clean_path))
    write_table(classified.where(F.col("reason").isNotNull()).select("transaction_id", "recorded_at", "reason"),
           quarantine_path)
    return star.sales.sparkSession.read.parquet(quarantine_path)


def inventory_latest_counts(star: Star, dest: str) -> DataFrame:
    """Write the collapsed stock-count table and return it read back."""
    return write_table(inventory.inventory_latest_counts(star.inv), dest)


def _count_sql(label_col: str, parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS {label_col}, count(*) AS row_count FROM ({sql})"
                                for name, sql in parts.items())


MANAGEMENT_WORKBOOK_SQL = _count_sql("sheet_name", {
    "quarter_slice": reports.QUARTER_SLICE_SQL,
    "regional_summary": reports.REGIONAL_SUMMARY_SQL,
    "low_margin_regions": reports.LOW_MARGIN_REGIONS_SQL,
    "category_profitability": reports.CATEGORY_PROFITABILITY_SQL,
    "category_margin_scale": reports.CATEGORY_MARGIN_SCALE_SQL,
    "inventory_snapshot": inventory.INVENTORY_SNAPSHOT_SQL,
    "reorder_calculator": inventory.REORDER_CALCULATOR_SQL,
    "executive_kpis": reports.EXECUTIVE_KPIS_SQL,
    "top_performers": reports.TOP_PERFORMERS_SQL,
    "reorder_count": inventory.REORDER_COUNT_SQL,
})

REFRESH_MARTS_SQL = (
    "SELECT 'star' AS output_name, CAST(sum(row_count) AS BIGINT) AS row_count FROM ("
    + "\nUNION ALL\n".join(f"SELECT count(*) AS row_count FROM {t}" for t in TABLES) + ")\nUNION ALL\n"
    + _count_sql("output_name", {
        "quality_report": quality.SALES_QUALITY_REPORT_SQL,
        "daily_sales_mart": exploration.DAILY_SALES_MART_SQL,
        "store_summary": exploration.STORE_SUMMARY_SQL,
        "category_summary": exploration.CATEGORY_SUMMARY_SQL,
        "category_dim": model.CATEGORY_DIM_SQL,
        "forecast": forecast.FORECAST_FRAME_SQL,
        "forecast_accuracy": f"SELECT DISTINCT category FROM ({forecast.DAILY_SERIES_SQL})",
    }))
