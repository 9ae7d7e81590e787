"""Batch jobs: star refresh, CSV round trip, quarantine, views, workbook and marts."""

from __future__ import annotations

import os
import shutil

import pytest
from conftest import star_dir
from starbuilder import D, make_star, sale

from shelfwise.operators import exploration
from shelfwise.plans import jobs
from shelfwise.sources.refresh import SchemaMismatch, star_refresh
from shelfwise.sources.star import TABLES, load_star, read_table, schema_of
from shelfwise.sources.text import csv_export, csv_ingest


def test_star_refresh_counts_and_rerun(spark, scratch):
    src = star_dir("sf0.001")
    first = {r["table_name"]: r["row_count"] for r in star_refresh(spark, src, scratch).collect()}
    again = {r["table_name"]: r["row_count"] for r in star_refresh(spark, src, scratch).collect()}
    given = {t: read_table(spark, src, t).count() for t in TABLES}
    assert first == again == given
    stored = load_star(spark, scratch)
    assert stored.sales.columns == schema_of("fact_sales").fieldNames()
    assert stored.sales.exceptAll(read_table(spark, src, "fact_sales")).count() == 0


def test_star_refresh_leaves_few_files_per_month(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for table in TABLES:
        if table != "fact_sales":
            shutil.copyfile(os.path.join(star_dir("sf0.01"), f"{table}.parquet"), os.path.join(src, f"{table}.parquet"))
    read_table(spark, star_dir("sf0.01"), "fact_sales").repartition(12).write.parquet(os.path.join(src, "fact_sales.parquet"))
    star_refresh(spark, src, f"{scratch}/out")
    months = [files for folder, _, files in os.walk(f"{scratch}/out/fact_sales.parquet") if "ym=" in folder]
    assert len(months) >= 12 and all(len([f for f in files if f.endswith(".parquet")]) <= 2 for files in months)


def test_star_refresh_fails_on_missing_table_or_schema(spark, scratch):
    partial = os.path.join(scratch, "src")
    os.makedirs(partial)
    for t in TABLES[:-1]:
        shutil.copy(os.path.join(star_dir("sf0.001"), f"{t}.parquet"), partial)
    with pytest.raises(SchemaMismatch):
        star_refresh(spark, partial, os.path.join(scratch, "out"))
    # a fact_inventory with a wrong column type
    inv = read_table(spark, star_dir("sf0.001"), "fact_inventory")
    inv.withColumn("stock_on_hand", inv.stock_on_hand.cast("double")) \
        .write.parquet(os.path.join(partial, "fact_inventory.parquet"))
    with pytest.raises(SchemaMismatch):
        star_refresh(spark, partial, os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out", "dim_date.parquet"))


def test_csv_round_trip_keeps_commas_quotes_and_nulls(spark, scratch):
    stores = make_star(spark).stores
    path = os.path.join(scratch, "stores_csv")
    csv_export(stores, path)
    csv_export(stores, path)  # a second export replaces the first
    back = csv_ingest(spark, path, schema_of("dim_store"))
    assert back.count() == stores.count()
    assert back.exceptAll(stores).count() == 0 and stores.exceptAll(back).count() == 0


def test_csv_ingest_fails_on_malformed_row(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("store_id,store_name,region,city,store_type,opening_date,demand_multiplier\n")
        fh.write('1,"A, B",North,X,Metro,2020-01-01,1.000\n')
        fh.write("two,C,North,X,Metro,not-a-date,1.000\n")  # deliberately malformed for the test
    with pytest.raises(Exception, match="(?i)malformed"):
        csv_ingest(spark, path, schema_of("dim_store")).collect()


def test_quarantine_and_clean_partition_the_input(spark, scratch):
    star = make_star(spark, sales=[sale(1, "2024-01-01", 1, 10), sale(2, "2024-01-01", None, 10),
                                   sale(3, "2024-01-01", 9, 10), sale(4, "2024-01-01", 1, 99),
                                   sale(5, "2020-01-01", 1, 10), sale(6, "2024-01-01", 1, 10, revenue=None),
                                   sale(7, "2024-01-01", 1, 10, qty=0, revenue="0.00"),
                                   sale(8, "2024-01-01", 1, 10, qty=2, price="10.00", disc="0.100", revenue="19.00"),
                                   sale(9, "2024-01-01", 1, 10, qty=2, price="10.00", disc="0.100", revenue="18.00")])
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    q = jobs.sales_validation_quarantine(star, clean, quarantine)
    reasons = sorted((r["transaction_id"], r["reason"]) for r in q.collect())
    assert reasons == [(2, "missing_key"), (3, "unknown_store"), (4, "unknown_product"), (5, "unknown_date"),
                       (6, "missing_revenue"), (7, "non_positive_quantity"), (8, "revenue_mismatch")]
    assert sorted(r["transaction_id"] for r in spark.read.parquet(clean).collect()) == [1, 9]


def test_register_views_twice(spark):
    star = load_star(spark, star_dir("sf0.001"))
    jobs.register_views(spark, star)
    names = jobs.register_views(spark, star)
    assert names.count() == 9
    n = spark.sql("SELECT count(*) FROM store_performance").first()[0]
    assert n == exploration.store_summary(star).count()


def test_management_workbook_sheets(spark, scratch):
    star = load_star(spark, star_dir("sf0.01"))
    got = {r["sheet_name"]: r["row_count"] for r in jobs.management_workbook(star, scratch).collect()}
    assert len(got) == 10 and got["executive_kpis"] == 1 and got["inventory_snapshot"] <= 30
    assert got["regional_summary"] == got["low_margin_regions"] + 1


def test_refresh_marts_reconciles(spark, scratch):
    out = {r["output_name"]: r["row_count"] for r in
           jobs.refresh_marts(spark, star_dir("sf0.001"), scratch).collect()}
    assert set(out) == {"star", "quality_report", "daily_sales_mart", "store_summary", "category_summary",
                        "category_dim", "forecast", "forecast_accuracy"}
    marts = os.path.join(scratch, "marts")
    store = spark.read.option("header", True).csv(os.path.join(marts, "store_summary"))
    assert store.columns == ["store_id", "store_name", "region", "store_type", "total_revenue", "total_profit",
                             "total_units"]

    def total(name):
        frame = spark.read.option("header", True).csv(os.path.join(marts, name))
        return sum(D(r["total_revenue"] or "0") for r in frame.collect())

    assert abs(total("store_summary") - total("category_summary")) <= 1


def test_day_partitioned_star_prunes_by_date(spark, scratch):
    import io
    from contextlib import redirect_stdout

    from shelfwise.operators import sales
    src = star_dir("sf0.001")
    star_refresh(spark, src, scratch, fact_partitioning="day")
    stored = load_star(spark, scratch)
    assert stored.sales.columns == schema_of("fact_sales").fieldNames()
    assert stored.sales.exceptAll(read_table(spark, src, "fact_sales")).count() == 0
    report = sales.region_period_sales(stored.sales, stored.stores)
    out = io.StringIO()
    with redirect_stdout(out):
        report.explain("formatted")
    assert "PartitionFilters: [isnotnull(date_id" in out.getvalue()
    given = load_star(spark, src)
    assert report.collect() == sales.region_period_sales(given.sales, given.stores).collect()


def test_csv_round_trip_of_awkward_text(spark, scratch):
    # store rows made up for the test: quotes, a line break, non-ASCII letters and edge spaces
    rows = [(1, 'Shop "North", old', "North", "Zürich", "Metro", None, D("1.250")),
            (2, "Line one\nline two", "South", "Łódź", "Rural", None, None),
            (3, "  padded name  ", "East", "São Paulo", "Urban", None, D("0.500")),
            (4, "", "West", "Oslo", "Suburban", None, D("0.900"))]
    stores = spark.createDataFrame(rows, schema_of("dim_store"))
    path = os.path.join(scratch, "awkward")
    csv_export(stores, path)
    back = {r["store_id"]: r for r in csv_ingest(spark, path, schema_of("dim_store")).collect()}
    for r in rows[:3]:
        assert tuple(back[r[0]]) == r
    assert back[4]["store_name"] is None  # with NULL written as an empty field, empty text also reads back NULL
