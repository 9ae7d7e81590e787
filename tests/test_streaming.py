"""Streaming feeds: results do not depend on batch sizes, and restarts resume cleanly.

All feed rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from starbuilder import count, sale

from shelfwise.sources.star import schema_of
from shelfwise.streaming import feeds
from shelfwise.streaming.batches import BatchTable

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def ts(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


SALES_BATCHES = [
    [sale(1, "2024-03-01", 1, 10, qty=2, revenue="20.00", ts=ts(0)),
     sale(2, "2024-03-01", 1, 11, qty=1, revenue="100.00", ts=ts(1)),
     sale(3, "2024-03-01", None, 11, qty=1, revenue=None, ts=ts(1))],
    [sale(1, "2024-03-01", 1, 10, qty=3, revenue="30.00", ts=ts(5)),   # correction of line 1
     sale(2, "2024-03-01", 1, 11, qty=1, revenue="100.00", ts=ts(1)),  # exact repeat
     sale(4, "2024-02-01", 2, 10, qty=1, revenue="10.00", ts=ts(6))],  # late line
    [sale(5, "2024-03-02", 1, 10, qty=1, revenue="10.00", ts=ts(30))],
]

COUNT_BATCHES = [
    [count(1, "2024-03-03", 1, 10, 2, 7, ts=ts(0)), count(2, "2024-03-03", 1, 11, 9, 7, ts=ts(0))],
    [count(3, "2024-03-10", 1, 10, 8, 7, ts=ts(200)), count(4, "2024-03-10", 1, 11, 1, 7, ts=ts(200))],
    [count(5, "2024-03-03", 1, 10, 0, 7, ts=ts(300))],  # a late count for an older Sunday
]


def land(spark, folder, name, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return os.path.join(folder, "part*")


def table(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda row: tuple((v is not None, v if v is not None else 0) for v in row))


def test_current_lines_independent_of_batch_size(spark, scratch):
    src = land(spark, os.path.join(scratch, "landed"), "fact_sales", SALES_BATCHES)
    one = feeds.sales_current_lines(spark, src, f"{scratch}/a", f"{scratch}/a_ck")
    many = feeds.sales_current_lines(spark, src, f"{scratch}/b", f"{scratch}/b_ck", files_per_batch=1)
    want = [(1, 3), (2, 1), (3, 1), (4, 1), (5, 1)]
    assert table(one, "transaction_id", "quantity_sold") == want
    assert table(many, "transaction_id", "quantity_sold") == want
    assert many.columns == one.columns == list(schema_of("fact_sales").fieldNames())
    batch = feeds.current_lines(spark.createDataFrame([r for b in SALES_BATCHES for r in b], schema_of("fact_sales")))
    assert table(batch, "transaction_id", "quantity_sold") == want


def test_restart_resumes_without_double_apply(spark, scratch):
    landed = os.path.join(scratch, "landed")
    spark.createDataFrame(SALES_BATCHES[0], schema_of("fact_sales")).coalesce(1).write.parquet(f"{landed}/part0")
    first = feeds.sales_stream_daily_mart(spark, f"{landed}/part*", f"{scratch}/t", f"{scratch}/ck", 1)
    assert table(first, "date_id", "store_id", "transactions") == [
        (dt.date(2024, 3, 1), None, 1), (dt.date(2024, 3, 1), 1, 2)]
    for i in (1, 2):
        spark.createDataFrame(SALES_BATCHES[i], schema_of("fact_sales")).coalesce(1) \
            .write.parquet(f"{landed}/part{i}")
    resumed = feeds.sales_stream_daily_mart(spark, f"{landed}/part*", f"{scratch}/t", f"{scratch}/ck", 1)
    again = feeds.sales_stream_daily_mart(spark, f"{landed}/part*", f"{scratch}/t", f"{scratch}/ck", 1)
    want = [(dt.date(2024, 2, 1), 2, 1, 1), (dt.date(2024, 3, 1), None, 1, 1), (dt.date(2024, 3, 1), 1, 4, 2),
            (dt.date(2024, 3, 2), 1, 1, 1)]
    assert table(resumed, "date_id", "store_id", "total_units", "transactions") == want
    assert table(again, "date_id", "store_id", "total_units", "transactions") == want


def test_reorder_alerts_follow_latest_count(spark, scratch):
    src = land(spark, os.path.join(scratch, "landed"), "fact_inventory", COUNT_BATCHES)
    alerts = feeds.reorder_alert_stream(spark, src, f"{scratch}/t", f"{scratch}/ck", files_per_batch=1)
    # product 10's latest Sunday is 2024-03-10 with stock 8 >= 7: its earlier alert is gone
    assert table(alerts, "store_id", "product_id", "date_id", "units_short") == [(1, 11, dt.date(2024, 3, 10), 6)]


def test_replayed_batch_changes_nothing_and_compaction_keeps_the_table(spark, scratch):
    schema = schema_of("fact_sales")
    stored = BatchTable(spark, f"{scratch}/t", schema)
    for i, rows in enumerate([*SALES_BATCHES, SALES_BATCHES[1]]):
        stored.put(spark.createDataFrame(rows, schema), i if i < 3 else 1)
    want = [(1, 3), (2, 1), (3, 1), (4, 1), (5, 1)]
    assert table(feeds.current_lines(stored.read()), "transaction_id", "quantity_sold") == want
    assert table(stored.read(before=1), "transaction_id") == [(1,), (2,), (3,)]
    compacted = stored.compact(f"{scratch}/u", feeds.current_lines)
    assert table(compacted.read(), "transaction_id", "quantity_sold") == want
    assert table(BatchTable(spark, f"{scratch}/u", schema).read(), "transaction_id", "quantity_sold") == want


def test_batches_leave_earlier_data_alone(spark, scratch):
    def written() -> dict[str, int]:
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, files in os.walk(f"{scratch}/t") for f in files}

    landed, before = os.path.join(scratch, "landed"), {}
    for i in range(8):
        rows = [sale(i, "2024-03-01", 1, 10, qty=i, ts=ts(i)), sale(0, "2024-03-01", 1, 10, qty=i, ts=ts(i))]
        spark.createDataFrame(rows, schema_of("fact_sales")).coalesce(1).write.parquet(f"{landed}/part{i}")
        mart = feeds.sales_stream_daily_mart(spark, f"{landed}/part*", f"{scratch}/t", f"{scratch}/ck")
        after = written()
        assert before.items() <= after.items()
        before = after
    # lines 1 to 7 with as many units, and line 0 corrected to 7
    assert table(mart, "total_units", "transactions") == [(35, 8)]


def test_empty_feed_gives_empty_tables(spark, scratch):
    for name, run in (("fact_sales", feeds.sales_current_lines), ("fact_sales", feeds.sales_stream_daily_mart),
                      ("fact_inventory", feeds.reorder_alert_stream)):
        source = f"{scratch}/{run.__name__}"
        spark.createDataFrame([], schema_of(name)).write.parquet(source)
        assert run(spark, source, f"{source}_t", f"{source}_ck").collect() == []


def test_daily_mart_independent_of_batch_size(spark, scratch):
    src = land(spark, os.path.join(scratch, "landed"), "fact_sales", SALES_BATCHES)
    one = feeds.sales_stream_daily_mart(spark, src, f"{scratch}/a", f"{scratch}/a_ck")
    many = feeds.sales_stream_daily_mart(spark, src, f"{scratch}/b", f"{scratch}/b_ck", files_per_batch=1)
    rows = [r for b in SALES_BATCHES for r in b]
    batch = feeds.daily_store_mart(feeds.current_lines(spark.createDataFrame(rows, schema_of("fact_sales"))))
    cols = ("date_id", "store_id", "total_revenue", "total_units", "transactions")
    assert table(one, *cols) == table(many, *cols) == table(batch, *cols)
    assert [(f.name, f.dataType) for f in one.schema] == [(f.name, f.dataType) for f in batch.schema]
