"""Ranges and levels: products that sell together, range width over any period, totals at every level."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import money

# ---------------------------------------------------------------- products that sell together


def _widened(sums: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    wider = np.zeros((size, size))
    wider[np.ix_(places, places)] = sums
    return wider


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Baskets and chance expectation of product pairs, summed over the stores of one task.

    Rows come sorted by store.  A store's baskets are a 0/1 matrix of days by products, whose
    product with itself counts all pairs at once.  Memory: the square of the catalogue.
    """
    ids, together, expected = np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros((0, 0))

    def add(store: pd.DataFrame) -> None:
        nonlocal ids, together, expected
        days, day = np.unique(store["day"], return_inverse=True)
        items, item = np.unique(store["product_id"], return_inverse=True)
        held = np.zeros((len(days), len(items)), np.float32)
        held[day, item] = 1
        wider = np.union1d(ids, items)
        if len(wider) > len(ids):
            places = np.searchsorted(wider, ids)
            ids, together, expected = wider, _widened(together, places, len(wider)), _widened(expected, places, len(wider))
        places, baskets = np.searchsorted(ids, items), held.sum(0, dtype=float)
        at = np.ix_(places, places)
        together[at] += held.T @ held
        expected[at] += np.outer(baskets, baskets) / len(days)

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        for store, rows in batch.groupby("store_id", sort=False):
            if waiting and waiting[0]["store_id"].iloc[0] != store:
                add(pd.concat(waiting))
                waiting = []
            waiting.append(rows)
    if waiting:
        add(pd.concat(waiting))
    a, b = np.nonzero(np.triu(expected))
    yield pd.DataFrame({"product_a": ids[a], "product_b": ids[b], "together": together[a, b].astype(np.int64), "expected": expected[a, b]})


def product_affinity(sales: DataFrame) -> DataFrame:
    """Pairs of products sold in one store on one day, against what chance would give.

    Lines carry no receipt number, so a basket is all that a store sold in a day (lines with
    units and known store and product).  ``expected_together`` sums over stores the store's
    baskets with one product times those with the other over all its baskets.
    """
    held = sales.where("store_id IS NOT NULL AND product_id IS NOT NULL AND quantity_sold > 0").select(
        "store_id", F.unix_date("date_id").alias("day"), "product_id").distinct()
    sums = held.repartition("store_id").sortWithinPartitions("store_id").mapInPandas(
        _pair_sums, "product_a long, product_b long, together long, expected double")
    pairs = sums.groupBy("product_a", "product_b").agg(F.sum("together").alias("baskets_together"), F.sum("expected").alias("expected_together"))
    alone = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    return (pairs.where("product_a < product_b AND baskets_together > 0")
            .join(alone.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
            .join(alone.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
            .select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_together", "expected_together",
                    (F.col("baskets_together") / F.col("expected_together")).alias("lift")))


PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT store_id, date_id, product_id FROM fact_sales
           WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND quantity_sold > 0),
days AS (SELECT store_id, count(DISTINCT date_id) AS baskets FROM b GROUP BY 1),
n AS (SELECT store_id, product_id, count(*) AS baskets FROM b GROUP BY 1, 2),
total AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY 1),
e AS (SELECT x.product_id AS a, y.product_id AS b, sum(x.baskets::DOUBLE * y.baskets / days.baskets) AS expected
      FROM n x JOIN n y ON x.store_id = y.store_id AND x.product_id < y.product_id JOIN days ON x.store_id = days.store_id GROUP BY 1, 2),
t AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS together
      FROM b x JOIN b y ON x.store_id = y.store_id AND x.date_id = y.date_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, ta.baskets AS baskets_a, tb.baskets AS baskets_b, together AS baskets_together,
       expected AS expected_together, together / expected AS lift
FROM t JOIN e USING (a, b) JOIN total ta ON a = ta.product_id JOIN total tb ON b = tb.product_id
"""


# ---------------------------------------------------------------- range over any period

#: Size of the summaries (2^14 places): exact enough to about 1%, a few bytes per product while they are few.
SKETCH_SIZE = 14


def daily_range(sales: DataFrame) -> DataFrame:
    """A mergeable summary of the products each store sold each day: ``store_id, date_id, products``."""
    return sales.where("store_id IS NOT NULL AND product_id IS NOT NULL").groupBy("store_id", "date_id").agg(
        F.hll_sketch_agg("product_id", SKETCH_SIZE).alias("products"))


def range_by_period(daily: DataFrame, months: int = 12) -> DataFrame:
    """Different products per store in each month, and in the ``months`` months up to it, from daily summaries."""
    month = F.to_date(F.date_trunc("month", "date_id"))
    monthly = daily.groupBy("store_id", month.alias("month")).agg(F.hll_union_agg("products").alias("products"))
    spread = monthly.select("store_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k))).alias("month"), "products")
    longer = spread.groupBy("store_id", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("products")).alias("products_12_months"))
    return monthly.select("store_id", "month", F.hll_sketch_estimate("products").alias("products_month")).join(longer, ["store_id", "month"]).select(
        "store_id", F.year("month").alias("year"), F.month("month").alias("month"), "products_month", "products_12_months")


# ---------------------------------------------------------------- every level at once

PLACES = ((), ("region",), ("region", "store_id"))
GOODS = ((), ("category",))
TIMES = ((), ("year",), ("year", "month"))


def sales_levels(sales: DataFrame, stores: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue, cost, units, lines and different products for each of the 18 combinations of place, goods and time.

    A column is NULL where a row totals over it.  Lines are summed per store, product and
    month first; only those sums are spread over the levels.
    """
    base = (sales.join(products.select("product_id", "category"), "product_id").join(dates.select("date_id", "year", "month"), "date_id")
            .groupBy("store_id", "product_id", "category", "year", "month")
            .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"), F.sum("quantity_sold").alias("units"), F.count(F.lit(1)).alias("lines"))
            .join(stores.select("store_id", "region"), "store_id"))
    keys = ("region", "store_id", "category", "year", "month")
    sets = [[F.col(c) for c in (*place, *goods, *time)] for place, goods, time in product(PLACES, GOODS, TIMES)]
    return base.groupingSets(sets, *keys).agg(
        money(F.sum("revenue")).alias("total_revenue"), money(F.sum("cost")).alias("total_cost"), F.sum("units").cast("long").alias("total_units"),
        F.sum("lines").cast("long").alias("transactions"), F.count_distinct("product_id").alias("products")).select(
        *keys, "total_revenue", "total_cost", "total_units", "transactions", "products")


SALES_LEVELS_SQL = f"""
SELECT s.region, s.store_id, p.category, d.year, d.month, CAST(sum(f.revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(f.cost) AS DECIMAL(28,2)) AS total_cost, CAST(sum(f.quantity_sold) AS BIGINT) AS total_units, count(*) AS transactions,
       count(DISTINCT f.product_id) AS products
FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_product p ON f.product_id = p.product_id JOIN dim_date d ON f.date_id = d.date_id
GROUP BY GROUPING SETS ({', '.join('(' + ', '.join((*a, *b, *c)).replace('store_id', 's.store_id') + ')' for a, b, c in product(PLACES, GOODS, TIMES))})
"""
