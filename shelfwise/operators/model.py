"""Model preparation: the widened sales table and the derived catalogue rules.

``sales_enriched`` is the input of exploration and the marts.  Most reports
over it only need sums and counts, so :func:`enriched_totals` computes them in
two phases: lines are joined to the fixed-size product and calendar tables
(which Spark broadcasts by size) and summed per store; only that per-store
aggregate meets the store table, which grows with the data.  The fact is never
shuffled by store, so a store holding a third of all lines costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import money, round_half_away
from shelfwise.session import checkpoint_root
from shelfwise.sources.star import Star

SALES_COLUMNS = ("transaction_id", "date_id", "store_id", "product_id", "quantity_sold",
                 "unit_price", "discount_pct", "revenue", "cost", "recorded_at")
PRODUCT_ATTRS = ("category", "product_name")
STORE_ATTRS = ("region", "store_type", "store_name")
DATE_ATTRS = ("year", "month", "month_name", "is_weekend", "is_festive_season")
ENRICHED_COLUMNS = SALES_COLUMNS + PRODUCT_ATTRS + STORE_ATTRS + DATE_ATTRS

_ALL_STORE_ATTRS = ("store_name", "region", "city", "store_type", "opening_date", "demand_multiplier")
_ALL_DATE_ATTRS = ("day", "month", "month_name", "quarter", "year", "day_of_week", "is_weekend",
                   "is_festive_season", "is_summer", "is_back_to_school")


#: Largest number of store ids without a store that is sent whole to every executor.
BROADCAST_IDS = 1_000_000


def in_known_stores(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """The lines whose store exists, as an inner join would keep them, but left where they are.

    Ids without a store are rare, so these go to the lines instead of the lines to the
    stores.  Should there be more than BROADCAST_IDS of them, Spark picks the join.
    """
    lines = lines.where(F.col("store_id").isNotNull())
    checkpoint_root(lines.sparkSession)
    unknown = lines.select("store_id").distinct().join(stores, "store_id", "left_anti").checkpoint()
    n = unknown.count()
    if n == 0:
        return lines
    return lines.join(F.broadcast(unknown) if n <= BROADCAST_IDS else unknown, "store_id", "left_anti")


def sales_enriched(star: Star) -> DataFrame:
    """Sales lines with product, store and calendar attributes (inner joins).

    Lines with a NULL or unknown product, store or date drop out; repeated
    lines are kept.  Twenty columns: the ten sales columns, then category,
    product_name, region, store_type, store_name, year, month, month_name,
    is_weekend and is_festive_season.
    """
    products = star.products.select("product_id", *PRODUCT_ATTRS)
    stores = star.stores.select("store_id", *STORE_ATTRS)
    dates = star.dates.select("date_id", *DATE_ATTRS)
    return (star.sales.join(products, "product_id").join(stores, "store_id").join(dates, "date_id")
            .select(*ENRICHED_COLUMNS))


def enriched_totals(star: Star, keys: Iterable[str], sales_filter: Column | None = None,
                    date_filter: Column | None = None) -> DataFrame:
    """Sums and counts over ``sales_enriched`` grouped by ``keys``.

    Returns ``keys`` plus revenue, cost (DECIMAL(28,2), NULL if no non-NULL
    value), units, lines (all rows), revenue_n (non-NULL revenues),
    discount_sum and discount_n.  ``sales_filter`` applies to the fact
    (and reaches the Parquet scan); ``date_filter`` to the calendar.
    """
    keys = list(keys)
    store_keys = [k for k in keys if k in _ALL_STORE_ATTRS]
    date_keys = [k for k in keys if k in _ALL_DATE_ATTRS]
    line_keys = [k for k in keys if k not in store_keys]

    lines = star.sales if sales_filter is None else star.sales.filter(sales_filter)
    dates = star.dates if date_filter is None else star.dates.filter(date_filter)
    lines = (lines.join(star.products.select("product_id", *PRODUCT_ATTRS), "product_id")
             .join(dates.select("date_id", *date_keys), "date_id"))
    part = lines.groupBy("store_id", *line_keys).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.sum("quantity_sold").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count("revenue").alias("revenue_n"),
        F.sum("discount_pct").alias("discount_sum"),
        F.count("discount_pct").alias("discount_n"),
    )
    joined = part.join(star.stores.select("store_id", *store_keys), "store_id")
    return joined.groupBy(*keys).agg(
        money(F.sum("revenue")).alias("revenue"),
        money(F.sum("cost")).alias("cost"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue_n").cast("bigint").alias("revenue_n"),
        F.sum("discount_sum").alias("discount_sum"),
        F.sum("discount_n").cast("bigint").alias("discount_n"),
    )


def product_costing(products: DataFrame) -> DataFrame:
    """Recompute unit cost as round(unit_price x (1 - margin_pct), 2) and compare.

    ``matches`` is NULL when the stored cost is NULL.
    """
    expected = round_half_away(F.col("unit_price") * (F.lit(1) - F.col("margin_pct")), 2)
    return (products
            .withColumn("expected_unit_cost", expected.cast("decimal(18,2)"))
            .select("product_id", "unit_cost", "expected_unit_cost",
                    (F.col("unit_cost") == F.col("expected_unit_cost")).alias("matches")))


def sales_line_measures(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Recompute each line's revenue and cost and compare with the stored values.

    revenue = round(qty x price x (1 - discount), 2); cost = round(qty x unit
    cost, 2), both half away from zero; NULL when an input is NULL.
    """
    prod = products.select("product_id", F.col("unit_cost").alias("_product_cost"))
    exp_rev = round_half_away(F.col("quantity_sold") * F.col("unit_price")
                              * (F.lit(1) - F.col("discount_pct")), 2).cast("decimal(18,2)")
    exp_cost = round_half_away(F.col("quantity_sold") * F.col("_product_cost"), 2).cast("decimal(18,2)")
    return (sales.join(prod, "product_id")
            .select("transaction_id", "recorded_at", "revenue", "cost",
                    exp_rev.alias("expected_revenue"), exp_cost.alias("expected_cost"))
            .select("transaction_id", "recorded_at", "expected_revenue", "expected_cost",
                    (F.col("revenue") == F.col("expected_revenue")).alias("revenue_matches"),
                    (F.col("cost") == F.col("expected_cost")).alias("cost_matches")))


def reorder_levels(stores: DataFrame, base_demand: int = 3, cover_days: int = 7) -> DataFrame:
    """Average daily demand max(1, floor(3 x multiplier)) and level 7 x demand.

    Both NULL when the multiplier is NULL.
    """
    m = F.col("demand_multiplier")
    demand = F.when(m.isNotNull(), F.greatest(F.lit(1), F.floor(m * F.lit(base_demand)).cast("int")))
    return stores.select("store_id", demand.cast("int").alias("avg_daily_demand"),
                         (demand * F.lit(cover_days)).cast("int").alias("reorder_level"))


def category_dim(products: DataFrame) -> DataFrame:
    """Distinct non-NULL categories: the bridge between forecasts and products."""
    return products.select("category").where(F.col("category").isNotNull()).distinct()


SALES_ENRICHED_SQL = """
SELECT s.transaction_id, s.date_id, s.store_id, s.product_id, s.quantity_sold, s.unit_price,
       s.discount_pct, s.revenue, s.cost, s.recorded_at, p.category, p.product_name, st.region,
       st.store_type, st.store_name, d.year, d.month, d.month_name, d.is_weekend, d.is_festive_season
FROM fact_sales s
JOIN dim_product p ON s.product_id = p.product_id
JOIN dim_store st ON s.store_id = st.store_id
JOIN dim_date d ON s.date_id = d.date_id
"""

PRODUCT_COSTING_SQL = """
SELECT product_id, unit_cost,
       CAST(round(unit_price * (1 - margin_pct), 2) AS DECIMAL(18,2)) AS expected_unit_cost,
       unit_cost = CAST(round(unit_price * (1 - margin_pct), 2) AS DECIMAL(18,2)) AS matches
FROM dim_product
"""

SALES_LINE_MEASURES_SQL = """
WITH m AS (
  SELECT s.transaction_id, s.recorded_at, s.revenue, s.cost,
         CAST(round(s.quantity_sold * s.unit_price * (1 - s.discount_pct), 2) AS DECIMAL(18,2)) AS expected_revenue,
         CAST(round(s.quantity_sold * p.unit_cost, 2) AS DECIMAL(18,2)) AS expected_cost
  FROM fact_sales s JOIN dim_product p ON s.product_id = p.product_id)
SELECT transaction_id, recorded_at, expected_revenue, expected_cost,
       revenue = expected_revenue AS revenue_matches, cost = expected_cost AS cost_matches
FROM m
"""

REORDER_LEVELS_SQL = """
SELECT store_id,
       CAST(CASE WHEN demand_multiplier IS NULL THEN NULL
            ELSE greatest(1, CAST(floor(demand_multiplier * 3) AS INTEGER)) END AS INTEGER) AS avg_daily_demand,
       CAST(CASE WHEN demand_multiplier IS NULL THEN NULL
            ELSE 7 * greatest(1, CAST(floor(demand_multiplier * 3) AS INTEGER)) END AS INTEGER) AS reorder_level
FROM dim_store
"""

CATEGORY_DIM_SQL = "SELECT DISTINCT category FROM dim_product WHERE category IS NOT NULL"
