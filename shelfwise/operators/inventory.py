"""Inventory analytics: alerts, reorder suggestions, turnover, slow and dead stock.

Stock counts are weekly snapshots; stock does not add up over time.  Queries
that read "every snapshot" keep all dates and repeats, as stated per operator.
The latest sales date is read once, as a literal that reaches the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dedup import latest_per_key
from shelfwise.functions.measures import reorder_quantity as reorder_qty_expr
from shelfwise.functions.measures import round_ratio
from shelfwise.functions.sqltext import ratio, reorder_qty
from shelfwise.functions.topk import top_k


def _below_level(inv: DataFrame) -> DataFrame:
    """Snapshots whose stock is strictly below the reorder level (NULL fails)."""
    return inv.where(F.col("stock_on_hand") < F.col("reorder_level"))


def recent_units(sales: DataFrame, keys, days: int = 30, as_of=None) -> DataFrame:
    """Units per ``keys`` over lines dated on or after (last sales date - ``days``).

    The last sales date is read once from the data unless ``as_of`` gives it;
    either way the bound is a literal date, so it reaches the Parquet scan and
    prunes files.
    """
    if as_of is None:
        as_of = sales.agg(F.max("date_id")).first()[0]
    if as_of is None:
        return sales.where(F.lit(False)).groupBy(*keys).agg(F.sum("quantity_sold").cast("bigint").alias("units"))
    start = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days)
    window = sales.where(F.col("date_id") >= F.lit(start))
    return window.groupBy(*keys).agg(F.sum("quantity_sold").cast("bigint").alias("units"))


def slow_movers(sales: DataFrame, stores: DataFrame, products: DataFrame, days: int = 30,
                max_units: int = 20, as_of=None, limit: int | None = None) -> DataFrame:
    """Store-product pairs with fewer than ``max_units`` sold in the last ``days + 1`` sales dates."""
    slow = recent_units(sales, ["store_id", "product_id"], days, as_of).where(F.col("units") < max_units)
    rows = (slow.join(stores.select("store_id", "store_name"), "store_id")
            .join(products.select("product_id", "product_name", "category"), "product_id")
            .select("store_id", "product_id", "store_name", "product_name", "category",
                    F.col("units").alias("units_sold_30d")))
    return top_k(rows, ["units_sold_30d", "store_id", "product_id"], limit)


SLOW_MOVERS_SQL = """
WITH m AS (SELECT max(date_id) AS d FROM fact_sales),
u AS (SELECT store_id, product_id, CAST(sum(quantity_sold) AS BIGINT) AS units
      FROM fact_sales, m WHERE date_id >= m.d - INTERVAL 30 DAY GROUP BY 1, 2)
SELECT u.store_id, u.product_id, st.store_name, p.product_name, p.category, u.units AS units_sold_30d
FROM u JOIN dim_store st ON u.store_id = st.store_id JOIN dim_product p ON u.product_id = p.product_id
WHERE u.units < 20
"""


def stockout_risk(inv: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame,
                  min_lead_days: int = 10, limit: int | None = None) -> DataFrame:
    """Snapshots below reorder level whose supplier needs ``min_lead_days`` or more."""
    slow_suppliers = suppliers.where(F.col("lead_time_days") >= min_lead_days).select(
        "supplier_id", "lead_time_days")
    rows = (_below_level(inv)
            .join(slow_suppliers, "supplier_id")
            .join(stores.select("store_id", "store_name"), "store_id")
            .join(products.select("product_id", "product_name"), "product_id")
            .select("inventory_id", "store_name", "product_name", "stock_on_hand", "reorder_level",
                    "lead_time_days",
                    round_ratio(F.col("stock_on_hand"), F.col("reorder_level")).alias("stock_coverage_ratio")))
    return top_k(rows, ["stock_coverage_ratio", "inventory_id"], limit)


STOCKOUT_RISK_SQL = f"""
SELECT i.inventory_id, st.store_name, p.product_name, i.stock_on_hand, i.reorder_level, su.lead_time_days,
       {ratio('i.stock_on_hand', 'i.reorder_level')} AS stock_coverage_ratio
FROM fact_inventory i JOIN dim_store st ON i.store_id = st.store_id
JOIN dim_product p ON i.product_id = p.product_id JOIN dim_supplier su ON i.supplier_id = su.supplier_id
WHERE i.stock_on_hand < i.reorder_level AND su.lead_time_days >= 10
"""


def unsold_in_region(products: DataFrame, sales: DataFrame, stores: DataFrame,
                     region: str = "Central") -> DataFrame:
    """Catalogue products with no sale in any store of ``region`` (never-sold included)."""
    pairs = sales.select("store_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    region_stores = stores.where(F.col("region") == region).select("store_id")
    sold = pairs.join(region_stores, "store_id", "left_semi").select("product_id")
    return (products.join(sold, "product_id", "left_anti")
            .select("product_id", "product_name", "category"))


UNSOLD_IN_REGION_SQL = """
SELECT p.product_id, p.product_name, p.category FROM dim_product p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales s JOIN dim_store st ON s.store_id = st.store_id
                  WHERE st.region = 'Central' AND s.product_id = p.product_id)
"""


def sales_inventory_mismatch(sales: DataFrame, inv: DataFrame) -> DataFrame:
    """Products seen in sales but never in stock counts, or the reverse (NULL keys ignored)."""
    s = sales.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("_in_sales", F.lit(True))
    i = inv.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("_in_inv", F.lit(True))
    both = s.join(i, "product_id", "full_outer")
    kind = (F.when(F.col("_in_inv").isNull(), "in_sales_not_inventory")
            .when(F.col("_in_sales").isNull(), "in_inventory_not_sales"))
    return both.select("product_id", kind.alias("discrepancy_type")).where(F.col("discrepancy_type").isNotNull())


SALES_INVENTORY_MISMATCH_SQL = """
SELECT product_id, 'in_sales_not_inventory' AS discrepancy_type FROM
  (SELECT product_id FROM fact_sales WHERE product_id IS NOT NULL
   EXCEPT SELECT product_id FROM fact_inventory WHERE product_id IS NOT NULL)
UNION ALL
SELECT product_id, 'in_inventory_not_sales' FROM
  (SELECT product_id FROM fact_inventory WHERE product_id IS NOT NULL
   EXCEPT SELECT product_id FROM fact_sales WHERE product_id IS NOT NULL)
"""


def reorder_quantity(inv: DataFrame, products: DataFrame, suppliers: DataFrame, store_id: int = 1,
                     safety: str = "0.2", limit: int | None = None) -> DataFrame:
    """Suggested reorder quantity for one store's snapshots below reorder level (every date)."""
    rows = _below_level(inv.where(F.col("store_id") == F.lit(store_id)))
    out = (rows.join(products.select("product_id", "product_name"), "product_id")
           .join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id")
           .select("inventory_id", "store_id", "product_id", "product_name", "stock_on_hand",
                   "reorder_level", "lead_time_days",
                   reorder_qty_expr(F.col("stock_on_hand"), F.col("reorder_level"), F.col("lead_time_days"),
                                    safety).alias("suggested_reorder_qty")))
    return top_k(out, ["inventory_id"], limit)


REORDER_QUANTITY_SQL = f"""
SELECT i.inventory_id, i.store_id, i.product_id, p.product_name, i.stock_on_hand, i.reorder_level, su.lead_time_days,
       {reorder_qty('i.stock_on_hand', 'i.reorder_level', 'su.lead_time_days')} AS suggested_reorder_qty
FROM fact_inventory i JOIN dim_product p ON i.product_id = p.product_id
JOIN dim_supplier su ON i.supplier_id = su.supplier_id
WHERE i.store_id = 1 AND i.stock_on_hand < i.reorder_level
"""


def inventory_turnover(sales: DataFrame, inv: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: units sold over the mean of per-product mean stock.

    Each fact is aggregated to one row per product *before* the join, so no
    sales line multiplies a stock row.
    """
    units = (sales.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("quantity_sold").alias("units")))
    stock = (inv.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.avg("stock_on_hand").alias("mean_stock")))
    per_product = units.join(stock, "product_id").join(products.select("product_id", "category"), "product_id")
    g = per_product.groupBy("category").agg(F.sum("units").cast("bigint").alias("units_sold"),
                                            F.avg("mean_stock").alias("avg_stock_on_hand"))
    turnover = F.round(F.try_divide(F.col("units_sold").cast("double"), F.col("avg_stock_on_hand")), 2)
    return g.select("category", "units_sold", "avg_stock_on_hand",
                    F.when(F.col("avg_stock_on_hand") != 0, turnover).alias("turnover_ratio"))


INVENTORY_TURNOVER_SQL = """
WITH u AS (SELECT product_id, sum(quantity_sold) AS units FROM fact_sales WHERE product_id IS NOT NULL GROUP BY 1),
s AS (SELECT product_id, avg(stock_on_hand) AS mean_stock FROM fact_inventory WHERE product_id IS NOT NULL GROUP BY 1),
g AS (SELECT p.category, CAST(sum(u.units) AS BIGINT) AS units_sold, avg(s.mean_stock) AS avg_stock_on_hand
      FROM u JOIN s ON u.product_id = s.product_id JOIN dim_product p ON u.product_id = p.product_id GROUP BY 1)
SELECT category, units_sold, avg_stock_on_hand,
       CASE WHEN avg_stock_on_hand = 0 THEN NULL ELSE round(units_sold / avg_stock_on_hand, 2) END AS turnover_ratio
FROM g
"""


def supplier_stockout_rate(inv: DataFrame, suppliers: DataFrame, limit: int | None = None) -> DataFrame:
    """Share of snapshots below reorder level per supplier (a stockout is stock < level)."""
    per = inv.groupBy("supplier_id").agg(
        F.count_if(F.col("stock_on_hand") < F.col("reorder_level")).alias("e"),
        F.count(F.lit(1)).alias("n"))
    g = (per.join(suppliers, "supplier_id")
         .groupBy("supplier_name", "reliability_score", "lead_time_days")
         .agg(F.sum("e").cast("bigint").alias("stockout_events"),
              F.sum("n").cast("bigint").alias("total_snapshots")))
    rates = g.select("supplier_name", "reliability_score", "lead_time_days", "stockout_events",
                     "total_snapshots",
                     round_ratio(F.col("stockout_events") * F.lit(100), F.col("total_snapshots"))
                     .alias("stockout_rate_pct"))
    return top_k(rates, [F.col("stockout_rate_pct").desc(), "supplier_name", "reliability_score",
                         "lead_time_days"], limit)


SUPPLIER_STOCKOUT_RATE_SQL = f"""
SELECT su.supplier_name, su.reliability_score, su.lead_time_days,
       count(*) FILTER (WHERE i.stock_on_hand < i.reorder_level) AS stockout_events, count(*) AS total_snapshots,
       {ratio('count(*) FILTER (WHERE i.stock_on_hand < i.reorder_level) * 100', 'count(*)')} AS stockout_rate_pct
FROM fact_inventory i JOIN dim_supplier su ON i.supplier_id = su.supplier_id
GROUP BY 1, 2, 3
"""


def dead_stock_value(sales: DataFrame, inv: DataFrame, products: DataFrame, days: int = 30,
                     max_units: int = 70, as_of=None, limit: int | None = None) -> DataFrame:
    """Value of every snapshot of products that sold fewer than ``max_units`` chain-wide recently.

    A product with no recent sale counts as 0 units.  value = stock x unit cost, exact.
    """
    recent = recent_units(sales, ["product_id"], days, as_of).where(F.col("product_id").isNotNull())
    rows = (inv.join(recent, "product_id", "left")
            .where(F.coalesce(F.col("units"), F.lit(0)) < max_units)
            .join(products.select("product_id", "product_name", "category", "unit_cost"), "product_id"))
    valued = rows.select("inventory_id", "store_id", "product_name", "category", "stock_on_hand", "unit_cost",
                         (F.col("stock_on_hand") * F.col("unit_cost")).cast("decimal(29,2)")
                         .alias("dead_stock_value"))
    return top_k(valued, [F.col("dead_stock_value").desc(), "inventory_id"], limit)


DEAD_STOCK_VALUE_SQL = """
WITH m AS (SELECT max(date_id) AS d FROM fact_sales),
u AS (SELECT product_id, sum(quantity_sold) AS units FROM fact_sales, m
      WHERE date_id >= m.d - INTERVAL 30 DAY AND product_id IS NOT NULL GROUP BY 1)
SELECT i.inventory_id, i.store_id, p.product_name, p.category, i.stock_on_hand, p.unit_cost,
       CAST(i.stock_on_hand * p.unit_cost AS DECIMAL(29,2)) AS dead_stock_value
FROM fact_inventory i LEFT JOIN u ON i.product_id = u.product_id
JOIN dim_product p ON i.product_id = p.product_id
WHERE coalesce(u.units, 0) < 70
"""


def reorder_alerts(inv: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every snapshot below its reorder level, with store, product and supplier details."""
    return (_below_level(inv)
            .join(stores.select("store_id", "store_name", "region"), "store_id")
            .join(products.select("product_id", "product_name", "category"), "product_id")
            .join(suppliers.select("supplier_id", "supplier_name", "lead_time_days"), "supplier_id")
            .select("inventory_id", "date_id", "store_name", "region", "product_name", "category",
                    "stock_on_hand", "reorder_level",
                    (F.col("reorder_level") - F.col("stock_on_hand")).alias("units_short"),
                    "supplier_name", "lead_time_days"))


REORDER_ALERTS_SQL = """
SELECT i.inventory_id, i.date_id, st.store_name, st.region, p.product_name, p.category, i.stock_on_hand,
       i.reorder_level, i.reorder_level - i.stock_on_hand AS units_short, su.supplier_name, su.lead_time_days
FROM fact_inventory i JOIN dim_store st ON i.store_id = st.store_id
JOIN dim_product p ON i.product_id = p.product_id JOIN dim_supplier su ON i.supplier_id = su.supplier_id
WHERE i.stock_on_hand < i.reorder_level
"""


def inventory_latest_counts(inv: DataFrame) -> DataFrame:
    """One count per (store, product, Sunday): the latest landed, then the highest id.

    The latest row is a mergeable maximum, so repeated and recounted rows are
    reduced map-side before the shuffle.
    """
    return latest_per_key(inv, ["store_id", "product_id", "date_id"], ["recorded_at", "inventory_id"])


INVENTORY_LATEST_COUNTS_SQL = """
SELECT inventory_id, date_id, store_id, product_id, stock_on_hand, reorder_level, supplier_id, recorded_at
FROM fact_inventory
QUALIFY row_number() OVER (PARTITION BY store_id, product_id, date_id ORDER BY recorded_at DESC, inventory_id DESC) = 1
"""


def inventory_snapshot(inv: DataFrame, products: DataFrame, suppliers: DataFrame, store_id: int | None = 1,
                       as_of=None, limit: int | None = 30) -> DataFrame:
    """The lowest-stock rows of one store's latest count on or before ``as_of``.

    With ``store_id=None`` every store contributes its own latest count.  Rows
    not below their level are included; ordered by stock (NULL first),
    product_id, inventory_id; ``limit`` rows (a top-k report, None for all).
    """
    store_rows = inv if store_id is None else inv.where(F.col("store_id") == F.lit(store_id))
    if as_of is not None:
        store_rows = store_rows.where(F.col("date_id") <= F.lit(as_of))
    if store_id is None:
        latest_per_store = store_rows.groupBy("store_id").agg(F.max("date_id").alias("date_id"))
        current = store_rows.join(latest_per_store, ["store_id", "date_id"], "left_semi")
    else:
        latest = store_rows.agg(F.max("date_id")).first()[0]  # one date, read once
        current = store_rows.where(F.col("date_id") == F.lit(latest))
    rows = (current
            .join(products.select("product_id", "product_name", "category"), "product_id")
            .join(suppliers.select("supplier_id", "supplier_name", "lead_time_days"), "supplier_id")
            .select("inventory_id", "product_id", "product_name", "category", "stock_on_hand",
                    "reorder_level", "supplier_name", "lead_time_days"))
    return top_k(rows, [F.col("stock_on_hand").asc_nulls_first(), "product_id", "inventory_id"], limit)


INVENTORY_SNAPSHOT_SQL = """
WITH r AS (SELECT * FROM fact_inventory WHERE store_id = 1),
m AS (SELECT max(date_id) AS d FROM r)
SELECT r.inventory_id, r.product_id, p.product_name, p.category, r.stock_on_hand, r.reorder_level,
       su.supplier_name, su.lead_time_days
FROM r JOIN m ON r.date_id = m.d JOIN dim_product p ON r.product_id = p.product_id
JOIN dim_supplier su ON r.supplier_id = su.supplier_id
ORDER BY r.stock_on_hand ASC NULLS FIRST, r.product_id, r.inventory_id LIMIT 30
"""


def reorder_calculator(snapshot: DataFrame, safety: str = "0.2") -> DataFrame:
    """Daily demand, suggested quantity and action for each reorder-sheet row.

    The quantity is computed for every row, so an ``OK`` row can carry a
    positive suggestion.
    """
    stock, level = F.col("stock_on_hand"), F.col("reorder_level")
    action = F.when(stock.isNotNull() & level.isNotNull(),
                    F.when(stock < level, "Reorder Now").otherwise("OK"))
    return snapshot.select(
        "inventory_id", "product_id", "stock_on_hand", "reorder_level", "lead_time_days",
        (level.cast("double") / F.lit(7.0)).alias("avg_daily_demand"),
        reorder_qty_expr(stock, level, F.col("lead_time_days"), safety).alias("suggested_reorder_qty"),
        action.alias("action"))


REORDER_CALCULATOR_SQL = f"""
WITH s AS ({INVENTORY_SNAPSHOT_SQL})
SELECT inventory_id, product_id, stock_on_hand, reorder_level, lead_time_days,
       reorder_level / 7.0 AS avg_daily_demand,
       {reorder_qty('stock_on_hand', 'reorder_level', 'lead_time_days')} AS suggested_reorder_qty,
       CASE WHEN stock_on_hand IS NULL OR reorder_level IS NULL THEN NULL
            WHEN stock_on_hand < reorder_level THEN 'Reorder Now' ELSE 'OK' END AS action
FROM s
"""


def reorder_count(calculator: DataFrame) -> DataFrame:
    """Number of reorder-sheet rows that need a reorder now."""
    return calculator.agg(F.count_if(F.col("action") == "Reorder Now").alias("products_needing_reorder"))


REORDER_COUNT_SQL = f"""
WITH c AS ({REORDER_CALCULATOR_SQL})
SELECT count(*) FILTER (WHERE action = 'Reorder Now') AS products_needing_reorder FROM c
"""


def current_stock_value(inv: DataFrame, products: DataFrame) -> DataFrame:
    """Stock held now per store and category, valued at unit cost.

    The current count of a store and product is its latest one: greatest
    date_id, then recorded_at, then inventory_id.  products = counted
    products; units = sum of non-NULL stock; stock_value = sum of stock x unit
    cost over products with both known (NULL if none); unvalued_products =
    products whose stock or unit cost is unknown.
    """
    latest = latest_per_key(inv, ["store_id", "product_id"], ["date_id", "recorded_at", "inventory_id"])
    value = F.col("stock_on_hand") * F.col("unit_cost")
    return (latest.join(products.select("product_id", "category", "unit_cost"), "product_id")
            .groupBy("store_id", "category")
            .agg(F.count(F.lit(1)).alias("products"), F.sum("stock_on_hand").cast("bigint").alias("units"),
                 F.sum(value).cast("decimal(38,2)").alias("stock_value"),
                 F.count_if(value.isNull()).alias("unvalued_products")))


CURRENT_STOCK_VALUE_SQL = """
WITH l AS (SELECT * FROM fact_inventory
           QUALIFY row_number() OVER (PARTITION BY store_id, product_id
                                      ORDER BY date_id DESC, recorded_at DESC, inventory_id DESC) = 1)
SELECT l.store_id, p.category, count(*) AS products, CAST(sum(l.stock_on_hand) AS BIGINT) AS units,
       CAST(sum(l.stock_on_hand * p.unit_cost) AS DECIMAL(38,2)) AS stock_value,
       count(*) FILTER (WHERE l.stock_on_hand IS NULL OR p.unit_cost IS NULL) AS unvalued_products
FROM l JOIN dim_product p ON l.product_id = p.product_id
GROUP BY 1, 2
"""


def stock_cover_alerts(inv: DataFrame, suppliers: DataFrame, cover_days: int = 7) -> DataFrame:
    """Latest counts whose stock runs out before the supplier can deliver.

    For each store and product, the latest count (greatest date_id, then
    recorded_at, then inventory_id) gives stock and reorder level; daily demand
    is level / ``cover_days`` and days_of_cover = stock / daily demand.  A row
    is kept when days_of_cover < lead_time_days of the count's supplier;
    shortfall_days = lead time - cover.  Counts with an unknown stock, level
    (or a zero level) or lead time are left out.
    """
    latest = latest_per_key(inv, ["store_id", "product_id"], ["date_id", "recorded_at", "inventory_id"])
    demand = F.col("reorder_level").cast("double") / F.lit(float(cover_days))
    cover = F.col("stock_on_hand").cast("double") / demand
    return (latest.where(F.col("stock_on_hand").isNotNull() & (F.col("reorder_level") > 0))
            .join(suppliers.select("supplier_id", "supplier_name", "lead_time_days"), "supplier_id")
            .where(F.col("lead_time_days").isNotNull())
            .withColumn("days_of_cover", cover)
            .where(F.col("days_of_cover") < F.col("lead_time_days"))
            .select("store_id", "product_id", "date_id", "stock_on_hand", "reorder_level",
                    demand.alias("avg_daily_demand"), "days_of_cover", "supplier_name", "lead_time_days",
                    (F.col("lead_time_days") - F.col("days_of_cover")).alias("shortfall_days")))


STOCK_COVER_ALERTS_SQL = """
WITH l AS (SELECT * FROM fact_inventory
           QUALIFY row_number() OVER (PARTITION BY store_id, product_id
                                      ORDER BY date_id DESC, recorded_at DESC, inventory_id DESC) = 1),
c AS (SELECT l.*, su.supplier_name, su.lead_time_days, CAST(l.reorder_level AS DOUBLE) / 7.0 AS avg_daily_demand,
             CAST(l.stock_on_hand AS DOUBLE) / (CAST(l.reorder_level AS DOUBLE) / 7.0) AS days_of_cover
      FROM l JOIN dim_supplier su ON l.supplier_id = su.supplier_id
      WHERE l.stock_on_hand IS NOT NULL AND l.reorder_level > 0 AND su.lead_time_days IS NOT NULL)
SELECT store_id, product_id, date_id, stock_on_hand, reorder_level, avg_daily_demand, days_of_cover,
       supplier_name, lead_time_days, lead_time_days - days_of_cover AS shortfall_days
FROM c WHERE days_of_cover < lead_time_days
"""
