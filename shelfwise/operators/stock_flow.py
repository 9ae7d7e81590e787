"""Stock in motion: what vanished between counts, what to move between stores, and when to reorder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.demand import SHELF, dated_counts, valid_lines
from shelfwise.operators.planning import current_counts, valid_orders

_VALID_SQL = """
line AS (SELECT * FROM fact_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1),
ord AS (SELECT * FROM fact_delivery QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY recorded_at DESC) = 1)
"""


# ---------------------------------------------------------------- between two counts

def stock_reconciliation(inv: DataFrame, deliveries: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units missing at each count against the count before it, goods received and goods sold since.

    Counts of unknown stock are passed over; those after the last day of sales can't be
    reconciled yet.  Negative missing units are a surplus; their value is NULL where the
    unit cost is unknown.  Movements and counts are lined up in one sorted pass, where each
    count takes the difference of two running totals.
    """
    last_day = sales.agg(F.max("date_id")).first()[0]
    none = F.lit(None).cast("int")
    received = valid_orders(deliveries).where(F.col("received_date").isNotNull()).select(
        *SHELF, F.col("received_date").alias("date_id"), F.col("units").cast("long").alias("received"), F.lit(0).cast("long").alias("sold"))
    sold = valid_lines(sales, *SHELF, "date_id", "quantity_sold").select(
        *SHELF, "date_id", F.lit(0).cast("long").alias("received"), F.col("quantity_sold").cast("long").alias("sold"))
    moved = received.union(sold).groupBy(*SHELF, "date_id").agg(F.sum("received").alias("received"), F.sum("sold").alias("sold")).withColumn("stock", none)
    counts = dated_counts(inv).where("stock_on_hand IS NOT NULL").select(
        *SHELF, "date_id", F.lit(0).cast("long").alias("received"), F.lit(0).cast("long").alias("sold"), F.col("stock_on_hand").alias("stock"))
    shelf = Window.partitionBy(*SHELF).orderBy("date_id", F.col("stock").isNotNull())
    totals = moved.union(counts).select(*SHELF, "date_id", "stock", *[F.sum(c).over(shelf.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("received", "sold")])
    by_date = Window.partitionBy(*SHELF).orderBy("date_id")
    since = totals.where("stock IS NOT NULL").select(
        *SHELF, F.lag("date_id").over(by_date).alias("previous_date"), F.col("date_id").alias("count_date"), F.lag("stock").over(by_date).alias("previous_stock"),
        *[(F.col(c) - F.lag(c).over(by_date)).alias(f"{c}_units") for c in ("received", "sold")], F.col("stock").alias("stock_on_hand"))
    missing = F.col("previous_stock") + F.col("received_units") - F.col("sold_units") - F.col("stock_on_hand")
    return (since.where(F.col("previous_date").isNotNull() & (F.col("count_date") <= F.lit(last_day))).withColumn("missing_units", missing)
            .join(products.select("product_id", "unit_cost"), "product_id", "left")
            .select(*SHELF, "previous_date", "count_date", "previous_stock", "received_units", "sold_units", "stock_on_hand", "missing_units",
                    (F.col("missing_units") * F.col("unit_cost")).cast("decimal(38,2)").alias("missing_value")))


STOCK_RECONCILIATION_SQL = f"""
WITH {_VALID_SQL},
cnt AS (SELECT store_id, product_id, date_id, stock_on_hand FROM fact_inventory
        QUALIFY row_number() OVER (PARTITION BY store_id, product_id, date_id ORDER BY recorded_at DESC, inventory_id DESC) = 1),
c AS (SELECT *, lag(date_id) OVER w AS previous_date, lag(stock_on_hand) OVER w AS previous_stock FROM cnt WHERE stock_on_hand IS NOT NULL
      WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date_id)),
k AS (SELECT * FROM c WHERE previous_date IS NOT NULL AND date_id <= (SELECT max(date_id) FROM fact_sales)),
r AS (SELECT k.store_id, k.product_id, k.date_id, sum(o.units) AS units FROM k JOIN ord o ON k.store_id = o.store_id AND k.product_id = o.product_id
      AND o.received_date > k.previous_date AND o.received_date <= k.date_id GROUP BY ALL),
s AS (SELECT k.store_id, k.product_id, k.date_id, sum(l.quantity_sold) AS units FROM k JOIN line l ON k.store_id = l.store_id AND k.product_id = l.product_id
      AND l.date_id > k.previous_date AND l.date_id <= k.date_id GROUP BY ALL),
m AS (SELECT k.store_id, k.product_id, previous_date, k.date_id AS count_date, previous_stock, CAST(coalesce(r.units, 0) AS BIGINT) AS received_units,
             CAST(coalesce(s.units, 0) AS BIGINT) AS sold_units, stock_on_hand
      FROM k LEFT JOIN r ON k.store_id = r.store_id AND k.product_id = r.product_id AND k.date_id = r.date_id
      LEFT JOIN s ON k.store_id = s.store_id AND k.product_id = s.product_id AND k.date_id = s.date_id)
SELECT m.*, previous_stock + received_units - sold_units - stock_on_hand AS missing_units,
       CAST((previous_stock + received_units - sold_units - stock_on_hand) * p.unit_cost AS DECIMAL(38,2)) AS missing_value
FROM m LEFT JOIN dim_product p ON m.product_id = p.product_id
"""


# ---------------------------------------------------------------- between two stores

def stock_transfers(inv: DataFrame, stores: DataFrame) -> DataFrame:
    """Units to move within a region, from stores above their reorder level to stores below theirs.

    Per product, spare units stand in a row, store by store, and missing units in another,
    largest first; units at the same place are matched.  Both rows are cut where a store of
    either ends, so each stretch has one sender and one receiver, and no store meets another
    that it sends nothing to.
    """
    gap = F.col("stock_on_hand") - F.col("reorder_level")
    current = current_counts(inv).join(stores.select("store_id", "region"), "store_id").select("region", "product_id", "store_id", gap.alias("gap")).where("gap <> 0")
    queue = Window.partitionBy("region", "product_id", F.col("gap") > 0).orderBy(F.desc(F.abs("gap")), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = current.withColumn("upto", F.sum(F.abs("gap")).over(queue)).groupBy("region", "product_id", "upto").agg(
        F.max(F.when(F.col("gap") > 0, F.col("store_id"))).alias("sender"), F.max(F.when(F.col("gap") < 0, F.col("store_id"))).alias("receiver"))
    along = Window.partitionBy("region", "product_id").orderBy("upto")
    ahead = along.rowsBetween(0, Window.unboundedFollowing)
    stretches = ends.select("region", "product_id", F.first("sender", ignorenulls=True).over(ahead).alias("from_store_id"),
                            F.first("receiver", ignorenulls=True).over(ahead).alias("to_store_id"),
                            (F.col("upto") - F.coalesce(F.lag("upto").over(along), F.lit(0))).cast("long").alias("units"))
    return stretches.where("from_store_id IS NOT NULL AND to_store_id IS NOT NULL")


STOCK_TRANSFERS_SQL = """
WITH cur AS (SELECT * FROM fact_inventory QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date_id DESC, recorded_at DESC, inventory_id DESC) = 1),
g AS (SELECT s.region, product_id, cur.store_id, stock_on_hand - reorder_level AS gap FROM cur JOIN dim_store s ON cur.store_id = s.store_id),
q AS (SELECT *, sum(abs(gap)) OVER (PARTITION BY region, product_id, gap > 0 ORDER BY abs(gap) DESC, store_id ROWS UNBOUNDED PRECEDING) AS upto FROM g WHERE gap <> 0),
t AS (SELECT a.region, a.product_id, a.store_id AS from_store_id, b.store_id AS to_store_id,
             CAST(least(a.upto, b.upto) - greatest(a.upto - abs(a.gap), b.upto - abs(b.gap)) AS BIGINT) AS units
      FROM q a JOIN q b ON a.region = b.region AND a.product_id = b.product_id AND a.gap > 0 AND b.gap < 0)
SELECT * FROM t WHERE units > 0
"""


# ---------------------------------------------------------------- when to reorder

def recommended_reorder_levels(sales: DataFrame, deliveries: DataFrame, inv: DataFrame, products: DataFrame, days: int = 365, sureness: float = 1.645) -> DataFrame:
    """Reorder levels that last until the delivery in 95% of cases, beside the current ones.

    Demand is that of each of the last ``days`` days, deliveries are those of the product's
    supplier: demand over the mean delivery time, plus ``sureness`` deviations of both.
    """
    last_day = sales.agg(F.max("date_id")).first()[0]
    daily = (valid_lines(sales, *SHELF, "date_id", "quantity_sold").where(F.col("date_id") > F.date_sub(F.lit(last_day).cast("date"), days))
             .where("store_id IS NOT NULL AND product_id IS NOT NULL").groupBy(*SHELF, "date_id").agg(F.sum("quantity_sold").alias("units")))
    demand = daily.groupBy(*SHELF).agg((F.sum("units") / days).alias("daily_demand"), (F.sum(F.col("units") * F.col("units")) / days).alias("squares"))
    taken = F.datediff("received_date", "order_date")
    waits = valid_orders(deliveries).where(F.col("received_date").isNotNull()).groupBy("supplier_id").agg(
        F.avg(taken).alias("delivery_days"), F.var_pop(taken).alias("delivery_spread"))
    spread = F.greatest(F.col("squares") - F.col("daily_demand") * F.col("daily_demand"), F.lit(0.0))
    level = F.col("daily_demand") * F.col("delivery_days") + sureness * F.sqrt(
        F.col("delivery_days") * spread + F.col("daily_demand") * F.col("daily_demand") * F.col("delivery_spread"))
    return (demand.join(products.select("product_id", "supplier_id"), "product_id").join(waits, "supplier_id")
            .join(current_counts(inv).select(*SHELF, F.col("reorder_level").alias("current_level")), SHELF, "left")
            .select(*SHELF, "daily_demand", "delivery_days", F.greatest(F.ceil(level), F.lit(0)).cast("long").alias("recommended_level"), "current_level"))


RECOMMENDED_REORDER_LEVELS_SQL = f"""
WITH {_VALID_SQL},
cur AS (SELECT * FROM fact_inventory QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date_id DESC, recorded_at DESC, inventory_id DESC) = 1),
d AS (SELECT store_id, product_id, date_id, sum(quantity_sold)::BIGINT AS units FROM line
      WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date_id > (SELECT max(date_id) FROM fact_sales) - 365 GROUP BY ALL),
m AS (SELECT store_id, product_id, sum(units) / 365.0::DOUBLE AS q, sum(units * units) / 365.0::DOUBLE - (sum(units) / 365.0::DOUBLE) ** 2 AS v FROM d GROUP BY ALL),
w AS (SELECT supplier_id, avg(received_date - order_date) AS days, var_pop(received_date - order_date) AS w FROM ord WHERE received_date IS NOT NULL GROUP BY ALL)
SELECT m.store_id, m.product_id, q AS daily_demand, w.days AS delivery_days,
       CAST(greatest(ceil(q * w.days + 1.645 * sqrt(w.days * greatest(v, 0) + q * q * w.w)), 0) AS BIGINT) AS recommended_level, cur.reorder_level AS current_level
FROM m JOIN dim_product p ON m.product_id = p.product_id JOIN w ON p.supplier_id = w.supplier_id
LEFT JOIN cur ON m.store_id = cur.store_id AND m.product_id = cur.product_id
"""
