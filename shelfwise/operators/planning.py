"""Planning: what to order, what to stock, and what stockouts, discounts and late deliveries cost.

The current count of a store and product is its latest one: greatest date_id, then
recorded_at, then inventory_id.  Facts are reduced to the keys of a question before they
meet other tables, so a store with very many lines is summed where its lines lie.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dedup import latest_per_key
from shelfwise.functions.measures import money
from shelfwise.functions.measures import reorder_quantity as reorder_qty_expr
from shelfwise.functions.sqltext import reorder_qty
from shelfwise.operators.inventory import recent_units
from shelfwise.session import checkpoint_root


def current_counts(inv: DataFrame) -> DataFrame:
    """The latest stock count of every store and product."""
    return latest_per_key(inv, ["store_id", "product_id"], ["date_id", "recorded_at", "inventory_id"])


def valid_orders(deliveries: DataFrame) -> DataFrame:
    """The latest version of every purchase order; repeated rows change nothing."""
    return latest_per_key(deliveries, ["delivery_id"], ["recorded_at"])


_CURRENT_SQL = """
cur AS (SELECT * FROM fact_inventory
        QUALIFY row_number() OVER (PARTITION BY store_id, product_id
                                   ORDER BY date_id DESC, recorded_at DESC, inventory_id DESC) = 1)
"""
_ORDERS_SQL = """
ord AS (SELECT * FROM fact_delivery
        QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY recorded_at DESC) = 1)
"""


# ---------------------------------------------------------------- stock to order

def replenishment_orders(inv: DataFrame, deliveries: DataFrame, products: DataFrame, suppliers: DataFrame,
                         safety: str = "0.2") -> DataFrame:
    """Units that each store should order now, by supplier.

    Stock and the units of orders not yet received are available.  Where they fall short of
    the reorder level, the order covers the supplier's lead time plus the safety share of the
    level.  Counts of unknown stock, level or lead time give no order; the order's value is
    NULL where the unit cost is unknown.
    """
    coming = (valid_orders(deliveries).where(F.col("received_date").isNull())
              .groupBy("store_id", "product_id").agg(F.sum("units").cast("bigint").alias("open_units")))
    available = F.col("stock_on_hand") + F.col("open_units")
    units = reorder_qty_expr(available, F.col("reorder_level"), F.col("lead_time_days"), safety)
    return (current_counts(inv).join(coming, ["store_id", "product_id"], "left")
            .withColumn("open_units", F.coalesce("open_units", F.lit(0).cast("bigint")))
            .where(available < F.col("reorder_level"))
            .join(products.select("product_id", "unit_cost"), "product_id")
            .join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id")
            .withColumn("order_units", units).where(F.col("order_units") > 0)
            .select("supplier_id", "store_id", "product_id", "stock_on_hand", "open_units", "order_units",
                    (F.col("order_units") * F.col("unit_cost")).cast("decimal(38,2)").alias("order_value")))


REPLENISHMENT_ORDERS_SQL = f"""
WITH {_CURRENT_SQL}, {_ORDERS_SQL},
o AS (SELECT store_id, product_id, sum(units) AS units FROM ord WHERE received_date IS NULL GROUP BY 1, 2),
a AS (SELECT su.supplier_id, cur.store_id, cur.product_id, cur.stock_on_hand, CAST(coalesce(o.units, 0) AS BIGINT) AS open_units,
             cur.stock_on_hand + coalesce(o.units, 0) AS available, cur.reorder_level, su.lead_time_days, p.unit_cost
      FROM cur JOIN dim_product p ON cur.product_id = p.product_id JOIN dim_supplier su ON cur.supplier_id = su.supplier_id
      LEFT JOIN o ON cur.store_id = o.store_id AND cur.product_id = o.product_id),
q AS (SELECT *, {reorder_qty('available', 'reorder_level', 'lead_time_days')} AS order_units FROM a WHERE available < reorder_level)
SELECT supplier_id, store_id, product_id, stock_on_hand, open_units, order_units,
       CAST(order_units * unit_cost AS DECIMAL(38,2)) AS order_value
FROM q WHERE order_units > 0
"""


def quarter_stock_plan(forecast: DataFrame, sales: DataFrame, inv: DataFrame, products: DataFrame) -> DataFrame:
    """Stock to buy per category: forecast sales at cost, less the stock already held.

    ``forecast`` has ``category, forecast_revenue`` per coming day.  The share of cost in
    revenue comes from the lines where both are known.  A category without a forecast or
    without such revenue has no plan (NULL); stock of unknown units or cost counts as none.
    """
    coming = forecast.groupBy("category").agg(F.sum("forecast_revenue").alias("forecast_revenue"))
    known = sales.where(F.col("cost").isNotNull() & F.col("revenue").isNotNull())
    sold = (known.groupBy("product_id").agg(F.sum("cost").alias("_cost"), F.sum("revenue").alias("_revenue"))
            .join(products.select("product_id", "category"), "product_id")
            .groupBy("category").agg(F.try_divide(F.sum("_cost").cast("double"), F.sum("_revenue").cast("double"))
                                     .alias("cost_share")))
    held = (current_counts(inv).groupBy("product_id").agg(F.sum("stock_on_hand").alias("_units"))
            .join(products.select("product_id", "category", "unit_cost"), "product_id")
            .groupBy("category").agg(F.sum(F.col("_units") * F.col("unit_cost")).alias("stock_value")))
    planned = F.col("forecast_revenue") * F.col("cost_share")
    return (products.select("category").distinct().join(coming, "category", "left")
            .join(sold, "category", "left").join(held, "category", "left")
            .select("category", "forecast_revenue", "cost_share", planned.alias("planned_cost"),
                    F.coalesce("stock_value", F.lit(0)).cast("decimal(38,2)").alias("stock_value"))
            .withColumn("purchase_value", F.when(F.col("planned_cost").isNotNull(), F.greatest(
                F.col("planned_cost") - F.col("stock_value").cast("double"), F.lit(0.0)))))


# ---------------------------------------------------------------- what it costs

def revenue_at_risk(inv: DataFrame, sales: DataFrame, stores: DataFrame, products: DataFrame,
                    suppliers: DataFrame, days: int = 30, max_units: int = 70, cover_days: int = 7) -> DataFrame:
    """Per region and category: demand that stock cannot meet, and money in stock that does not sell.

    At risk is the demand until the supplier can deliver beyond the stock held, at list price,
    for counts below their reorder level.  Dead stock is that of products that sold fewer than
    ``max_units`` in the whole chain over the last ``days + 1`` sales dates.  A count with an
    unknown value adds nothing to the sum that needs it.
    """
    recent = recent_units(sales, ["product_id"], days).where(F.col("product_id").isNotNull())
    stock, level = F.col("stock_on_hand"), F.col("reorder_level")
    # cover_days times the missing units, in whole numbers
    short = level.cast("decimal(20,0)") * F.col("lead_time_days") - stock.cast("decimal(20,0)") * cover_days
    lost = F.when((stock < level) & (short > 0), (short * F.col("unit_price")).cast("decimal(38,2)"))
    dead = F.when(F.coalesce("units", F.lit(0)) < max_units, (stock * F.col("unit_cost")).cast("decimal(38,2)"))
    return (current_counts(inv).join(stores.select("store_id", "region"), "store_id")
            .join(products.select("product_id", "category", "unit_price", "unit_cost"), "product_id")
            .join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left")
            .join(recent, "product_id", "left")
            .groupBy("region", "category")
            .agg((F.coalesce(F.sum(lost), F.lit(0)).cast("double") / cover_days).alias("revenue_at_risk"),
                 F.coalesce(F.sum(dead), F.lit(0)).cast("decimal(38,2)").alias("dead_stock_value")))


REVENUE_AT_RISK_SQL = f"""
WITH {_CURRENT_SQL}, m AS (SELECT max(date_id) AS d FROM fact_sales),
u AS (SELECT product_id, sum(quantity_sold) AS units FROM fact_sales, m WHERE date_id >= m.d - INTERVAL 30 DAY GROUP BY 1)
SELECT st.region, p.category,
       coalesce(sum(greatest(cur.reorder_level / 7.0 * su.lead_time_days - cur.stock_on_hand, 0) * CAST(p.unit_price AS DOUBLE))
                FILTER (WHERE cur.stock_on_hand < cur.reorder_level AND su.lead_time_days IS NOT NULL), 0) AS revenue_at_risk,
       CAST(coalesce(sum(cur.stock_on_hand * p.unit_cost) FILTER (WHERE coalesce(u.units, 0) < 70), 0) AS DECIMAL(38,2)) AS dead_stock_value
FROM cur JOIN dim_store st ON cur.store_id = st.store_id JOIN dim_product p ON cur.product_id = p.product_id
LEFT JOIN dim_supplier su ON cur.supplier_id = su.supplier_id LEFT JOIN u ON cur.product_id = u.product_id
GROUP BY 1, 2
"""


def store_revenue_drivers(sales: DataFrame, year: int = 2024, quarter: int = 4) -> DataFrame:
    """Why each store's quarter revenue differs from that of the year before.

    Products sold in only one of the two quarters make up the range effect.  For the others
    the change splits into volume (more or fewer units at the old net price) and price (the
    new units at the change in net price).  Lines of unknown store, product or revenue are
    left out.
    """
    def bounds(of_year: int) -> tuple[dt.date, dt.date]:
        start = dt.date(of_year, 3 * quarter - 2, 1)
        return start, dt.date(of_year + quarter // 4, 3 * quarter % 12 + 1, 1) - dt.timedelta(days=1)

    after, before = F.col("date_id").between(*bounds(year)), F.col("date_id").between(*bounds(year - 1))
    lines = sales.where((after | before) & F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("revenue").isNotNull())
    per = lines.groupBy("store_id", "product_id").agg(*[
        F.coalesce(F.sum(F.when(period, F.col(column))), F.lit(0)).alias(name)
        for period, column, name in ((before, "quantity_sold", "u0"), (before, "revenue", "r0"),
                                     (after, "quantity_sold", "u1"), (after, "revenue", "r1"))])
    both = (F.col("u0") > 0) & (F.col("u1") > 0)
    r0, r1 = F.col("r0").cast("double"), F.col("r1").cast("double")

    def total(value: Column) -> Column:
        return F.round(F.coalesce(F.sum(F.when(both, value)), F.lit(0.0)), 6)

    return per.groupBy("store_id").agg(
        money(F.sum("r0")).alias("revenue_before"), money(F.sum("r1")).alias("revenue_after"),
        F.coalesce(F.sum(F.when(~both, F.col("r1") - F.col("r0"))), F.lit(0)).cast("decimal(38,2)").alias("range_effect"),
        total((F.col("u1") - F.col("u0")) * r0 / F.col("u0")).alias("volume_effect"),
        total(r1 - F.col("u1") * r0 / F.col("u0")).alias("price_effect"))


STORE_REVENUE_DRIVERS_SQL = """
WITH l AS (SELECT *, year(date_id) = 2024 AS late FROM fact_sales
           WHERE year(date_id) IN (2023, 2024) AND month(date_id) >= 10
             AND store_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL),
p AS (SELECT store_id, product_id,
             coalesce(sum(quantity_sold) FILTER (WHERE NOT late), 0) AS u0, coalesce(sum(revenue) FILTER (WHERE NOT late), 0) AS r0,
             coalesce(sum(quantity_sold) FILTER (WHERE late), 0) AS u1, coalesce(sum(revenue) FILTER (WHERE late), 0) AS r1
      FROM l GROUP BY 1, 2),
c AS (SELECT *, u0 > 0 AND u1 > 0 AS both_sold, CASE WHEN u0 > 0 THEN CAST(r0 AS DOUBLE) / u0 END AS price FROM p)
SELECT store_id, CAST(sum(r0) AS DECIMAL(28,2)) AS revenue_before, CAST(sum(r1) AS DECIMAL(28,2)) AS revenue_after,
       CAST(coalesce(sum(r1 - r0) FILTER (WHERE NOT both_sold), 0) AS DECIMAL(38,2)) AS range_effect,
       round(coalesce(sum((u1 - u0) * price) FILTER (WHERE both_sold), 0), 6) AS volume_effect,
       round(coalesce(sum(CAST(r1 AS DOUBLE) - u1 * price) FILTER (WHERE both_sold), 0), 6) AS price_effect
FROM c GROUP BY 1
"""


def discount_payback(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Whether discounts pay: their profit against normal volume at full price, by category and discount.

    Normal volume is the mean quantity of a store's undiscounted lines of the product;
    discounted lines without one are left out, as are lines with an unknown value.
    """
    lines = sales.where(F.col("store_id").isNotNull() & F.col("discount_pct").isNotNull() & F.col("revenue").isNotNull())
    per = lines.groupBy("store_id", "product_id", "discount_pct").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity_sold").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("unit_price").alias("prices"))
    full_price = F.when(F.col("discount_pct") == 0, F.col("units") / F.col("n"))
    normal = F.max(full_price).over(Window.partitionBy("store_id", "product_id"))  # a few rows: one per discount
    promoted = (per.withColumn("normal", normal).where((F.col("discount_pct") > 0) & F.col("normal").isNotNull())
                .join(products.where(F.col("unit_cost").isNotNull()).select("product_id", "category", "unit_cost"), "product_id"))
    profit = F.sum(F.col("revenue") - (F.col("units") * F.col("unit_cost")).cast("decimal(38,2)"))
    normal_profit = F.sum(F.col("normal") * (F.col("prices") - F.col("n") * F.col("unit_cost")).cast("double"))
    return promoted.groupBy("category", "discount_pct").agg(
        F.sum("n").cast("bigint").alias("promoted_lines"), F.sum("units").cast("bigint").alias("units_sold"),
        F.round(F.sum(F.col("n") * F.col("normal")), 6).alias("normal_units"),
        profit.cast("decimal(38,2)").alias("profit"), F.round(normal_profit, 6).alias("normal_profit"),
        F.round(profit.cast("double") - normal_profit, 6).alias("profit_effect"))


DISCOUNT_PAYBACK_SQL = """
WITH l AS (SELECT s.*, p.category, p.unit_cost FROM fact_sales s JOIN dim_product p ON s.product_id = p.product_id
           WHERE s.store_id IS NOT NULL AND s.discount_pct IS NOT NULL AND s.revenue IS NOT NULL AND p.unit_cost IS NOT NULL),
v AS (SELECT store_id, product_id, avg(quantity_sold) AS normal FROM l WHERE discount_pct = 0 GROUP BY 1, 2)
SELECT l.category, l.discount_pct, count(*) AS promoted_lines, CAST(sum(l.quantity_sold) AS BIGINT) AS units_sold,
       round(sum(v.normal), 6) AS normal_units, CAST(sum(l.revenue - l.quantity_sold * l.unit_cost) AS DECIMAL(38,2)) AS profit,
       round(sum(v.normal * CAST(l.unit_price - l.unit_cost AS DOUBLE)), 6) AS normal_profit,
       round(CAST(sum(l.revenue - l.quantity_sold * l.unit_cost) AS DOUBLE)
             - sum(v.normal * CAST(l.unit_price - l.unit_cost AS DOUBLE)), 6) AS profit_effect
FROM l JOIN v ON l.store_id = v.store_id AND l.product_id = v.product_id
WHERE l.discount_pct > 0 GROUP BY 1, 2
"""


# ---------------------------------------------------------------- suppliers

def supplier_punctuality(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Share of due orders that arrived in time, per supplier, beside its stated reliability.

    An order is due its supplier's lead time after the order date, and counts once that day
    is not after the latest order date of all.  An order not received is late.  Suppliers
    without due orders have NULL rates.
    """
    checkpoint_root(deliveries.sparkSession)
    due = F.date_add("order_date", F.col("lead_time_days"))
    # one row per supplier and due date; orders of unknown suppliers only tell the latest date
    days = (valid_orders(deliveries).join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left")
            .groupBy("supplier_id", due.alias("due_date"))
            .agg(F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("received_date") <= due).alias("on_time"))).checkpoint()
    latest = days.agg(F.max("last_order")).first()[0]
    per = (days.where(F.col("due_date") <= F.lit(latest).cast("date")).groupBy("supplier_id")
           .agg(F.sum("orders").alias("orders_due"), F.sum("on_time").alias("on_time_orders")))
    rate = F.try_divide(F.col("on_time_orders").cast("double"), F.col("orders_due").cast("double"))
    return (suppliers.join(per, "supplier_id", "left")
            .select("supplier_id", "supplier_name", "reliability_score",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders_due", "on_time_orders")],
                    F.round(rate, 6).alias("on_time_rate"),
                    F.round(rate - F.col("reliability_score").cast("double"), 6).alias("rate_gap")))


SUPPLIER_PUNCTUALITY_SQL = f"""
WITH {_ORDERS_SQL}, m AS (SELECT max(order_date) AS d FROM ord),
o AS (SELECT ord.supplier_id, count(*) AS due, count(*) FILTER (WHERE ord.received_date <= ord.order_date + su.lead_time_days) AS on_time
      FROM ord JOIN dim_supplier su ON ord.supplier_id = su.supplier_id, m
      WHERE ord.order_date + su.lead_time_days <= m.d GROUP BY 1)
SELECT su.supplier_id, su.supplier_name, su.reliability_score, coalesce(o.due, 0) AS orders_due, coalesce(o.on_time, 0) AS on_time_orders,
       round(o.on_time / o.due, 6) AS on_time_rate, round(o.on_time / o.due - CAST(su.reliability_score AS DOUBLE), 6) AS rate_gap
FROM dim_supplier su LEFT JOIN o ON su.supplier_id = o.supplier_id
"""
