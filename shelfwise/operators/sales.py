"""Sales analytics: rankings, trends, period reports and scorecards.

Every operator takes DataFrames and returns a lazy DataFrame.  The common
shape is *aggregate the fact first, then join the small result to the
dimensions*: the fact is reduced map-side (partial aggregation) before any
shuffle, so a hot store or product never lands whole in one task, and the
dimension joins run on a few thousand rows instead of billions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import ranking
from shelfwise.functions.measures import money, round_ratio
from shelfwise.functions.sqltext import ratio
from shelfwise.functions.topk import top_k


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ---------------------------------------------------------------- rankings

def product_rank_in_store(sales: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank products by total revenue within each store (competition and dense rank).

    One row per (store_id, product_id); NULL keys form their own groups and a
    NULL total ranks last.  The window is partitioned by store over the
    aggregate, so each window task holds at most one store's product list.
    """
    totals = sales.groupBy("store_id", "product_id").agg(F.sum("revenue").alias("total_revenue"))
    w = Window.partitionBy("store_id").orderBy(F.col("total_revenue").desc_nulls_last())
    ranked = totals.select("store_id", "product_id", "total_revenue",
                           F.rank().over(w).alias("revenue_rank"),
                           F.dense_rank().over(w).alias("dense_revenue_rank"))
    return top_k(ranked, ["store_id", "revenue_rank", "product_id"], limit)


PRODUCT_RANK_IN_STORE_SQL = """
WITH t AS (SELECT store_id, product_id, sum(revenue) AS total_revenue FROM fact_sales GROUP BY 1, 2)
SELECT store_id, product_id, total_revenue,
       CAST(rank() OVER (PARTITION BY store_id ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(dense_rank() OVER (PARTITION BY store_id ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS dense_revenue_rank
FROM t
"""


def store_quartiles(sales: DataFrame, buckets: int = 4) -> DataFrame:
    """Cut stores into ``buckets`` performance groups by total revenue.

    Order: revenue descending (NULL last), then store_id ascending (NULL
    last); bucket 1 holds the highest revenue and earlier buckets take the
    remainder.  The numbering is distributed (see :mod:`ranking`), so the
    store count may grow without bound.
    """
    totals = sales.groupBy("store_id").agg(F.sum("revenue").alias("total_revenue"))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last()]
    numbered = ranking.global_row_number(totals, order, "_rn")
    n = F.lit(numbered.agg(F.max("_rn")).first()[0])  # the store count, read from the numbered rows
    return numbered.select("store_id", "total_revenue",
                           ranking.ntile_of(F.col("_rn"), n, buckets).alias("performance_quartile"))


STORE_QUARTILES_SQL = """
WITH t AS (SELECT store_id, sum(revenue) AS total_revenue FROM fact_sales GROUP BY 1)
SELECT store_id, total_revenue,
       CAST(ntile(4) OVER (ORDER BY total_revenue DESC NULLS LAST, store_id ASC NULLS LAST) AS INTEGER) AS performance_quartile
FROM t
"""


def top_products_by_category_region(sales: DataFrame, products: DataFrame, stores: DataFrame,
                                    k: int = 5, limit: int | None = None) -> DataFrame:
    """The top-``k`` product names by revenue in each (category, region).

    Products sharing a name are summed together; standard competition rank,
    so ties can give more than ``k`` rows.
    """
    per_pair = sales.groupBy("store_id", "product_id").agg(F.sum("revenue").alias("revenue"))
    named = (per_pair.join(products.select("product_id", "category", "product_name"), "product_id")
             .join(stores.select("store_id", "region"), "store_id")
             .groupBy("category", "region", "product_name")
             .agg(money(F.sum("revenue")).alias("revenue")))
    w = Window.partitionBy("category", "region").orderBy(F.col("revenue").desc_nulls_last())
    top = (named.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= k)
           .select("category", "region", "product_name", "revenue", "rnk"))
    return top_k(top, ["category", "region", "rnk", "product_name"], limit)


def abc_classification(sales: DataFrame, a: float = 70, b: float = 90, limit: int | None = None) -> DataFrame:
    """Classify products A/B/C by cumulative share of chain revenue, largest first.

    cumulative_pct = 100 x (sum of product totals >= this total) / grand total,
    so tied products share one value; the class is judged before rounding.
    The running sum is taken over distinct total values with the distributed
    helper, so the catalogue size is not limited by one task.
    """
    totals = (sales.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.sum("revenue").alias("total_revenue"))
              .where(F.col("total_revenue").isNotNull()))
    by_value = totals.groupBy("total_revenue").agg(F.sum("total_revenue").alias("_mass"))
    running = ranking.global_running_sum(by_value, [F.col("total_revenue").desc()], "_mass", "_cum")
    grand = F.lit(running.agg(F.sum("_mass")).first()[0])
    joined = totals.join(running.select("total_revenue", "_cum"), "total_revenue")
    n = F.col("_cum").cast("decimal(38,2)") * F.lit(100)
    d = grand.cast("decimal(38,2)")
    # compare n/d with the thresholds exactly: n <= a*d
    cls = (F.when(n <= d * F.lit(a).cast("decimal(10,4)"), "A")
           .when(n <= d * F.lit(b).cast("decimal(10,4)"), "B").otherwise("C"))
    classified = joined.select("product_id", "total_revenue",
                               round_ratio(n, d).alias("cumulative_pct"), cls.alias("abc_class"))
    return top_k(classified, [F.col("total_revenue").desc(), "product_id"], limit)


# ---------------------------------------------------------------- trends

def revenue_moving_avg(sales: DataFrame, rows: int = 7, limit: int | None = None) -> DataFrame:
    """Daily chain revenue with the mean of this and the previous ``rows - 1`` days that have sales.

    The window runs over one row per day, so its single ordered partition is
    bounded by the calendar length, not by the data volume.
    """
    daily = sales.groupBy("date_id").agg(F.sum("revenue").alias("daily_revenue"))
    w = Window.orderBy("date_id").rowsBetween(-(rows - 1), 0)
    averaged = daily.select("date_id", "daily_revenue",
                            round_ratio(F.sum("daily_revenue").over(w),
                                        F.count("daily_revenue").over(w)).alias("moving_avg_7day"))
    return top_k(averaged, ["date_id"], limit)


REVENUE_MOVING_AVG_SQL = f"""
WITH d AS (SELECT date_id, sum(revenue) AS daily_revenue FROM fact_sales GROUP BY 1),
w AS (SELECT date_id, daily_revenue,
             sum(daily_revenue) OVER (ORDER BY date_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s,
             count(daily_revenue) OVER (ORDER BY date_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n
      FROM d)
SELECT date_id, daily_revenue, {ratio('s', 'n')} AS moving_avg_7day FROM w
"""


def revenue_mom_growth(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly chain revenue and growth over the previous month that has sales."""
    per_day = sales.groupBy("date_id").agg(F.sum("revenue").alias("r"))
    monthly = (per_day.join(dates.select("date_id", "year", "month"), "date_id")
               .groupBy("year", "month").agg(money(F.sum("r")).alias("monthly_revenue")))
    w = Window.orderBy("year", "month")
    prev = F.lag("monthly_revenue").over(w)
    return (monthly.withColumn("prev_month_revenue", prev)
            .select("year", "month", "monthly_revenue", "prev_month_revenue",
                    round_ratio((F.col("monthly_revenue") - F.col("prev_month_revenue")) * F.lit(100),
                                F.col("prev_month_revenue")).alias("mom_growth_pct")))


REVENUE_MOM_GROWTH_SQL = f"""
WITH m AS (SELECT d.year, d.month, sum(s.revenue) AS monthly_revenue
           FROM fact_sales s JOIN dim_date d ON s.date_id = d.date_id GROUP BY 1, 2),
l AS (SELECT year, month, monthly_revenue, lag(monthly_revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM m)
SELECT year, month, monthly_revenue, prev_month_revenue,
       {ratio('(monthly_revenue - prev_month_revenue) * 100', 'prev_month_revenue')} AS mom_growth_pct
FROM l
"""


def store_running_revenue(sales: DataFrame, store_id: int = 1, limit: int | None = None) -> DataFrame:
    """Running total of one store's daily revenue over its whole history (no yearly reset)."""
    daily = (sales.where(F.col("store_id") == F.lit(store_id))
             .groupBy("store_id", "date_id").agg(F.sum("revenue").alias("daily_revenue")))
    w = Window.partitionBy("store_id").orderBy("date_id").rangeBetween(Window.unboundedPreceding, 0)
    running = daily.select("store_id", "date_id", "daily_revenue",
                           money(F.sum("daily_revenue").over(w)).alias("cumulative_revenue"))
    return top_k(running, ["date_id"], limit)


STORE_RUNNING_REVENUE_SQL = """
WITH d AS (SELECT store_id, date_id, sum(revenue) AS daily_revenue FROM fact_sales WHERE store_id = 1 GROUP BY 1, 2)
SELECT store_id, date_id, daily_revenue,
       sum(daily_revenue) OVER (ORDER BY date_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM d
"""


def store_activity_cohort(sales: DataFrame, dates: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct selling days per store and month, beside the store's first sale date."""
    days = (sales.select("store_id", "date_id").distinct()
            .join(dates.select("date_id", "year", "month"), "date_id"))
    monthly = days.groupBy("store_id", "year", "month").agg(
        F.count(F.lit(1)).alias("active_days"), F.min("date_id").alias("_first"))
    w = Window.partitionBy("store_id")
    cohort = monthly.select("store_id", F.min("_first").over(w).alias("first_sale_date"),
                            "year", "month", "active_days")
    return top_k(cohort, ["store_id", "year", "month"], limit)


STORE_ACTIVITY_COHORT_SQL = """
WITH j AS (SELECT s.store_id, s.date_id, d.year, d.month FROM fact_sales s JOIN dim_date d ON s.date_id = d.date_id)
SELECT store_id, min(min(date_id)) OVER (PARTITION BY store_id) AS first_sale_date, year, month,
       count(DISTINCT date_id) AS active_days
FROM j GROUP BY store_id, year, month
"""


def seasonal_demand(sales: DataFrame, dates: DataFrame, products: DataFrame, limit: int | None = None) -> DataFrame:
    """Units sold per calendar month and category, all years pooled."""
    per = sales.groupBy("date_id", "product_id").agg(F.sum("quantity_sold").alias("u"))
    demand = (per.join(dates.select("date_id", "month", "month_name"), "date_id")
              .join(products.select("product_id", "category"), "product_id")
              .groupBy("month", "month_name", "category")
              .agg(F.sum("u").cast("bigint").alias("total_units")))
    return top_k(demand, ["month", F.col("total_units").desc(), "category"], limit)


SEASONAL_DEMAND_SQL = """
SELECT d.month, d.month_name, p.category, CAST(sum(s.quantity_sold) AS BIGINT) AS total_units
FROM fact_sales s JOIN dim_date d ON s.date_id = d.date_id JOIN dim_product p ON s.product_id = p.product_id
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- period reports

def monthly_store_report(sales: DataFrame, stores: DataFrame, dates: DataFrame,
                         year: int = 2024, month: int = 11, limit: int | None = None) -> DataFrame:
    """One month's revenue, units and profit per store name (shared names summed)."""
    first = dt.date(year, month, 1)
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1))
    month_days = dates.where((F.col("year") == year) & (F.col("month") == month)).select("date_id")
    per_store = (sales.where(F.col("date_id").between(F.lit(first), F.lit(last)))
                 .join(month_days, "date_id", "left_semi")
                 .groupBy("store_id").agg(F.sum("revenue").alias("r"), F.sum("cost").alias("c"),
                                          F.sum("quantity_sold").alias("u")))
    report = (per_store.join(stores.select("store_id", "store_name"), "store_id")
              .groupBy("store_name")
              .agg(money(F.sum("r")).alias("monthly_revenue"), F.sum("u").cast("bigint").alias("monthly_units"),
                   money(F.sum("c")).alias("_cost"))
              .select("store_name", F.lit(year).alias("year"), F.lit(month).alias("month"),
                      "monthly_revenue", "monthly_units",
                      (F.col("monthly_revenue") - F.col("_cost")).alias("monthly_profit")))
    return top_k(report, [F.col("monthly_revenue").desc(), "store_name"], limit)


MONTHLY_STORE_REPORT_SQL = """
SELECT st.store_name, 2024 AS year, 11 AS month, sum(s.revenue) AS monthly_revenue,
       CAST(sum(s.quantity_sold) AS BIGINT) AS monthly_units, sum(s.revenue) - sum(s.cost) AS monthly_profit
FROM fact_sales s JOIN dim_store st ON s.store_id = st.store_id JOIN dim_date d ON s.date_id = d.date_id
WHERE d.year = 2024 AND d.month = 11
GROUP BY st.store_name
"""


def region_period_sales(sales: DataFrame, stores: DataFrame, start="2024-10-01", end="2024-11-30",
                        region: str = "North") -> DataFrame:
    """Line count and revenue of one region between two dates (both included).

    No row when nothing matches.  The date range reaches the Parquet scan.
    """
    per_store = (sales.where(F.col("date_id").between(F.lit(_as_date(start)), F.lit(_as_date(end))))
                 .groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r")))
    return (per_store.join(stores.where(F.col("region") == region).select("store_id", "region"), "store_id")
            .groupBy("region").agg(F.sum("n").cast("bigint").alias("transactions"),
                                   money(F.sum("r")).alias("total_revenue")))


REGION_PERIOD_SALES_SQL = """
SELECT st.region, count(*) AS transactions, sum(s.revenue) AS total_revenue
FROM fact_sales s JOIN dim_store st ON s.store_id = st.store_id
WHERE s.date_id BETWEEN DATE '2024-10-01' AND DATE '2024-11-30' AND st.region = 'North'
GROUP BY st.region
"""


def region_annual_revenue(sales: DataFrame, stores: DataFrame, dates: DataFrame,
                          years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Revenue per region and year for the chosen years (no growth figure)."""
    years = list(years)
    span = F.col("date_id").between(F.lit(dt.date(min(years), 1, 1)), F.lit(dt.date(max(years), 12, 31)))
    per = (sales.where(span)
           .join(dates.where(F.col("year").isin(years)).select("date_id", "year"), "date_id")
           .groupBy("store_id", "year").agg(F.sum("revenue").alias("r")))
    return (per.join(stores.select("store_id", "region"), "store_id")
            .groupBy("region", "year").agg(money(F.sum("r")).alias("annual_revenue")))


REGION_ANNUAL_REVENUE_SQL = """
SELECT st.region, d.year, sum(s.revenue) AS annual_revenue
FROM fact_sales s JOIN dim_store st ON s.store_id = st.store_id JOIN dim_date d ON s.date_id = d.date_id
WHERE d.year IN (2023, 2024)
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- pricing and mix

def price_spread(sales: DataFrame, limit: int | None = None) -> DataFrame:
    """Range of pre-discount unit prices per product, as an amount and a percentage of the lowest."""
    g = sales.groupBy("product_id").agg(F.min("unit_price").alias("min_price"),
                                        F.max("unit_price").alias("max_price"))
    spread = F.col("max_price") - F.col("min_price")
    spreads = g.select("product_id", "min_price", "max_price", spread.alias("price_spread"),
                       round_ratio(spread * F.lit(100), F.col("min_price")).alias("pct_variance"))
    return top_k(spreads, [F.col("pct_variance").desc(), "product_id"], limit)


PRICE_SPREAD_SQL = f"""
SELECT product_id, min(unit_price) AS min_price, max(unit_price) AS max_price,
       max(unit_price) - min(unit_price) AS price_spread,
       {ratio('(max(unit_price) - min(unit_price)) * 100', 'min(unit_price)')} AS pct_variance
FROM fact_sales GROUP BY product_id
"""


def discount_impact(sales: DataFrame) -> DataFrame:
    """Discounted against full-price lines: count, mean units and mean revenue."""
    kind = F.when(F.col("discount_pct") > 0, "Discounted").otherwise("Full Price")
    g = sales.groupBy(kind.alias("pricing_type")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity_sold").alias("u"),
        F.count("quantity_sold").alias("un"), F.sum("revenue").alias("r"), F.count("revenue").alias("rn"))
    return g.select("pricing_type", "transactions",
                    round_ratio(F.col("u"), F.col("un")).alias("avg_units_per_transaction"),
                    round_ratio(F.col("r"), F.col("rn")).alias("avg_revenue_per_transaction"))


DISCOUNT_IMPACT_SQL = f"""
SELECT CASE WHEN discount_pct > 0 THEN 'Discounted' ELSE 'Full Price' END AS pricing_type,
       count(*) AS transactions,
       {ratio('sum(quantity_sold)', 'count(quantity_sold)')} AS avg_units_per_transaction,
       {ratio('sum(revenue)', 'count(revenue)')} AS avg_revenue_per_transaction
FROM fact_sales GROUP BY 1
"""


def weekend_performance(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines, revenue and mean line revenue on weekends against weekdays."""
    per_day = sales.groupBy("date_id").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"),
                                           F.count("revenue").alias("rn"))
    g = (per_day.join(dates.select("date_id", "is_weekend"), "date_id")
         .groupBy("is_weekend").agg(F.sum("n").cast("bigint").alias("transactions"),
                                    money(F.sum("r")).alias("total_revenue"), F.sum("rn").alias("rn")))
    return g.select("is_weekend", "transactions", "total_revenue",
                    round_ratio(F.col("total_revenue"), F.col("rn")).alias("avg_transaction_value"))


WEEKEND_PERFORMANCE_SQL = f"""
SELECT d.is_weekend, count(*) AS transactions, sum(s.revenue) AS total_revenue,
       {ratio('sum(s.revenue)', 'count(s.revenue)')} AS avg_transaction_value
FROM fact_sales s JOIN dim_date d ON s.date_id = d.date_id GROUP BY 1
"""


def festive_performance(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue, lines and mean line value in the festive season against the rest.

    The mean divides by all lines, so lines with NULL revenue count.
    """
    per_day = sales.groupBy("date_id").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
    g = (per_day.join(dates.select("date_id", "is_festive_season"), "date_id")
         .groupBy("is_festive_season").agg(money(F.sum("r")).alias("total_revenue"),
                                           F.sum("n").cast("bigint").alias("transactions")))
    return g.select("is_festive_season", "total_revenue", "transactions",
                    round_ratio(F.col("total_revenue"), F.col("transactions")).alias("avg_transaction_value"))


FESTIVE_PERFORMANCE_SQL = f"""
SELECT d.is_festive_season, sum(s.revenue) AS total_revenue, count(*) AS transactions,
       {ratio('sum(s.revenue)', 'count(*)')} AS avg_transaction_value
FROM fact_sales s JOIN dim_date d ON s.date_id = d.date_id GROUP BY 1
"""


def top_margin_products(products: DataFrame, limit: int = 10) -> DataFrame:
    """The catalogue products with the highest list margin (a top-k report)."""
    return (products.orderBy(F.col("margin_pct").desc_nulls_last(), F.col("product_id").asc())
            .limit(limit).select("product_id", "product_name", "category", "margin_pct"))


TOP_MARGIN_PRODUCTS_SQL = """
SELECT product_id, product_name, category, margin_pct FROM dim_product
ORDER BY margin_pct DESC NULLS LAST, product_id ASC LIMIT 10
"""


def _product_revenue(sales: DataFrame, product_id: int) -> DataFrame:
    """Revenue of one product per known store that sells it; the product filter reaches the scan."""
    return (sales.where((F.col("product_id") == F.lit(product_id)) & F.col("store_id").isNotNull())
            .groupBy("product_id", "store_id").agg(F.sum("revenue").alias("revenue")))


def _pairs(per_store: DataFrame, within: list[str]) -> DataFrame:
    """Every two stores that agree in the columns ``within``, with their signed revenue difference."""
    a = per_store.select(*within, F.col("store_id").alias("store_a"), F.col("revenue").alias("revenue_a"))
    b = per_store.select(*within, F.col("store_id").alias("store_b"), F.col("revenue").alias("revenue_b"))
    return (a.join(b, within).where(F.col("store_a") < F.col("store_b"))
            .select(*within, "store_a", "store_b", "revenue_a", "revenue_b",
                    (F.col("revenue_a") - F.col("revenue_b")).alias("revenue_diff")))


def store_pair_revenue_gap(sales: DataFrame, product_id: int = 10) -> DataFrame:
    """Signed revenue difference between every pair of stores selling one product.

    The output grows with the square of those stores; ``store_revenue_position`` answers the
    same question with one row per store.
    """
    return _pairs(_product_revenue(sales, product_id), ["product_id"])


def store_pair_revenue_gap_by_region(sales: DataFrame, stores: DataFrame, product_id: int = 10) -> DataFrame:
    """Signed revenue difference of one product between every two stores of the same region."""
    per = _product_revenue(sales, product_id).join(stores.select("store_id", "region"), "store_id")
    return _pairs(per, ["region", "product_id"])


STORE_PAIR_REVENUE_GAP_BY_REGION_SQL = """
WITH t AS (SELECT st.region, s.product_id, s.store_id, sum(s.revenue) AS revenue
           FROM fact_sales s JOIN dim_store st ON s.store_id = st.store_id WHERE s.product_id = 10 GROUP BY 1, 2, 3)
SELECT a.region, a.product_id, a.store_id AS store_a, b.store_id AS store_b, a.revenue AS revenue_a,
       b.revenue AS revenue_b, a.revenue - b.revenue AS revenue_diff
FROM t a JOIN t b ON a.region = b.region AND a.store_id < b.store_id
"""


def store_revenue_position(sales: DataFrame, stores: DataFrame, product_id: int = 10) -> DataFrame:
    """Where each store stands in its region with one product: one row per store that sells it.

    ``region_mean`` is the mean revenue of the region's selling stores, ``revenue_gap`` the
    store's difference from it.  Stores whose revenue is unknown have no gap and do not count
    in the mean.
    """
    per = _product_revenue(sales, product_id).join(stores.select("store_id", "region"), "store_id")
    means = per.groupBy("region").agg((F.sum("revenue").cast("double") / F.count("revenue")).alias("region_mean"))
    return per.join(means, "region").select(
        "region", "product_id", "store_id", "revenue", F.round("region_mean", 2).alias("region_mean"),
        F.round(F.col("revenue").cast("double") - F.col("region_mean"), 2).alias("revenue_gap"))


STORE_PAIR_REVENUE_GAP_SQL = """
WITH t AS (SELECT product_id, store_id, sum(revenue) AS revenue FROM fact_sales
           WHERE product_id = 10 AND store_id IS NOT NULL GROUP BY 1, 2)
SELECT a.product_id, a.store_id AS store_a, b.store_id AS store_b, a.revenue AS revenue_a,
       b.revenue AS revenue_b, a.revenue - b.revenue AS revenue_diff
FROM t a JOIN t b ON a.product_id = b.product_id AND a.store_id < b.store_id
"""


# ---------------------------------------------------------------- scorecards

def store_performance(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Scorecard per store with sales: lines, units, revenue, cost, profit and margin %."""
    per = sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("quantity_sold").cast("bigint").alias("total_units_sold"),
        F.sum("revenue").alias("total_revenue"), F.sum("cost").alias("total_cost"))
    profit = F.col("total_revenue") - F.col("total_cost")
    return (per.join(stores.select("store_id", "store_name", "region", "store_type"), "store_id")
            .select("store_id", "store_name", "region", "store_type", "total_transactions",
                    "total_units_sold", "total_revenue", "total_cost", profit.alias("gross_profit"),
                    round_ratio(profit * F.lit(100), F.col("total_revenue")).alias("gross_margin_pct")))


STORE_PERFORMANCE_SQL = f"""
WITH a AS (SELECT store_id, count(*) AS total_transactions, CAST(sum(quantity_sold) AS BIGINT) AS total_units_sold,
                  sum(revenue) AS total_revenue, sum(cost) AS total_cost FROM fact_sales GROUP BY store_id)
SELECT a.store_id, st.store_name, st.region, st.store_type, total_transactions, total_units_sold,
       total_revenue, total_cost, total_revenue - total_cost AS gross_profit,
       {ratio('(total_revenue - total_cost) * 100', 'total_revenue')} AS gross_margin_pct
FROM a JOIN dim_store st ON a.store_id = st.store_id
"""


def product_profitability(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Realised units, revenue, profit, mean discount (3 places) and margin % per product."""
    per = sales.groupBy("product_id").agg(
        F.sum("quantity_sold").cast("bigint").alias("total_units_sold"),
        F.sum("revenue").alias("total_revenue"), F.sum("cost").alias("_cost"),
        F.sum("discount_pct").alias("_ds"), F.count("discount_pct").alias("_dn"))
    profit = F.col("total_revenue") - F.col("_cost")
    return (per.join(products.select("product_id", "product_name", "category"), "product_id")
            .select("product_id", "product_name", "category", "total_units_sold", "total_revenue",
                    profit.alias("gross_profit"),
                    round_ratio(F.col("_ds"), F.col("_dn"), 3).alias("avg_discount_pct"),
                    round_ratio(profit * F.lit(100), F.col("total_revenue")).alias("margin_pct")))


PRODUCT_PROFITABILITY_SQL = f"""
WITH a AS (SELECT product_id, CAST(sum(quantity_sold) AS BIGINT) AS total_units_sold, sum(revenue) AS total_revenue,
                  sum(cost) AS c, sum(discount_pct) AS ds, count(discount_pct) AS dn
           FROM fact_sales GROUP BY product_id)
SELECT a.product_id, p.product_name, p.category, total_units_sold, total_revenue, total_revenue - c AS gross_profit,
       {ratio('ds', 'dn', 3)} AS avg_discount_pct, {ratio('(total_revenue - c) * 100', 'total_revenue')} AS margin_pct
FROM a JOIN dim_product p ON a.product_id = p.product_id
"""


def store_type_profitability(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, profit and margin % per store format, counting only stores with sales."""
    per = sales.groupBy("store_id").agg(F.sum("revenue").alias("r"), F.sum("cost").alias("c"))
    g = (per.join(stores.select("store_id", "store_type"), "store_id")
         .groupBy("store_type").agg(F.count(F.lit(1)).alias("num_stores"),
                                    money(F.sum("r")).alias("total_revenue"), money(F.sum("c")).alias("_c")))
    profit = F.col("total_revenue") - F.col("_c")
    return g.select("store_type", "num_stores", "total_revenue", profit.alias("total_profit"),
                    round_ratio(profit * F.lit(100), F.col("total_revenue")).alias("margin_pct"))


STORE_TYPE_PROFITABILITY_SQL = f"""
SELECT st.store_type, count(DISTINCT s.store_id) AS num_stores, sum(s.revenue) AS total_revenue,
       sum(s.revenue) - sum(s.cost) AS total_profit,
       {ratio('(sum(s.revenue) - sum(s.cost)) * 100', 'sum(s.revenue)')} AS margin_pct
FROM fact_sales s JOIN dim_store st ON s.store_id = st.store_id GROUP BY 1
"""


# ---------------------------------------------------------------- months after their close

def revenue_restatement(sales: DataFrame) -> DataFrame:
    """How far each store's monthly revenue moved after the month was closed.

    A month closes at 00:00 UTC of the next one.  A line's version counts at the close of its
    own month if it had landed and no later one had, and now if none has since.
    """
    month = F.trunc("date_id", "month")
    close = F.unix_date(F.add_months(month, 1)) * F.lit(86_400_000_000)
    landed = F.unix_micros("recorded_at")
    replaced = F.lead(landed).over(Window.partitionBy("transaction_id").orderBy("recorded_at"))
    lines = sales.select("store_id", "revenue", month.alias("month"), ((landed < close) & F.coalesce(replaced >= close, F.lit(True))).alias("at_close"),
                         replaced.isNull().alias("now")).where("at_close OR now")

    def total(which: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(which), F.col("revenue"))), F.lit(0)).cast("decimal(28,2)")

    sums = lines.groupBy("store_id", "month").agg(total("at_close").alias("revenue_at_close"), total("now").alias("revenue_now"))
    return sums.select("store_id", F.year("month").alias("year"), F.month("month").alias("month"), "revenue_at_close", "revenue_now",
                       (F.col("revenue_now") - F.col("revenue_at_close")).cast("decimal(29,2)").alias("restatement"))


REVENUE_RESTATEMENT_SQL = """
WITH f AS (SELECT DISTINCT *, date_trunc('month', date_id)::DATE AS m FROM fact_sales),
closes AS (SELECT DISTINCT m, (m + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS closed FROM f),
c AS (SELECT f.*, closes.m AS closing FROM f JOIN closes ON f.recorded_at < closed
      QUALIFY row_number() OVER (PARTITION BY closes.m, transaction_id ORDER BY recorded_at DESC) = 1),
n AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1),
b AS (SELECT store_id, m, revenue AS at_close, NULL AS now FROM c WHERE closing = m UNION ALL SELECT store_id, m, NULL, revenue FROM n)
SELECT store_id, CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month, CAST(coalesce(sum(at_close), 0) AS DECIMAL(28,2)) AS revenue_at_close,
       CAST(coalesce(sum(now), 0) AS DECIMAL(28,2)) AS revenue_now,
       CAST(coalesce(sum(now), 0) - coalesce(sum(at_close), 0) AS DECIMAL(29,2)) AS restatement
FROM b GROUP BY store_id, m
"""
