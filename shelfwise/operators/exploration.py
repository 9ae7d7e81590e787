"""Exploration summaries and marts over the widened sales table.

All of these are sums and counts, so they are computed with
:func:`shelfwise.operators.model.enriched_totals`: per-store partial sums of
the lines joined to the fixed-size dimensions, then a join of that aggregate
to the store table.  The result equals grouping ``sales_enriched`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import round_ratio
from shelfwise.functions.sqltext import ratio
from shelfwise.operators.model import SALES_ENRICHED_SQL, enriched_totals
from shelfwise.sources.star import Star

_W = f"WITH w AS ({SALES_ENRICHED_SQL})\n"


def revenue_by_category(star: Star) -> DataFrame:
    """Total revenue per product category (unrounded)."""
    return enriched_totals(star, ["category"]).select("category", "revenue")


REVENUE_BY_CATEGORY_SQL = _W + "SELECT category, sum(revenue) AS revenue FROM w GROUP BY 1"


def revenue_by_region(star: Star) -> DataFrame:
    """Total revenue per store region (unrounded)."""
    return enriched_totals(star, ["region"]).select("region", "revenue")


REVENUE_BY_REGION_SQL = _W + "SELECT region, sum(revenue) AS revenue FROM w GROUP BY 1"


def weekend_avg_revenue(star: Star) -> DataFrame:
    """Mean line revenue on weekend days against weekdays (2 places)."""
    t = enriched_totals(star, ["is_weekend"])
    return t.select("is_weekend", round_ratio(F.col("revenue"), F.col("revenue_n")).alias("avg_revenue"))


WEEKEND_AVG_REVENUE_SQL = _W + f"SELECT is_weekend, {ratio('sum(revenue)', 'count(revenue)')} AS avg_revenue FROM w GROUP BY 1"


def festive_revenue(star: Star) -> DataFrame:
    """Total revenue in the festive season against the rest of the year (a sum)."""
    return enriched_totals(star, ["is_festive_season"]).select("is_festive_season", "revenue")


FESTIVE_REVENUE_SQL = _W + "SELECT is_festive_season, sum(revenue) AS revenue FROM w GROUP BY 1"


def monthly_revenue_trend(star: Star) -> DataFrame:
    """Revenue per calendar month with a YYYY-MM label."""
    t = enriched_totals(star, ["year", "month"])
    return t.select("year", "month", "revenue",
                    F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("period"))


MONTHLY_REVENUE_TREND_SQL = _W + """
SELECT year, month, sum(revenue) AS revenue, printf('%04d-%02d', year, month) AS period FROM w GROUP BY 1, 2
"""


def daily_sales_mart(star: Star) -> DataFrame:
    """Revenue, units, cost and line count per day, store (with region) and category."""
    t = enriched_totals(star, ["date_id", "store_id", "region", "category"])
    return t.select("date_id", "store_id", "region", "category", F.col("revenue").alias("total_revenue"),
                    F.col("units").alias("total_units"), F.col("cost").alias("total_cost"),
                    F.col("lines").alias("transactions"))


DAILY_SALES_MART_SQL = _W + """
SELECT date_id, store_id, region, category, sum(revenue) AS total_revenue, CAST(sum(quantity_sold) AS BIGINT) AS total_units,
       sum(cost) AS total_cost, count(*) AS transactions
FROM w GROUP BY 1, 2, 3, 4
"""


def store_summary(star: Star) -> DataFrame:
    """Per store: revenue, profit (revenue - cost) and units over all time."""
    t = enriched_totals(star, ["store_id", "store_name", "region", "store_type"])
    return t.select("store_id", "store_name", "region", "store_type", F.col("revenue").alias("total_revenue"),
                    (F.col("revenue") - F.col("cost")).alias("total_profit"), F.col("units").alias("total_units"))


STORE_SUMMARY_SQL = _W + """
SELECT store_id, store_name, region, store_type, sum(revenue) AS total_revenue,
       sum(revenue) - sum(cost) AS total_profit, CAST(sum(quantity_sold) AS BIGINT) AS total_units
FROM w GROUP BY 1, 2, 3, 4
"""


def category_summary(star: Star) -> DataFrame:
    """Per category: revenue, units and the unweighted, unrounded mean discount."""
    t = enriched_totals(star, ["category"])
    avg = F.try_divide(F.col("discount_sum").cast("double"), F.col("discount_n").cast("double"))
    return t.select("category", F.col("revenue").alias("total_revenue"), F.col("units").alias("total_units"),
                    avg.alias("avg_discount"))


CATEGORY_SUMMARY_SQL = _W + """
SELECT category, sum(revenue) AS total_revenue, CAST(sum(quantity_sold) AS BIGINT) AS total_units,
       avg(CAST(discount_pct AS DOUBLE)) AS avg_discount
FROM w GROUP BY 1
"""
