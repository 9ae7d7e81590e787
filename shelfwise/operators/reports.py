"""Management report sheets for one quarter, as table operators.

The slice (store x category x month sums for one quarter) is the input of
every sheet.  Spreadsheet conventions apply: a zero divisor gives 0, margins
are fractions and nothing is rounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import money, safe_fraction
from shelfwise.operators.exploration import CATEGORY_SUMMARY_SQL, STORE_SUMMARY_SQL
from shelfwise.operators.model import SALES_ENRICHED_SQL, enriched_totals
from shelfwise.sources.star import Star

SLICE_KEYS = ["store_name", "region", "store_type", "category", "month_name", "month"]


def quarter_slice(star: Star, year: int = 2024, quarter: int = 4) -> DataFrame:
    """Revenue, cost, units and lines per store, category and month of one quarter.

    Stores sharing name, region and type are summed together.  The quarter's
    date range is applied to the fact scan as well as to the calendar.
    """
    months = [3 * quarter - 2, 3 * quarter - 1, 3 * quarter]
    start = dt.date(year, months[0], 1)
    end = dt.date(year + (quarter == 4), (months[-1] % 12) + 1, 1) - dt.timedelta(days=1)
    t = enriched_totals(star, SLICE_KEYS,
                        sales_filter=F.col("date_id").between(F.lit(start), F.lit(end)),
                        date_filter=(F.col("year") == year) & F.col("month").isin(months))
    return t.select(*SLICE_KEYS, "revenue", "cost", "units", F.col("lines").alias("transactions"))


QUARTER_SLICE_SQL = f"""
WITH w AS ({SALES_ENRICHED_SQL})
SELECT store_name, region, store_type, category, month_name, month, sum(revenue) AS revenue, sum(cost) AS cost,
       CAST(sum(quantity_sold) AS BIGINT) AS units, count(*) AS transactions
FROM w WHERE year = 2024 AND month IN (10, 11, 12)
GROUP BY 1, 2, 3, 4, 5, 6
"""


def _totals(g) -> list:
    return [money(F.sum("revenue")).alias("total_revenue"), money(F.sum("cost")).alias("total_cost"),
            F.sum("units").cast("bigint").alias("total_units"),
            F.sum("transactions").cast("bigint").alias("transactions")]


def regional_summary(slice_df: DataFrame) -> DataFrame:
    """Totals per region plus a ``TOTAL`` row (margin recomputed from the totals)."""
    g = slice_df.rollup("region").agg(*_totals(slice_df), F.grouping("region").alias("_total_row"))
    profit = F.col("total_revenue") - F.col("total_cost")
    return g.select(F.when(F.col("_total_row") == 1, F.lit("TOTAL")).otherwise(F.col("region")).alias("region"),
                    "total_revenue", "total_cost", profit.alias("gross_profit"),
                    safe_fraction(profit, F.col("total_revenue")).alias("margin"), "total_units", "transactions")


_RS = """
SELECT {label} AS region, sum(revenue) AS total_revenue, sum(cost) AS total_cost,
       sum(revenue) - sum(cost) AS gross_profit,
       coalesce(CAST(sum(revenue) - sum(cost) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0), 0) AS margin,
       CAST(sum(units) AS BIGINT) AS total_units, CAST(sum(transactions) AS BIGINT) AS transactions
FROM s {group}"""

REGIONAL_SUMMARY_SQL = (f"WITH s AS ({QUARTER_SLICE_SQL})\n"
                        + _RS.format(label="region", group="GROUP BY region")
                        + "\nUNION ALL" + _RS.format(label="'TOTAL'", group="HAVING count(*) > 0"))


def low_margin_regions(summary: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Flag regions (not the total row) whose margin is below ``threshold``."""
    return (summary.where(F.col("region") != "TOTAL")
            .select("region", "margin", (F.col("margin") < F.lit(threshold)).alias("is_low_margin")))


LOW_MARGIN_REGIONS_SQL = (f"WITH r AS ({REGIONAL_SUMMARY_SQL})\n"
                          "SELECT region, margin, margin < 0.15 AS is_low_margin FROM r WHERE region <> 'TOTAL'")


def category_profitability(slice_df: DataFrame) -> DataFrame:
    """Per category: revenue, cost, profit, margin, units and revenue per unit (0 on a zero divisor)."""
    g = slice_df.groupBy("category").agg(money(F.sum("revenue")).alias("total_revenue"),
                                         money(F.sum("cost")).alias("total_cost"),
                                         F.sum("units").cast("bigint").alias("units_sold"))
    profit = F.col("total_revenue") - F.col("total_cost")
    return g.select("category", "total_revenue", "total_cost", profit.alias("gross_profit"),
                    safe_fraction(profit, F.col("total_revenue")).alias("margin"), "units_sold",
                    safe_fraction(F.col("total_revenue"), F.col("units_sold")).alias("avg_revenue_per_unit"))


CATEGORY_PROFITABILITY_SQL = f"""
WITH s AS ({QUARTER_SLICE_SQL})
SELECT category, sum(revenue) AS total_revenue, sum(cost) AS total_cost, sum(revenue) - sum(cost) AS gross_profit,
       coalesce(CAST(sum(revenue) - sum(cost) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0), 0) AS margin,
       CAST(sum(units) AS BIGINT) AS units_sold,
       coalesce(CAST(sum(revenue) AS DOUBLE) / nullif(CAST(sum(units) AS DOUBLE), 0), 0) AS avg_revenue_per_unit
FROM s GROUP BY category
"""


def category_margin_scale(categories: DataFrame) -> DataFrame:
    """Each margin's position between the lowest (0) and highest (1); NULL if all are equal."""
    every = Window.partitionBy(F.lit(0))  # one row per category
    lo, span = F.min("margin").over(every), F.max("margin").over(every) - F.min("margin").over(every)
    return categories.select("category", "margin", F.when(span != 0, (F.col("margin") - lo) / span)
                             .alias("margin_scale"))


CATEGORY_MARGIN_SCALE_SQL = f"""
WITH c AS ({CATEGORY_PROFITABILITY_SQL}), b AS (SELECT min(margin) AS lo, max(margin) AS hi FROM c)
SELECT category, margin, CASE WHEN hi = lo THEN NULL ELSE (margin - lo) / (hi - lo) END AS margin_scale FROM c, b
"""


def executive_kpis(slice_df: DataFrame) -> DataFrame:
    """One row of headline figures; zeros for an empty slice.  Equals the ``TOTAL`` row."""
    g = slice_df.agg(money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("total_revenue"),
                     money(F.coalesce(F.sum("cost"), F.lit(0))).alias("_cost"),
                     F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_units"),
                     F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("total_transactions"))
    profit = F.col("total_revenue") - F.col("_cost")
    return g.select("total_revenue", profit.alias("total_gross_profit"),
                    safe_fraction(profit, F.col("total_revenue")).alias("overall_margin"),
                    "total_units", "total_transactions")


EXECUTIVE_KPIS_SQL = f"""
WITH s AS ({QUARTER_SLICE_SQL})
SELECT coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(revenue), 0) - coalesce(sum(cost), 0) AS total_gross_profit,
       coalesce(CAST(coalesce(sum(revenue), 0) - coalesce(sum(cost), 0) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0), 0) AS overall_margin,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS total_units, CAST(coalesce(sum(transactions), 0) AS BIGINT) AS total_transactions
FROM s
"""


def top_performers(slice_df: DataFrame) -> DataFrame:
    """The region and the category with the highest revenue (ties to the first name A-Z)."""
    totals = slice_df.groupingSets([["region"], ["category"]], "region", "category").agg(
        F.sum("revenue").alias("_r"), F.grouping("category").alias("_by_region"))

    def top(column: str, by_region: int) -> Column:
        # smallest (revenue missing, -revenue, name): highest revenue, ties to the first name A-Z
        key = F.struct(F.col("_r").isNull(), -F.col("_r"), F.col(column))
        return F.min_by(F.col(column), F.when(F.col("_by_region") == by_region, key))

    return totals.agg(top("region", 1).alias("top_region"), top("category", 0).alias("top_category"))


TOP_PERFORMERS_SQL = f"""
WITH s AS ({QUARTER_SLICE_SQL}),
r AS (SELECT region, sum(revenue) AS v FROM s GROUP BY 1),
c AS (SELECT category, sum(revenue) AS v FROM s GROUP BY 1)
SELECT (SELECT region FROM r ORDER BY v DESC NULLS LAST, region COLLATE "binary" LIMIT 1) AS top_region,
       (SELECT category FROM c ORDER BY v DESC NULLS LAST, category COLLATE "binary" LIMIT 1) AS top_category
"""


def reconcile_totals(left: DataFrame, right: DataFrame, measures: dict[str, tuple[str, str]],
                     tolerance: float = 1.0) -> DataFrame:
    """Compare totals of two summaries per measure, within ``tolerance``.

    ``measures`` maps a measure name to (left column, right column).  NULL
    sums count as 0.
    """
    names = list(measures)
    lt = left.agg(*[F.coalesce(F.sum(measures[m][0]), F.lit(0)).cast("double").alias(m) for m in names])
    rt = right.agg(*[F.coalesce(F.sum(measures[m][1]), F.lit(0)).cast("double").alias(m) for m in names])
    lu = lt.unpivot([], names, "measure", "left_value")
    ru = rt.unpivot([], names, "measure", "right_value")
    diff = F.col("left_value") - F.col("right_value")
    return (lu.join(ru, "measure", "full_outer")
            .select("measure", "left_value", "right_value", diff.alias("difference"),
                    (F.abs(diff) <= F.lit(tolerance)).alias("matches")))


RECONCILE_TOTALS_SQL = f"""
WITH l AS (SELECT coalesce(sum(total_revenue), 0) AS revenue, coalesce(sum(total_units), 0) AS units FROM ({STORE_SUMMARY_SQL})),
r AS (SELECT coalesce(sum(total_revenue), 0) AS revenue, coalesce(sum(total_units), 0) AS units FROM ({CATEGORY_SUMMARY_SQL}))
SELECT 'revenue' AS measure, CAST(l.revenue AS DOUBLE) AS left_value, CAST(r.revenue AS DOUBLE) AS right_value,
       CAST(l.revenue AS DOUBLE) - CAST(r.revenue AS DOUBLE) AS difference,
       abs(CAST(l.revenue AS DOUBLE) - CAST(r.revenue AS DOUBLE)) <= 1.0 AS matches FROM l, r
UNION ALL
SELECT 'units', CAST(l.units AS DOUBLE), CAST(r.units AS DOUBLE), CAST(l.units AS DOUBLE) - CAST(r.units AS DOUBLE),
       abs(CAST(l.units AS DOUBLE) - CAST(r.units AS DOUBLE)) <= 1.0 FROM l, r
"""
