"""Demand and stock over time: values at the time of a count, demand behind stockouts, lasting level shifts.

Counts and sales of one store and product are lined up by time in one sorted pass over
both (a union and a window), so neither is multiplied by the other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dedup import latest_per_key
from shelfwise.functions.sqltext import ratio

SHELF = ["store_id", "product_id"]


def dated_counts(inv: DataFrame) -> DataFrame:
    """The valid count of every store, product and date: the latest recorded, then the greatest id."""
    return latest_per_key(inv.select(*SHELF, "date_id", "recorded_at", "inventory_id", "stock_on_hand"),
                          [*SHELF, "date_id"], ["recorded_at", "inventory_id"])


def valid_lines(sales: DataFrame, *columns: str) -> DataFrame:
    """The latest landed version of every sales line."""
    return latest_per_key(sales.select("transaction_id", "recorded_at", *columns), ["transaction_id"], ["recorded_at"])


_COUNTS_SQL = """
cnt AS (SELECT store_id, product_id, date_id, stock_on_hand FROM fact_inventory
        QUALIFY row_number() OVER (PARTITION BY store_id, product_id, date_id ORDER BY recorded_at DESC, inventory_id DESC) = 1)
"""
_LINES_SQL = """
line AS (SELECT * FROM fact_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1)
"""


# ---------------------------------------------------------------- value at the time of a count

def stock_valuation(inv: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every stock count at the lower of unit cost and the price its product last sold for there by then.

    A price is the revenue per unit of the last valid line with units and known revenue, on
    or before the count's date.  If only one of cost and price is known, that one counts; the
    value is NULL if neither is, or the stock is unknown.  Counts of products missing from
    the catalogue are left out.
    """
    sold = valid_lines(sales, *SHELF, "date_id", "quantity_sold", "revenue").where("quantity_sold > 0 AND revenue IS NOT NULL")
    prices = sold.select(*SHELF, "date_id", F.lit(0).alias("is_count"), "recorded_at", "transaction_id",
                         F.round(F.col("revenue") / F.col("quantity_sold"), 2).cast("decimal(18,2)").alias("price"), F.lit(None).cast("int").alias("stock_on_hand"))
    counts = dated_counts(inv).select(*SHELF, "date_id", F.lit(1).alias("is_count"), "recorded_at", F.lit(None).cast("long").alias("transaction_id"),
                                      F.lit(None).cast("decimal(18,2)").alias("price"), "stock_on_hand")
    so_far = Window.partitionBy(*SHELF).orderBy("date_id", "is_count", "recorded_at", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    priced = prices.union(counts).withColumn("last_price", F.last("price", ignorenulls=True).over(so_far)).where("is_count = 1")
    value = F.col("stock_on_hand") * F.least("unit_cost", "last_price")
    return priced.join(products.select("product_id", "unit_cost"), "product_id").select(
        *SHELF, "date_id", "stock_on_hand", "unit_cost", "last_price", value.cast("decimal(38,2)").alias("stock_value"),
        (F.col("stock_on_hand") * F.col("unit_cost") - value).cast("decimal(38,2)").alias("write_down"))


STOCK_VALUATION_SQL = f"""
WITH {_COUNTS_SQL}, {_LINES_SQL},
sold AS (SELECT store_id, product_id, date_id, CAST({ratio('revenue', 'quantity_sold')} AS DECIMAL(18,2)) AS price FROM line
         WHERE quantity_sold > 0 AND revenue IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY store_id, product_id, date_id ORDER BY recorded_at DESC, transaction_id DESC) = 1),
v AS (SELECT cnt.*, p.unit_cost, sold.price AS last_price, least(p.unit_cost, sold.price) AS unit_value
      FROM cnt JOIN dim_product p ON cnt.product_id = p.product_id
      ASOF LEFT JOIN sold ON cnt.store_id = sold.store_id AND cnt.product_id = sold.product_id AND cnt.date_id >= sold.date_id)
SELECT store_id, product_id, date_id, stock_on_hand, unit_cost, last_price, CAST(stock_on_hand * unit_value AS DECIMAL(38,2)) AS stock_value,
       CAST(stock_on_hand * unit_cost - stock_on_hand * unit_value AS DECIMAL(38,2)) AS write_down FROM v
"""


# ---------------------------------------------------------------- demand behind stockouts

def observed_weeks(inv: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sold in the seven days up to each count, and whether the shelf was empty at its end.

    Counts of unknown stock or after the last day of sales are left out; net returns count as
    no sale.
    """
    last_day = sales.agg(F.max("date_id")).first()[0]
    units = (valid_lines(sales, *SHELF, "date_id", "quantity_sold").groupBy(*SHELF, "date_id").agg(F.sum("quantity_sold").alias("units"))
             .select(*SHELF, "date_id", "units", F.lit(None).cast("int").alias("stock_on_hand")))
    counts = dated_counts(inv).where(F.col("stock_on_hand").isNotNull() & (F.col("date_id") <= F.lit(last_day))).select(
        *SHELF, "date_id", F.lit(None).cast("long").alias("units"), "stock_on_hand")
    week = Window.partitionBy(*SHELF).orderBy(F.unix_date("date_id")).rangeBetween(-6, 0)
    sold = F.greatest(F.coalesce(F.sum("units").over(week), F.lit(0)), F.lit(0)).cast("long")
    return units.union(counts).withColumn("sold", sold).where(F.col("stock_on_hand").isNotNull()).select(
        *SHELF, "date_id", "sold", (F.col("stock_on_hand") <= 0).alias("is_stockout"))


def likeliest_demand(units: np.ndarray, weeks: np.ndarray, cut_short: list[np.ndarray]) -> np.ndarray:
    """Poisson means under which ``units`` in full ``weeks`` and at least the ``cut_short`` units are likeliest.

    At the likeliest mean m, units + sum(s / G(s, m)) = weeks x m, where G(s, m) is the
    probability of s or more over that of exactly s; the left side falls with m.
    """
    sizes = np.array([len(c) for c in cut_short])
    owner, sold = np.repeat(np.arange(len(sizes)), sizes), np.concatenate([*cut_short, []]).astype(float)
    low, high = units / weeks, (units + np.bincount(owner, sold, len(sizes))) / weeks
    for _ in range(60):
        mean = (low + high) / 2
        each, term, share = mean[owner], np.ones(len(sold)), np.ones(len(sold))
        after = 0
        with np.errstate(over="ignore"):
            while (term > 1e-17 * share).any():
                after += 1
                term = term * each / (sold + after)
                share = share + term
        too_low = units + np.bincount(owner, sold / share, len(sizes)) > weeks * mean
        low, high = np.where(too_low, mean, low), np.where(too_low, high, mean)
    return (low + high) / 2


def unconstrained_demand(inv: DataFrame, sales: DataFrame) -> DataFrame:
    """Weekly demand per store and product, with weeks that ended on an empty shelf as lower bounds.

    It is the mean of the Poisson distribution under which the observed weeks are likeliest:
    the plain average without stockouts, NULL if every week was one.
    """
    @F.pandas_udf("double")
    def fitted(units: pd.Series, weeks: pd.Series, cut_short: pd.Series) -> pd.Series:
        return pd.Series(likeliest_demand(units.to_numpy(float), weeks.to_numpy(float), list(cut_short)))

    full = ~F.col("is_stockout")
    found = observed_weeks(inv, sales).groupBy(*SHELF).agg(
        F.count(F.lit(1)).alias("weeks"), F.count_if("is_stockout").alias("stockout_weeks"), F.sum("sold").alias("units_sold"),
        F.coalesce(F.sum(F.when(full, F.col("sold"))), F.lit(0)).alias("full_units"), F.collect_list(F.when(~full, F.col("sold"))).alias("cut_short"))
    average, full_weeks = F.col("units_sold") / F.col("weeks"), F.col("weeks") - F.col("stockout_weeks")
    fit = found.where((F.col("stockout_weeks") > 0) & (full_weeks > 0)).withColumn("weekly_demand", F.greatest(fitted("full_units", full_weeks, "cut_short"), average))
    plain = found.where((F.col("stockout_weeks") == 0) | (full_weeks == 0)).withColumn("weekly_demand", F.when(F.col("stockout_weeks") == 0, average))
    return fit.union(plain).select(*SHELF, "weeks", "stockout_weeks", "units_sold", "weekly_demand")


# ---------------------------------------------------------------- lasting levels

def split_levels(shares: np.ndarray, shortest: int = 13) -> list[int]:
    """Starts of the periods that a series of weekly shares is best split into.

    Least is the sum of squared distances from the periods' means plus, per period, ln(n)
    times the mean squared step between neighbouring weeks.  Ties go to fewer periods, then
    to earlier starts.
    """
    n = len(shares)
    if n < 2 * shortest:
        return [0]
    centred = shares - shares.mean()
    cost = np.log(n) * np.mean(np.diff(shares) ** 2)
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred ** 2)])
    close = 1e-12 * squares[-1] + 1e-24  # sums this near are equal but for rounding
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * n
    for end in range(shortest, n + 1):
        starts = [s for s in range(end - shortest + 1) if best[s] is not None]
        at = np.array(starts)
        spread = squares[end] - squares[at] - (sums[end] - sums[at]) ** 2 / (end - at)
        total = np.array([best[s][0] for s in starts]) + spread + cost
        tied = [starts[k] for k in np.flatnonzero(total <= total.min() + close)]
        best[end] = (total.min(), min((best[s][1] + [s] for s in tied), key=lambda p: (len(p), p)))
    return best[n][1]


def demand_levels(sales: DataFrame, stores: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Periods in which a store's share of a category's weekly units kept one level.

    Shares of all stores' units take the season out.  Weeks (from Monday) without units in a
    category are left out; a store without lines in a week has a share of 0.  A series without
    lasting change gives one period.
    """
    weekly = (sales.join(products.select("product_id", "category"), "product_id").join(dates.select("date_id"), "date_id")
              .groupBy("store_id", "category", F.to_date(F.date_trunc("week", "date_id")).alias("week")).agg(F.sum("quantity_sold").alias("units"))
              .join(stores.select("store_id"), "store_id"))
    totals = weekly.groupBy("category", "week").agg(F.sum("units").alias("total"))
    series = weekly.select("store_id", "category").distinct().join(totals.where("total > 0"), "category").join(weekly, ["store_id", "category", "week"], "left")

    def periods(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("week", ignore_index=True)
        starts = split_levels(group["share"].to_numpy())
        ends = [*starts[1:], len(group)]
        return pd.DataFrame({"store_id": group["store_id"][0], "category": group["category"][0], "from_week": group["week"][starts].to_numpy(),
                             "to_week": group["week"][[e - 1 for e in ends]].to_numpy(), "weeks": [e - s for s, e in zip(starts, ends)],
                             "mean_share": [group["share"][s:e].mean() for s, e in zip(starts, ends)]})

    share = F.coalesce(F.col("units"), F.lit(0)).cast("double") / F.col("total").cast("double")
    return series.select("store_id", "category", "week", share.alias("share")).groupBy("store_id", "category").applyInPandas(
        periods, "store_id long, category string, from_week date, to_week date, weeks long, mean_share double")
