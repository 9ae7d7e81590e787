"""Data-quality checks over the star: key audit, shapes, NULLs, repeats, outliers.

Checks report; they never drop rows from any other result.  Counts are
single-pass aggregates (``count_if`` per column) so a check over the whole
fact costs one scan.  Exact quartiles use the distributed histogram in
:func:`shelfwise.functions.ranking.exact_quantiles` rather than an aggregate
that holds every value in one task; the approximate variant uses
``percentile_approx`` sketches that merge across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import CALENDAR_ATTRIBUTES, calendar_attributes
from shelfwise.functions.measures import round_ratio, utc_date
from shelfwise.functions.ranking import exact_quantiles
from shelfwise.functions.sqltext import ratio
from shelfwise.operators.model import (DATE_ATTRS, ENRICHED_COLUMNS, PRODUCT_ATTRS,
                                       SALES_ENRICHED_SQL, STORE_ATTRS, in_known_stores, reorder_levels)
from shelfwise.session import checkpoint_root
from shelfwise.sources.star import Star

PRIMARY_KEYS = (("dim_date", "date_id"), ("dim_supplier", "supplier_id"), ("dim_product", "product_id"),
                ("dim_store", "store_id"), ("fact_sales", "transaction_id"), ("fact_inventory", "inventory_id"))
FOREIGN_KEYS = (("dim_product", "supplier_id", "dim_supplier", "supplier_id"),
                ("fact_sales", "date_id", "dim_date", "date_id"),
                ("fact_sales", "store_id", "dim_store", "store_id"),
                ("fact_sales", "product_id", "dim_product", "product_id"),
                ("fact_inventory", "date_id", "dim_date", "date_id"),
                ("fact_inventory", "store_id", "dim_store", "store_id"),
                ("fact_inventory", "product_id", "dim_product", "product_id"),
                ("fact_inventory", "supplier_id", "dim_supplier", "supplier_id"))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key plus n - 1 for every key value held by n rows (one row, one column)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    extra = F.when(F.col(key).isNull(), F.col("_n")).otherwise(F.col("_n") - F.lit(1))
    return per_key.agg(F.coalesce(F.sum(extra), F.lit(0)).cast("bigint").alias("violations"))


def orphan_count(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL foreign key is absent from the parent key (one row).

    The child is first reduced to one row per distinct key value, so the anti
    join meets a few thousand values, not the fact.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    missing = values.join(parent.select(F.col(key).alias(column)), column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))


def key_audit(star: Star) -> DataFrame:
    """Violations of the six primary and eight foreign keys, one row per constraint."""
    parts = []
    for table, key in PRIMARY_KEYS:
        parts.append(key_violations(star.table(table), key).select(
            F.lit(table).alias("table_name"), F.lit(f"pk_{table}").alias("constraint_name"), "violations"))
    for table, column, parent, key in FOREIGN_KEYS:
        parts.append(orphan_count(star.table(table), column, star.table(parent), key).select(
            F.lit(table).alias("table_name"), F.lit(f"fk_{table}_{column}").alias("constraint_name"),
            "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pk_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'pk_{table}' AS constraint_name, "
            f"CAST(count(*) - count(DISTINCT {key}) AS BIGINT) AS violations FROM {table}")


def _fk_sql(table: str, column: str, parent: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'fk_{table}_{column}' AS constraint_name, "
            f"CAST(count(*) AS BIGINT) AS violations FROM {table} c WHERE c.{column} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})")


KEY_AUDIT_SQL = "\nUNION ALL\n".join([_pk_sql(t, k) for t, k in PRIMARY_KEYS]
                                     + [_fk_sql(*f) for f in FOREIGN_KEYS])


def enriched_profile(star: Star) -> DataFrame:
    """One row profiling ``sales_enriched``: row count, NULLs per column, non-positive values.

    Counted per store over lines joined to the fixed-size product and calendar
    tables, then summed over the stores that exist, so the fact is never
    shuffled to meet the store table.  Columns: ``_rows``, ``null_<column>``
    for the 20 columns, ``nonpos_quantity_sold`` and ``nonpos_revenue``.
    """
    lines = (star.sales.join(star.products.select("product_id", *PRODUCT_ATTRS), "product_id")
             .join(star.dates.select("date_id", *DATE_ATTRS), "date_id"))
    line_cols = [c for c in ENRICHED_COLUMNS if c not in STORE_ATTRS]
    part = lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in line_cols],
        F.count_if(F.col("quantity_sold") <= 0).alias("nonpos_quantity_sold"),
        F.count_if(F.col("revenue") <= 0).alias("nonpos_revenue"))
    joined = part.join(star.stores.select("store_id", *STORE_ATTRS), "store_id")
    sums = [F.coalesce(F.sum(f"null_{c}"), F.lit(0)).cast("bigint").alias(f"null_{c}") for c in line_cols]
    sums += [F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias(f"null_{c}")
             for c in STORE_ATTRS]
    return joined.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("_rows"), *sums,
                      *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("nonpos_quantity_sold", "nonpos_revenue")])


def table_shape(star: Star) -> DataFrame:
    """Row and column counts of the widened sales table and of the stock counts."""
    a = enriched_profile(star).select(F.lit("sales_enriched").alias("table_name"), F.col("_rows").alias("row_count"),
                                      F.lit(len(ENRICHED_COLUMNS)).alias("column_count"))
    b = star.inv.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("fact_inventory").alias("table_name"), "row_count", F.lit(len(star.inv.columns)).alias("column_count"))
    return a.unionByName(b)


def enriched_null_counts(star: Star) -> DataFrame:
    """NULL count per column of ``sales_enriched`` (only columns holding a NULL), from the profile."""
    profile = enriched_profile(star)
    stacked = profile.select(*[F.col(f"null_{c}").alias(c) for c in ENRICHED_COLUMNS]) \
        .unpivot([], list(ENRICHED_COLUMNS), "column_name", "null_count")
    return stacked.where(F.col("null_count") > 0)


def enriched_non_positive_counts(star: Star) -> DataFrame:
    """Non-positive quantity_sold and revenue values of ``sales_enriched``, from the profile."""
    profile = enriched_profile(star).select(F.col("nonpos_quantity_sold").alias("quantity_sold"),
                                            F.col("nonpos_revenue").alias("revenue"))
    return profile.unpivot([], ["quantity_sold", "revenue"], "column_name", "non_positive_count")


TABLE_SHAPE_SQL = f"""
SELECT 'sales_enriched' AS table_name, count(*) AS row_count, 20 AS column_count FROM ({SALES_ENRICHED_SQL})
UNION ALL SELECT 'fact_inventory', count(*), 8 FROM fact_inventory
"""


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count per column, listing only columns that hold a NULL (one scan).

    In floating-point columns NaN counts as missing too.
    """
    def missing(field):
        c = F.col(field.name)
        return c.isNull() | F.isnan(c) if field.dataType.typeName() in ("double", "float") else c.isNull()

    counts = df.agg(*[F.count_if(missing(f)).alias(f.name) for f in df.schema.fields])
    stacked = counts.unpivot([], df.columns, "column_name", "null_count")
    return stacked.where(F.col("null_count") > 0)


NULL_COUNTS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM w"
    for c in ENRICHED_COLUMNS) + ") WHERE null_count > 0"
NULL_COUNTS_SQL = f"WITH w AS ({SALES_ENRICHED_SQL})\n" + NULL_COUNTS_SQL


def duplicate_keys(df: DataFrame, keys=("transaction_id",)) -> DataFrame:
    """Rows beyond the first for each key value (NULL keys equal each other)."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.coalesce(F.sum(F.col("_n") - F.lit(1)), F.lit(0)).cast("bigint").alias("duplicate_count"))


def sales_duplicate_keys(star: Star) -> DataFrame:
    """Repeated transaction ids of the widened sales table; lines move once, to their id."""
    lines = (in_known_stores(star.sales, star.stores).join(star.products.select("product_id"), "product_id")
             .join(star.dates.select("date_id"), "date_id"))
    return duplicate_keys(lines)


DUPLICATE_KEYS_SQL = f"""
WITH w AS ({SALES_ENRICHED_SQL}), g AS (SELECT transaction_id, count(*) AS n FROM w GROUP BY 1)
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_count FROM g
"""


def iqr_fences(df: DataFrame, column: str = "revenue", k: float = 1.5, exact: bool = True, weight: str | None = None) -> dict:
    """q1, q3 and the k x IQR fences of a column, computed once (None without values)."""
    if exact:
        q = exact_quantiles(df, column, [0.25, 0.75], weight).select(F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    else:
        pct = F.percentile_approx(F.col(column).cast("double"), [0.25, 0.75], 10000)
        q = df.agg(pct.alias("_p")).select(F.col("_p")[0].alias("q1"), F.col("_p")[1].alias("q3"))
    row = q.first()
    q1, q3 = row["q1"], row["q3"]
    if q1 is None or q3 is None:
        return {"q1": None, "q3": None, "lower_bound": None, "upper_bound": None}
    return {"q1": q1, "q3": q3, "lower_bound": q1 - k * (q3 - q1), "upper_bound": q3 + k * (q3 - q1)}


def _outside(column: str, fences: dict):
    """Strictly outside the fences (never true without fences or for NULL)."""
    v = F.col(column).cast("double")
    lo, hi = (F.lit(fences[b]).cast("double") for b in ("lower_bound", "upper_bound"))
    return F.coalesce((v < lo) | (v > hi), F.lit(False))


def iqr_outlier_summary(df: DataFrame, column: str = "revenue", k: float = 1.5, exact: bool = True,
                        weight: str | None = None) -> DataFrame:
    """Quartiles, fences, and the count and share (of all rows, 1 place) of outliers.

    ``exact=False`` takes the quartiles from mergeable sketches instead.  ``weight`` names a
    column that says how many rows each one stands for (exact quartiles only).
    """
    fences = iqr_fences(df, column, k, exact, weight)
    times = F.lit(1) if weight is None else F.col(weight)
    counted = df.agg(F.coalesce(F.sum(F.when(_outside(column, fences), times)), F.lit(0)).cast("bigint").alias("outlier_count"),
                     F.coalesce(F.sum(times), F.lit(0)).cast("bigint").alias("_rows"))
    return counted.select(
        *[F.lit(fences[c]).cast("double").alias(c) for c in ("q1", "q3", "lower_bound", "upper_bound")],
        "outlier_count", round_ratio(F.col("outlier_count") * F.lit(100), F.col("_rows"), 1).alias("outlier_pct"))


def _revenue_counts(star: Star) -> DataFrame:
    """How many lines of the widened sales table have each revenue: ``revenue, lines``.

    Revenues are counted per store before they meet the store table.
    """
    checkpoint_root(star.sales.sparkSession)
    per_store = (star.sales.join(star.products.select("product_id"), "product_id").join(star.dates.select("date_id"), "date_id")
                 .groupBy("store_id", "revenue").agg(F.count(F.lit(1)).alias("lines")))
    return (per_store.join(star.stores.select("store_id"), "store_id")
            .groupBy("revenue").agg(F.sum("lines").alias("lines")).checkpoint())


def sales_outlier_summary(star: Star) -> DataFrame:
    """The revenue outliers of the widened sales table, from how often each revenue occurs.

    The counts serve the quartiles and the outliers alike, so the lines are read once.
    """
    return iqr_outlier_summary(_revenue_counts(star), weight="lines")


_FENCES_SQL = """
f AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM
      (SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q3 FROM w))
"""

IQR_OUTLIER_SUMMARY_SQL = f"""
WITH w AS ({SALES_ENRICHED_SQL}), {_FENCES_SQL},
c AS (SELECT count(*) FILTER (WHERE CAST(revenue AS DOUBLE) < f.lower_bound OR CAST(revenue AS DOUBLE) > f.upper_bound) AS outlier_count,
             count(*) AS n FROM w, f)
SELECT q1, q3, lower_bound, upper_bound, outlier_count, {ratio('outlier_count * 100', 'n', 1)} AS outlier_pct FROM f, c
"""


def iqr_outliers(df: DataFrame, column: str = "revenue", k: float = 1.5, exact: bool = True) -> DataFrame:
    """The rows whose value lies strictly outside the fences (reported, never dropped elsewhere)."""
    fences = iqr_fences(df, column, k, exact)
    return df.where(_outside(column, fences))


def sales_outliers(star: Star) -> DataFrame:
    """Revenue outliers of the widened sales table with their identifying columns.

    The fences come from counts per revenue; only lines outside them are joined to anything.
    """
    fences = iqr_fences(_revenue_counts(star), "revenue", weight="lines")
    lines = in_known_stores(star.sales.where(_outside("revenue", fences)), star.stores)
    return (lines.join(star.products.select("product_id", "category"), "product_id").join(star.dates.select("date_id"), "date_id")
            .select("transaction_id", "recorded_at", "store_id", "product_id", "category", "revenue"))


IQR_OUTLIERS_SQL = f"""
WITH w AS ({SALES_ENRICHED_SQL}), {_FENCES_SQL}
SELECT transaction_id, recorded_at, store_id, product_id, category, revenue FROM w, f
WHERE CAST(revenue AS DOUBLE) < f.lower_bound OR CAST(revenue AS DOUBLE) > f.upper_bound
"""


def non_positive_counts(df: DataFrame, columns=("quantity_sold", "revenue")) -> DataFrame:
    """Values <= 0 per column; NULL is not counted."""
    counts = df.agg(*[F.count_if(F.col(c) <= 0).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "non_positive_count")


NON_POSITIVE_COUNTS_SQL = f"""
WITH w AS ({SALES_ENRICHED_SQL})
SELECT 'quantity_sold' AS column_name, count(*) FILTER (WHERE quantity_sold <= 0) AS non_positive_count FROM w
UNION ALL SELECT 'revenue', count(*) FILTER (WHERE revenue <= 0) FROM w
"""


def discount_volume_corr(df: DataFrame, x: str = "discount_pct", y: str = "quantity_sold") -> DataFrame:
    """Pearson correlation over complete pairs; NULL with < 2 pairs or a constant column."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    # covariance over the product of standard deviations; a zero spread gives NULL, not an error
    stats = pairs.agg(F.covar_samp("x", "y").alias("cxy"), F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    r = F.try_divide(F.col("cxy"), F.sqrt(F.col("vx") * F.col("vy")))
    return stats.select(F.when((F.col("vx") > 0) & (F.col("vy") > 0), r).alias("correlation"))


def sales_discount_volume_corr(star: Star) -> DataFrame:
    """The same correlation over the widened sales table, from sums per store.

    Each store's sums are exact and meet the store table as one row, so no line is moved to
    its store.
    """
    # discounts in thousandths: all sums are whole numbers, and the scale does not matter
    x, y = (F.col("discount_pct") * 1000).cast("decimal(9,0)"), F.col("quantity_sold").cast("decimal(10,0)")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}
    lines = (star.sales.where(x.isNotNull() & y.isNotNull()).join(star.products.select("product_id"), "product_id")
             .join(star.dates.select("date_id"), "date_id"))
    per_store = lines.groupBy("store_id").agg(*[F.sum(v).cast("decimal(38,0)").alias(k) for k, v in terms.items()])
    sums = per_store.join(star.stores.select("store_id"), "store_id").agg(*[F.sum(k).alias(k) for k in terms])

    def spread(a: str, b: str) -> Column:
        return (F.col("n") * F.col(a + b) - F.col(a) * F.col(b)).cast("double")

    known = (F.col("n") >= 2) & (spread("x", "x") > 0) & (spread("y", "y") > 0)
    return sums.select(F.when(known, spread("x", "y") / F.sqrt(spread("x", "x")) / F.sqrt(spread("y", "y"))).alias("correlation"))


DISCOUNT_VOLUME_CORR_SQL = f"""
WITH w AS ({SALES_ENRICHED_SQL}),
p AS (SELECT CAST(discount_pct AS DOUBLE) AS x, CAST(quantity_sold AS DOUBLE) AS y FROM w
      WHERE discount_pct IS NOT NULL AND quantity_sold IS NOT NULL)
SELECT CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL ELSE corr(x, y) END AS correlation FROM p
"""


def sales_quality_report(star: Star) -> DataFrame:
    """All exploration checks as (check, subject, value) rows.

    Shapes, NULL counts and non-positive counts come from one per-store
    profile aggregate; repeated ids and revenue outliers need the lines.
    """
    entries = [("row_count", "sales_enriched", F.col("_rows")),
               ("column_count", "sales_enriched", F.lit(len(ENRICHED_COLUMNS)))]
    entries += [("null_count", c, F.col(f"null_{c}")) for c in ENRICHED_COLUMNS]
    entries += [("non_positive_count", c, F.col(f"nonpos_{c}")) for c in ("quantity_sold", "revenue")]
    cells = [F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"),
                      value.cast("bigint").alias("value")) for check, subject, value in entries]
    profile = (enriched_profile(star).select(F.explode(F.array(*cells)).alias("_e")).select("_e.*")
               .where((F.col("check") != "null_count") | (F.col("value") > 0)))
    inv = star.inv.agg(F.count(F.lit(1)).alias("n")).select(
        F.explode(F.array(
            F.struct(F.lit("row_count").alias("check"), F.lit("fact_inventory").alias("subject"),
                     F.col("n").alias("value")),
            F.struct(F.lit("column_count").alias("check"), F.lit("fact_inventory").alias("subject"),
                     F.lit(len(star.inv.columns)).cast("bigint").alias("value")))).alias("_e")).select("_e.*")
    dups = sales_duplicate_keys(star).select(F.lit("duplicate_keys").alias("check"),
                                       F.lit("transaction_id").alias("subject"),
                                       F.col("duplicate_count").alias("value"))
    outliers = sales_outlier_summary(star).select(F.lit("outlier_count").alias("check"),
                                                F.lit("revenue").alias("subject"),
                                                F.col("outlier_count").alias("value"))
    return profile.unionByName(inv).unionByName(dups).unionByName(outliers)


SALES_QUALITY_REPORT_SQL = f"""
SELECT 'row_count' AS "check", table_name AS subject, row_count AS value FROM ({TABLE_SHAPE_SQL})
UNION ALL SELECT 'column_count', table_name, column_count FROM ({TABLE_SHAPE_SQL})
UNION ALL SELECT 'null_count', column_name, null_count FROM ({NULL_COUNTS_SQL})
UNION ALL SELECT 'duplicate_keys', 'transaction_id', duplicate_count FROM ({DUPLICATE_KEYS_SQL})
UNION ALL SELECT 'outlier_count', 'revenue', outlier_count FROM ({IQR_OUTLIER_SUMMARY_SQL})
UNION ALL SELECT 'non_positive_count', column_name, non_positive_count FROM ({NON_POSITIVE_COUNTS_SQL})
"""


def late_arrivals_report(sales: DataFrame) -> DataFrame:
    """Per business day: lines, lines landed after that day (UTC) and the longest delay in days."""
    delay = F.datediff(utc_date(F.col("recorded_at")), F.col("date_id"))
    return sales.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > 0).alias("late_lines"),
        F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"))


LATE_ARRIVALS_REPORT_SQL = """
WITH d AS (SELECT date_id, CAST(timezone('UTC', recorded_at) AS DATE) - date_id AS delay FROM fact_sales)
SELECT date_id, count(*) AS lines, count(*) FILTER (WHERE delay > 0) AS late_lines,
       CAST(coalesce(max(delay) FILTER (WHERE delay > 0), 0) AS INTEGER) AS max_delay_days
FROM d GROUP BY date_id
"""


def approx_revenue_quartiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate q1, q3 and fences of line revenue from mergeable sketches.

    With ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    pct = F.percentile_approx(F.col("revenue").cast("double"), [0.25, 0.75], accuracy)
    q = sales.agg(pct.alias("_p")).select(F.col("_p")[0].alias("q1"), F.col("_p")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3", (F.col("q1") - F.lit(1.5) * iqr).alias("lower_bound"),
                    (F.col("q3") + F.lit(1.5) * iqr).alias("upper_bound"))


def approx_distinct_products_per_store(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products sold per store (HyperLogLog++, ~1% relative error)."""
    return sales.groupBy("store_id").agg(
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("distinct_products"))


# Validation rules for landed sales lines, in the order they are judged.
VALIDATION_RULES = ("missing_key", "unknown_store", "unknown_product", "unknown_date", "missing_revenue",
                    "non_positive_quantity", "revenue_mismatch")


def classify_lines(sales: DataFrame, stores: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Every sales line with ``reason``: the first failing validation rule, or NULL."""
    known_store = stores.select("store_id", F.lit(True).alias("_store_ok"))
    known_product = products.select("product_id", F.lit(True).alias("_product_ok"))
    known_date = dates.select("date_id", F.lit(True).alias("_date_ok"))
    rows = (sales.join(known_store, "store_id", "left").join(known_product, "product_id", "left")
            .join(known_date, "date_id", "left"))
    expected = F.round(F.col("quantity_sold") * F.col("unit_price") * (F.lit(1) - F.col("discount_pct")), 2)
    reason = (F.when(F.col("store_id").isNull() | F.col("product_id").isNull(), "missing_key")
              .when(F.col("_store_ok").isNull(), "unknown_store")
              .when(F.col("_product_ok").isNull(), "unknown_product")
              .when(F.col("_date_ok").isNull(), "unknown_date")
              .when(F.col("revenue").isNull(), "missing_revenue")
              .when(F.col("quantity_sold") <= 0, "non_positive_quantity")
              .when(F.col("discount_pct").isNotNull() & (F.col("revenue") != expected), "revenue_mismatch"))
    return rows.select(*sales.columns, reason.alias("reason"))


SALES_VALIDATION_QUARANTINE_SQL = """
WITH c AS (
  SELECT s.transaction_id, s.recorded_at,
    CASE WHEN s.store_id IS NULL OR s.product_id IS NULL THEN 'missing_key'
         WHEN NOT EXISTS (SELECT 1 FROM dim_store st WHERE st.store_id = s.store_id) THEN 'unknown_store'
         WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = s.product_id) THEN 'unknown_product'
         WHEN NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = s.date_id) THEN 'unknown_date'
         WHEN s.revenue IS NULL THEN 'missing_revenue'
         WHEN s.quantity_sold <= 0 THEN 'non_positive_quantity'
         WHEN s.discount_pct IS NOT NULL AND s.revenue <> round(s.quantity_sold * s.unit_price * (1 - s.discount_pct), 2)
              THEN 'revenue_mismatch' END AS reason
  FROM fact_sales s)
SELECT transaction_id, recorded_at, reason FROM c WHERE reason IS NOT NULL
"""


def calendar_audit(dates: DataFrame) -> DataFrame:
    """Calendar rows disagreeing with the calendar rules, per column, plus missing days.

    Each attribute is recomputed from date_id and compared NULL-safely; the
    ``missing_days`` row counts days between the first and last date that
    have no row, and ``repeated_days`` rows beyond the first per date.
    """
    expected = dict(zip(CALENDAR_ATTRIBUTES, calendar_attributes(F.col("date_id"))))
    checks = [F.count_if(~F.col(name).eqNullSafe(expected[name])).alias(name) for name in CALENDAR_ATTRIBUTES]
    span = F.datediff(F.max("date_id"), F.min("date_id")) + F.lit(1)
    counts = dates.agg(*checks, F.coalesce(span - F.count_distinct("date_id"), F.lit(0)).cast("bigint")
                       .alias("missing_days"),
                       (F.count("date_id") - F.count_distinct("date_id")).cast("bigint").alias("repeated_days"))
    names = [*CALENDAR_ATTRIBUTES, "missing_days", "repeated_days"]
    return counts.select(*[F.col(n).cast("bigint").alias(n) for n in names]) \
        .unpivot([], names, "column_name", "mismatches")


CALENDAR_AUDIT_SQL = """
WITH e AS (
  SELECT *, CAST(extract(day FROM date_id) AS INTEGER) AS e_day, CAST(extract(month FROM date_id) AS INTEGER) AS e_month,
         strftime(date_id, '%B') AS e_month_name, CAST(extract(quarter FROM date_id) AS INTEGER) AS e_quarter,
         CAST(extract(year FROM date_id) AS INTEGER) AS e_year, strftime(date_id, '%A') AS e_day_of_week,
         isodow(date_id) >= 6 AS e_is_weekend, extract(month FROM date_id) IN (10, 11) AS e_is_festive_season,
         extract(month FROM date_id) IN (4, 5, 6) AS e_is_summer, extract(month FROM date_id) IN (6, 7) AS e_is_back_to_school
  FROM dim_date)
SELECT column_name, CAST(mismatches AS BIGINT) AS mismatches FROM (
  SELECT count(*) FILTER (WHERE day IS DISTINCT FROM e_day) AS "day",
         count(*) FILTER (WHERE month IS DISTINCT FROM e_month) AS "month",
         count(*) FILTER (WHERE month_name IS DISTINCT FROM e_month_name) AS month_name,
         count(*) FILTER (WHERE quarter IS DISTINCT FROM e_quarter) AS quarter,
         count(*) FILTER (WHERE year IS DISTINCT FROM e_year) AS "year",
         count(*) FILTER (WHERE day_of_week IS DISTINCT FROM e_day_of_week) AS day_of_week,
         count(*) FILTER (WHERE is_weekend IS DISTINCT FROM e_is_weekend) AS is_weekend,
         count(*) FILTER (WHERE is_festive_season IS DISTINCT FROM e_is_festive_season) AS is_festive_season,
         count(*) FILTER (WHERE is_summer IS DISTINCT FROM e_is_summer) AS is_summer,
         count(*) FILTER (WHERE is_back_to_school IS DISTINCT FROM e_is_back_to_school) AS is_back_to_school,
         coalesce(max(date_id) - min(date_id) + 1 - count(DISTINCT date_id), 0) AS missing_days,
         count(date_id) - count(DISTINCT date_id) AS repeated_days
  FROM e) UNPIVOT (mismatches FOR column_name IN (
    "day", "month", month_name, quarter, "year", day_of_week, is_weekend, is_festive_season, is_summer,
    is_back_to_school, missing_days, repeated_days))
"""


def reorder_level_audit(inv: DataFrame, stores: DataFrame, base_demand: int = 3, cover_days: int = 7) -> DataFrame:
    """Per store: stock counts whose reorder level disagrees with the store's demand rule.

    The rule is level = cover_days x max(1, floor(base_demand x demand_multiplier)).
    Counts are taken per (store, level) first, so only a few rows per store
    meet the store table.  unknown_levels counts rows where the level or the
    multiplier is NULL.
    """
    per_level = inv.groupBy("store_id", "reorder_level").agg(F.count(F.lit(1)).alias("_n"))
    rule = reorder_levels(stores, base_demand, cover_days).select("store_id",
                                                                  F.col("reorder_level").alias("expected_level"))
    joined = per_level.join(rule, "store_id")
    known = F.col("reorder_level").isNotNull() & F.col("expected_level").isNotNull()
    return joined.groupBy("store_id", "expected_level").agg(
        F.sum("_n").cast("bigint").alias("snapshots"),
        F.coalesce(F.sum(F.when(known & (F.col("reorder_level") != F.col("expected_level")), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("mismatched_levels"),
        F.coalesce(F.sum(F.when(~known, F.col("_n"))), F.lit(0)).cast("bigint").alias("unknown_levels"))


REORDER_LEVEL_AUDIT_SQL = """
WITH r AS (SELECT store_id, CASE WHEN demand_multiplier IS NULL THEN NULL
                  ELSE 7 * greatest(1, CAST(floor(demand_multiplier * 3) AS INTEGER)) END AS expected_level FROM dim_store)
SELECT i.store_id, r.expected_level, count(*) AS snapshots,
       count(*) FILTER (WHERE i.reorder_level IS NOT NULL AND r.expected_level IS NOT NULL
                        AND i.reorder_level <> r.expected_level) AS mismatched_levels,
       count(*) FILTER (WHERE i.reorder_level IS NULL OR r.expected_level IS NULL) AS unknown_levels
FROM fact_inventory i JOIN r ON i.store_id = r.store_id
GROUP BY 1, 2
"""
