"""Daily revenue forecasting per series, with a holdout and MAPE scoring.

A series is daily revenue per key (a category, or a store and category);
days without sales stay missing.  Each series' last 90 days are held out.
The model is fitted per series on executors with ``groupBy(keys).applyInPandas``
(one group holds one series, bounded by the calendar length, so thousands of
series spread over the cluster):

    y(t) = g(t) * (1 + s(t))

g is a piecewise-linear trend with 25 changepoints over the first 80% of the
history (L2-penalised slope changes); s is a Fourier series of order 10 for
the 365.25-day year and order 3 for the week.  It is fitted by alternating
two ridge regressions on y scaled by its largest magnitude, and the 80% band
comes from the empirical quantiles of the training residuals.  Series too
short to fit get their training mean.

A weekday baseline (mean, minimum and maximum of training revenue per
weekday) is provided as the yardstick forecast.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-series fit runs in Python workers.  Pickling this module's functions
# by value ships the model code with each task, so workers need numpy and
# pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_COLUMNS = ("forecast_revenue", "forecast_lower", "forecast_upper")


# ---------------------------------------------------------------- series preparation

def daily_series(sales: DataFrame, products: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Daily revenue per series key (sales joined to products); missing days stay missing."""
    keys = list(keys)
    product_keys = [k for k in keys if k in products.columns and k != "product_id"]
    line_keys = [k for k in keys if k not in product_keys]
    lines = sales.select("product_id", "date_id", "revenue", *line_keys).join(products.select("product_id", *product_keys), "product_id")
    return lines.groupBy(*keys, "date_id").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


DAILY_SERIES_SQL = """
SELECT p.category, s.date_id, sum(s.revenue) AS revenue
FROM fact_sales s JOIN dim_product p ON s.product_id = p.product_id GROUP BY 1, 2
"""


def holdout_split(series: DataFrame, keys: Sequence[str] = ("category",), horizon: int = 90) -> DataFrame:
    """Per series: split_date = last date - ``horizon`` days; is_test marks dates after it."""
    w = Window.partitionBy(*keys)
    return (series.withColumn("split_date", F.date_sub(F.max("date_id").over(w), horizon))
            .withColumn("is_test", F.col("date_id") > F.col("split_date")))


HOLDOUT_SPLIT_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL})
SELECT category, date_id, revenue, split_date, date_id > split_date AS is_test
FROM (SELECT *, CAST(max(date_id) OVER (PARTITION BY category) - INTERVAL 90 DAY AS DATE) AS split_date FROM d)
"""


def forecast_frame(split: DataFrame, keys: Sequence[str] = ("category",), horizon: int = 90) -> DataFrame:
    """Dates a forecast covers: every training date plus ``horizon`` days after the last one."""
    keys = list(keys)
    train = split.where(~F.col("is_test")).select(*keys, "date_id")
    last = train.groupBy(*keys).agg(F.max("date_id").alias("_last"))
    future = last.select(*keys, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon)))
                         .alias("date_id"))
    return train.unionByName(future)


FORECAST_FRAME_SQL = f"""
WITH h AS ({HOLDOUT_SPLIT_SQL}), t AS (SELECT category, date_id FROM h WHERE NOT is_test),
l AS (SELECT category, max(date_id) AS last FROM t GROUP BY 1)
SELECT category, date_id FROM t
UNION ALL
SELECT category, CAST(last + INTERVAL (g) DAY AS DATE) FROM l, range(1, 91) r(g)
"""


# ---------------------------------------------------------------- the seasonal model

def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    x = 2.0 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.hstack([np.sin(x), np.cos(x)])


def _ridge(X: np.ndarray, y: np.ndarray, penalty: np.ndarray, w: np.ndarray | None = None) -> np.ndarray:
    if w is not None:
        X = X * w[:, None]
        y = y * w
    A = X.T @ X + np.diag(penalty)
    return np.linalg.solve(A, X.T @ y)


class SeasonalModel:
    """Trend x (1 + yearly + weekly) fitted by alternating ridge regressions."""

    def __init__(self, changepoints: int = 25, changepoint_range: float = 0.8, yearly_order: int = 10,
                 weekly_order: int = 3, rounds: int = 12, trend_penalty: float = 1.0,
                 season_penalty: float = 0.1, interval: float = 0.8, full_days: float = 365.25):
        self.changepoints = changepoints
        self.changepoint_range = changepoint_range
        self.yearly_order = yearly_order
        self.weekly_order = weekly_order
        self.rounds = rounds
        self.trend_penalty = trend_penalty
        self.season_penalty = season_penalty
        self.interval = interval
        self.full_days = full_days

    def _trend_basis(self, t: np.ndarray) -> np.ndarray:
        hinge = np.maximum(0.0, t[:, None] - self._cp[None, :])
        return np.hstack([np.ones((len(t), 1)), t[:, None], hinge])

    def _season_basis(self, days: np.ndarray) -> np.ndarray:
        return np.hstack([_fourier(days, 365.25, self.yearly_order), _fourier(days, 7.0, self.weekly_order)])

    def fit(self, days: np.ndarray, y: np.ndarray) -> "SeasonalModel":
        days = days.astype(float)
        self._t0 = days.min()
        self._span = max(days.max() - days.min(), self.full_days)
        self._scale = max(np.abs(y).max(), 1e-9)
        t = (days - self._t0) / self._span
        ys = y / self._scale
        n_cp = min(self.changepoints, max(len(days) - 2, 0))
        self._cp = (np.quantile(t[t <= self.changepoint_range], np.linspace(0, 1, n_cp + 2)[1:-1])
                    if n_cp else np.empty(0))
        A = self._trend_basis(t)
        S = self._season_basis(days)
        # the fewer days there are to learn from, the closer the fit stays to their mean
        caution = (self.full_days / len(days)) ** 2
        trend_pen = np.r_[1e-6, 1e-2 * caution, np.full(len(self._cp), self.trend_penalty * (1 + caution))]
        season_pen = np.full(S.shape[1], self.season_penalty * (1 + caution))
        beta = np.zeros(S.shape[1])
        theta = _ridge(A, ys, trend_pen)
        for _ in range(self.rounds):
            s = S @ beta
            theta = _ridge(A * (1.0 + s)[:, None], ys, trend_pen)
            g = A @ theta
            safe = np.where(np.abs(g) < 1e-6, 1e-6, g)
            beta = _ridge(S, ys / safe - 1.0, season_pen, w=np.abs(safe))
        self._theta, self._beta = theta, beta
        resid = y - self._predict(days)
        lo, hi = np.quantile(resid, [(1 - self.interval) / 2, 1 - (1 - self.interval) / 2])
        self._band = (min(lo, 0.0), max(hi, 0.0))
        return self

    def _predict(self, days: np.ndarray) -> np.ndarray:
        days = days.astype(float)
        t = (days - self._t0) / self._span
        return self._scale * (self._trend_basis(t) @ self._theta) * (1.0 + self._season_basis(days) @ self._beta)

    def predict(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        yhat = self._predict(days)
        return yhat, yhat + self._band[0], yhat + self._band[1]


# (trend penalty, season penalty) candidates, from flexible to nearly flat
PENALTY_GRID = ((1.0, 0.1), (1.0, 1.0), (10.0, 1.0), (10.0, 10.0), (100.0, 100.0), (1000.0, 1000.0))


def _ape(y: np.ndarray, yhat: np.ndarray) -> float:
    if not len(y):
        return 0.0
    nz = y != 0
    if nz.any():
        return float(np.mean(np.abs((y[nz] - yhat[nz]) / y[nz])))
    return float(np.mean(np.abs(y - yhat)))


def choose_penalties(days: np.ndarray, y: np.ndarray, validation_days: int = 90) -> tuple[float, float]:
    """Pick the penalties that forecast the last days of the training days best.

    ``validation_days`` are checked, or the last quarter of a shorter history.
    """
    cut = days.max() - min(validation_days, (days.max() - days.min()) // 4)
    fit_part, check_part = days <= cut, days > cut
    scores = []
    for trend_pen, season_pen in PENALTY_GRID:
        m = SeasonalModel(trend_penalty=trend_pen, season_penalty=season_pen).fit(days[fit_part], y[fit_part])
        scores.append(_ape(y[check_part], m.predict(days[check_part])[0]))
    return PENALTY_GRID[int(np.argmin(scores))]


def fit_and_predict(train_days: np.ndarray, y: np.ndarray, predict_days: np.ndarray, interval: float = 0.8):
    """Fit one series (days as integers) and predict ``predict_days``: (yhat, lower, upper).

    The penalties are chosen on the end of the training days, then the model
    is refitted on all of them.
    """
    trend_pen, season_pen = choose_penalties(train_days, y)
    model = SeasonalModel(trend_penalty=trend_pen, season_penalty=season_pen, interval=interval)
    return model.fit(train_days, y).predict(predict_days)


_EPOCH = np.datetime64("1970-01-01", "D")


def _to_days(dates: pd.Series) -> np.ndarray:
    return (pd.to_datetime(dates).values.astype("datetime64[D]") - _EPOCH).astype(np.int64)


def _forecast_schema(split: DataFrame, keys: Sequence[str]) -> T.StructType:
    fields = [T.StructField("date_id", T.DateType())]
    fields += [split.schema[k] for k in keys]
    fields += [T.StructField(c, T.DoubleType()) for c in FORECAST_COLUMNS]
    return T.StructType(fields)


def seasonal_forecast(split: DataFrame, keys: Sequence[str] = ("category",), horizon: int = 90,
                      interval: float = 0.8, predict: str = "frame") -> DataFrame:
    """Fit one model per series on its training rows and predict.

    ``predict='frame'`` gives the forecast frame (training dates plus
    ``horizon`` days after the last one), ``predict='coming'`` only those after the last
    one; ``predict='test'`` gives the held-out dates.  Columns: date_id, keys, forecast_revenue, forecast_lower,
    forecast_upper (lower <= forecast <= upper).
    """
    keys = list(keys)
    schema = _forecast_schema(split, keys)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[~pdf["is_test"]].sort_values("date_id")
        days = _to_days(train["date_id"])
        y = train["revenue"].astype(float).to_numpy()
        known = ~np.isnan(y)  # days of unknown revenue are predicted, not learned
        if not known.any():
            return pd.DataFrame(columns=schema.fieldNames())  # nothing to learn from: no forecast
        coming = np.arange(days.max() + 1, days.max() + horizon + 1)
        if predict == "frame":
            target = np.r_[days, coming]
        elif predict == "coming":
            target = coming
        else:
            target = np.sort(_to_days(pdf.loc[pdf["is_test"], "date_id"]))
        yhat, lo, hi = fit_and_predict(days[known], y[known], target, interval)
        out = pd.DataFrame({"date_id": (_EPOCH + target.astype("timedelta64[D]")).astype("datetime64[ns]")})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["forecast_revenue"], out["forecast_lower"], out["forecast_upper"] = yhat, lo, hi
        out["date_id"] = out["date_id"].dt.date
        return out[schema.fieldNames()]

    cols = [*keys, "date_id", F.col("revenue").cast("double").alias("revenue"), "is_test"]
    return split.select(*cols).groupBy(*keys).applyInPandas(fit_group, schema)


def future_forecast(series: DataFrame, keys: Sequence[str] = ("category",), days: int = 90,
                    interval: float = 0.8, predict: str = "frame") -> DataFrame:
    """Fit each series on all its days and forecast the ``days`` after its last one.

    Returns the fitted history and the future dates, like ``seasonal_forecast``.
    """
    return seasonal_forecast(holdout_split(series, keys, horizon=0), keys, days, interval, predict)


# ---------------------------------------------------------------- forecasts that add up

def store_series(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily revenue per known store from its first day to the last day of all: ``store_id, date_id, revenue``.

    A day without lines is 0; one whose revenues are all unknown is NULL.
    """
    daily = sales.groupBy("store_id", "date_id").agg(F.sum("revenue").alias("revenue")).join(stores.select("store_id"), "store_id")
    last = daily.agg(F.max("date_id")).first()[0]
    days = daily.groupBy("store_id").agg(F.min("date_id").alias("first")).select(
        "store_id", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("date_id"))
    return days.join(daily.withColumn("_has_lines", F.lit(True)), ["store_id", "date_id"], "left").select(
        "store_id", "date_id", F.when(F.col("_has_lines"), F.col("revenue")).otherwise(F.lit(0).cast("decimal(28,2)")).alias("revenue"))


def all_levels(forecasts: DataFrame, stores: DataFrame) -> DataFrame:
    """Store forecasts with those of their regions and the chain, which are the sums of their stores."""
    by_store = forecasts.join(stores.select("store_id", "region"), "store_id").select("region", "store_id", "date_id", "forecast_revenue")
    levels = by_store.groupingSets([[F.col("region"), F.col("store_id"), F.col("date_id")], [F.col("region"), F.col("date_id")], [F.col("date_id")]],
                                   "region", "store_id", "date_id").agg(F.sum("forecast_revenue").alias("forecast_revenue"), F.grouping_id().alias("_totals"))
    level = F.when(F.col("_totals") == 0, "store").when(F.col("_totals") == 2, "region").otherwise("chain")
    return levels.select(level.alias("level"), "region", "store_id", "date_id", "forecast_revenue")


# ---------------------------------------------------------------- baseline and scoring

def weekday_baseline(split: DataFrame, targets: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Baseline forecast on ``targets`` (keys, date_id): mean, min and max of training revenue per weekday."""
    keys = list(keys)
    stats = (split.where(~F.col("is_test")).withColumn("_dow", F.dayofweek("date_id"))
             .groupBy(*keys, "_dow").agg(
                 F.try_divide(F.sum("revenue").cast("double"), F.count("revenue").cast("double"))
                 .alias("forecast_revenue"),
                 F.min("revenue").cast("double").alias("forecast_lower"),
                 F.max("revenue").cast("double").alias("forecast_upper")))
    return (targets.withColumn("_dow", F.dayofweek("date_id")).join(stats, [*keys, "_dow"], "left")
            .select("date_id", *keys, *FORECAST_COLUMNS))


def forecast_mape(split: DataFrame, forecast: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """100 x mean |(y - yhat) / y| over test days with y != 0 and a forecast, 2 places.

    Every series gets a row; NULL when no day qualifies.
    """
    keys = list(keys)
    test = split.where(F.col("is_test")).select(*keys, "date_id", F.col("revenue").cast("double").alias("y"))
    scored = (test.join(forecast.select(*keys, "date_id", "forecast_revenue"), [*keys, "date_id"])
              .where((F.col("y") != 0) & F.col("forecast_revenue").isNotNull() & ~F.isnan("forecast_revenue"))
              .groupBy(*keys).agg(F.avg(F.abs((F.col("y") - F.col("forecast_revenue")) / F.col("y"))).alias("_m")))
    every = split.select(*keys).distinct()
    return every.join(scored, keys, "left").select(*keys, F.round(F.col("_m") * 100, 2).alias("mape"))


def forecast_mape_overall(scores: DataFrame) -> DataFrame:
    """Unweighted mean of the already rounded non-NULL scores, 2 places."""
    return scores.agg(F.round(F.avg("mape"), 2).alias("avg_mape"))


def actual_vs_forecast(series: DataFrame, forecast: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Actual daily revenue beside forecast and band: one row per (keys, date) in either."""
    keys = list(keys)
    return (series.select(*keys, "date_id", "revenue")
            .join(forecast.select(*keys, "date_id", *FORECAST_COLUMNS), [*keys, "date_id"], "full_outer")
            .select("date_id", *keys, "revenue", *FORECAST_COLUMNS))


def series_scores(split: DataFrame, forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series: held-out day count and MAPE of ``forecast`` over them."""
    keys = list(keys)
    days = split.groupBy(*keys).agg(F.count_if(F.col("is_test")).cast("bigint").alias("test_days"))
    return days.join(forecast_mape(split, forecast, keys), keys).select(*keys, "test_days", "mape")


def accuracy_by_segment(scores: DataFrame, stores: DataFrame) -> DataFrame:
    """Where the per-store forecasts struggle: accuracy by region and store format.

    ``scores`` holds (store_id, category, test_days, mape) per series.  One row
    per (region, store_type) of the stores with series: series, scored_series
    (non-NULL mape), mean_mape and median_mape over the scored ones, and the
    share of scored series with mape above 25.  The median is the
    nearest-rank value from a mergeable sketch (rank error at most 1/10000),
    since a segment may hold millions of series.
    """
    segs = scores.join(stores.select("store_id", "region", "store_type"), "store_id")
    return segs.groupBy("region", "store_type").agg(
        F.count(F.lit(1)).alias("series"),
        F.count("mape").alias("scored_series"),
        F.avg("mape").alias("mean_mape"),
        F.percentile_approx("mape", 0.5, 10000).alias("median_mape"),
        F.try_divide(F.count_if(F.col("mape") > 25).cast("double"), F.count("mape").cast("double"))
        .alias("share_above_25"))


_BASELINE_SQL = f"""
h AS ({HOLDOUT_SPLIT_SQL}),
st AS (SELECT category, dayofweek(date_id) AS dow, avg(CAST(revenue AS DOUBLE)) AS m,
              CAST(min(revenue) AS DOUBLE) AS lo, CAST(max(revenue) AS DOUBLE) AS hi
       FROM h WHERE NOT is_test GROUP BY 1, 2)
"""

FORECAST_MAPE_SQL = f"""
WITH {_BASELINE_SQL},
sc AS (SELECT h.category, avg(abs((CAST(h.revenue AS DOUBLE) - st.m) / CAST(h.revenue AS DOUBLE))) AS m
       FROM h JOIN st ON h.category = st.category AND dayofweek(h.date_id) = st.dow
       WHERE h.is_test AND h.revenue <> 0 AND st.m IS NOT NULL GROUP BY 1)
SELECT c.category, round(sc.m * 100, 2) AS mape
FROM (SELECT DISTINCT category FROM h) c LEFT JOIN sc ON c.category = sc.category
"""

FORECAST_MAPE_OVERALL_SQL = f"SELECT round(avg(mape), 2) AS avg_mape FROM ({FORECAST_MAPE_SQL})"

ACTUAL_VS_FORECAST_SQL = f"""
WITH {_BASELINE_SQL},
fr AS ({FORECAST_FRAME_SQL}),
fc AS (SELECT fr.category, fr.date_id, st.m, st.lo, st.hi FROM fr
       LEFT JOIN st ON fr.category = st.category AND dayofweek(fr.date_id) = st.dow),
d AS ({DAILY_SERIES_SQL})
SELECT coalesce(d.date_id, fc.date_id) AS date_id, coalesce(d.category, fc.category) AS category, d.revenue,
       fc.m AS forecast_revenue, fc.lo AS forecast_lower, fc.hi AS forecast_upper
FROM d FULL OUTER JOIN fc ON d.category = fc.category AND d.date_id = fc.date_id
"""
