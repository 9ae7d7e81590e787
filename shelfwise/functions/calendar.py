"""Calendar dimension and date sequences, generated on executors from a range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Seasonal flags of the calendar, by month number.
FESTIVE_MONTHS = (10, 11)
SUMMER_MONTHS = (4, 5, 6)
BACK_TO_SCHOOL_MONTHS = (6, 7)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_sequence(spark: SparkSession, start="2025-01-01", days: int = 30) -> DataFrame:
    """``days`` consecutive dates from ``start`` (column generated_date)."""
    first = _as_date(start)
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("generated_date"))


def calendar_attributes(d: Column) -> list[Column]:
    """The dim_date attribute columns derived from a date column, in table order.

    Full English month and day names; weekend is Saturday and Sunday; festive
    is October-November, summer April-June, back to school June-July.
    """
    month = F.month(d)
    return [F.dayofmonth(d).alias("day"), month.alias("month"), F.date_format(d, "MMMM").alias("month_name"),
            F.quarter(d).alias("quarter"), F.year(d).alias("year"), F.date_format(d, "EEEE").alias("day_of_week"),
            (F.weekday(d) >= 5).alias("is_weekend"), month.isin(*FESTIVE_MONTHS).alias("is_festive_season"),
            month.isin(*SUMMER_MONTHS).alias("is_summer"),
            month.isin(*BACK_TO_SCHOOL_MONTHS).alias("is_back_to_school")]


CALENDAR_ATTRIBUTES = ("day", "month", "month_name", "quarter", "year", "day_of_week", "is_weekend",
                       "is_festive_season", "is_summer", "is_back_to_school")


def calendar_dim(spark: SparkSession, start="2023-01-01", end="2025-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with the dim_date columns."""
    first, last = _as_date(start), _as_date(end)
    days = date_sequence(spark, first, (last - first).days + 1).withColumnRenamed("generated_date", "date_id")
    return days.select("date_id", *calendar_attributes(F.col("date_id")))
