"""Shared column expressions: exact rounding, guarded ratios, reorder arithmetic.

Reports round ratios *half away from zero*.  Rounding a double, or a decimal
quotient that Spark has already rounded to six places, can land on the wrong
side of a tie, so ratios here are rounded in integer arithmetic:

    round(n / d, p) = sign(n d) * ((2 |N| 10^p + |D|) div 2 |D|) / 10^p

where N and D are n and d scaled to whole numbers.  Every input is a decimal
of scale <= 3 or an integer, so scaling by 1000 makes it exact.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1000


def _whole(c: Column) -> Column:
    """A decimal or integer column scaled by 1000 to an exact DECIMAL(38,0)."""
    return (c.cast("decimal(38,3)") * F.lit(_SCALE)).cast("decimal(38,0)")


def _int_div(x: Column, y: Column) -> Column:
    """Floor of x / y for non-negative whole decimals, exact (y > 0)."""
    return ((x - x % y) / y).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to ``places``, as a double.

    NULL when either side is NULL or the divisor is 0.
    """
    n, d = _whole(num), _whole(den)
    scale = 10 ** places
    q = _int_div(F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, sign * q.cast("double") / F.lit(float(scale)))


def round_half_away(value: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero (decimal HALF_UP)."""
    return F.round(value, places)


def safe_fraction(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the divisor is 0 or NULL (spreadsheet style)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def reorder_quantity(stock: Column, level: Column, lead_days: Column, safety: float | str = "0.2",
                     cover_days: int = 7) -> Column:
    """max(0, round(level / cover_days * lead_days + safety * level - stock)).

    Rounded half away from zero to a whole number, computed exactly; NULL when
    any input is NULL.  ``safety`` is a decimal fraction given as text or float.
    """
    s = Fraction(str(safety))
    a, b = s.numerator, s.denominator
    # (level*lead/cover + a/b*level - stock) = num / (cover*b)
    num = (level.cast("decimal(38,0)") * lead_days * F.lit(b)
           + level.cast("decimal(38,0)") * F.lit(cover_days * a)
           - stock.cast("decimal(38,0)") * F.lit(cover_days * b))
    den = cover_days * b
    q = _int_div(F.abs(num) * F.lit(2) + F.lit(den), F.lit(2 * den).cast("decimal(38,0)"))
    rounded = F.signum(num) * q
    value = F.when(rounded > 0, rounded).otherwise(F.lit(0))
    return F.when(stock.isNotNull() & level.isNotNull() & lead_days.isNotNull(),
                  value.cast("bigint"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def money(c: Column, precision: int = 28) -> Column:
    """Cast a money total back to DECIMAL(precision, 2)."""
    return c.cast(f"decimal({precision},2)")
