"""Building blocks for the reference SQL kept beside each query.

Each query module carries a DuckDB statement stating what the query returns,
used by the test suite as an independent check.  These helpers spell the same
exact rounding rules as :mod:`shelfwise.functions.measures` in SQL.
"""

from __future__ import annotations


def _whole(expr: str) -> str:
    return f"CAST(CAST(({expr}) AS DECIMAL(38,3)) * 1000 AS HUGEINT)"


def ratio(num: str, den: str, places: int = 2) -> str:
    """num / den rounded half away from zero, as DOUBLE; NULL on a zero divisor."""
    n, d = _whole(num), _whole(den)
    scale = 10 ** places
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({num}) IS NULL OR {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
        f" / {scale}.0 END)"
    )


def reorder_qty(stock: str, level: str, lead: str) -> str:
    """max(0, round(level/7*lead + 0.2*level - stock)) half away from zero, exact."""
    num = f"(CAST({level} AS HUGEINT) * {lead} * 5 + CAST({level} AS HUGEINT) * 7 - CAST({stock} AS HUGEINT) * 35)"
    return (
        f"(CASE WHEN {stock} IS NULL OR {level} IS NULL OR {lead} IS NULL THEN NULL ELSE "
        f"CAST(greatest(0, sign({num}) * ((2 * abs({num}) + 35) // 70)) AS BIGINT) END)"
    )
