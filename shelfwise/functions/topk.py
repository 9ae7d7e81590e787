"""Optional top-k views of ordered reports.

Reports return every row by default; a ``limit`` turns them into the familiar
"first N" view in the report's documented order (Spark plans this as a
distributed top-k, not a global sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column | str], limit: int | None) -> DataFrame:
    """``df`` unchanged when ``limit`` is None, else its first ``limit`` rows in ``order``."""
    if limit is None:
        return df
    return df.orderBy(*order).limit(limit)
