"""Keeping the latest version of each keyed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Rows are packed as struct(order..., other columns...) and reduced with
    ``max``, a mergeable aggregate: repeats of a hot key are reduced map-side
    before the shuffle and no task collects a whole key group.  Rows tied on
    ``order`` are resolved by the remaining columns, so the pick is
    deterministic.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [*order, *rest]]).select(*cols)
