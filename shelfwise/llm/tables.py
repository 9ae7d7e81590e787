"""Small helpers shared by the corpus operators: lineage cuts, checked broadcasts, columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

#: Largest table, in rows of a few numbers, that is sent whole to every executor.
BROADCAST_ROWS = 500_000

#: What separates words for the whitespace-based operators.
SPACE = r"[\x20\x09-\x0D]+"


def settle(frame: DataFrame) -> DataFrame:
    """Compute a table once into the shared checkpoint folder and go on from there."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def small_or_shuffled(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A settled table of short rows, marked for broadcast only if counting shows it is small."""
    frame = settle(frame)
    return F.broadcast(frame) if frame.count() <= rows else frame


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Whitespace-separated words; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def unused_name(frame: DataFrame, name: str) -> str:
    """A column name that the table does not have yet, whatever it calls its own."""
    taken = {c.lower() for c in frame.columns}
    while f"_{name}" in taken:
        name = f"_{name}"
    return f"_{name}"


def row_key(*columns: str) -> Column:
    """A 64-bit name of a row by its content: equal rows share it and are treated alike."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])
