"""Places of pattern matches in a text, by DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.tables import let

_MARK = "\ue000"
#: Lengths are summed in blocks of this size, so that many matches in one text stay cheap.
_BLOCK = 128


def searchable(text: Column) -> Column:
    """The text to search: NULL is empty, and the private character that marks matches is replaced."""
    whole = F.coalesce(text, F.lit(""))
    return F.when(F.instr(whole, _MARK) > 0, F.translate(whole, _MARK, "\ue001")).otherwise(whole)


def _total(lengths: Column, start: Column, count: Column | int) -> Column:
    return F.aggregate(F.slice(lengths, start, count), F.lit(0), lambda total, n: total + n)


def match_spans(text: Column, pattern: str, confirmed: Callable[[Column], Column], context: int = 0) -> Column:
    """Confirmed matches from left to right without overlap: ``start, end, text, before``.

    ``text`` comes from ``searchable``.  Positions count characters from 0, ends are
    exclusive; ``before`` holds up to ``context`` characters between the previous match and
    this one.  A match that ``confirmed`` rejects is dropped and its characters are not
    searched again.
    """
    def place(parts: Column, lengths: Column, starts: Column, i: Column) -> Column:
        start = F.get(starts, (i / _BLOCK).cast("int")) + _total(lengths, i - i % _BLOCK + 1, i % _BLOCK)
        return F.struct(start.alias("start"), (start + F.get(lengths, i)).alias("end"), F.get(parts, i).alias("text"),
                        F.substring(F.get(parts, i - 1), -context, context).alias("before"))

    def located(parts: Column) -> Column:  # odd parts are matches, even ones lie between them
        odd = F.transform(F.sequence(F.lit(1), F.floor(F.size(parts) / 2).cast("int")), lambda i: 2 * i - 1)
        chosen = F.filter(odd, lambda i: F.coalesce(confirmed(F.get(parts, i)), F.lit(False)))
        blocks = F.sequence(F.lit(0), (F.size(parts) / _BLOCK).cast("int"))
        return let(F.transform(parts, F.length), lambda lengths: let(
            F.transform(blocks, lambda b: _total(lengths, b * _BLOCK + 1, _BLOCK)), lambda totals: let(
                F.transform(blocks, lambda b: _total(totals, F.lit(1), b)), lambda starts: F.transform(
                    chosen, lambda i: place(parts, lengths, starts, i)))))

    nothing = F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")
    marked = F.regexp_replace(text, f"({pattern})", f"{_MARK}$1{_MARK}")
    return let(F.split(marked, _MARK), lambda parts: F.when(F.size(parts) > 1, located(parts)).otherwise(nothing))
