"""Exact rounding and reorder arithmetic against Python's exact decimals."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from shelfwise.functions.calendar import date_sequence
from shelfwise.functions.measures import reorder_quantity, round_ratio


def exact_round(n: Decimal, d: Decimal, places: int):
    if d == 0:
        return None
    q = Fraction(n) / Fraction(d)
    sign = -1 if q < 0 else 1
    scaled = abs(q) * 10 ** places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return sign * whole / 10 ** places


def test_round_ratio_matches_exact_rounding(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(3000):
        n = Decimal(rng.randint(-10**9, 10**9)) / 100
        d = Decimal(rng.randint(-10**6, 10**6)) / 100
        pairs.append((n, d))
    # exact ties: n / d = k + 0.005 for d = 200
    pairs += [(Decimal(2 * k + 1), Decimal(200)) for k in range(-50, 50)]
    pairs += [(Decimal("1.00"), Decimal("0.00")), (Decimal("0.00"), Decimal("3.00"))]
    df = spark.createDataFrame(pairs, "n decimal(18,2), d decimal(18,2)")
    for places in (1, 2, 3):
        got = df.select("n", "d", round_ratio(F.col("n"), F.col("d"), places).alias("r")).collect()
        for row in got:
            want = exact_round(row["n"], row["d"], places)
            assert (row["r"] is None and want is None) or abs(row["r"] - want) < 1e-12, (row, want)


def test_reorder_quantity_matches_exact_rounding(spark):
    rows = [(s, lvl, lead) for s in range(0, 40, 3) for lvl in (7, 14, 21, 35) for lead in (3, 5, 7, 10, 14, 21)]
    df = spark.createDataFrame(rows + [(1, 7, None)], "stock int, level int, lead int")
    got = df.select("stock", "level", "lead",
                    reorder_quantity(F.col("stock"), F.col("level"), F.col("lead")).alias("q")).collect()
    for r in got:
        if r["lead"] is None:
            assert r["q"] is None
            continue
        x = Fraction(r["level"], 7) * r["lead"] + Fraction(1, 5) * r["level"] - r["stock"]
        exact = (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        want = max(0, int(exact))
        assert r["q"] == want, r


def test_date_sequence(spark):
    got = [r["generated_date"] for r in date_sequence(spark, "2025-01-01", 30).collect()]
    assert got == [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(30)]
