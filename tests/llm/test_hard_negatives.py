"""Hard negatives against a comparison of all rows in plain Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows, every):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for anchor, a, label in rows:
        if anchor % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in rows)
            for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
                fits = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
                result += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(result)


def invented(rng, count, size):
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(count):
        centre = rng.choice(centres)
        rows.append((i, [float(round(c + rng.gauss(0, 0.3), 2)) for c in centre], rng.randrange(3)))
    return rows


def mined(spark, rows, every):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("clash"))
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % every == 0).collect())


def test_equals_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SEGMENT_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    rows = [(i, [float(x) for x in spark_float(v)], label) for i, v, label in invented(random.Random(5), 600, 8)]
    rows += [(1000 + i, rows[3][1], i % 3) for i in range(60)]  # copies: many ties
    rows += [(2000, None, 1), (2050, [None] * 8, 1), (2100, [float("nan")] * 8, 1), (2150, [float("inf")] + [0.0] * 7, 1), (2200, rows[0][1], None), (2250, [0.0] * 8, 0)]
    assert mined(spark, rows, 5) == plain_negatives(rows, 5)


def spark_float(values):
    """Values as the 32-bit floats that the table holds."""
    import numpy as np
    return np.array(values, np.float32).tolist()


def test_few_rows_and_none(spark):
    assert mined(spark, [(0, [1.0, 0.0], 1)], 50) == []
    assert mined(spark, [(1, [1.0, 0.0], 1), (2, [0.6, 0.1], 2)], 50) == []
    two = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.5], 2), (3, [0.9], 2)]
    assert mined(spark, two, 50) == [(0, 1, 1, 3, 65536, 58880), (0, 1, 2, 2, 65536, 32768)]
    assert hard_negatives.hard_negatives(spark.createDataFrame(two, SCHEMA), F.col("vec_id") == 0).count() == 2  # reads no column
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(table, F.lit(True)).count() == 0


def test_clear_groups_stop_the_search_early():
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(1)
    centres = np.array([[900, 0, 0, 0], [0, 900, 0, 0], [0, 0, 900, 0], [0, 0, 0, 900]])
    points = (np.repeat(centres, 50, 0) + rng.integers(-5, 5, (200, 4))).astype(np.int32)
    rows = pd.DataFrame({"id": range(200), "label": 1, "vector": [p.tobytes() for p in points]})
    anchors = pd.DataFrame({"anchor": [0], "anchor_label": 1, "anchor_vector": rows["vector"][:1]})
    books = [hard_negatives.fit_codebook(points[:, part].astype(float)) for part in (slice(0, 2), slice(2, 4))]
    segment = hard_negatives._Segment(rows, anchors, books)
    list(segment.search(0, lambda at, _: segment.ids[at] != 0, [(-2 ** 63, 2 ** 63 - 1)], 5))
    assert sum(len(segment.cells[c]) for c in segment.known) < 200
