"""Hard negatives: rows of other labels that an anchor takes almost for its own.

Rows lie in an inverted multi-index: each half of a vector belongs to the nearest entry of
its half's codebook, and the two entries name a cell.  An anchor's product with a half is at
most its product with the entry plus its length times the entry's radius, the largest
distance of a half from its entry.  A heap visits the cells by the sum of both bounds,
highest first, and stops when no unvisited cell can change the anchor's result, so results
are exact whatever the codebooks are; they only decide how early a search stops.

The codebooks are fitted on at most FITTING_ROWS rows.  All rows are indexed, in segments of
about SEGMENT_ROWS, and each block of anchors meets each segment once: no task holds more
than one segment and one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import settle

#: Rows that the codebooks are fitted on, at most: the first in an order by hashed id.
FITTING_ROWS = 4096
#: Entries of each half's codebook.
ENTRIES = 4
SEGMENT_ROWS = 16384
BLOCK_ANCHORS = 2048
#: Largest size of a scaled component, so that products of 256 components fit 64 bits.
LARGEST = 2 ** 27


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int32).reshape(len(vectors), -1).astype(np.float64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products as integers: by floating point while it can hold them."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2 ** 53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def _nearest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book ** 2).sum(1) - 2 * points @ book.T, axis=1)


def fit_codebook(points: np.ndarray, entries: int = ENTRIES, steps: int = 10) -> np.ndarray:
    """Means of groups of near points, started from evenly spaced rows."""
    book = points[np.linspace(0, len(points) - 1, entries).astype(int)].copy()
    for _ in range(steps):
        group = _nearest(points, book)
        for k in np.unique(group):
            book[k] = points[group == k].mean(0)
    return book


def _visits(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of entries by the sum of their bounds, highest first."""
    one, two = np.argsort(-first), np.argsort(-second)
    heap, met = [(-first[one[0]] - second[two[0]], 0, 0)], {(0, 0)}
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, one[i], two[j]
        for at in ((i + 1, j), (i, j + 1)):
            if at not in met and at[0] < len(one) and at[1] < len(two):
                met.add(at)
                heappush(heap, (-first[one[at[0]]] - second[two[at[1]]], *at))


class _Segment:
    """The rows of one segment by cell, with the products that a block of anchors needed so far."""

    def __init__(self, rows: pd.DataFrame, anchors: pd.DataFrame, books: list[np.ndarray]) -> None:
        vectors, self.anchors = _matrix(rows["vector"]), _matrix(anchors["anchor_vector"])
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        half, bounds, entry = len(books[0][0]), [], []
        for part, book in zip((slice(0, half), slice(half, None)), books):
            entry.append(_nearest(vectors[:, part], book))
            radius = np.full(len(book), -np.inf)  # no rows: never visited
            np.maximum.at(radius, entry[-1], np.sqrt(((vectors[:, part] - book[entry[-1]]) ** 2).sum(1)))
            length = np.sqrt((self.anchors[:, part] ** 2).sum(1))[:, None]
            bounds.append(np.where(np.isfinite(radius), self.anchors[:, part] @ book.T + length * np.where(np.isfinite(radius), radius, 0), -np.inf))
        self.bounds, self.vectors = bounds, vectors
        order = np.argsort(entry[0] * len(books[1]) + entry[1], kind="stable")
        cells = np.split(order, np.searchsorted((entry[0] * len(books[1]) + entry[1])[order], np.arange(1, len(books[0]) * len(books[1]))))
        self.cells = {(i, j): cells[i * len(books[1]) + j] for i in range(len(books[0])) for j in range(len(books[1]))}
        self.known: dict[tuple[int, int], np.ndarray] = {}

    def cell(self, anchor: int, i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of a cell and their products with the anchor."""
        if (i, j) not in self.known:
            self.known[i, j] = _products(self.anchors, self.vectors[self.cells[i, j]])
        return self.cells[i, j], self.known[i, j][anchor]

    def search(self, anchor: int, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray], windows: list[tuple[int, int]], count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The first ``count`` wanted rows in each window of scores, as rows and scores."""
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        least, visited, check = min(low for low, _ in windows), 0, 1
        for bound, i, j in _visits(self.bounds[0][anchor], self.bounds[1][anchor]):
            above = bound + 1e-6 * abs(bound) + 1  # no row of this or a later cell scores higher
            if above < least:
                break
            if visited == check:
                check *= 2
                if all(self._settled(scores, window, count, above) for window in windows):
                    break
            found, products = self.cell(anchor, i, j)
            kept = np.flatnonzero((products >= least) & wanted(found, products))
            rows, scores, visited = np.append(rows, found[kept]), np.append(scores, products[kept]), visited + 1
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:count]]
            yield rows[inside], scores[inside]

    @staticmethod
    def _settled(scores: np.ndarray, window: tuple[int, int], count: int, above: float) -> bool:
        inside = scores[(scores >= window[0]) & (scores <= window[1])]
        return above < window[0] or (len(inside) >= count and np.partition(inside, -count)[-count] > above)


def _positive_search(books: list[np.ndarray], count: int) -> Callable:
    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            segment, everything = _Segment(rows, anchors, books), [(-2 ** 63, 2 ** 63 - 1)]
            for k, (anchor, label) in enumerate(zip(anchors["anchor"], anchors["anchor_label"])):
                own = lambda at, _: (segment.labels[at] == label) & (segment.ids[at] != anchor)
                found += [(anchor, segment.ids[r], s) for at, scores in segment.search(k, own, everything, count) for r, s in zip(at, scores)]
        return pd.DataFrame(found, columns=["anchor", "positive", "positive_score"]).astype("int64")
    return search


def _negative_search(books: list[np.ndarray], count: int, lowest: int, highest: int) -> Callable:
    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            segment = _Segment(rows, anchors, books)
            for k, (anchor, label, positives) in enumerate(zip(anchors["anchor"], anchors["anchor_label"], anchors["positives"])):
                windows = [(-(-lowest * int(p["positive_score"]) // 100), highest * int(p["positive_score"]) // 100) for p in positives]
                others = lambda at, _: segment.labels[at] != label
                for p, (at, scores) in zip(positives, segment.search(k, others, windows, count)):
                    found += [(anchor, p["positive"], segment.ids[r], p["positive_score"], s) for r, s in zip(at, scores)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]).astype("int64")
    return search


def _first(found: DataFrame, by: list[str], score: str, row: str, count: int) -> DataFrame:
    """The first rows of each group: highest score, then smallest id."""
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), row))).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
                   scale: int = 256, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other
    labels that score between ``lowest`` and ``highest`` percent of it:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component counts as ``floor(scale x)``, a score is the inner product; equal scores are
    ordered by id.  ``is_anchor`` is a condition on the rows.  Rows without a label, or with a
    NULL, not finite or (scaled) beyond LARGEST component, take no part; short vectors go on
    with zeros.  Ids are integers and should differ: rows that share an id are all compared,
    but never with an anchor of that id as its positive.
    """
    parts = F.transform(F.col(f"`{vector}`").cast("array<double>"), lambda x: F.floor(scale * x))
    known = F.forall(F.col(f"`{vector}`").cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST))
    clean = rows.where(F.col(f"`{label}`").isNotNull() & F.coalesce(known, F.lit(False))).select(
        F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), parts.alias("parts"), is_anchor.alias("is_anchor"))
    count, size = clean.agg(F.count(F.lit(1)), F.max(F.size("parts"))).first()
    size = max(2, size or 0)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            full = np.zeros((len(batch), size), np.int32)
            for row, values in zip(full, batch["parts"]):
                row[:len(values)] = values
            yield batch[["id", "label", "is_anchor"]].assign(vector=[row.tobytes() for row in full])

    index = settle(clean.mapInPandas(packed, "id long, label long, is_anchor boolean, vector binary"))
    # columns of their own: both sides of the meetings below come from one table
    anchors = index.where("is_anchor").selectExpr("id AS anchor", "label AS anchor_label", "vector AS anchor_vector")
    segments, blocks = -(-count // SEGMENT_ROWS) or 1, -(-anchors.count() // BLOCK_ANCHORS) or 1
    sample = index.orderBy(F.xxhash64("id"), "id").limit(FITTING_ROWS).select("vector").toPandas()["vector"]
    sample = _matrix(sample) if len(sample) else np.zeros((1, size))
    books = [fit_codebook(half) for half in (sample[:, :size // 2], sample[:, size // 2:])]

    def dealt(table: DataFrame, row: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64(row), F.lit(parts))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    meeting = dealt(index.drop("is_anchor"), "id", "segment", segments, "block", blocks).groupBy("segment", "block")
    found = meeting.cogroup(dealt(anchors, "anchor", "block", blocks, "segment", segments).groupBy("segment", "block")).applyInPandas(
        _positive_search(books, positives), "anchor long, positive long, positive_score long")
    near = _first(found, ["anchor"], "positive_score", "positive", positives).groupBy("anchor").agg(
        F.collect_list(F.struct("positive", "positive_score")).alias("positives"))
    paired = settle(anchors.join(near, "anchor"))
    found = meeting.cogroup(dealt(paired, "anchor", "block", blocks, "segment", segments).groupBy("segment", "block")).applyInPandas(
        _negative_search(books, negatives, lowest, highest), "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
