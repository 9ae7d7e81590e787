"""A quality score by a factorisation machine.

A document is a sparse vector of hashed words, binned structure statistics of its text and
its recorded length.  The score is the logistic function of

    w0 + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

whose pairwise part is half of ``|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2``, so a document
costs time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots for hashed words; structure features follow them.
WORD_SLOTS = 4096
#: Rank of the interactions.
RANK = 4
#: Labelled documents used for fitting, at most: the first in an order by hashed id.
FITTING_ROWS = 8000
#: Steps of fitting, however many rows there are.
STEPS = 400
BATCH = 256
#: Documents with at least this score are taken for good.
KEPT_FROM = 0.3
RATE = 0.05
SHRINK = 1e-5

#: Bin edges of the structure statistics (shares of bytes or words, word length, words per line).
SHARES = (0.002, 0.01, 0.03, 0.08, 0.2, 0.4)
LENGTHS = (2, 4, 6, 8, 11, 15, 25)
STATISTICS = {"capitals": SHARES, "digits": SHARES, "marks": SHARES, "punctuation": SHARES, "repeats": (0.1, 0.25, 0.4, 0.55, 0.7, 0.85),
              "word_length": LENGTHS, "line_words": (1, 3, 6, 12, 25, 50), "words": (1, 5, 10, 20, 50, 200, 1000),
              "recorded_length": (1, 30, 100, 300, 1000, 3000, 10000, 100000)}
STARTS = WORD_SLOTS + np.cumsum([0] + [len(edges) + 1 for edges in STATISTICS.values()])
SIZE = int(STARTS[-1])

_KINDS = np.zeros(256, np.uint8)
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[ord(c) for c in "#*$%&|<>!=@^~_{}[]\\+/"]] = 3
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 4


def features(text: str | None, recorded_length: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of a document's non-zero features."""
    data = (text or "").encode("utf-8", "replace")
    words = data.lower().split()
    slots = np.array([crc32(w) for w in words], np.int64) % WORD_SLOTS
    counts = np.bincount(slots, minlength=WORD_SLOTS) if words else np.zeros(WORD_SLOTS)
    used = np.flatnonzero(counts)
    values = np.log1p(counts[used])
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=5) / max(1, len(data))
    known = recorded_length is not None and recorded_length == recorded_length
    measured = (*kinds[1:], 1 - len(set(words)) / max(1, len(words)), len(data) / max(1, len(words)),
                len(words) / (1 + data.count(b"\n")), len(words), recorded_length if known else 0)
    bins = [np.searchsorted(edges, value, side="right") for edges, value in zip(STATISTICS.values(), measured)]
    return (np.concatenate([used, STARTS[:-1] + bins]),
            np.concatenate([values / max(1e-9, np.sqrt((values ** 2).sum())), np.ones(len(bins))]))


@dataclass
class Machine:
    """Weights of a factorisation machine: offset, one weight and one vector per feature."""

    offset: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, slots: np.ndarray, values: np.ndarray) -> float:
        terms = self.vectors[slots] * values[:, None]
        return float(self.offset + self.weights[slots] @ values + ((terms.sum(axis=0) ** 2).sum() - (terms ** 2).sum()) / 2)


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> Machine:
    """Fit by mini-batches with per-weight step sizes; without rows every score is one half."""
    draw = np.random.default_rng(seed)
    theta = np.zeros((SIZE, RANK + 1))
    theta[:, 1:] = draw.normal(0, 0.01, (SIZE, RANK))
    seen, offset = np.full_like(theta, 1e-8), 0.0
    order = np.empty(0, int)
    for _ in range(STEPS if rows else 0):
        if not len(order):
            order = draw.permutation(len(rows))
        chosen, order = order[:BATCH], order[BATCH:]
        batch = [rows[i] for i in chosen]
        slots, x = np.concatenate([r[0] for r in batch]), np.concatenate([r[1] for r in batch])[:, None]
        sizes = np.array([len(r[0]) for r in batch])
        starts = np.cumsum(sizes) - sizes
        terms = theta[slots] * x
        sums = np.add.reduceat(terms, starts)
        squares = np.add.reduceat(terms[:, 1:] ** 2, starts)
        margin = offset + sums[:, 0] + ((sums[:, 1:] ** 2) - squares).sum(axis=1) / 2
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]
        pull = np.repeat(error, sizes)[:, None] * x / len(batch)
        step = np.hstack([pull, pull * (np.repeat(sums[:, 1:], sizes, axis=0) - terms[:, 1:])])
        slope = np.stack([np.bincount(slots, step[:, k], SIZE) for k in range(RANK + 1)], axis=1) + SHRINK * theta
        seen += slope ** 2
        theta -= RATE * slope / np.sqrt(seen)
        offset -= RATE * error.mean()
    return Machine(offset, theta[:, 0].copy(), theta[:, 1:].copy())


def _fit(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["doc_id", "quality"])
    machine = fit_machine([features(t, n) for t, n in zip(frame["text"], frame["n_chars"])],
                          frame["quality"].to_numpy(float))
    return pd.DataFrame({"offset": [machine.offset], "weights": [machine.weights.tobytes()],
                         "vectors": [machine.vectors.tobytes()]})


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept out of fitting, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, fitting_rows: int = FITTING_ROWS) -> Machine:
    """Learn what ``labels.quality`` marks (1 good, 0 bad) from documents that are not held out.

    Fits on at most ``fitting_rows`` labelled documents; rows without a label or an id
    are left out.  Only the weights come back to the driver.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))) \
        .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fitting_rows)
    rows = docs.select("doc_id", "text", "n_chars").join(F.broadcast(marked), "doc_id")  # bounded by fitting_rows
    fitted = rows.withColumn("all", F.lit("all")).groupBy("all").applyInPandas(_fit, "offset double, weights binary, vectors binary").first()
    if fitted is None:
        return fit_machine([], np.empty(0))
    return Machine(fitted["offset"], np.frombuffer(fitted["weights"]), np.frombuffer(fitted["vectors"]).reshape(SIZE, RANK))


def _scores(machine: Machine, parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, lengths in parts:
        margins = np.array([machine.margin(*features(t, n)) for t, n in zip(texts, lengths)], float)
        yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))


def with_quality_score(docs: DataFrame, machine: Machine, name: str = "score") -> DataFrame:
    """Add the score of every document, from 0 (bad) to 1 (good).

    ``docs`` needs ``text`` and ``n_chars``, both may be NULL; nothing else enters the score.
    """

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        yield from _scores(machine, parts)

    return docs.withColumn(name, score("text", "n_chars"))
