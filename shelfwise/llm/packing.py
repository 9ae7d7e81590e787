"""Packing token sequences into training windows by multiway differencing.

Documents are tokenised and ended with an end token.  A document longer than a window
fills windows of its own.  What remains, mostly whole documents, is spread over a group of
windows by the Karmarkar-Karp method: every document starts as a partition of its own whose
other windows are empty, and the two partitions with the largest imbalance are merged again
and again, the fullest window of one with the emptiest of the other.  The windows come out
nearly equal; one above the capacity hands what is too much to those below it, and their
number rises whenever all of them together can't hold the tokens.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfwise.llm.tokens import batch_encoder

WINDOW_TOKENS = 2048
END_TOKEN = 1
#: Windows filled together.
GROUP_WINDOWS = 32

#: Pieces handed over together.
ROWS_AT_ONCE = 2000

COLUMNS = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
PIECES = "doc_id {}, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` dealt over windows of nearly equal sums."""
    heap = []
    for i, size in enumerate(sizes):  # a partition: windows as (sum, linked list of indexes), fullest first
        heap.append((-size, i, [(size, (i, None, None))] + [(0, None)] * (windows - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = [(x + y, p if q is None else q if p is None else (None, p, q))
                  for (x, p), (y, q) in zip(a, reversed(b))]
        merged.sort(key=lambda window: -window[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], order, merged))
    out = []
    for _, linked in heap[0][2] if heap else []:
        members, stack = [], [linked] if linked else []
        while stack:
            i, p, q = stack.pop()
            if i is None:
                stack += [p, q]
            else:
                members.append(i)
        out.append(sorted(members))
    return out


def filled(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of ``(index, start, end)`` pieces that hold all ``sizes``, few of them cut."""
    windows = max(1, -(-sum(sizes) // capacity))
    dealt = [[(i, 0, sizes[i]) for i in members] for members in spread(sizes, windows)]
    loose: list[tuple[int, int, int]] = []
    for pieces in dealt:
        excess = sum(end - start for _, start, end in pieces) - capacity
        pieces.sort(key=lambda piece: piece[2] - piece[1])
        while excess > 0:
            i, start, end = pieces.pop()
            cut = max(start, end - excess)
            loose.append((i, cut, end))
            excess -= end - cut
            if cut > start:
                pieces.append((i, start, cut))
    for pieces in dealt:
        room = capacity - sum(end - start for _, start, end in pieces)
        while room > 0 and loose:
            i, start, end = loose.pop()
            cut = min(end, start + room)
            pieces.append((i, start, cut))
            room -= cut - start
            if cut < end:
                loose.append((i, cut, end))
    return [pieces for pieces in dealt if pieces]


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW_TOKENS,
         end_token: int = END_TOKEN) -> DataFrame:
    """Every token of every document, placed in sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is a vocabulary file or its folder
    (default: the folder in TOKENIZER_DIR).  A NULL or empty text is its end token alone.
    Returns one row per piece: ``start`` counts the document's tokens before it, ``ids``
    holds its token ids as little-endian 32-bit numbers, ``offset`` is its place in the
    sequence.  Tasks pack what they read, without a shuffle; only the last sequences of a
    task are filled with what remains there.
    """
    path = tokenizer or os.environ["TOKENIZER_DIR"]
    full = GROUP_WINDOWS * window
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = batch_encoder(path), TaskContext.get().partitionId() << 33
        end, rows = np.uint32(end_token).astype("<u4").tobytes(), []
        waiting: list[tuple] = []  # doc_id, ids, first token, token count
        tokens = 0

        def place() -> None:
            nonlocal sequence, waiting, tokens
            for pieces in filled([len(ids) // 4 for _, ids, _, _ in waiting], window):
                offset = 0
                for i, first, last in pieces:
                    doc, ids, start, total = waiting[i]
                    rows.append([doc, start + first, ids[4 * first:4 * last], total, sequence, offset])
                    offset += last - first
                sequence += 1
            waiting, tokens = [], 0

        def handed_over(kind: pa.DataType) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), kinds)], COLUMNS)
            rows.clear()
            return batch

        for batch in batches:
            names, texts = batch.columns
            for doc, ids in zip(names, encode(text.as_py() or "" for text in texts)):
                ids += end
                total, start = len(ids) // 4, 0
                while total - start >= window:
                    rows.append([doc.as_py(), start, ids[4 * start:4 * (start + window)], total, sequence, 0])
                    start, sequence = start + window, sequence + 1
                while start < total:
                    size = min(total - start, full - tokens)
                    waiting.append((doc.as_py(), ids[4 * start:4 * (start + size)], start, total))
                    start, tokens = start + size, tokens + size
                    if tokens == full:
                        place()
                if len(rows) >= ROWS_AT_ONCE:
                    yield handed_over(names.type)
        if waiting:
            place()
        if rows:
            yield handed_over(names.type)

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES.format(kind))
