"""Removal of repeated passages by content-defined chunking.

A gear rolling hash over a text's bytes decides where chunks end, so cuts depend on the
bytes just before them alone: text inserted earlier shifts the chunks but does not change
them.  Chunks are compared by digest over the whole corpus.  The first document with a
chunk owns it.  Elsewhere each run of repeated chunks is an anchor: its ends move outwards,
byte by byte, as far as the text equals the owner's text around the same chunk.  What is
then long enough for a passage is removed.
"""

from __future__ import annotations

import os
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import row_key, settle

#: A chunk ends where so many low bits of the rolling hash are zero: every 32 bytes on average.
CUT_BITS = 5
MIN_CHUNK, MAX_CHUNK = 16, 4096
#: Shortest repeated passage in bytes, its ends included.
MIN_PASSAGE = 120
#: Bytes that the rolling hash looks back on.
REACH = 32
#: Bytes compared on each side of an anchor.  Equal texts are cut alike soon after they begin
#: to agree, so that more than a few chunks beyond an anchor are hardly ever equal.
MARGIN = 1024
#: Parts that the documents with one chunk are dealt into, each with its own copy of the owner's text around it.
PARTS = 32

_draw = random.Random(5)
GEAR = np.array([_draw.getrandbits(32) for _ in range(256)], np.uint32)


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of UTF-8 ``data``; never within a character."""
    if not data:
        return []
    raw = np.frombuffer(data, np.uint8)
    rolling, back = GEAR[raw], 1
    while back < REACH:  # h[i] = h[i-1] * 2 + gear[i], in doubling steps
        shifted = rolling[:-back] << np.uint32(back)
        rolling = rolling.copy()
        rolling[back:] += shifted
        back *= 2
    whole = np.append((raw[1:] & 0xC0) != 0x80, True)  # the next byte starts a character
    places = np.flatnonzero((rolling >> np.uint32(32 - CUT_BITS) == 0) & whole) + 1
    ends, last = [], 0
    for place in (*places.tolist(), len(data)):
        while place - last > MAX_CHUNK:
            last += MAX_CHUNK
            while not whole[last - 1]:
                last -= 1
            ends.append(last)
        if place - last >= MIN_CHUNK or place == len(data) > last:
            ends.append(place)
            last = place
    return ends


def _chunks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for at in range(0, len(part), 500):
            docs, rows, digests, starts, ends = part.iloc[at:at + 500], [], [], [], []
            for text in docs["text"]:
                data = (text or "").encode("utf-8", "replace")
                own = cut_points(data)
                begins = [0, *own[:-1]] if own else []
                rows.append(len(own))
                digests += [xxhash.xxh3_64_intdigest(data[b:e]) for b, e in zip(begins, own)]
                starts += begins
                ends += own
            yield pd.DataFrame({"doc_id": docs["doc_id"].repeat(rows).to_numpy(), "row": docs["row"].repeat(rows).to_numpy(),
                                "start": starts, "end": ends, "digest": np.array(digests, np.uint64).view(np.int64)})


def chunks(docs: DataFrame) -> DataFrame:
    """The chunks of every text: ``doc_id, row, start, end, digest``, positions in UTF-8 bytes."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", row_key("doc_id", "text").alias("row")) \
        .mapInPandas(_chunks, f"doc_id {kind}, row long, start int, end int, digest long")


def _anchor_ends(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both ends of each run of adjoining chunks, and how many bytes lie between it and the next run."""
    for part in parts:
        found = []
        for row, chunks in zip(part["row"], part["chunks"]):
            runs: list[list[dict]] = []
            for chunk in sorted(chunks, key=lambda c: c["start"]):
                if runs and runs[-1][1]["end"] == chunk["start"]:
                    runs[-1][1] = chunk
                else:
                    runs.append([chunk, chunk])
            for i, (first, last) in enumerate(runs):
                before = first["start"] - (runs[i - 1][1]["end"] if i else 0)
                after = runs[i + 1][0]["start"] - last["end"] if i + 1 < len(runs) else MARGIN
                found += [(row, first["start"], last["end"], c["digest"], c["owner"], side, min(room, MARGIN))
                          for c, side, room in ((first, -1, before), (last, 1, after))]
        yield pd.DataFrame(found, columns=["row", "start", "end", "digest", "owner", "side", "room"])


def _surroundings(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes before (side -1) or after (side 1) the wanted chunks of their owners, once for each part."""
    for frame in parts:
        for text, wanted in zip(frame["text"], frame["wanted"]):
            data, found = (text or "").encode("utf-8", "replace"), []
            own, places = cut_points(data), {}
            for begin, end in zip([0, *own[:-1]], own):
                places.setdefault(int(np.uint64(xxhash.xxh3_64_intdigest(data[begin:end])).astype(np.int64)), (begin, end))
            for w in wanted:
                if w["digest"] in places:
                    begin, end = places[w["digest"]]
                    around = data[max(0, begin - w["room"]):begin] if w["side"] < 0 else data[end:end + w["room"]]
                    found += [(w["digest"], w["side"], part, around) for part in w["parts"]]
            yield pd.DataFrame(found, columns=["digest", "side", "part", "around"])


def passages(data: bytes, ends: list[dict], shortest: int = MIN_PASSAGE) -> list[tuple[int, int]]:
    """Repeated passages of at least ``shortest`` bytes: anchors, extended by what is equal ``around`` them."""
    reached: dict[tuple[int, int], list[int]] = {}
    for e in ends:
        start, end, around = e["start"], e["end"], e["around"] or b""
        span = reached.setdefault((start, end), [start, end])
        if e["side"] < 0:
            own = data[max(0, start - len(around)):start]
            at = start - len(os.path.commonprefix([own[::-1], around[::-1]]))
            while data[at] & 0xC0 == 0x80:  # whole characters only
                at += 1
            span[0] = min(span[0], at)
        else:
            at = end + len(os.path.commonprefix([data[end:end + len(around)], around]))
            while at < len(data) and data[at] & 0xC0 == 0x80:
                at -= 1
            span[1] = max(span[1], at)
    runs: list[list[int]] = []
    for start, end in sorted(reached.values()):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    return [(start, end) for start, end in runs if end - start >= shortest]


def drop_repeated_passages(docs: DataFrame, shortest: int = MIN_PASSAGE) -> DataFrame:
    """All documents without the passages that an earlier document has.

    ``docs`` needs ``doc_id`` and ``text``; all columns are kept.  The document with the
    smallest doc_id keeps a passage.  Adds ``removed``, the removed passages as structs
    ``start, end`` in bytes of the old text (NULL if none).  A NULL or empty text stays as
    it is; rows equal in doc_id are taken for one document.

    Rows without a doc_id have no place in that order: they stay whole and own nothing.

    A passage is found if at least one whole chunk lies in it.  Digests have 64 bits; two
    different chunks may share one in a very large corpus, but the text around them differs,
    so that they hardly ever reach the length of a passage.

    Texts move once: the owners' surroundings and the final cut read the same exchange by row.
    """
    plain = docs.drop("removed")
    names = plain.columns
    # other columns go by their number meanwhile, so that no name clashes
    plain = plain.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(names)])
    every = chunks(plain.where(F.col("doc_id").isNotNull()))
    shared = every.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")) \
        .where("owner <> last").select("digest", "owner")
    kind = docs.schema["doc_id"].dataType.simpleString()
    ends = settle(every.join(shared, "digest").where("doc_id <> owner")
                  .groupBy("row").agg(F.collect_set(F.struct("start", "end", "digest", "owner")).alias("chunks"))
                  .mapInPandas(_anchor_ends, f"row long, start int, end int, digest long, owner {kind}, side int, room int")
                  .withColumn("part", F.pmod("row", F.lit(PARTS)).cast("int")))
    wanted = ends.where("room > 0").groupBy("owner", "digest", "side") \
        .agg(F.max("room").alias("room"), F.collect_set("part").alias("parts")) \
        .groupBy("owner").agg(F.collect_list(F.struct("digest", "side", "room", "parts")).alias("wanted"))
    texts = plain.withColumn("row", row_key("doc_id", "text"))
    owners = texts.select("doc_id", F.col("row").alias("owner_row")).distinct() \
        .join(wanted, F.col("doc_id") == F.col("owner")).select("owner_row", "wanted")
    # the whole row goes along, so that both joins ask for the same columns
    around = texts.join(owners, F.col("row") == F.col("owner_row")).drop("owner_row") \
        .mapInPandas(_surroundings, "digest long, side int, part int, around binary") \
        .groupBy("digest", "side", "part").agg(F.max("around").alias("around"))
    repeated = ends.join(around, ["digest", "side", "part"], "left") \
        .withColumn("around", F.expr("CASE WHEN side > 0 THEN substring(around, 1, room) "
                                     "ELSE substring(around, greatest(1, octet_length(around) - room + 1), room) END")) \
        .groupBy("row").agg(F.collect_list(F.struct("start", "end", "side", "around")).alias("ends"))

    @F.pandas_udf("struct<text:string,removed:array<struct<start:int,end:int>>>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, anchored in zip(texts, found):
            data = text.encode("utf-8", "replace") if anchored is not None else b""
            runs = passages(data, anchored, shortest) if anchored is not None else []
            if runs:
                last, parts = 0, []
                for start, end in runs:
                    parts.append(data[last:start])
                    last = end
                text = b"".join([*parts, data[last:]]).decode("utf-8")
            kept.append(text)
            removed.append([{"start": a, "end": b} for a, b in runs] or None)
        return pd.DataFrame({"text": kept, "removed": removed})

    return texts.join(repeated, "row", "left").withColumn("cut", cut("text", "ends")).withColumn("text", F.col("cut.text")) \
        .select(*plain.columns, "cut.removed").toDF(*names, "removed")
