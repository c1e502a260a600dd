"""Packing documents into sequences of a fixed number of tokens.

A document longer than a sequence is cut into full sequences' worth of tokens; its first piece
takes the rest.  Pieces are then packed by length.  There are at most ``capacity`` different
lengths, so the whole problem is a histogram, whatever the number of documents:

1. Dominance (Martello and Toth): if a set of pieces with the longest one is at least as good as
   any other set with it, then some best packing has that set, and it is fixed for as many
   sequences as the counts allow.  That holds if it fills the sequence exactly, if nothing else
   fits, if no more than one more piece fits, or if two more would not beat the best single one.
2. What is left is packed by best fit, longest first.

The plan for the histogram is a short list of ranges, and every piece finds its place in it by its
number among the pieces of its length.  Those numbers come from counts per task, so that a length
which most pieces share is spread over all tasks.

Null text counts as empty; an empty document is a piece of one end token.  Repeated rows are packed
as often as they occur.  An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.llm.arrays import byte_slices, texts_of
from pricefold.llm.tokenizer import TextEncoder
from pricefold.session import cut

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
RUN_SCHEMA = "length long, first long, last long, copies long, sequence long, offset long"

#: Lengths in a sequence with the number of pieces of each, and how many sequences are packed so.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document, with the CRC-32 of their token ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in batches:
            ids, texts = batch.column(0), texts_of(batch.column(1))
            for a, z in byte_slices(texts):
                tokens, bounds = encoder.encode(texts.slice(a, z - a))
                rows = []
                for i in range(z - a):
                    own = np.append(tokens[bounds[i] : bounds[i + 1]], end_id).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    rows += [(a + i, k, x, y - x, zlib.crc32(own[x:y])) for k, (x, y) in enumerate(zip(cuts, cuts[1:]))]
                row, piece, start, length, check = np.array(rows, dtype=np.int64).reshape(-1, 5).T
                columns = [ids.take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, length, check))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECE_SCHEMA)


def fix_dominant(counts: np.ndarray) -> list[Pattern]:
    """Take sets that dominate all others out of ``counts`` (pieces by length), until none is left."""
    capacity, fixed, changed = len(counts) - 1, [], True
    while changed:
        changed = False
        for x in range(capacity, 0, -1):
            while counts[x]:
                counts[x] -= 1
                there = np.flatnonzero(counts[: capacity - x + 1])
                best = int(there[-1]) if len(there) else 0
                dominates = not best or best == capacity - x or not pair_beats(counts, there, capacity - x, best)
                counts[x] += 1
                if not dominates:
                    break
                if not best:
                    pattern, times = ((x, 1),), int(counts[x])
                elif best == x:
                    pattern, times = ((x, 2),), int(counts[x]) // 2
                else:
                    pattern, times = ((x, 1), (best, 1)), int(min(counts[x], counts[best]))
                for length, copies in pattern:
                    counts[length] -= copies * times
                fixed.append((pattern, times))
                changed = True
    return fixed


def pair_beats(counts: np.ndarray, there: np.ndarray, room: int, best: int) -> bool:
    """Whether two or more of the lengths ``there`` may use ``room`` better than the single length ``best``."""
    smallest = np.repeat(there[:3], np.minimum(counts[there[:3]], 3))[:3]
    if len(smallest) < 2 or smallest[:2].sum() > room:
        return False
    if len(smallest) == 3 and smallest.sum() <= room:
        return True
    high = np.searchsorted(there, room - there, side="right") - 1
    low = np.arange(len(there))
    high = np.where((high == low) & (counts[there] < 2), high - 1, high)
    return bool((there[low] + there[high])[high >= 0].max(initial=0) > best)


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack ``counts`` longest first, each piece where it leaves the least room."""
    capacity = len(counts) - 1
    open_: dict[int, list[Pattern]] = {}
    for x in range(capacity, 0, -1):
        left = int(counts[x])
        while left:
            room = min((r for r, group in open_.items() if r >= x and group), default=capacity)
            pattern, times = open_[room].pop() if open_.get(room) else ((), left)
            copies = min(room // x, left)
            used = min(times, left // copies)
            if times > used and pattern:
                open_[room].append((pattern, times - used))
            open_.setdefault(room - copies * x, []).append(((*pattern, (x, copies)), used))
            left -= copies * used
    return [pattern for group in open_.values() for pattern in group]


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges of pieces: those of a length numbered ``first`` to ``last`` fill ``copies`` places each,
    from ``offset`` on, in the sequences from ``sequence`` on."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    runs, used, sequence = [], dict.fromkeys(histogram, 0), 0
    for pattern, times in fix_dominant(counts) + best_fit(counts):
        offset = 0
        for length, copies in pattern:
            first = used[length]
            used[length] += copies * times
            runs.append((length, first, used[length] - 1, copies, sequence, offset))
            offset += copies * length
        sequence += times
    return runs


def numbered_by_length(pieces: DataFrame) -> DataFrame:
    """Stored ``pieces`` with ``number``, from 0 on among the pieces of each length."""
    rows = pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "task").orderBy("row")) - 1
    return rows.withColumn("inside", inside).join(counts, ["length", "task"]).withColumn("number", F.col("before") + F.col("inside"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    spark = docs.sparkSession
    pieces = cut(token_pieces(docs, tokenizer, end_id, capacity))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # up to ``capacity`` rows
    runs = spark.createDataFrame(packing_plan(histogram, capacity), RUN_SCHEMA)
    place = F.col("number") - F.col("first")
    found = (F.col("p.length") == F.col("r.length")) & F.col("number").between(F.col("first"), F.col("last"))
    # The plan's size depends on ``capacity`` alone.
    return numbered_by_length(pieces).alias("p").join(F.broadcast(runs).alias("r"), found).select(
        "doc_id", "piece", "start", "p.length", "ids_crc32",
        (F.col("sequence") + F.floor(place / F.col("copies"))).alias("sequence_id"),
        (F.col("offset") + place % F.col("copies") * F.col("p.length")).alias("offset"),
    )
