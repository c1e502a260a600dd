"""Near duplicates by SimHash, with links found through codewords of the binary Golay code.

Fingerprint: a text's words (A-Z lower-cased) give shingles of ``shingle`` words; a bit of the
64-bit fingerprint is set if it is set in over half of the shingles' XXH64 hashes (seed 42,
repeats counted).  A shorter text is one shingle; a text without words has fingerprint zero and
is linked like any other.  Null counts as empty.

Links: two fingerprints that differ in at most two bits.  A fingerprint is cut into three
segments.  If two bits differ, some segment is the same in both and the next one (in a ring)
differs in at most one bit.  Codewords of the perfect Golay code (23 bits, 4,096 codewords, one
within three bits of any vector) name the surroundings of a segment: a segment within two bits
of its codeword has that one key, else also the codewords at distance four.  Segments that differ
in one bit always share a key.  So (segment, codeword of the next one) finds every link.

Only distinct fingerprints take part, so exact copies cost nothing.  Those that share a key with
another one are the candidates.  They are verified without forming pairs: fingerprints differ in at
most two bits exactly if some vector is within one bit of both, so each candidate names its 65 such
vectors and all candidates at a vector link to the smallest one there.  A group of very many near
copies costs in proportion to its size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.llm.arrays import WORD_SPACE, byte_slices, raw_bytes, texts_of, word_spans
from pricefold.llm.graph import connected_components
from pricefold.llm.storing import stored
from pricefold.session import cut

SEED = 42
#: Lowest bit and width of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_GENERATOR = 0b101011100011


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text as an unsigned 64-bit integer."""
    out = np.zeros(len(texts), dtype=np.uint64)
    data, bounds = raw_bytes(pc.ascii_lower(texts))
    if not len(data):
        return out
    starts, ends, text_bounds = word_spans(data, bounds)
    if not len(starts):
        return out
    # the words again, one blank apart: a shingle is then a range of bytes
    lengths = ends - starts
    after = np.cumsum(lengths + 1)
    joined = np.full(after[-1], 0x20, dtype=np.uint8)
    first = after - lengths - 1
    at = np.flatnonzero(~WORD_SPACE[data])
    joined[at + np.repeat(first - starts, lengths)] = data[at]
    count = np.diff(text_bounds)
    size = np.minimum(count, shingle)
    number = np.where(count > 0, count - size + 1, 0)  # of shingles in each text
    shingle_bounds = np.append(0, np.cumsum(number))
    begin = np.repeat(text_bounds[:-1] - shingle_bounds[:-1], number) + np.arange(shingle_bounds[-1])
    end = begin + np.repeat(size, number) - 1
    text, hashed = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hashed(text[a:b], SEED) for a, b in zip(first[begin].tolist(), (first[end] + lengths[end]).tolist())),
        dtype=np.uint64,
        count=len(begin),
    )
    some = np.flatnonzero(number)
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)).astype(np.uint8) & 1, shingle_bounds[some], dtype=np.int64)
        out[some] |= (2 * ones > number[some]).astype(np.uint64) << np.uint64(bit)
    return out


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            parts = [fingerprints(texts.slice(a, z - a), shingle) for a, z in byte_slices(texts)]
            found = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``values``, codeword index) of each key of each 23-bit value.

    A value's remainder modulo the code (its syndrome) tells at which bit patterns from it
    codewords lie: one of up to three bits, and, if that has three, those of four bits.
    """
    patterns, bounds = golay_patterns()
    rest = syndrome(values)
    count = bounds[rest + 1] - bounds[rest]
    row = np.repeat(np.arange(len(values)), count)
    ends = np.cumsum(count)
    which = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count - bounds[rest], count)
    # the upper 12 bits of a codeword identify it
    return row, (values[row] ^ patterns[which]) >> 11


def syndrome(values: np.ndarray) -> np.ndarray:
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return rest


@functools.cache
def golay_patterns() -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns that lead to codewords, ordered by syndrome, and the bounds of each syndrome."""
    bits = 1 << np.arange(23)
    found = [np.zeros(1, dtype=np.int64)]
    for weight in range(1, 5):
        grown = (found[-1][:, None] | bits[None, :])[bits[None, :] > found[-1][:, None]]
        found.append(grown)
    lead = np.concatenate(found[:4])
    weight = np.repeat(np.arange(4), [len(f) for f in found[:4]])
    far = np.isin(syndrome(found[4]), syndrome(lead[weight == 3]))
    patterns = np.concatenate([lead, found[4][far]])
    rest = syndrome(patterns)
    order = np.argsort(rest, kind="stable")
    return patterns[order], np.searchsorted(rest[order], np.arange(2049))


def link_keys(distinct: DataFrame) -> DataFrame:
    """``key`` and ``fingerprint``: fingerprints that are linked share a key."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            keys, rows = [], []
            for i, (low, width) in enumerate(SEGMENTS):
                after, after_width = SEGMENTS[(i + 1) % 3]
                same = ((values >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)
                near = ((values >> np.uint64(after)) & np.uint64((1 << after_width) - 1)).astype(np.int64)
                row, codeword = golay_keys(near)
                keys.append((((same[row] << 12) | codeword) << 2) | i)
                rows.append(row)
            found = batch.column(0).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), found], ["key", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(compute, "key long, fingerprint long")


def differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def linked(distinct: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints differing in at most two bits, directly or through others."""
    keys = link_keys(distinct)
    ends = keys.groupBy("key").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
    shared = ends.where("least <> most").select("key")
    candidates = cut(link_keys(distinct).join(shared, "key", "left_semi").select("fingerprint").distinct())
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)))
    near = candidates.select(F.col("fingerprint").alias("a"), F.explode(flips).alias("flip"))
    near = near.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("middle"))
    least = near.groupBy("middle").agg(F.min("a").alias("b"), F.max("a").alias("top")).where("b <> top").drop("top")
    edges = near.join(least, "middle").where("a <> b").select("a", "b").distinct()
    return edges.where(differing_bits("a", "b") <= 2)


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of the rows it is linked to, of every row."""
    marked = cut(with_fingerprints(docs, shingle))
    distinct = cut(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = connected_components(linked(distinct))
    groups = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    groups = groups.select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = groups.join(least, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest id; all columns unchanged.

    Rows that share an id stay or go together; they stay if one of them does.  That holds for rows without an id too; a null
    id counts as larger than any other.  An empty table gives no rows.
    """
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    dropped = near_duplicates(docs, shingle).groupBy("doc_id").agg(F.bool_or(kept).alias("kept")).where("not kept")
    dropped = stored(dropped.select(F.col("doc_id").alias("id_")), "near-copies")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id")
    return rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("id_")), "left_anti").select("row.*")
