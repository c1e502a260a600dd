"""Texts as numpy and Arrow arrays: the per-task groundwork of the document operators.

Python workers get Arrow batches of whole documents.  These helpers cut a batch
into slices of bounded size, turn texts into one array of characters, and find
words or pre-tokens by array operations instead of a loop over characters.

White space of words is the ASCII set ``[\\x20\\x09-\\x0D]``; everything else is part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000

WORD_SPACE = np.zeros(256, dtype=bool)
WORD_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as one string array in which null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.string()), "")


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding up to ``limit`` bytes of text each; a longer text is a range of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the ``len(texts) + 1`` bounds of the texts in them."""
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), out=bounds[1:])
    if bounds[-1] == 0:
        return np.zeros(0, dtype=np.uint8), bounds
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32, count=len(texts) + 1, offset=4 * texts.offset)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, bounds


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; an empty range gives 0."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class Words:
    """The words of a slice of texts: ``codes`` index ``distinct``; text i has ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the bounds of the texts among the words."""
    inside = ~WORD_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[1:-1]
    edges = edges[edges < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    before = bounds[1:] - 1
    before = before[before >= 0]
    last[before] = inside[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def split_words(texts: pa.Array) -> Words:
    """Words of each text and the distinct ones among them."""
    data, bounds = raw_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.int32), pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64))
    starts, ends, text_bounds = word_spans(data, bounds)
    coded = distinct_spans(data, starts, ends)
    return Words(coded.indices.to_numpy(), coded.dictionary, text_bounds)


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
    """The strings at these ranges of UTF-8 bytes, as numbers of distinct strings."""
    # one array whose odd items are the strings and whose even items are the gaps between them
    offsets = np.empty(2 * len(starts) + 1, dtype=np.int32)
    offsets[0], offsets[1::2], offsets[2::2] = 0, starts, ends
    items = pa.Array.from_buffers(pa.string(), 2 * len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return items.take(pa.array(np.arange(1, 2 * len(starts), 2))).dictionary_encode()


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, end to end, and the bounds of the texts among them."""
    data, bounds = raw_bytes(texts)
    if not len(data) or data.max() < 0x80:
        return data, bounds
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    lengths = np.zeros(len(bounds), dtype=np.int64)
    np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), out=lengths[1:])
    return points, lengths


def utf8_offsets(points: np.ndarray) -> np.ndarray:
    """Byte position of each character in UTF-8, and the length in bytes at the end."""
    if points.dtype == np.uint8:
        return np.arange(len(points) + 1, dtype=np.int64)
    width = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
    out = np.zeros(len(points) + 1, dtype=np.int64)
    np.cumsum(width, out=out[1:])
    return out
