"""Periodic runs of words: passages that repeat themselves back to back, and texts without the repeats.

A run is a stretch of consecutive words in which words ``period`` apart are equal, for its least such period, of at
least ``max(MIN_LENGTH, 2 * period)`` words, which no neighbouring word continues.

Method.  The suffix automaton of a passage has a state for each set of end positions that some of its substrings share;
the suffixes of a prefix are the states on the way from its own state to the root.  Each state is coloured
with the last position where its substrings ended.  Appending the word at ``i`` gives that whole path the colour ``i``, as
an access in a link-cut tree does, and what it replaces are segments of one colour each: substrings of up to
``longest`` words that ended at ``i - d`` before and end at ``i`` again.  If ``d <= longest``, the two occurrences touch or overlap,
so a square of period ``d`` ends here, which is extended to its run.  The tree is complete before the first access, so its heavy paths,
with a stack of colours each, take the place of splay trees; an access meets a logarithmic number of segments on average.

Only passages that can hold a run get an automaton.  Every word of a run lies in a window of ``WINDOW`` words that occurs again
in the same run, so stretches of the text without such windows are left out beforehand.

Words are runs of other characters than ASCII white space.  Null text counts as empty; it has no runs.  Each row is read by itself,
so repeated rows and null ids change nothing, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.llm.arrays import byte_slices, split_words, texts_of

MIN_LENGTH = 12
#: A run of at least MIN_LENGTH words and two periods repeats each of its windows of this many words.
WINDOW = 6
FILTER_ROUNDS = 4

SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest substring and suffix link of each state, and the state of each prefix."""
    longest, link, after, prefix = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        after.append({})
        link.append(0)
        at, last = last, state
        while at >= 0 and word not in after[at]:
            after[at][word] = state
            at = link[at]
        if at >= 0:
            old = after[at][word]
            if longest[old] > longest[at] + 1:
                split = len(longest)
                longest.append(longest[at] + 1)
                after.append(after[old].copy())
                link.append(link[old])
                link[old] = split
                while at >= 0 and after[at].get(word) == old:
                    after[at][word] = split
                    at = link[at]
                old = split
            link[state] = old
        prefix.append(state)
    return longest, link, prefix


def heavy_paths(longest: list[int], link: list[int]) -> list[int]:
    """The top state of the heavy path of each state in the tree of suffix links."""
    order = np.argsort(longest, kind="stable").tolist()
    size, heavy = [1] * len(link), [0] * len(link)
    for state in order[:0:-1]:
        size[link[state]] += size[state]
    for state in order[1:]:
        up = link[state]
        if not heavy[up] or size[state] > size[heavy[up]]:
            heavy[up] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def squares(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(end, period, longest)``: the last ``longest`` words up to ``end`` also stand ``period`` words earlier.

    Each has ``period <= longest``, and every run of the passage holds one with its period.
    """
    longest, link, prefix = suffix_automaton(words)
    top = heavy_paths(longest, link)
    # for each heavy path: (longest substring, colour) of its coloured segments, the shortest one last
    segments = {state: [] for state in top}
    for end, state in enumerate(prefix):
        while state > 0:
            path, reach, length = segments[top[state]], longest[state], 0
            while path and path[-1][0] <= reach:
                length, colour = path.pop()
                if end - colour <= length:
                    yield end, end - colour, length
            # the rest of the way lies in a segment that goes on below it
            if path and length < reach and end - path[-1][1] <= reach:
                yield end, end - path[-1][1], reach
            path.append((reach, end))
            state = link[top[state]]


def runs_of_passage(words: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a passage."""
    found, known = [], {}
    for end, period, longest in squares(words):
        if known.get(period, -1) >= end:
            continue
        first = end - period - longest + 1
        while first > 0 and words[first - 1] == words[first - 1 + period]:
            first -= 1
        stop = end + 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        known[period] = stop - 1
        if stop - first >= MIN_LENGTH:
            found.append((first, stop - first, period))
    return found


def same_windows(codes: np.ndarray) -> np.ndarray:
    """A number for each window of ``WINDOW`` words; equal windows have equal numbers."""
    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = a.astype(np.int64) * (int(b.max(initial=0)) + 1) + b
        return pa.array(both).dictionary_encode().indices.to_numpy()

    two = joined(codes[:-1], codes[1:])
    four = joined(two[:-2], two[2:])
    return joined(four[:-2], two[4:])


def repetitive_passages(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts and ends of passages that hold all runs of the texts ``codes[bounds[i]:bounds[i + 1]]``."""
    if len(codes) < MIN_LENGTH:
        return np.zeros((0, 2), dtype=np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    window = same_windows(codes)
    inside = text[: len(window)] == text[WINDOW - 1 :]
    at = np.flatnonzero(inside & (np.bincount(window)[window] > 1))
    key = text[at] * (int(window.max()) + 1) + window[at]
    order = np.argsort(key, kind="stable")
    again = key[order][1:] == key[order][:-1]
    # the occurrences before and after each window, or itself
    before, after = at.copy(), at.copy()
    before[order[1:][again]] = at[order[:-1][again]]
    after[order[:-1][again]] = at[order[1:][again]]
    keep = before != after
    for _ in range(FILTER_ROUNDS):
        at, before, after = at[keep], before[keep], after[keep]
        # passages: windows that overlap or touch within a text
        new = np.append(True, (at[1:] > at[:-1] + WINDOW) | (text[at[1:]] != text[at[:-1]]))[: len(at)]
        number, first = np.cumsum(new) - 1, at[new]
        last = at[np.append(new[1:], True)[: len(at)]]
        keep = ((before < at) & (before >= first[number])) | ((after > at) & (after <= last[number]))
        if keep.all():
            break
    passages = np.column_stack([first, last + WINDOW])
    return passages[passages[:, 1] - passages[:, 0] >= MIN_LENGTH]


def runs_of_texts(codes: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has some, by start, then period; starts count from the text's first word."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for first, end in repetitive_passages(codes, bounds).tolist():
        text = int(np.searchsorted(bounds, first, side="right")) - 1
        shift = first - int(bounds[text])
        runs = [(start + shift, length, period) for start, length, period in runs_of_passage(codes[first:end].tolist())]
        if runs:
            found.setdefault(text, []).extend(runs)
    return {text: sorted(runs, key=lambda run: (run[0], run[2])) for text, runs in found.items()}


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, but of each run only its first period, unless another run drops that."""
    keep = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep[start + period : start + length] = bytes(length - period)
    return [word for word, kept in zip(words, keep) if kept]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, the words without the repeats of any run joined by blanks, of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text"))
            for a, z in byte_slices(texts):
                part = texts.slice(a, z - a)
                words = split_words(part)
                runs = runs_of_texts(words.codes, words.bounds)
                collapsed = [
                    b" ".join(without_repeats(text.split(), runs[i]) if i in runs else text.split())
                    for i, text in enumerate(part.cast(pa.binary()).to_pylist())
                ]
                spans = [[dict(zip(("start", "length", "period"), run)) for run in runs.get(i, ())] for i in range(z - a)]
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                columns = [batch.column("doc_id").slice(a, z - a), pa.array(spans, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, SCHEMA)
