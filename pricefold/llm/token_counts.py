"""Token counts by a BPE tokenizer compiled to a finite-state transducer.

BPE splits a word in a way that any two neighbouring tokens of the result would also be split so on
their own, and exactly one split has that property.  So the last token of each beginning of a word
follows from the last tokens of shorter beginnings, and a state needs to hold only these: the
places from which a vocabulary entry may still run on, and the token before each.  The
transducer reads a word's bytes, and each transition is annotated with the change in the number of
tokens.  Its transitions are compiled when a text first needs them.

Many texts are read at once: their symbols stand end to end and are cut into chunks of equal
length, which all advance in step.  A chunk that starts inside a word is first read as if a word
started there.  Then the true state at its start, the end state of the chunk before, is followed
until it meets a state already noted, which is no later than the next word.  That
composes the state maps of all chunks; it is repeated while some chunk's end state changes, which only
words longer than a chunk can cause.

Counts equal those of the tokenizers library, without added special tokens; special strings inside a
text count one token each, as there.  Null text counts as empty and has none.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricefold.llm.arrays import byte_slices, characters, raw_bytes, sums, texts_of, utf8_offsets
from pricefold.llm.automaton import START, Automaton
from pricefold.llm.tokenizer import NUMBER, OTHER, SPACE, byte_symbols, character_classes, contractions

CHUNK = 256
KEEP_STATES = 400_000


class Merges:
    """The vocabulary as a trie of symbols, and which tokens may stand side by side."""

    def __init__(self, model: dict):
        self.suffix = model["end_of_word_suffix"]
        self.rank = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.children: list[dict[str, int]] = [{}]
        self.token: list[str | None] = [None]
        for token in {a + b for a, b in self.rank} | {s for pair in self.rank for s in pair} | self.single():
            node = 0
            for symbol in self.symbols(token):
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][symbol]
            self.token[node] = token
        self.side_by_side = functools.cache(self._side_by_side)

    def single(self) -> set[str]:
        return {s + end for s in byte_symbols() for end in ("", self.suffix)}

    def symbols(self, token: str) -> list[str]:
        """A token's bytes; the last one of a word has the suffix."""
        if token.endswith(self.suffix):
            token = token.removesuffix(self.suffix)
            return [*token[:-1], token[-1] + self.suffix]
        return list(token)

    def _side_by_side(self, before: str | None, token: str) -> bool:
        """Whether merging the bytes of both, or of a word's first token, gives back these tokens."""
        wanted = [token] if before is None else [before, token]
        parts = [s for t in wanted for s in self.symbols(t)]
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == wanted


class TokenCounter:
    """Counts tokens of texts by a tokenizer that lower-cases, drops white space and marks the ends of words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Merges(json.loads(self.tokenizer.to_str())["model"])
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)))
        self.restart()

    def restart(self) -> None:
        """Forget all states.  Symbols are bytes, or 256 more at the end of a word.

        A state lists trie nodes, the token before each, and the number of tokens before it less the number so far.
        """
        self.automaton = Automaton(((0, None, 0),), 512, self._follow)

    def _follow(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        merges = self.merges
        name = byte_symbols()[symbol % 256] + (merges.suffix if symbol >= 256 else "")
        going, last, change = [], None, 0
        for node, before, count in state:
            child = merges.children[node].get(name)
            if child is None:
                continue
            token = merges.token[child]
            if token and last is None and merges.side_by_side(before, token):
                last, change = token, count + 1
            if merges.children[child]:
                going.append((child, before, count))
        return (*((n, b, c - change) for n, b, c in going), (0, last, 0)), change

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        has_special = pc.match_substring_regex(texts, self.special.pattern).to_numpy(zero_copy_only=False)
        extra = np.zeros(len(texts), dtype=np.int64)
        if has_special.any():
            # parts of a text are counted apart, as a word ends at a special string
            parts = [self.special.split(t) if odd else [t] for t, odd in zip(texts.to_pylist(), has_special)]
            extra = np.array([len(p) - 1 for p in parts])
            counts = self._count(pa.array([t for p in parts for t in p], pa.string()))
            return sums(counts, np.append(0, np.cumsum(extra + 1))) + extra
        return self._count(texts)

    def _count(self, texts: pa.Array) -> np.ndarray:
        if len(self.automaton.states) > KEEP_STATES:
            self.restart()
        symbols, first, bounds = word_symbols(lower(texts))
        return sums(self._changes(symbols, first), bounds)

    def _changes(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Change in the number of tokens at each symbol; ``first`` marks those that start a word."""
        n_chunks = -(-len(symbols) // CHUNK)
        rest = n_chunks * CHUNK - len(symbols)
        # one row per step, one column per chunk; what fills the last chunk up is one-letter words
        symbols = np.append(symbols, np.full(rest, ord("a"))).reshape(n_chunks, CHUNK).T.copy()
        first = np.append(first, np.ones(rest, dtype=bool)).reshape(n_chunks, CHUNK).T.copy()
        changes = np.zeros(symbols.shape, dtype=np.int16)
        noted = np.full(symbols.shape, -1, dtype=np.int32)
        before = np.full(n_chunks, START, dtype=np.int64)
        chunks = np.arange(n_chunks)
        while len(chunks):
            states = before[chunks]
            for k in range(CHUNK):
                states, change = self.automaton.step(np.where(first[k, chunks], START, states), symbols[k, chunks])
                differs = states != noted[k, chunks]
                noted[k, chunks], changes[k, chunks] = states, change
                if not differs.all():
                    chunks, states = chunks[differs], states[differs]
                    if not len(chunks):
                        break
            # the state before each chunk, as now known; chunks for which it is another one are read again
            known = np.append(START, noted[-1, :-1])
            chunks = np.flatnonzero((known != before) & ~first[0])
            before = known
        return changes.T.ravel()[: changes.size - rest]


def lower(texts: pa.Array) -> pa.Array:
    """Composed and lower-cased character by character (a final sigma is like any other)."""
    data, _ = raw_bytes(texts)
    if not len(data) or data.max() < 0x80:
        return pc.ascii_lower(texts)
    return pa.array([unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts.to_pylist()], pa.string())


def word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words, with 256 added to the last one of each word; which of them start a word; the texts' bounds.

    Words are the matches of ``'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+``.
    """
    points, bounds = characters(texts)
    if not len(points):
        return np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(len(bounds), np.int64)
    kind = character_classes()[points]
    start = kind == NUMBER
    start[1:] |= kind[1:] != kind[:-1]
    start[bounds[:-1][bounds[:-1] < len(points)]] = True
    apostrophes = np.flatnonzero((points == 0x27) & start & (kind == OTHER))
    if len(apostrophes):
        at, length = contractions(points, apostrophes, bounds)
        start[at + 1] = False
        start[(at + length)[at + length < len(points)]] = True
    offsets = utf8_offsets(points)
    starts = np.flatnonzero(start)
    symbols = raw_bytes(texts)[0].astype(np.int64)
    first = np.zeros(len(symbols), dtype=bool)
    first[offsets[starts]] = True
    symbols[offsets[np.append(starts[1:], len(points))] - 1] += 256
    inside = np.repeat(kind != SPACE, np.diff(offsets))
    before = np.append(0, np.cumsum(inside))
    return symbols[inside], first[inside], before[offsets[bounds]]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, bytes in UTF-8 and number of tokens of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer)
        for batch in batches:
            texts = texts_of(batch.column(1))
            parts = [counter.count(texts.slice(a, z - a)) for a, z in byte_slices(texts)]
            tokens = np.concatenate([np.zeros(0, np.int64), *parts])
            columns = [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, n_bytes long, n_tokens long")
