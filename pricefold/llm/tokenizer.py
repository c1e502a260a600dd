"""Pre-tokens of public BPE tokenizers, and fast exact encoding of whole texts.

A byte-level BPE tokenizer first splits a text into pre-tokens (a word with the
space before it, a number, a run of symbols, white space) and merges bytes only
inside them.  Texts repeat most of their words, so :class:`TextEncoder` finds the
pre-tokens of many texts at once by array operations, has the tokenizers library
encode each distinct one once, and puts the ids together again.  The ids equal
those of the library on the whole text.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, pre_tokenizers

from pricefold.llm.arrays import characters, utf8_offsets

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def character_classes() -> np.ndarray:
    """Class of each code point, as the library's own pattern engine sees it."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x30000), *range(0xE0000, 0xE0200)]
    text = "".join(map(chr, points))
    points = np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        split = pre_tokenizers.Split(Regex(pattern), behavior="removed", invert=True)
        for _, (start, end) in split.pre_tokenize_str(text):
            classes[points[start:end]] = kind
    return classes


@functools.cache
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabularies of byte-level BPE.

    Printable bytes of Latin-1 stand for themselves, the others for U+0100 and up, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def contractions(points: np.ndarray, at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the apostrophes ``at`` that start 's 't 'm 'd 're 've 'll inside their text, and the lengths."""
    end = bounds[np.searchsorted(bounds, at, side="right")]
    padded = np.concatenate([points, np.zeros(2, points.dtype)])
    one, two = padded[at + 1], padded[at + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & (at + 1 < end)
    long = np.zeros(len(at), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= at + 2 < end
    found = short | long
    return at[found], np.where(short, 2, 3)[found]


def word_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of the pre-tokens of byte-level BPE, where a word takes the space before it.

    The split is that of the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    kind = character_classes()[points]
    n = len(points)
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    space = kind == SPACE
    changed = edge[:-1].copy()
    changed[1:] |= kind[1:] != kind[:-1]
    start = changed.copy()
    # the last character of white space before a word stands apart; a blank joins the word
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:-1])
    start[last] = True
    joined = last[points[last] == 0x20]
    start[joined + 1] = False
    apostrophe = np.flatnonzero((points == 0x27) & start[:n])
    if len(apostrophe):
        at, length = contractions(points, apostrophe, bounds)
        start[at + 1] = False
        after = at + length
        inside = after < n
        start[after[inside]] = True
    return np.flatnonzero(start)


def long_text_pieces(text: str, limit: int) -> list[str]:
    """Cut a text before single blanks between words, where a pre-token always starts, about every ``limit``."""
    pieces, start = [], 0
    cut = re.compile(r"(?<=\w) (?=\w)")
    while len(text) - start > limit:
        found = cut.search(text, start + limit)
        if not found:
            break
        pieces.append(text[start : found.start()])
        start = found.start()
    return [*pieces, text[start:]]


class TextEncoder:
    """Encodes texts by a byte-level BPE tokenizer file of the tokenizers library, without added special tokens.

    Ids of up to ``keep`` distinct pre-tokens stay in memory; past that the memory starts afresh.
    """

    def __init__(self, path: str, keep: int = 600_000, piece: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.keep, self.piece = keep, piece
        self.table = str.maketrans({chr(b): s for b, s in enumerate(byte_symbols())})
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.first = np.zeros(1, dtype=np.int64)  # ids of word i: pool[first[i]:first[i + 1]]
        self.pool = np.zeros(0, dtype=np.int32)

    def learn(self, words: list[str]) -> np.ndarray:
        """Number of each word in the memory, after encoding the new ones."""
        if len(self.known) > self.keep:
            self.forget()
        known = self.known
        new = [w for w in words if w not in known]
        if new:
            ids, ends = [], []
            tokenize = self.model.tokenize
            for w in new:
                known[w] = len(known)
                ids += [t.id for t in tokenize(w.encode("utf-8").decode("latin-1").translate(self.table))]
                ends.append(len(ids))
            self.first = np.concatenate([self.first, self.first[-1] + np.array(ends)])
            self.pool = np.concatenate([self.pool, np.array(ids, dtype=np.int32)])
        return np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and the bounds of the texts among them."""
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        odd = lengths > 2 * self.piece
        if self.special:
            odd |= pc.match_substring_regex(texts, self.special.pattern).to_numpy(zero_copy_only=False)
        if not odd.any():
            return self._encode(texts)
        parts, bounds, at = [], [0], 0
        for row in [*np.flatnonzero(odd).tolist(), len(texts)]:
            ids, inner = self._encode(texts.slice(at, row - at))
            parts.append(ids)
            bounds += (bounds[-1] + inner[1:]).tolist()
            if row < len(texts):
                one = self._encode_odd(texts[row].as_py())
                parts.append(one)
                bounds.append(bounds[-1] + len(one))
            at = row + 1
        return np.concatenate(parts), np.array(bounds, dtype=np.int64)

    def _encode_odd(self, text: str) -> np.ndarray:
        """A very long text in pieces, or one in which strings of special tokens occur."""
        out, start = [], 0
        for found in [*(self.special.finditer(text) if self.special else ()), None]:
            for piece in long_text_pieces(text[start : found.start() if found else None], self.piece):
                out.append(self._encode(pa.array([piece]))[0])
            if found:
                out.append(np.array([self.tokenizer.token_to_id(found[0])], dtype=np.int32))
                start = found.end()
        return np.concatenate(out)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        points, bounds = characters(texts)
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        starts = word_starts(points, bounds)
        offsets = utf8_offsets(points)
        at = np.append(offsets[starts], offsets[-1]).astype(np.int32)
        data = texts.buffers()[2]
        base = np.frombuffer(texts.buffers()[1], np.int32, 1, 4 * texts.offset)[0]
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(at + base), data]).dictionary_encode()
        number = self.learn(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        count = self.first[number + 1] - self.first[number]
        ends = np.cumsum(count)
        ids = self.pool[np.repeat(self.first[number] - ends + count, count) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]
