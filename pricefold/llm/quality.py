"""Quality verdicts by weak supervision: rules vote, and their accuracies are estimated without labels.

Each rule looks at one property of a document and votes clean, junk, or abstains.  No rule is
trusted as it stands.  Expectation-maximisation over the votes of all documents estimates how often
each rule's votes are right, and with that the probability that a document is clean.  So one vote of a rule that hardly ever errs outweighs several of rules
that say little.  Documents with the same votes are one case, so the estimation works on counts
of vote patterns, of which there are at most 3 to the number of rules.

A document also fails if it has fewer than ``MIN_WORDS`` words, or if more than ``MAX_REPEATED``
percent of its words lie in eight-word windows that occur twice or more in it.

Words are runs of other characters than ASCII white space.  Null text counts as empty; it has no
words and fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.llm.arrays import WORD_SPACE, byte_slices, distinct_spans, raw_bytes, split_words, sums, texts_of, word_spans
from pricefold.session import cut

WINDOW = 8
STRETCH = 500
RIGHT = 0.8
MIN_WORDS, MAX_REPEATED = 20, 30
SYMBOLS = b"#*$%&|<>"
STOPS = b'.!?:;)"'

#: name: (count, of how many, share from which a document looks like junk, share from which it looks clean,
#: least "how many" for a vote).  A share turned around has a minus sign: it counts up to that value.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1, None, 1),
    "few_letters": ("n_letters", "word_bytes", -0.85, None, 50),
    "wordless": ("n_wordless", "n_words", 0.2, None, MIN_WORDS),
    "capitals": ("n_capitals", "word_bytes", 0.3, None, 50),
    "repeated_phrases": ("n_repeat_words", "n_words", 0.3, None, MIN_WORDS),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3, None, 4),
    "stutter": ("n_stutters", "n_words", 0.2, None, MIN_WORDS),
    "variety": ("n_distinct", "n_words", -0.35, 0.5, MIN_WORDS),
    "sentences": ("n_stops", "n_lines", -0.1, 0.5, 4),
}
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "word_bytes", "n_capitals", "n_lines", "n_stutters", "n_distinct", "n_stops", "n_letters", "n_wordless",
]
CLEAN, JUNK, ABSTAINS = 0, 1, 2


def repeated_window_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of words of each text that lie in a window of ``WINDOW`` words found twice or more in the text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    n = len(codes) - WINDOW + 1
    if n < 2:
        return np.zeros(len(bounds) - 1, dtype=np.int64)
    inside = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
    factor = 0x9E3779B97F4A7C15
    while True:
        hashes = text[:n].astype(np.uint64)
        for k in range(WINDOW):
            hashes = (hashes * np.uint64(factor)) ^ (hashes >> np.uint64(29)) ^ codes[k : n + k].astype(np.uint64)
        order = inside[np.argsort(hashes[inside])]
        a, b = order[:-1], order[1:]
        same = hashes[a] == hashes[b]
        a, b = a[same], b[same]
        if (text[a] == text[b]).all() and all((codes[a + k] == codes[b + k]).all() for k in range(WINDOW)):
            break
        factor += 2  # different windows shared a hash
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    found = np.unique(np.concatenate([a, b]))
    change[found] += 1
    change[found + WINDOW] -= 1
    return sums(np.cumsum(change[:-1]) > 0, bounds)


def count_distinct(text: np.ndarray, codes: np.ndarray, n_texts: int, n_codes: int) -> np.ndarray:
    """Number of different codes of each text."""
    return np.bincount(np.unique(text * np.int64(n_codes) + codes) // max(n_codes, 1), minlength=n_texts)


def document_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text."""
    data, bounds = raw_bytes(texts)
    if not len(data):
        return {name: np.zeros(len(texts), dtype=np.int64) for name in COUNTS}
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    text = np.repeat(np.arange(len(texts)), n_words)
    space = WORD_SPACE[data]
    # lines of all texts, without their line breaks
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    filled = np.append(0, np.cumsum(~space))
    some = np.flatnonzero(filled[ends] > filled[starts])
    lines = distinct_spans(data, starts[some], ends[some])
    line_text = np.searchsorted(bounds, starts[some], side="right") - 1
    n_lines = np.bincount(line_text, minlength=len(texts))
    # the last byte of each line that isn't white space
    last = np.flatnonzero(~space)[filled[ends[some]] - 1]
    stops = np.isin(data[last], np.frombuffer(STOPS, np.uint8)) | (data[last] >= 0x80)
    again = np.append(False, words.codes[1:] == words.codes[:-1])
    again[words.bounds[:-1][n_words > 0]] = False
    # longer texts repeat more of their words by nature, so each stretch of 500 words is counted apart
    stretch = (np.arange(len(text)) - words.bounds[text]) // STRETCH
    stretches = np.append(0, np.cumsum(-(-n_words // STRETCH)))
    distinct = count_distinct(stretches[text] + stretch, words.codes, stretches[-1], len(words.distinct))
    letters = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) | (data >= 0x80)
    letters |= (data >= 0x30) & (data <= 0x39)
    word_starts, word_ends, _ = word_spans(data, bounds)
    upto = np.append(0, np.cumsum(letters))
    return {
        "n_words": n_words,
        "word_chars": sums(~space & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), bounds),
        "n_dup_lines": n_lines - count_distinct(line_text, lines.indices.to_numpy(), len(texts), len(lines.dictionary)),
        "n_repeat_words": repeated_window_words(words.codes, words.bounds),
        "word_bytes": sums(~space, bounds),
        "n_capitals": sums((data >= 0x41) & (data <= 0x5A), bounds),
        "n_lines": n_lines,
        "n_stutters": sums(again, words.bounds),
        "n_distinct": sums(distinct, stretches),
        "n_stops": np.bincount(line_text[stops], minlength=len(texts)),
        "n_letters": sums(letters, bounds),
        "n_wordless": sums(upto[word_ends] == upto[word_starts], words.bounds),
    }


def votes(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The votes of all rules on each text, as one number in base 3."""
    pattern = np.zeros(len(counts["n_words"]), dtype=np.int32)
    for count, among, junk, clean, least in RULES.values():
        share = counts[count] / np.maximum(counts[among], 1)
        vote = np.full(len(pattern), ABSTAINS, dtype=np.int32)
        if clean is not None:
            vote[share >= clean] = CLEAN
        vote[share >= junk if junk > 0 else share <= -junk] = JUNK
        vote[counts[among] < least] = ABSTAINS
        pattern = pattern * 3 + vote
    return pattern


def clean_probability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document with each vote pattern is clean, by expectation-maximisation.

    How often a rule gives each vote, or none, is estimated for clean and for junk documents apart; the
    ratio is what the vote says.  Two assumptions keep the classes what they are meant to be: the
    start, and that of a rule's votes for junk at least ``RIGHT`` are right.  The start also counts
    as some documents' worth of evidence, so that a small table changes little.
    """
    vote = patterns[:, None] // 3 ** np.arange(len(RULES) - 1, -1, -1) % 3
    cast = np.stack([vote == v for v in (CLEAN, JUNK, ABSTAINS)]).astype(float)  # vote, pattern, rule
    accused = np.einsum("p,pr->r", counts, cast[JUNK])
    two_sided = np.array([rule[3] is not None for rule in RULES.values()])
    start = np.empty((3, 2, len(RULES)))  # vote, class, rule
    start[CLEAN] = np.where(two_sided, [[0.8], [0.5]], 1e-6)
    start[JUNK] = [[0.01], [0.3]]
    start[ABSTAINS] = 1 - start[CLEAN] - start[JUNK]
    rates, share = start, 0.85
    for _ in range(rounds):
        evidence = np.log(rates[:, JUNK] / rates[:, CLEAN])  # vote, rule
        clean = 1 / (1 + np.exp(np.einsum("vpr,vr->p", cast, evidence) - np.log(share / (1 - share))))
        members = np.stack([clean, 1 - clean]) * counts  # class, pattern
        fresh = np.einsum("cp,vpr->vcr", members, cast) + 10 * start
        fresh[JUNK, CLEAN] = np.minimum(fresh[JUNK, CLEAN], (1 - RIGHT) * accused + 10 * start[JUNK, CLEAN])
        fresh /= fresh.sum(axis=0)
        done = np.abs(fresh - rates).max() < 1e-7
        rates, share = fresh, (members[CLEAN].sum() + 8.5) / (counts.sum() + 10)
        if done:
            break
    return clean


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The counts of every row of ``docs``, ``base_failed``, ``clean`` (a probability) and ``kept``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, z in byte_slices(texts):
                counts = document_counts(texts.slice(a, z - a))
                columns = [pa.array(counts[name].astype(np.int64)) for name in COUNTS[:5]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, z - a), *columns, pa.array(votes(counts))],
                    ["doc_id", *COUNTS[:5], "votes"],
                )

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS[:5]) + ", votes int"
    counted = cut(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, schema))
    cases = counted.groupBy("votes").count().orderBy("votes").collect()  # at most 3 ** len(RULES) rows
    patterns, counts = np.array([r["votes"] for r in cases], np.int64), np.array([r["count"] for r in cases], np.int64)
    clean = clean_probability(patterns, counts) if len(cases) else []
    table = docs.sparkSession.createDataFrame(list(zip(patterns.tolist(), map(float, clean))), "votes int, clean double")
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    failed = (F.col("n_words") < MIN_WORDS) | repeated
    judged = counted.join(F.broadcast(table), "votes").withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("clean") >= least)).drop("votes")
