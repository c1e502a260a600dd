"""Toxicity scores from a learned lexicon, matched with misspellings and weighed by context.

Learning uses labelled documents only, up to ``per_label`` of each label (chosen by a hash of the
id, so reruns agree):

* Terms are whole words and word beginnings that are much likelier in toxic documents than in others.
  Others may quote them; telling that apart is left to the context.
  Their support is the number of different words found before them, so that copies and near
  copies of one document count once.  There is no limit on their number; a term counts if chance alone would not explain it.
* A logistic model weighs what the matches of a document look like.

Matching: the terms form a trie.  Levenshtein automata of distance one run over the trie, so one
pass over a word finds every term within one edit of it (beginnings and short terms must match
exactly).  The product is a deterministic automaton that reads all distinct words of many texts in step.

Context: a match between an opening and a closing quotation mark of its text counts as quoted, not as abuse, and
matches that other matches surround count as a cluster.

Every document gets a score from 0 to 1 from its whole text; null text counts as empty, and an empty
text scores like any other text without matches.  Labels that are null or contradict each other
count as toxic if any of them is 1.  Without labels of both kinds all scores are the share of toxic labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.llm.arrays import byte_slices, characters, distinct_spans, raw_bytes, texts_of, utf8_offsets
from pricefold.llm.automaton import Automaton
from pricefold.llm.tokenizer import LETTER, NUMBER, character_classes
from pricefold.session import cut

PER_LABEL = 10_000
MIN_SUPPORT = 3
MIN_ODDS = 5
STEMS = (4, 5, 6)
STEM_END = "*"
FUZZY_LENGTH = 5
#: Quotation marks, and those that end what each of them begins.
QUOTES = {'"': '"', "“": '”"', "”": "”", "„": '“”"', "«": "»", "»": "«»"}
BEFORE_QUOTES = frozenset(" \t\r\n\u00a0\u202f([{<-–—/'‘*_>=:")
CLUSTER_WORDS = 50
NO_MATCH, EXACT, MISSPELLED = 0, 1, 2


class Lexicon:
    """Finds terms in words.  A term that ends in ``*`` is the beginning of a word."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str] = [""]  # "" none, "w" a word that may be misspelled, "x" an exact word, "*" a beginning
        for term in sorted(set(terms)):
            node, stem = 0, term.endswith(STEM_END)
            for c in term.removesuffix(STEM_END):
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append("")
                node = self.children[node][c]
            self.ends[node] += STEM_END if stem else "w" if len(term) >= FUZZY_LENGTH else "x"
        letters = sorted({c for node in self.children for c in node})
        self.letters = ["", *letters]  # symbol 0 is any other character
        self.symbols = np.zeros(0x110000, dtype=np.int16)
        self.symbols[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.automaton = Automaton(self._close({0: 0}), len(self.letters), self._follow)

    def _close(self, nodes: dict[int, int]) -> frozenset:
        """Add the nodes that are reached by leaving out a letter."""
        out = dict(nodes)
        for node, edits in nodes.items():
            if edits == 0:
                for child in self.children[node].values():
                    out[child] = min(out.get(child, 1), 1)
        return frozenset(out.items())

    def _follow(self, state: frozenset, symbol: int) -> tuple[frozenset, int]:
        if any(edits == 0 and STEM_END in self.ends[node] for node, edits in state):
            return state, 0  # whatever follows a beginning
        letter, out = self.letters[symbol], {}

        def reach(node: int, edits: int) -> None:
            if edits <= 1 and edits < out.get(node, 2):
                out[node] = edits

        for node, edits in state:
            reach(node, edits + 1)
            for c, child in self.children[node].items():
                reach(child, edits if c == letter else edits + 1)
        return self._close(out), 0

    def _match(self, state: frozenset) -> int:
        found = {(kind, edits) for node, edits in state for kind in self.ends[node]}
        if any(edits == 0 for _, edits in found):
            return EXACT
        return MISSPELLED if ("w", 1) in found else NO_MATCH

    def match(self, words: pa.Array) -> np.ndarray:
        """For each (lower-case) word whether it is a term, a misspelled one, or none."""
        points, bounds = characters(words)
        states = self.automaton.read(self.symbols[points], bounds)
        distinct, back = np.unique(states, return_inverse=True)
        return np.array([self._match(self.automaton.states[s]) for s in distinct.tolist()], dtype=np.int8)[back]


def letter_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters and numbers in lower-case ``texts``: the strings, their places, the texts' bounds among
    them, and the characters."""
    points, bounds = characters(texts)
    kind = character_classes()[points]
    inside = np.zeros(len(points) + 2, dtype=np.int8)
    inside[1:-1] = (kind == LETTER) | (kind == NUMBER)
    starts, ends = np.flatnonzero(np.diff(inside) > 0), np.flatnonzero(np.diff(inside) < 0)
    # a run over the end of a text is cut there
    inner = bounds[1:-1]
    crossed = np.unique(inner[(inner > 0) & (inner < len(points))])
    crossed = crossed[(inside[crossed] > 0) & (inside[crossed + 1] > 0)]
    starts, ends = np.sort(np.append(starts, crossed)), np.sort(np.append(ends, crossed))
    offsets = utf8_offsets(points)
    return distinct_spans(raw_bytes(texts)[0], offsets[starts], offsets[ends]), starts, np.searchsorted(starts, bounds), points


def quotations(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the opening and of the closing mark of each quotation; none reaches from one text into another.

    Marks that can be both are opening ones if they stand before a word and not after one.
    """
    marks = np.flatnonzero(np.isin(points, [ord(c) for c in QUOTES]))
    texts = np.searchsorted(bounds, marks, side="right") - 1
    found, text, start, opened = [], -1, 0, ""
    for at, own in zip(marks.tolist(), texts.tolist()):
        if own != text:
            text, opened = own, ""
        mark = chr(points[at])
        first, last = at == bounds[own], at + 1 == bounds[own + 1]
        begins = (first or chr(points[at - 1]) in BEFORE_QUOTES) and not last and not chr(points[at + 1]).isspace()
        if opened and mark in QUOTES[opened] and not (begins and mark == opened):
            found.append((start, at))
            opened = ""
        elif mark == "«" or (begins and (not opened or mark == opened)):
            start, opened = at, mark
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


N_FEATURES = 7


def match_features(texts: pa.Array, lexicon: Lexicon, window: int = CLUSTER_WORDS) -> np.ndarray:
    """What the lexicon's matches in each text look like, one row per text."""
    out = np.zeros((len(texts), N_FEATURES))
    out[:, 0] = 1
    texts = pc.utf8_lower(texts)
    if not pc.sum(pc.binary_length(texts)).as_py():
        return out
    words, places, bounds, points = letter_words(texts)
    kind = lexicon.match(words.dictionary)[words.indices.to_numpy()]
    hits = np.flatnonzero(kind)
    if not len(hits):
        return out
    text = np.searchsorted(bounds, hits, side="right") - 1
    opening, closing = quotations(points, np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)))
    last = np.searchsorted(opening, places[hits]) - 1
    quoted = (last >= 0) & (places[hits] < np.append(closing, 0)[last])
    exact = kind[hits] == EXACT
    abuse = exact & ~quoted
    from_, to = np.maximum(hits - window, bounds[text]), np.minimum(hits + window, bounds[text + 1] - 1)
    strong = hits[abuse]
    around = np.searchsorted(strong, to, side="right") - np.searchsorted(strong, from_)
    for column, chosen in ((2, abuse), (4, ~exact & ~quoted), (5, quoted)):
        out[:, column] = np.log1p(np.bincount(text[chosen], minlength=len(texts)))
    out[:, 1] = out[:, 2] > 0
    np.maximum.at(out[:, 3], text[abuse], np.log1p(around[abuse] - 1))
    np.maximum.at(out[:, 6], text[~exact], np.log1p(around[~exact]))
    return out


def term_counts(sample: DataFrame) -> DataFrame:
    """``term``, and in how many toxic and other documents of ``sample`` it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = pc.utf8_lower(texts_of(batch.column(0))), batch.column(1).to_numpy()
            for a, z in byte_slices(texts):
                words, _, bounds, _ = letter_words(texts.slice(a, z - a))
                text = np.repeat(np.arange(a, z), np.diff(bounds))
                for size in (0, *STEMS):
                    terms, code = terms_of(words, size)
                    pairs = np.unique(code[code >= 0].astype(np.int64) * len(texts) + text[code >= 0])
                    term, label = pairs // len(texts), toxic[pairs % len(texts)]
                    n = [np.bincount(term[label == x], minlength=len(terms)) for x in (1, 0)]
                    yield pa.RecordBatch.from_arrays([terms, pa.array(n[0]), pa.array(n[1])], ["term", "toxic", "other"])

    counts = sample.select("text", "toxic").mapInArrow(count, "term string, toxic long, other long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def terms_of(words: pa.DictionaryArray, size: int) -> tuple[pa.Array, np.ndarray]:
    """The words themselves (``size`` 0) or their beginnings of ``size`` letters, and the number of each word's term."""
    if not size:
        return words.dictionary, words.indices.to_numpy()
    long = pc.greater_equal(pc.utf8_length(words.dictionary), size).to_numpy(zero_copy_only=False)
    stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words.dictionary, 0, size), STEM_END, "").dictionary_encode()
    return stems.dictionary, np.where(long, stems.indices.to_numpy(), -1)[words.indices.to_numpy()]


def words_before(sample: DataFrame, terms: list[str]) -> DataFrame:
    """``term`` and how many different words stand before it in ``sample``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.string())
        for batch in batches:
            texts = pc.utf8_lower(texts_of(batch.column(0)))
            for a, z in byte_slices(texts):
                words, _, bounds, _ = letter_words(texts.slice(a, z - a))
                for size in (0, *STEMS):
                    names, code = terms_of(words, size)
                    known = pc.is_in(names, value_set=wanted).to_numpy(zero_copy_only=False)
                    at = np.flatnonzero((code >= 0) & known[code]) if len(names) else np.zeros(0, np.int64)
                    at = at[~np.isin(at, bounds)]
                    before = words.dictionary.take(pa.array(words.indices.to_numpy()[at - 1]))
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(code[at])), before], ["term", "before"])

    found = sample.select("text").mapInArrow(find, "term string, before string").distinct()
    return found.groupBy("term").agg(F.count(F.lit(1)).alias("support"))


def evidence(share: float) -> Column:
    """Minus the logarithm of a bound on the chance that so many of a term's ``n`` documents are toxic, if ``share`` of all are.

    A term must beat the number of terms in as many documents: among a million rare words some meet only toxic texts by chance.
    """
    toxic, other = F.col("toxic"), F.col("other")
    against = F.when(other > 0, other * F.log(other / F.col("n") / (1 - share))).otherwise(0.0)
    return toxic * F.log(toxic / F.col("n") / share) + against


def learn_terms(sample: DataFrame) -> list[str]:
    """All terms that tell the toxic documents of ``sample`` from the others; the size of the sample bounds their number."""
    totals = Counter({r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()})
    odds = (F.col("toxic") + 0.5) / (totals[1] + 1) / ((F.col("other") + 0.5) / (totals[0] + 1))
    counts = cut(term_counts(sample).withColumn("n", F.col("toxic") + F.col("other")))
    alike = counts.groupBy("n").agg(F.count(F.lit(1)).alias("alike"))  # at most as many rows as the sample
    likely = counts.where(F.col("toxic") >= MIN_SUPPORT).withColumn("odds", odds).where(F.col("odds") >= MIN_ODDS)
    likely = likely.join(F.broadcast(alike), "n").where(evidence(totals[1] / (totals[0] + totals[1])) >= F.log("alike")).collect()
    if not likely:
        return []
    toxic, odds = ({r["term"]: r[name] for r in likely} for name in ("toxic", "odds"))
    support = words_before(sample.where("toxic = 1"), list(toxic)).collect()
    found = {r["term"]: r["support"] for r in support if r["support"] >= MIN_SUPPORT}
    # a beginning that harmless words share says less than the words it stands for
    best = Counter()
    for word in found:
        for size in STEMS if not word.endswith(STEM_END) else ():
            best[word[:size] + STEM_END] = max(best[word[:size] + STEM_END], odds[word])
    found = {term: n for term, n in found.items() if odds[term] >= best[term] / 2}
    # whole words stay beside their beginnings, as only they are found when misspelled
    terms = [term for term in found if not term.endswith(STEM_END)]
    stems: set[str] = set()
    for stem in sorted(found.keys() - set(terms), key=len):
        if any(stem[:size] + STEM_END in stems for size in STEMS if size < len(stem) - 1):
            continue  # a shorter beginning covers it
        whole = [word for word in terms if word.startswith(stem[:-1])]
        if len(whole) != 1 or toxic[whole[0]] < 0.98 * toxic[stem]:  # else the beginning is that word
            stems.add(stem)
    terms += stems
    return sorted(terms)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Coefficients of a logistic model, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - penalty @ w
        change = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, gradient)
        w += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-6:
            break
    return w


@dataclass
class Model:
    """What was learned: terms and the weights of the match features."""

    terms: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
        parts = [match_features(texts.slice(a, z - a), lexicon) @ self.weights for a, z in byte_slices(texts)]
        return 1 / (1 + np.exp(-np.concatenate([np.zeros(0), *parts])))


def learn(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Model:
    """Learn from the rows of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = Counter({r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()})
    if not totals[0] or not totals[1]:
        return Model([], np.array([30.0 if totals[1] else -30.0, *[0.0] * (N_FEATURES - 1)]))
    share = {label: min(1.0, per_label / totals[label]) for label in (0, 1)}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)
    chosen = known.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    # about ``per_label`` ids of each label
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = cut(sample.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id"))
    terms = learn_terms(sample)
    rows = labelled_features(sample, terms).toArrow()  # as many short rows as the sample has
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    y = rows["toxic"].to_numpy()
    return Model(terms, fit_logistic(x, y, np.where(y == 1, 1 / share[1], 1 / share[0])))


def labelled_features(sample: DataFrame, terms: list[str]) -> DataFrame:
    """``toxic`` and the array ``features`` of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            texts = texts_of(batch.column(1))
            parts = [match_features(texts.slice(a, z - a), lexicon) for a, z in byte_slices(texts)]
            rows = np.concatenate([np.zeros((0, N_FEATURES)), *parts])
            features = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, N_FEATURES, dtype=np.int32), rows.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), features], ["toxic", "features"])

    return sample.select("toxic", "text").mapInArrow(compute, "toxic int, features array<double>")


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms)
        for batch in batches:
            scores = pa.array(model.scores(texts_of(batch.column(1)), lexicon))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """``docs`` without the rows whose score reaches ``threshold``, all columns unchanged."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms)
        for batch in batches:
            yield batch.filter(pa.array(model.scores(texts_of(batch.column(at)), lexicon) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def id_remainder(n: int) -> Column:
    """CRC-32 of the id written as text, modulo ``n``: a split into folds that doesn't depend on the text."""
    return F.crc32(F.col("doc_id").cast("string")) % n
