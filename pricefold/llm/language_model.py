"""Scores of documents by a hashed maximum-entropy language model learned from the documents themselves.

The probability of a word after its predecessors is that of its class, times that of the word in
its class.  The class comes from a softmax over hashed features: the previous word, the one before
it (a skip feature), and the pair.  Classes combine how frequent a word is with the kind of text
it mostly stands in; kinds are clusters of frequent words that share documents.  A class of its own
holds words seen once and words never seen, which count as one type.

This is mixed with how often the word itself follows the previous word, and the one before it, in
training documents.  These word pairs are hashed features too, as many as the documents have.  How
much each part counts depends on how often the two words before were seen, and is learned from the
training documents, where a token never vouches for itself.

How the work is spread:

1. Documents are stored as blocks of bounded size: the distinct words of a block, and its texts as
   numbers of these words.  So only distinct words and pairs per block are ever shuffled, not tokens.
2. Words are counted over all blocks, get a class, and the result returns to each block.  So do the
   counts of word pairs, which are summed in ranges of their hashes.
3. A context is all that the features see of a token's predecessors.  All training tokens are summed to
   counts by context and class, whose number depends on the model's size only.  Each gradient
   update is a job over these contexts.
4. Documents are scored block by block by table lookups.

A text is its words (A-Z lower-cased, split at ASCII white space) and one end token.  Null text has the end token only.
Without training documents every token is unknown.  Scores are base-10 logarithms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.llm.arrays import byte_slices, split_words, sums, texts_of
from pricefold.session import cut, work_dir

BLOCK_BYTES = 5_000_000
#: Of one task, and of one block; both fit one number with the task's.
MAX_BLOCKS, MAX_WORDS = 1 << 16, 1 << 28
END = ""  # no word is empty
SMOOTHING = 0.1
N_HEAD = 199  # frequent words that are features of their own
N_KINDS, N_BANDS = 8, 7
RARE = 0
N_CLASSES = 1 + N_KINDS * N_BANDS
N_PREVIOUS = N_CLASSES + N_HEAD
N_CONTEXTS = N_PREVIOUS * N_CLASSES
N_HASHED = 2048
N_FEATURES = 1 + N_PREVIOUS + N_CLASSES + N_HASHED
ACTIVE = 4  # features of each context
UPDATES, TRAINERS = 15, 8

BLOCK_SCHEMA = "block long, doc_ids array<long>, training array<boolean>, lengths array<int>, codes binary, words array<string>"
#: A block's texts as numbers of words, what is known of each word, and the counts of its word pairs.
TOKEN_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<int>, codes binary, marks binary, pairs binary"
SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"
#: Hashes of word pairs have so many bits that few pairs share one at any size of the input.
PAIR_BITS = 40
NEAR, FAR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PART_PAIRS = 4_000_000  # pairs that one task sums at a time
#: Steps of how often a word was seen, and of how much likelier a pair makes a word, for the shares of the mixture.
N_SEEN, N_RATIOS, LEAST_RATIO = 12, 34, -8


def pack(array: np.ndarray) -> bytes:
    return zstandard.compress(array.tobytes(), 1)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=dtype)


def pack_numbers(array: np.ndarray) -> bytes:
    """Like ``pack`` for 64-bit numbers that are mostly small: first all lowest bytes, then the next ones."""
    return zstandard.compress(array.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpack(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def store_blocks(docs: DataFrame, training: Column, folder: str) -> DataFrame:
    """Write the documents as blocks below ``folder``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * MAX_BLOCKS
        for batch in batches:
            texts = texts_of(batch.column(1))
            for a, z in byte_slices(texts, BLOCK_BYTES):
                words = split_words(pc.ascii_lower(texts.slice(a, z - a)))
                names = pa.concat_arrays([pa.array([END]), words.distinct])
                # each text's words, and the end token after them
                codes = np.insert(words.codes + 1, words.bounds[1:], 0).astype(np.int32)
                block = [
                    [number],
                    batch.column(0).slice(a, z - a),
                    batch.column(2).slice(a, z - a),
                    np.diff(words.bounds).astype(np.int32) + 1,
                    [pack(codes)],
                    names,
                ]
                wrap = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
                columns = [pa.array(v) if i in (0, 4) else wrap(v) for i, v in enumerate(block)]
                yield pa.RecordBatch.from_arrays(
                    columns, ["block", "doc_ids", "training", "lengths", "codes", "words"]
                )
                number += 1

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    rows.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(folder)


class Block:
    """One row of the stored blocks."""

    def __init__(self, table: pa.Table | pa.RecordBatch, row: int = 0):
        column = lambda name: table.column(name)[row]
        self.number = column("block").as_py() if "block" in table.schema.names else None
        self.doc_ids = column("doc_ids").values
        self.training = column("training").values.to_numpy(zero_copy_only=False)
        self.lengths = column("lengths").values.to_numpy()
        self.codes = unpack(column("codes").as_py(), np.int32)
        self.words = column("words").values if "words" in table.schema.names else None
        self.bounds = np.append(0, np.cumsum(self.lengths, dtype=np.int64))
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.place = np.arange(len(self.codes)) - self.bounds[self.text]  # of each token in its text

    def head(self, words: list[str]) -> np.ndarray:
        """For each distinct word its number in ``words``, or -1."""
        return pc.fill_null(pc.index_in(self.words, pa.array(words, pa.string())), -1).to_numpy()

    def kinds(self, head_kinds: np.ndarray, words: list[str]) -> np.ndarray:
        """The kind of each text: that of most of its frequent words."""
        found = self.head(words)[self.codes]
        some = found >= 0
        counts = np.bincount(self.text[some] * N_KINDS + head_kinds[found[some]], minlength=len(self.lengths) * N_KINDS)
        return counts.reshape(-1, N_KINDS).argmax(axis=1)


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield Block(batch, row)


def frequent_words(blocks: DataFrame) -> list[str]:
    """The words that are most frequent in training documents, judged by the most frequent ones of each block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            n = np.bincount(block.codes[block.training[block.text]], minlength=len(block.words))
            top = np.argsort(-n, kind="stable")[: 4 * N_HEAD]
            top = top[(n[top] > 0) & (top > 0)]
            yield pa.RecordBatch.from_arrays([block.words.take(pa.array(top)), pa.array(n[top])], ["word", "n"])

    counts = blocks.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(N_HEAD).collect()]


def cluster_words(blocks: DataFrame, words: list[str]) -> np.ndarray:
    """The kind of each frequent word: k-means on how much more often than by chance words share documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((len(words), len(words)))
        for block in blocks_of(batches):
            found = block.head(words)[block.codes]
            some = (found >= 0) & block.training[block.text]
            has = np.zeros((len(block.lengths), len(words)), dtype=np.float32)
            has[block.text[some], found[some]] = 1
            together += has.T @ has
        a, b = np.nonzero(together)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(together[a, b])], ["a", "b", "n"])

    if not words:
        return np.zeros(0, dtype=np.int64)
    pairs = blocks.mapInArrow(count, "a long, b long, n double").groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
    together = np.full((len(words), len(words)), 0.5)
    together[pairs["a"].to_numpy(), pairs["b"].to_numpy()] += pairs["n"].to_numpy()
    alone = np.diag(together)
    vectors = np.log(together / np.sqrt(alone[:, None] * alone[None, :]))
    centres = [vectors[0]]
    for _ in range(N_KINDS - 1):  # each next centre is farthest from those before
        distance = np.min([((vectors - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres.append(vectors[distance.argmax()])
    for _ in range(30):
        kinds = np.argmin([((vectors - c) ** 2).sum(axis=1) for c in centres], axis=0)
        centres = [vectors[kinds == k].mean(axis=0) if (kinds == k).any() else c for k, c in enumerate(centres)]
    return kinds


def vocabulary(blocks: DataFrame, head: list[str], head_kinds: np.ndarray) -> DataFrame:
    """``word``, its count ``n`` in training documents, its ``kind``, for all words in them."""
    columns = [f"k{k}" for k in range(N_KINDS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            known = block.training[block.text]
            kinds = block.kinds(head_kinds, head)[block.text[known]]
            n = np.bincount(block.codes[known] * np.int64(N_KINDS) + kinds, minlength=len(block.words) * N_KINDS)
            n = n.reshape(-1, N_KINDS)
            some = np.flatnonzero(n.sum(axis=1))
            counts = [pa.array(n[some, k]) for k in range(N_KINDS)]
            yield pa.RecordBatch.from_arrays([block.words.take(pa.array(some)), *counts], ["word", *columns])

    schema = "word string, " + ", ".join(f"{c} long" for c in columns)
    counts = blocks.mapInArrow(count, schema).groupBy("word").agg(*(F.sum(c).alias(c) for c in columns))
    most = F.array_position(F.array(*columns), F.greatest(*columns)) - 1
    return counts.select("word", sum(map(F.col, columns)).alias("n"), most.cast("int").alias("kind"))


def with_marks(known: DataFrame, total: int, head: list[str]) -> DataFrame:
    """The vocabulary with each word's class, and its ``mark``: count, class and feature in one number.

    Each band of frequency is eight times as rare as the one before.  Frequent words are features of their own.
    """
    band = F.least(F.floor(F.log2(total / F.col("n")) / 3), F.lit(N_BANDS - 1)).cast("int")
    class_ = F.when(F.col("n") <= 1, RARE).otherwise(1 + F.col("kind") * N_BANDS + band)
    own = known.sparkSession.createDataFrame(list(zip(head, range(N_CLASSES, N_PREVIOUS))), "word string, own int")
    rows = known.withColumn("class", class_).join(F.broadcast(own), "word", "left")
    feature = F.coalesce("own", "class")
    return rows.select("word", "n", "class", ((F.col("n") * 256 + F.col("class")) * 256 + feature).alias("mark"))


def mark_words(blocks: DataFrame, known: DataFrame) -> DataFrame:
    """The mark of every word of every block; words without a row are unknown."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                place = number * MAX_WORDS + np.arange(len(words.values))
                yield pa.RecordBatch.from_arrays([pa.array(place), words.values], ["place", "word"])

    words = blocks.select("block", "words").mapInArrow(names, "place long, word string")
    marks = words.join(known.select("word", "mark"), "word")
    return marks.select(F.shiftright("place", 28).alias("block"), (F.col("place") % MAX_WORDS).cast("int").alias("code"), "mark")


def word_pairs(block: Block, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word pairs of a block in order, and which of them each pair is.

    The pairs are each token with the one before it, each with the second before it, and each distinct word
    with the end of a text.  What stands before a text is an end token.
    """
    words = hashes.view(np.uint64)
    own = words[block.codes]
    before = np.concatenate([words[:1], words[:1], own])
    near = before[1:-1] * NEAR + own
    far = np.where(block.place > 0, before[:-2] * FAR + own, near)
    pairs = np.concatenate([near, far, words * NEAR + words[0]]) >> np.uint64(64 - PAIR_BITS)
    return np.unique(pairs.astype(np.int64), return_inverse=True)


def count_pairs(blocks: DataFrame) -> DataFrame:
    """``counts`` of a block's word pairs in all training documents, in order of ``part`` and hash."""
    tokens = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    spread = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_parts = max(2 * spread, 2 * tokens // PART_PAIRS)
    edges = np.array([(part << PAIR_BITS) // n_parts for part in range(n_parts + 1)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch, row)
                hashes = batch.column("hashes")[row].values.to_numpy()
                pairs, back = word_pairs(block, hashes)
                known = block.training[block.text]
                n = np.bincount(back, np.concatenate([known, known & (block.place > 0), np.zeros(len(hashes))]), len(pairs))
                cuts = np.searchsorted(pairs, edges)
                parts = np.flatnonzero(np.diff(cuts))
                ranges = [slice(cuts[part], cuts[part + 1]) for part in parts]
                columns = [
                    pa.array(parts), pa.array(np.full(len(parts), block.number)),
                    pa.array([pack_numbers(np.diff(pairs[r], prepend=0)) for r in ranges], pa.binary()),
                    pa.array([pack_numbers(n[r]) for r in ranges], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "pairs", "n"])

    def add(rows: pa.Table) -> pa.Table:
        pairs = [np.cumsum(unpack_numbers(data.as_py())) for data in rows["pairs"]]
        n = np.concatenate([unpack_numbers(data.as_py()) for data in rows["n"]])
        back = np.unique(np.concatenate(pairs), return_inverse=True)[1]
        total = np.bincount(back, n)[back]
        bounds = np.cumsum([0, *map(len, pairs)])
        counts = [pack_numbers(total[a:b]) for a, b in zip(bounds, bounds[1:])]
        return pa.table([rows["block"], rows["part"], pa.array(counts, pa.binary())], names=["block", "part", "counts"])

    hashed = blocks.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))).drop("words")
    found = hashed.mapInArrow(count, "part long, block long, pairs binary, n binary")
    return found.groupBy("part").applyInArrow(add, "block long, part long, counts binary")


def tokens_with_counts(blocks: DataFrame, marks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Blocks with the mark of each word and the counts of each word pair."""

    def compute(own: pa.Table, known: pa.Table) -> pa.Table:
        block = Block(own)
        hashes = own["hashes"].combine_chunks().values.to_numpy()
        counts = known.filter(pc.is_valid(known["counts"])).sort_by("code")["counts"]
        marks = known.filter(pc.is_null(known["counts"]))
        mark = np.full(len(hashes), RARE * 257, dtype=np.int64)
        mark[marks["code"].to_numpy()] = marks["mark"].to_numpy()
        n = np.concatenate([unpack_numbers(data.as_py()) for data in counts])[word_pairs(block, hashes)[1]]
        packed = [pa.array([data], pa.binary()) for data in (pack_numbers(mark), pack_numbers(n))]
        columns = [own[name] for name in ("doc_ids", "training", "lengths", "codes")]
        return pa.table([*columns, *packed], names=[c.split()[0] for c in TOKEN_SCHEMA.split(", ")])

    blocks = blocks.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))).drop("words")
    known = marks.select("block", "code", "mark", F.lit(None).cast("binary").alias("counts")).unionByName(
        pairs.select("block", F.col("part").cast("int").alias("code"), F.lit(0).cast("long").alias("mark"), "counts")
    )
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(compute, TOKEN_SCHEMA)


class Tokens(Block):
    """One row of the blocks with counts."""

    def __init__(self, table: pa.RecordBatch, row: int):
        super().__init__(table, row)
        self.marks = unpack_numbers(table.column("marks")[row].as_py())
        self.n = self.marks >> 16
        self.classes = self.marks >> 8 & 255

    def contexts(self, class_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Context and class of each token; what stands before the text counts as rare words."""
        features = (self.marks & 255)[self.codes]
        classes = class_of[features]
        previous, skipped = np.full(len(classes), RARE), np.full(len(classes), RARE)
        previous[1:], skipped[2:] = features[:-1], classes[:-2]
        previous[self.place < 1] = RARE
        skipped[self.place < 2] = RARE
        return previous * N_CLASSES + skipped, classes

    def pair_shares(self, pairs: bytes, without_own: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each token's word follows the word before it, and the second before it, as shares.

        Also a number for how often these two words were seen.  ``without_own`` leaves the token itself out.
        """
        n, size = unpack_numbers(pairs), len(self.codes)
        before = np.concatenate([[0, 0], self.codes])
        seen = np.stack([self.n[before[1:-1]], (self.n - n[2 * size :])[before[:-2]]])  # the last word has no second next
        n = n[: 2 * size].reshape(2, size)
        if without_own:
            seen, n = seen - 1, np.maximum(n - 1, 0)
        seen[1, self.place == 0] = 0
        near, far = np.where(seen > 0, n / np.maximum(seen, 1), 0.0)
        steps = np.minimum(np.ceil(np.log2(np.maximum(seen, 0) + 1)), N_SEEN - 1).astype(np.int64)
        return near, far, steps[0] * N_SEEN + steps[1]


def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Tokens, bytes]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield Tokens(batch, row), batch.column("pairs")[row].as_py()


def word_shares(tokens: Tokens, totals: dict[int, tuple[int, int]]) -> np.ndarray:
    """The share of each distinct word in its class; ``totals`` has the number of words and of tokens of each class."""
    in_class = np.ones(N_CLASSES)
    for c, (types, seen) in totals.items():
        in_class[c] = seen + SMOOTHING * types
    n_rare = totals.get(RARE, (0, 0))[0]
    share = (tokens.n + SMOOTHING) / in_class[tokens.classes]
    # words never seen have half of their class, and words seen once the other half
    rare = tokens.classes == RARE
    share[rare] = 0.5 if n_rare else 1.0
    share[rare & (tokens.n > 0)] /= max(n_rare, 1)
    return share


def classes_of_features(known: DataFrame) -> np.ndarray:
    """The class of each feature of a word: itself, or that of the frequent word."""
    classes = np.arange(N_PREVIOUS)
    for row in known.where(F.col("mark") % 256 >= N_CLASSES).select("mark").collect():  # up to ``N_HEAD`` words
        classes[row["mark"] & 255] = row["mark"] >> 8 & 255
    return classes


def context_features(contexts: np.ndarray) -> np.ndarray:
    """The ``ACTIVE`` features of each context: one that is always there, the two words, and their hashed pair."""
    previous, skipped = np.divmod(contexts, N_CLASSES)
    pair = (contexts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % N_HASHED
    own = [np.zeros_like(contexts), 1 + previous, 1 + N_PREVIOUS + skipped, 1 + N_PREVIOUS + N_CLASSES + pair]
    return np.stack(own, axis=1)


def class_log_probabilities(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural logarithms, one row per context."""
    scores = weights[context_features(contexts)].sum(axis=1)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def count_contexts(tokens: DataFrame, class_of: np.ndarray) -> DataFrame:
    """``context`` and ``counts``, how often each class follows it in training documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(N_CONTEXTS * N_CLASSES, dtype=np.int64)
        for block, _ in tokens_of(batches):
            contexts, classes = block.contexts(class_of)
            np.add.at(seen, (contexts * N_CLASSES + classes)[block.training[block.text]], 1)
        found = np.flatnonzero(seen)
        columns = [pa.array(found // N_CLASSES), pa.array(found % N_CLASSES), pa.array(seen[found])]
        yield pa.RecordBatch.from_arrays(columns, ["context", "class", "n"])

    rows = tokens.mapInArrow(count, "context long, class long, n long")
    sums_ = rows.groupBy("context", "class").agg(F.sum("n").alias("n"))
    return sums_.groupBy("context").agg(F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("m")).select(
        "context", F.transform(F.sequence(F.lit(0), F.lit(N_CLASSES - 1)), lambda c: F.coalesce(F.col("m")[c.cast("long")], F.lit(0))).alias("counts")
    )


def train(contexts: DataFrame) -> np.ndarray:
    """Weights by ``UPDATES`` gradient steps, each over all contexts.

    A step is scaled by how often a feature occurs, so that it never overshoots.
    """

    def gradient(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ahead, often = np.zeros((N_FEATURES, N_CLASSES)), np.zeros(N_FEATURES)
            for batch in batches:
                own = batch.column(0).to_numpy()
                seen = batch.column(1).flatten().to_numpy().reshape(-1, N_CLASSES)
                total = seen.sum(axis=1)
                missing = seen - total[:, None] * np.exp(class_log_probabilities(weights, own))
                for feature in context_features(own).T:
                    np.add.at(ahead, feature, missing)
                    np.add.at(often, feature, total)
            some = np.flatnonzero(often)
            steps = pa.FixedSizeListArray.from_arrays(ahead[some].ravel(), N_CLASSES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(often[some]), steps], ["feature", "n", "ahead"])

        parts = contexts.mapInArrow(compute, "feature long, n double, ahead array<double>").toArrow()
        ahead, often = np.zeros((N_FEATURES, N_CLASSES)), np.zeros(N_FEATURES)
        features = parts["feature"].to_numpy()
        np.add.at(often, features, parts["n"].to_numpy())
        np.add.at(ahead, features, parts["ahead"].combine_chunks().flatten().to_numpy().reshape(-1, N_CLASSES))
        return ahead, often

    weights, speed = np.zeros((N_FEATURES, N_CLASSES)), np.zeros((N_FEATURES, N_CLASSES))
    for _ in range(UPDATES):
        ahead, often = gradient(weights)
        # the gradient over the curvature of a class that has its present share
        expected = np.maximum(often[:, None] / N_CLASSES, 1.0)
        speed = 0.5 * speed + np.clip(ahead / (ACTIVE * expected + np.abs(ahead)), -1, 1)
        weights = weights + speed
    return weights


def learn_mixture(tokens: DataFrame, class_of: np.ndarray, table: np.ndarray, totals: dict[int, tuple[int, int]]) -> np.ndarray:
    """Shares of the class model and of both kinds of word pairs, by how often the two words before were seen.

    The shares make the training documents most likely, by expectation maximisation over counts of how much
    likelier the pairs make a token than the class model does.
    """

    def step(share: np.ndarray, base: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.clip(np.round(np.log2(share / base)) - LEAST_RATIO + 1, 0, N_RATIOS - 1).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(N_SEEN**2 * N_RATIOS**2, dtype=np.int64)
        for block, pairs in tokens_of(batches):
            base = table[block.contexts(class_of)] + np.log10(word_shares(block, totals))[block.codes]
            near, far, cell = block.pair_shares(pairs, without_own=True)
            cell = (cell * N_RATIOS + step(near, 10**base)) * N_RATIOS + step(far, 10**base)
            seen += np.bincount(cell[block.training[block.text]], minlength=len(seen))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["cell", "n"])

    found = tokens.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(N_SEEN**2 * N_RATIOS**2)
    seen[found["cell"].to_numpy()] = found["n"].to_numpy()
    seen = seen.reshape(N_SEEN**2, N_RATIOS, N_RATIOS)
    ratio = np.append(0.0, 2.0 ** (np.arange(N_RATIOS - 1) + LEAST_RATIO))
    parts = np.stack(np.broadcast_arrays(1.0, ratio[:, None], ratio[None, :]))
    near, far = np.divmod(np.arange(N_SEEN**2), N_SEEN)
    shares = np.stack([np.ones(N_SEEN**2), near > 0, far > 0], axis=1)  # words never seen say nothing
    shares /= shares.sum(axis=1, keepdims=True)
    for _ in range(100):
        mixed = np.einsum("cp,pij->cij", shares, parts)
        shares = shares * np.einsum("cij,pij->cp", seen / mixed, parts)
        shares[:, 0] += 1
        shares /= shares.sum(axis=1, keepdims=True)
    return shares


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of every row of ``docs`` by models learned from the rows where ``training`` holds.

    ``base_score`` is that of word frequencies alone, ``score`` that of the model described above.
    """
    blocks = store_blocks(docs, training, work_dir(docs.sparkSession, "blocks"))
    head = frequent_words(blocks)
    known = cut(vocabulary(blocks, head, cluster_words(blocks, head)))
    total = known.agg(F.sum("n")).first()[0] or 0
    known = with_marks(known, total, head)
    by_class = known.groupBy("class").agg(F.count(F.lit(1)).alias("types"), F.sum("n").alias("tokens")).collect()
    totals = {r["class"]: (r["types"], r["tokens"]) for r in by_class}
    n_types = sum(types for types, _ in totals.values())
    tokens = cut(tokens_with_counts(blocks, mark_words(blocks, known), count_pairs(blocks)))
    class_of = classes_of_features(known)
    weights = train(cut(count_contexts(tokens, class_of).coalesce(TRAINERS)))
    table = class_log_probabilities(weights, np.arange(N_CONTEXTS)).astype(np.float32) / np.float32(np.log(10))
    mixture = learn_mixture(tokens, class_of, table, totals)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, pairs in tokens_of(batches):
            by_class = table[block.contexts(class_of)] + np.log10(word_shares(block, totals))[block.codes]
            near, far, cell = block.pair_shares(pairs, without_own=False)
            own = mixture[cell]
            scores = np.log10(own[:, 0] * 10**by_class + own[:, 1] * near + own[:, 2] * far)
            base = np.log10((block.n + SMOOTHING) / (total + SMOOTHING * (n_types + 1)))[block.codes]
            columns = [
                block.doc_ids, pa.array(block.training), pa.array(block.lengths.astype(np.int64)),
                pa.array(sums(block.n[block.codes] > 0, block.bounds)),
                *(pa.array(np.add.reduceat(values, block.bounds[:-1])) for values in (base, scores)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCORE_SCHEMA.split(", ")])

    n_training = F.lit(total).cast("long").alias("train_tokens")
    scored = tokens.mapInArrow(score, SCORE_SCHEMA)
    return scored.select("doc_id", "training", "n_tokens", "n_known", n_training, "base_score", "score")
