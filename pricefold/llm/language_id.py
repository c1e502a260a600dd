"""Language of documents by hyperdimensional profiles.

Every letter has a random vector of ``DIMENSIONS`` signs, drawn from its code point.  A letter trigram is
bound into one vector: its letters' vectors, each permuted by its place, multiplied with each other.  The
vectors of different trigrams are close to orthogonal, so the sum of a text's trigram vectors (its bundle)
is a profile of fixed size, whatever the alphabet.  A language's prototype is the sum of its documents'
profiles at unit length; a document gets the language whose prototype has the highest cosine with it.

Letters are lower-cased; every run of other characters is one blank.  Marks that combine with letters belong
to words.  Null counts as empty; a text without a letter is ``und`` with score 0, as is every text if no document
names a language.  Ties go to the least language name.  Repeated rows count each time, null ids are ids
like any other, and an empty table gives no rows.  Other columns of the documents are not read.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.llm.arrays import byte_slices, characters, texts_of

DIMENSIONS = 1024
UNKNOWN = "und"
LETTER = 1 << 31
#: Bytes of text whose profiles are computed together, and trigrams that are bound at a time.
BLOCK_BYTES, BLOCK_GRAMS = 256_000, 16_384
#: Profiles are added as whole numbers of this unit, so that their order doesn't matter.
UNIT = 1 << 20


@functools.cache
def letter_case() -> np.ndarray:
    """A number for each code point: 0 if it is no part of a word; letters have ``LETTER`` set, marks don't."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            table[point] = ord(letter.lower()[0]) | LETTER
        elif unicodedata.category(letter)[0] == "M":
            table[point] = point
    return table


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A random row of ``DIMENSIONS`` bits for each code point, as 64-bit numbers (SplitMix64)."""
    words = DIMENSIONS // 64
    x = (letters.astype(np.uint64)[:, None] * np.uint64(words) + np.arange(1, words + 1, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_vectors(grams: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The bound vector of each trigram, as signs; multiplying signs is adding bits without carry."""
    n = len(vectors)
    bits = vectors[grams % n] ^ np.roll(vectors, 1, axis=1)[grams // n % n] ^ np.roll(vectors, 2, axis=1)[grams // n // n]
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def profiles(texts: pa.Array) -> np.ndarray:
    """The sum of the trigram vectors of each text, at unit length; zero for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    points, bounds = characters(pc.binary_join_element_wise("", texts, "", " "))
    letters = letter_case()[points]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    # of a run of other characters only the first stays; every text starts and ends with a blank
    keep = letters > 0
    keep[1:] |= keep[:-1].copy()
    keep[bounds[:-1]] = True
    spoken = np.bincount(text[letters >= LETTER], minlength=len(texts)) > 0
    keep &= spoken[text]
    text, coded = text[keep], pa.array(letters[keep]).dictionary_encode()
    code, n = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    inside = text[2:] == text[:-2]
    grams = pa.array(((code[:-2] * n + code[1:-1]) * n + code[2:])[inside]).dictionary_encode()
    text, which, distinct = text[2:][inside], grams.indices.to_numpy(), grams.dictionary.to_numpy()
    vectors = letter_vectors(coded.dictionary.to_numpy())
    for first in range(0, len(distinct), BLOCK_GRAMS):
        part = distinct[first : first + BLOCK_GRAMS]
        here = slice(None) if len(part) == len(distinct) else (which >= first) & (which < first + len(part))
        counts = np.bincount(text[here] * len(part) + which[here] - first, minlength=len(out) * len(part))
        out += counts.reshape(len(out), -1).astype(np.float32) @ gram_vectors(part, vectors)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=out, where=length > 0)


def text_profiles(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    """Ranges of the rows of a batch and the profiles of their column ``text``."""
    texts = texts_of(batch.column("text"))
    for a, z in byte_slices(texts, BLOCK_BYTES):
        yield a, z, profiles(texts.slice(a, z - a))


def learn_prototypes(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages that column ``lang`` names and the prototype of each, of unit length.

    One vector per language reaches the driver.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            total = np.zeros((len(langs.dictionary), DIMENSIONS), dtype=np.int64)
            for a, z, found in text_profiles(batch):
                np.add.at(total, langs.indices.to_numpy()[a:z], np.rint(found * UNIT).astype(np.int64))
            sums = pa.FixedSizeListArray.from_arrays(pa.array(total.ravel()), DIMENSIONS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([langs.dictionary, sums], ["lang", "total"])

    parts = docs.where(F.col("lang").isNotNull()).select("lang", "text").mapInArrow(compute, "lang string, total array<long>")
    sums = parts.select("lang", F.posexplode("total").alias("dimension", "part")).groupBy("lang", "dimension")
    sums = sums.agg(F.sum("part").alias("total")).orderBy("lang", "dimension").collect()
    langs = [r["lang"] for r in sums[::DIMENSIONS]]
    prototypes = np.array([r["total"] for r in sums], dtype=np.float64).reshape(-1, DIMENSIONS)
    length = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return langs, np.divide(prototypes, length, out=prototypes, where=length > 0)


def identify_languages(docs: DataFrame, examples: Column) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 if negative) of every row.

    The prototypes come from the rows for which ``examples`` holds and whose column ``lang`` isn't null.
    """
    langs, prototypes = learn_prototypes(docs.where(examples))
    names = np.array([*langs, UNKNOWN], dtype=object)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z, found in text_profiles(batch):
                # the last column stands for no language: only texts without letters fall to it
                cosine = np.column_stack([found @ prototypes.T, np.where(found.any(axis=1), -2.0, 2.0)])
                best = cosine.argmax(axis=1)
                score = np.where(best < len(langs), cosine.max(axis=1).clip(0, 1), 0.0)
                columns = [batch.column("doc_id").slice(a, z - a), pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(compute, "doc_id long, lang_pred string, score double")
