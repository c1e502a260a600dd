"""Language profiles and periodic runs, on small made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from pricefold.llm import language_id, periodic


def languages(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = language_id.identify_languages(docs, F.col("doc_id") < 100)
    return [(r["doc_id"], r["lang_pred"], r["score"]) for r in found.orderBy(F.col("doc_id").asc_nulls_last()).collect()]


def test_languages_and_texts_without_letters(spark):
    known = [(1, "the thing that they think", "en", None), (2, "der schöne wicht nicht", "de", None), (3, "это мой дом", "ru", None)]
    asked = [(100, "THEY think", None, None), (101, "Schöne nicht!", "en", None), (102, "дом", None, None), (103, None, "en", None), (104, "12 + 3", "de", None), (None, "the", "", None)]
    found = languages(spark, known + [(4, "the", None, None), (5, None, "de", None)] + asked)
    assert [lang for _, lang, _ in found] == ["en", "de", "ru", "en", "und", "en", "de", "ru", "und", "und", "en"]
    assert all((score == 0) == (lang == "und") and 0 <= score <= 1 for _, lang, score in found)


def test_no_examples_and_no_rows(spark):
    assert languages(spark, [(100, "some text", "en", None)]) == [(100, "und", 0)]
    assert languages(spark, []) == []


def test_profile_is_the_sum_of_trigrams_at_any_block_size(monkeypatch):
    import pyarrow as pa

    texts = pa.array(["one two three", "", "four, FIVE", "日本 語"] * 5)
    whole = language_id.profiles(texts)
    monkeypatch.setattr(language_id, "BLOCK_GRAMS", 3)
    assert np.allclose(whole, language_id.profiles(texts)) and np.allclose(whole[0], language_id.profiles(texts.slice(4, 1)))


def runs_by_trying_all_periods(words):
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            first = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            least = all(any(words[k] != words[k + p] for k in range(first, i - p)) for p in range(1, period))
            if i - first >= max(periodic.MIN_LENGTH, 2 * period) and least:
                found.append((first, i - first, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_found_by_trying_all_periods():
    draw = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 4)):
            letters, text = draw.choice([1, 2, 3, 50]), []
            while len(text) < draw.randint(0, 90):
                text += [draw.randrange(letters) for _ in range(draw.randint(1, 12))] * draw.choice([1, 1, 2, 3, 5])
                text += text[: draw.choice([0, 0, 5, 20])]
            texts.append(text)
        codes, bounds = np.array(sum(texts, []), dtype=np.int32), np.cumsum([0, *map(len, texts)])
        assert periodic.runs_of_texts(codes, bounds) == {i: runs for i, text in enumerate(texts) if (runs := runs_by_trying_all_periods(text))}


def test_collapsed_texts(spark):
    rows = [(1, "x " + "a b c\n" * 4 + "a b y", "r"), (1, "x " + "a b c\n" * 4 + "a b y", "r"), (2, None, None), (None, " one\ttwo ", ""), (3, "a " * 30000, "")]
    found = periodic.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    shown = sorted(((r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found), key=str)
    twice = (1, [(1, 14, 3)], "x a b c y")
    assert shown == sorted([twice, twice, (2, [], ""), (None, [], "one two"), (3, [(0, 30000, 1)], "a")], key=str)
    assert periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
