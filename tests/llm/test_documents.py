"""Document operators against brute force, exact round trips and planted cases, on small made-up rows."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricefold.llm import (
    exact_dedup, html_text, language_model, mixture, near_dedup, packing, quality, token_counts, token_files, toxicity,
)
from pricefold.llm.graph import connected_components
from pricefold.llm.tokenizer import TextEncoder, tokenizer_file
from pyspark.sql import functions as F

PIECES = ["a", "the", "ing", "'s", "'re", "'", " ", "  ", "\n", "\t", "1", "23", "é", "ß", "日本", "!", "...", "İ", "Σ", "😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 15))) for _ in range(3000)] + ["ab" * 2000, ""]


def test_encoder_equals_the_library(texts, tokenizers):
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    library = Tokenizer.from_file(path)
    ids, bounds = TextEncoder(path, piece=40).encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_transducer_equals_the_library(texts, tokenizers):
    path = tokenizer_file("word_bpe_49k.json", tokenizers)
    library = Tokenizer.from_file(path)
    counts = token_counts.TokenCounter(path).count(pa.array(texts))
    assert counts.tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_token_files_round_trip(documents, scratch, tokenizers):
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(documents, f"file://{scratch}/tokens", path, end_id=2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    want = Counter()
    for r in documents.collect():
        ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        want[r["doc_id"], len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows) == want
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    assert {r["doc_id"] for r in token_files.read_token_files(files, [4, 5]).collect()} == {4, 5}


@pytest.mark.parametrize("letters", [64, 1])
def test_exact_copies(documents, letters):
    """Also with a digest that many texts share."""
    weak = lambda content: F.substring(F.sha2(content, 256), 1, letters)
    rows = exact_dedup.label_copies(documents, weak).collect()
    found = Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows)
    assert found == Counter({(0, 0, 2): 1, (1, 0, 2): 1, (2, 2, 2): 1, (3, 2, 2): 1, (4, 4, 1): 1, (5, 5, 1): 1, (6, 6, 2): 2, (None, None, 1): 1})


def test_drop_copies_keeps_one_row_and_all_columns(documents):
    kept = exact_dedup.drop_copies(documents)
    assert kept.columns == documents.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([0, 2, 4, 5, 6, None])


def test_dedup_with_clashing_columns_and_rows_without_id(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long, 1, "a", "b", "c"), (None, long, 2, "a", "b", "c"), (3, "other", 3, None, None, None), (3, "other", 4, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id_ int, sha_ string, `row` string, `digest_` string")
    exact = exact_dedup.drop_copies(docs)
    assert exact.columns == docs.columns and sorted(r["doc_id"] for r in exact.collect()) == [1, 3]
    assert sorted(r["id_"] for r in near_dedup.drop_near_copies(docs).collect()) == [1, 3, 4]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 9 + 1), "abc"[min(i % 6, 2)]) for i in range(3000)]
    report = mixture.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sources = report.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert sum(r["target"] for r in sources) == pytest.approx(1.5 * sum(r["source_size"] for r in sources))
    assert all(abs(r["taken"] - r["target"]) <= 9 for r in sources)
    assert report.where("taken > 2 * size").isEmpty()


def test_golay_keys_find_all_near_fingerprints(spark):
    draw, prints = random.Random(3), []
    for _ in range(150):
        base = draw.getrandbits(64)
        prints += [base, base ^ 1 << draw.randrange(64), base ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64)]
    signed = [p - (1 << 64) if p >> 63 else p for p in set(prints)]
    edges = near_dedup.linked(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    groups = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    for i, a in enumerate(signed):
        for b in signed[:i]:
            near = ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
            assert not near or groups[a] == groups[b]


@pytest.mark.parametrize("capacity", [7, 64])
def test_packing_plan_places_every_piece_once(capacity):
    draw = random.Random(capacity)
    lengths = Counter(draw.randint(1, capacity) for _ in range(800))
    places, used = {}, Counter()
    for length, first, last, copies, sequence, offset in packing.packing_plan(dict(lengths), capacity):
        for n in range(first, last + 1):
            used[length] += 1
            at = offset + (n - first) % copies * length
            places.setdefault(sequence + (n - first) // copies, []).append((at, at + length))
    assert used == lengths
    for spans in places.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *(b for _, b in spans[:-1])] and spans[-1][1] <= capacity


def test_pack_covers_documents(documents, tokenizers):
    rows = packing.pack(documents, tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=2).collect()
    assert {r["doc_id"] for r in rows} == {0, 1, 2, 3, 4, 5, 6, None}
    assert all(r["length"] == 1024 for r in rows if r["doc_id"] == 5 and r["piece"])


def test_lexicon_finds_misspellings():
    words = pa.array(["rotten", "roten", "rottten", "rxtten", "rat", "ratty", "gotham", "cotton"])
    assert toxicity.Lexicon(["rotten", "rat", "goth*"]).match(words).tolist() == [1, 2, 2, 2, 1, 0, 1, 0]


def test_quotation_is_not_abuse():
    lexicon = toxicity.Lexicon(["rotten"])
    features = toxicity.match_features(pa.array(["you rotten lot", 'he said "rotten" once', ""]), lexicon)
    assert features[:, 1].tolist() == [1, 0, 0] and features[1, 5] > 0


def test_quotation_needs_a_pair_of_marks_around_the_match():
    """Made-up abuse; the marks of neighbouring texts and of other quotations don't excuse it."""
    abuse = ['"Hi" you rotten lot "bye"', 'so "', "you rotten lot", '" so', '5" of rotten wood, 6" of oak']
    quoted = ['he said "what a rotten lot"', "„rotten“, »rotten« and « rotten »", f'"{"so " * 60}rotten{" so" * 60}"']
    features = toxicity.match_features(pa.array(abuse + quoted), toxicity.Lexicon(["rotten"]))
    assert features[:, 1].tolist() == [1, 0, 1, 0, 1, 0, 0, 0] and (features[5:, 5] > 0).all()


def test_terms_that_others_quote_are_learned(spark):
    """Made-up labelled texts: one term is quoted by a tenth as many others, one has few contexts in many texts."""
    rows = [(f"you w{i} rotten lot", 1) for i in range(60)] + [(f"v{i} ninny", 1) for i in range(3)] + [("go away", 1)] * 800
    rows += [(f'they said "u{i} rotten" once', 0) for i in range(6)] + [("good day", 0)] * 800
    assert {"rotten", "ninny"} <= set(toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int")))


def test_misspelled_terms_with_inflected_forms_are_found(spark):
    """Made-up labelled texts."""
    rows = [(f"w{i} {term} v{i}", 1) for i in range(20) for term in ("idiot", "idiots")] + [("good day", 0)] * 100
    lexicon = toxicity.Lexicon(toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int")))
    assert lexicon.match(pa.array(["idiot", "idiots", "iddiot", "idiotic", "day"])).tolist() == [1, 1, 2, 1, 0]


def test_terms_that_meet_toxic_texts_by_chance_are_not_learned(spark):
    """Made-up labelled texts: 20,000 rare words in three documents each, of which half are toxic."""
    draw = random.Random(8)
    texts = [[] for _ in range(1000)]
    for i in range(20_000):
        for text in draw.sample(texts, 3):
            text.append(f"q{i}")
    rows = [(" ".join(text + ["rotten"] * (i % 50 < 25)), int(i % 50 < 25)) for i, text in enumerate(texts)]
    assert toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int")) == ["rotten"]


def test_quality_counts():
    text = "a b c d e f g h\nx\na b c d e f g h\n \nx #"
    counts = quality.document_counts(pa.array([text, ""]))
    assert [counts[name].tolist() for name in quality.COUNTS[:5]] == [[19, 0], [19, 0], [1, 0], [1, 0], [18, 0]]


def test_article_without_menus_and_adverts(spark):
    page = '<body><nav><a>Menu {0}</a></nav><div class="ad">Buy {0}</div><article><h1>T{0}</h1><p>A &amp; <b>b</b>\n c{0}<p>d</article><footer>f{0}</footer>'
    rows = [(i, f"https://h.example/{i}", page.format(i)) for i in range(5)] + [(5, None, None)]
    texts = {r["page_id"]: r["text"] for r in html_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {**{i: f"T{i}\n\nA & b c{i}\n\nd" for i in range(5)}, 5: ""}


def page_texts(spark, pages):
    """Texts of made-up pages of one host."""
    rows = [(i, f"https://h.example/{i}", page) for i, page in enumerate(pages)]
    found = html_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_article_keeps_headline_and_lead(spark):
    page = '<body><nav>M{0}</nav><article><h1>T{0}</h1><p class="lead">L{0}</p><div class="entry"><p>{1}</p></div></article>'
    long = [f"text {i} " * 50 for i in range(5)]
    assert page_texts(spark, [page.format(i, long[i]) for i in range(5)]) == [f"T{i}\n\nL{i}\n\n{long[i].strip()}" for i in range(5)]


def test_copies_of_a_page_keep_their_only_quotation(spark):
    pages = [f"<body><article><p>text {i}</p></article>" for i in range(6)]
    copy = "<body><article><p>copied</p><blockquote>said once</blockquote></article>"
    assert page_texts(spark, pages + [copy] * 4)[6:] == ["copied\n\nsaid once"] * 4


def test_hosts_with_several_layouts(spark):
    pages = [f"<body><article><p>a{i}</p></article>" for i in range(6)]
    pages += [f'<body><div class="content"><p>b{i}</p></div>' for i in range(3)]
    pages += [f'<body><article class="category-{name}"><p>{name}</p></article>' for name in ("news", "sport")]
    assert page_texts(spark, pages) == [*(f"a{i}" for i in range(6)), "b0", "b1", "b2", "news", "sport"]


@pytest.mark.parametrize("frame", ['div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'form id="search"'])
def test_article_inside_a_frame_named_like_side_matter(spark, frame):
    page = '<body><{0}><article><div class="elementor-widget"><p>a{1}</p></div></article><div class="main-sidebar">s{1}</div><ol class="comment-list"><li>c{1}</ol></{2}>'
    assert page_texts(spark, [page.format(frame, i, frame[:4].strip()) for i in range(5)]) == [f"a{i}" for i in range(5)]


def test_deep_pages_and_quotation_marks_outside_values(spark):
    deep = "<body><article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>end</article>"
    quoted = "<body><article><p class=it's>Don't <b>stop</b> now<p title=\"a > b\">x</article>"
    assert page_texts(spark, [deep, quoted, deep, "<body><article><p>a</p><p <p <p"]) == ["deep\n\nend", "Don't stop now\n\nx", "deep\n\nend", "a"]


def test_wide_pages_and_unclosed_tags_take_time_in_proportion():
    import time

    wide = [html_text.parse("<body><article>" + "".join(f"<p class={name}{chr(97 + i % 26)}{'x' * (i // 26)}>t" for i in range(2000)))[0] for name in "ab"]
    start = time.process_time()
    partners = html_text.align(*wide)
    html_text.parse("<div " * 50_000)
    assert time.process_time() - start < 2 and len(set(partners)) == len(wide[0]) > 2000


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    draw = random.Random(5)
    words = [[f"{kind}{i}" for i in range(60)] for kind in "xy"]
    rows = [(i, " ".join(draw.choices(words[i % 2], k=150))) for i in range(300)] + [(300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score_documents(docs, F.col("doc_id") % 5 != 0)
    held = scored.where("not training").agg(F.sum("score").alias("s"), F.sum("base_score").alias("b")).first()
    assert held["s"] > held["b"] and scored.count() == 301


def test_language_model_learns_pairs_of_ordinary_words(spark):
    """Made-up texts in which each word has one partner, next to it or one word further on."""
    draw = random.Random(6)
    near = lambda: " ".join(f"a{k} b{k}" for k in draw.choices(range(400), k=60))
    far = lambda: " ".join(f"c{k} x{draw.randrange(400)} d{k}" for k in draw.choices(range(400), k=40))
    rows = [(i, (near, far)[i % 2]()) for i in range(400)]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 0)
    held = {r["far"]: r["s"] for r in scored.where("not training").groupBy((F.col("doc_id") % 2).alias("far")).agg(F.avg(F.col("score") / F.col("n_tokens")).alias("s")).collect()}
    # without pairs every word is one of 400 and costs 2.6
    assert min(held.values()) > -2.6
