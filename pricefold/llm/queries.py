"""The document operators applied to the stored tables of a folder, each to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm import (
    exact_dedup, html_text, language_id, language_model, mixture, near_dedup, packing, quality, token_files, toxicity,
)
from pricefold.llm import token_counts as counting
from pricefold.llm.tokenizer import tokenizer_file
from pricefold.session import work_dir
from pricefold.sources.tables import read_table

DOCUMENTS, LABELS, PAGES = "documents", "labels", "pages"
BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"

#: Score from which a document counts as toxic.
TOXIC = 0.3
CONTEXT_TOKENS = 2048


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files, and report what the files hold."""
    docs = read_table(spark, folder, DOCUMENTS)
    files = token_files.write_token_files(docs, work_dir(spark, "tokens"), tokenizer_file(BYTE_BPE), end_id=2)
    return token_files.read_token_files(files)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each of a group of equal texts."""
    return exact_dedup.label_copies(read_table(spark, folder, DOCUMENTS))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix by source weights takes."""
    return mixture.mix_report(read_table(spark, folder, DOCUMENTS))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the group that each belongs to."""
    found = near_dedup.near_duplicates(read_table(spark, folder, DOCUMENTS))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.Model:
    """What ``docs`` and the labels of three of four folds teach."""
    return toxicity.learn(docs, read_table(spark, folder, LABELS).where(toxicity.id_remainder(4) != 2))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of three of four folds."""
    docs = read_table(spark, folder, DOCUMENTS)
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, folder, docs))
    held_out = F.coalesce(toxicity.id_remainder(4) == 2, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack(read_table(spark, folder, DOCUMENTS), tokenizer_file(BYTE_BPE), end_id=2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, and the counts behind it."""
    judged = quality.judge_quality(read_table(spark, folder, DOCUMENTS))
    return judged.select("doc_id", *quality.COUNTS[:5], "base_failed", "kept", "clean")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of all documents, and which pass the limit of a context."""
    counted = counting.count_tokens(read_table(spark, folder, DOCUMENTS), tokenizer_file(WORD_BPE))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by language models that learned from nine of ten folds."""
    scored = language_model.score_documents(read_table(spark, folder, DOCUMENTS), toxicity.id_remainder(10) != 0)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return html_text.extract_texts(read_table(spark, folder, PAGES))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, by profiles learned from three of four folds."""
    docs = read_table(spark, folder, DOCUMENTS)
    held_out = F.coalesce(toxicity.id_remainder(4) == 2, F.lit(False))
    found = language_id.identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
