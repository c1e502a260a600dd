"""Exact duplicates: of equal texts, the row with the smallest ``doc_id`` stays.

Texts are equal when they are identical after each run of ASCII white space has become one
blank; null counts as empty.  Copies are merged in three steps, and each groups by the
SHA-256 *and* the full normalised text, so two texts that share a digest never merge:

1. each task merges the copies among its own rows (the partial step of the first grouping);
2. the results of tasks with the same salt merge;
3. the winners of all salts merge.

So a text that a third of all rows share reaches a task of step 2 as one row per task, and a
task of step 3 as one row per salt.  Only built-in functions run.

Ties: rows that repeat both the smallest id and the text are the same document; the report
marks each as kept, :func:`drop_copies` keeps one.  A null id counts as larger than any other.
An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.llm.storing import stored
from pricefold.session import cut

SPACE_RUN = r"[\x20\x09-\x0D]+"
SALTS = 16


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE_RUN, " ")


def digest(content: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the text in UTF-8."""
    return F.sha2(content, 256)


def merge_copies(docs: DataFrame, digest=digest, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``content``, ``keep_id``, ``group_size``."""
    rows = docs.select("doc_id", normalised().alias("content"))
    rows = rows.select("*", digest(F.col("content")).alias("text_sha256"))
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "content", "salt")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    )
    return salted.groupBy("text_sha256", "content").agg(
        F.min("doc_id").alias("keep_id"), F.sum("n").alias("group_size")
    )


def label_copies(docs: DataFrame, digest=digest, salts: int = SALTS) -> DataFrame:
    """Every row of ``docs`` by id, with the row that stays for it and the size of its group.

    A digest with one text stands for that text, so rows find their group by digest alone.  The
    texts of digests with several are kept, and rows with such a digest are matched by text too.
    """
    merged = merge_copies(docs, digest, salts)
    # The text itself is needed again only where texts share a digest.
    groups = merged.groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.min("keep_id").alias("keep_id"),
        F.max("group_size").alias("group_size"),
    )
    groups = cut(groups)
    rows = docs.select("doc_id", normalised().alias("content"))
    rows = rows.select("doc_id", "content", digest(F.col("content")).alias("text_sha256"))
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")]
    single = groups.where("n_texts = 1").drop("n_texts")
    out = rows.drop("content").join(single, "text_sha256").select(*columns, "text_sha256")
    shared = groups.where("n_texts > 1").select("text_sha256")
    if shared.isEmpty():
        return out
    some = merged.join(shared, "text_sha256", "left_semi")
    return out.unionByName(rows.join(some, ["text_sha256", "content"]).select(*columns, "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, all columns unchanged, whatever their names."""
    copies = label_copies(docs).where("group_size > 1")
    copies = stored(copies.select(F.col("doc_id").alias("id_"), F.col("text_sha256").alias("sha_"), "kept"), "copies")
    # An id can repeat with other texts, so the text's digest is part of the key.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id", digest(normalised()).alias("digest"))
    same = F.col("doc_id").eqNullSafe(F.col("id_")) & (F.col("digest") == F.col("sha_"))
    repeated = stored(copies.where("kept").groupBy("id_", "sha_").count().where("count > 1"), "repeated")
    out = rows.join(copies.where("not kept"), same, "left_anti")
    if not repeated.isEmpty():
        once = rows.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "digest"])
        out = out.join(repeated, same, "left_anti").unionByName(once)
    return out.select("row.*")
