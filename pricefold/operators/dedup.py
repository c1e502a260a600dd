"""Keeping one current version of each price row.

Rows are keyed by their typed ``row_id``.  The current version is the one
loaded last (NULL load times are oldest); among rows loaded at the same time
the one whose twelve raw text fields are greatest, compared in column order
with NULL lowest.  This is a single hash-partitioned aggregation: the winner
is ``max`` of a struct whose leading fields are the ordering, so partial
aggregation collapses repeats of a hot row id before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold import schemas
from pricefold.functions.cleanse import parse_row_id, typed_price_columns

TYPED_FIELDS = schemas.RAW_PRICE_FIELDS


def latest_price_rows(raw: DataFrame) -> DataFrame:
    """One typed row per typed row id: the latest loaded version, with ``copies``.

    ``raw`` holds the twelve text fields, ``source_file_load_date`` and
    ``source_file_name``.  Rows whose row id does not type are left out.
    """
    return latest_rows_with_order(raw).drop(*["r_" + f for f in TYPED_FIELDS])


def merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's latest rows into stored latest rows by row id.

    Both sides have the shape of :func:`latest_price_rows` plus the raw text of
    the chosen version (columns ``r_*``) so the winner can be decided by the
    same order.  Copies add up; a batch row replaces the stored one only when it
    wins; unseen ids are inserted; other stored rows pass through unchanged.
    """
    def tagged(df: DataFrame, side: str) -> DataFrame:
        order = F.struct(F.col("source_file_load_date"), *[F.col("r_" + f) for f in TYPED_FIELDS])
        return df.select("row_id", F.struct(order.alias("order"), F.struct(*[c for c in df.columns
                                                                            if c not in ("row_id", "copies")]).alias("row")).alias(side),
                         F.col("copies").alias(side + "_copies"))

    s = tagged(stored, "s")
    b = tagged(batch, "b")
    j = s.join(b, "row_id", "full_outer")
    take_batch = F.col("s").isNull() | (F.col("b").isNotNull() & (F.col("b.order") > F.col("s.order")))
    chosen = F.when(take_batch, F.col("b.row")).otherwise(F.col("s.row"))
    copies = F.coalesce(F.col("s_copies"), F.lit(0)) + F.coalesce(F.col("b_copies"), F.lit(0))
    cols = [c for c in stored.columns if c not in ("row_id", "copies")]
    return j.select("row_id", chosen.alias("row"), copies.alias("copies")).select(
        "row_id", *[F.col("row." + c).alias(c) for c in cols], "copies"
    )


def latest_rows_with_order(raw: DataFrame) -> DataFrame:
    """Like :func:`latest_price_rows` but keeping the winner's raw text as ``r_*`` columns.

    Only the key is typed before the shuffle; the winner's other fields are
    typed after the aggregation, from its raw text, so the shuffle carries each
    version's text once and typing runs once per row id.
    """
    version = F.struct(
        F.col("source_file_load_date").alias("load"),
        *[F.col(f).alias("r_" + f) for f in TYPED_FIELDS],
        F.col("source_file_name").alias("file"),
    )
    keyed = raw.select(parse_row_id(F.col("row_id")).alias("row_id"), version.alias("v")).where(
        F.col("row_id").isNotNull())
    best = keyed.groupBy("row_id").agg(F.max("v").alias("v"), F.count(F.lit(1)).alias("copies"))
    typed = typed_price_columns(prefix="v.r_")
    return best.select(
        *[F.col("row_id") if f == "row_id" else typed[f].alias(f) for f in TYPED_FIELDS],
        F.col("v.load").alias("source_file_load_date"),
        F.col("v.file").alias("source_file_name"),
        *[F.col("v.r_" + f).alias("r_" + f) for f in TYPED_FIELDS],
        "copies",
    )
