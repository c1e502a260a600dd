"""Mixing sources to target weights, by thresholds on a hash of each document.

The size of a document is its number of words.  Every source gets a share of the mix by its
weight, but no more than ``most`` times its own size; what a source can't use goes to the
others by weight.  A source that is due ``r`` times its size gives each of its documents
``floor(r)`` times, and once more where the document's hash is below a threshold.

The thresholds come from histograms: sizes are summed by source and hash bucket, the bucket in
which the sum passes the budget is the boundary, and only its documents are summed again by
finer buckets, ``LEVELS`` times.  Rows are never sorted, and what the steps pass on grows with
sources and buckets, not with documents.  The same input always gives the same mix.

Null is a source of its own; null text has size 0.  Documents equal in id and text share a hash
and are taken alike.  Extra columns are kept by :func:`mix`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefold.session import cut

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS, LEVELS = 12, 3


def n_words(text: str = "text") -> Column:
    """Number of words: the blanks that remain once each word is one letter are not counted."""
    letters = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WORD, "x")
    return F.length(F.regexp_replace(letters, r"[^x]+", "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``target`` for sources and their sizes.

    Weights go to sources in code-point order, null last, and repeat.  A source takes ``most``
    times its size if its weight would give it more; with the sources ordered by the ratio of that
    limit to the weight, those that stop come first, and the rest share what is left.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("i") % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("i", F.row_number().over(order) - 1).withColumn("weight", weight)
    rows = rows.withColumn("limit", most * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "i")
    before, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("per_weight", left / F.sum("weight").over(rest))
    open_ = F.when(F.col("limit") >= F.col("per_weight") * F.col("weight"), F.col("per_weight"))
    rows = rows.withColumn("level", F.first(open_, ignorenulls=True).over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``full``, the times that each document is taken, and ``below``: hashes under it count once more."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    bounds = targets.withColumn("full", F.floor(ratio)).withColumn(
        "budget", F.col("target") - F.col("full") * F.col("source_size")
    )
    bounds = bounds.withColumn("prefix", F.lit(0).cast("long"))
    for level in range(LEVELS):
        # the bucket number at this level holds the bits of the levels before it
        at = F.shiftrightunsigned("hash", 64 - BUCKET_BITS * (level + 1))
        rows = sized.select(F.col("source").alias("s"), "size", at.alias("bucket"))
        inside = F.shiftright("bucket", BUCKET_BITS) == F.col("prefix")
        open_ = bounds.select("source", "prefix", "budget")
        rows = rows.join(open_, F.col("s").eqNullSafe(F.col("source")) & inside)
        buckets = rows.groupBy("source", "bucket", "budget").agg(F.sum("size").alias("size"))
        order = Window.partitionBy("source").orderBy("bucket")
        buckets = buckets.withColumn("upto", F.sum("size").over(order))
        passed = buckets.where(F.col("upto") > F.col("budget")).groupBy("source").agg(
            F.min(F.struct("bucket", (F.col("upto") - F.col("size")).alias("before"), "size")).alias("edge")
        )
        passed = passed.withColumnRenamed("source", "s")
        bounds = bounds.join(passed, F.col("s").eqNullSafe(F.col("source")), "left").drop("s")
        # Without an edge (an empty source, or a budget of all its words) every hash is below.
        bounds = bounds.withColumn("prefix", F.coalesce("edge.bucket", (F.col("prefix") + 1) * (1 << BUCKET_BITS)))
        bounds = bounds.withColumn("budget", F.col("budget") - F.coalesce("edge.before", F.lit(0)))
        last = F.coalesce("edge.size", F.lit(0))
        bounds = bounds.withColumn("size", last).drop("edge")
    nearer = (F.col("budget") * 2 > F.col("size")) & (F.col("size") > 0)
    below = F.col("prefix") + nearer.cast("int")
    return bounds.select("source", "source_size", "target", "full", below.alias("below"))


def document_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")), "doc_id")


def times_taken() -> Column:
    extra = F.shiftrightunsigned("hash", 64 - BUCKET_BITS * LEVELS) < F.col("below")
    return (F.col("full") + extra.cast("int")).cast("int")


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """Each document's ``doc_id``, ``source``, ``size`` and ``hash``, and the thresholds of the sources."""
    sized = cut(docs.select("doc_id", "source", n_words().alias("size"), document_hash().alias("hash")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, cut(thresholds(sized, cut(source_targets(sizes, weights, share, most))))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    sized, bounds = plan_mix(docs, **options)
    rows = sized.join(bounds.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    _, bounds = plan_mix(docs, **options)
    bounds = bounds.select(F.col("source").alias("s_"), "full", "below")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), document_hash().alias("hash"))
    rows = rows.join(bounds, F.col("row.source").eqNullSafe(F.col("s_")))
    rows = rows.withColumn("times", times_taken()).where("times > 0")
    rows = rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time"))
    return rows.select("row.*")
