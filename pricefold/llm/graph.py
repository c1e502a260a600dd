"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.session import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach, ``root``, for each node of ``edges`` (``a``, ``b``).

    Two steps alternate until every component is a star around its smallest node: each node links
    its larger neighbours to the smallest node around it, then its smaller ones.  The number of
    rounds grows with the logarithm of a component's size.  Nodes
    with very many neighbours only take part in minima and joins, never in lists.  Null nodes
    are ignored; no edges give no rows.
    """
    pairs = cut(ordered(edges.where("a is not null and b is not null")))
    while not are_stars(pairs):
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
        # larger neighbours of every node go to the smallest node around it
        large = both.join(least, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        pairs = cut(ordered(large))
        # smaller neighbours, and the node itself, do so too
        least = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        small = pairs.join(least, F.col("a") == F.col("node")).select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        pairs = cut(ordered(small))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())


def are_stars(pairs: DataFrame) -> bool:
    """Whether each larger end ``a`` has one smaller end ``b``, which is no larger end itself."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                             F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    nodes = pairs.select(ends.alias("end")).groupBy("end.node").agg(
        F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
    return nodes.agg(F.count_if((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))).first()[0] == 0


def ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end; loops go."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
