"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

Leaves are grouped into trees by a column; within a tree they ascend by their order column.  While a level has
several nodes, every ``FANOUT`` consecutive ones become their parent, the digest of their joined digests (a
last, shorter run too, even of one node).  The roots of all trees, ordered by the group (null first, by
UTF-8 bytes), are the leaves of one more tree, whose root is that of the dataset.

A row's proof is the list of digests beside its path, and takes no other rows to check.  Proofs grow by pointer
jumping: each node knows an ancestor and the siblings on the way there; a self-join with that ancestor's own entry
doubles the distance and joins the two lists, until every list ends at the root.  The leaves of one run
share all of it but their own siblings, so they take part as one row.

No step gathers a tree in one task: leaves are numbered by range partitions, and a level is grouped by runs of
``FANOUT``.  In a jump, either the ancestors are few and Spark broadcasts them by their stored size, or each has
few descendants.

Null groups form a tree of their own.  Rows that tie in the order column are ordered by their digest, so repeated
rows are leaves of their own and their order doesn't matter.  A null order value comes first.  An empty table
gives no rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefold.llm.storing import stored
from pricefold.session import cut

FANOUT = 8
#: Name of the tree over the other trees' roots; theirs are empty (null) or start with "=".
TOP = "^"
STEPS = "array<struct<before: string, after: string>>"
LINK = f"node string, ancestor string, steps {STEPS}, height int, subroot string"
POSITION_BITS = 33  # monotonically_increasing_id keeps the position in a partition there


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and itself; null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``idx``, their place in their ``tree`` by ``order``, and ``n``, the size of the tree."""
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(width, *by).sortWithinPartitions(*by)
    ranged = cut(ranged.withColumn("at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("part", F.shiftright("at", POSITION_BITS))
    counts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    counts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    placed = ranged.join(stored(counts, "tree-counts"), ["tree", "part"])
    return placed.withColumn("idx", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def siblings() -> Column:
    """One step of a proof: the joined digests before and after place ``place`` of the run ``digests``."""
    joined = lambda first, length: F.array_join(F.slice("digests", first, length), "")
    before, after = joined(F.lit(1), F.col("place")), joined(F.col("place") + 2, F.lit(FANOUT))
    return F.array(F.struct(before.alias("before"), after.alias("after")))


def runs_of(nodes: DataFrame, *entry: str) -> DataFrame:
    """Each run of ``FANOUT`` nodes as one row: ``below``, its nodes in order, and ``n``, the runs of its tree."""
    size = F.ceil(F.first("n") / FANOUT).alias("n")
    below = F.array_sort(F.collect_list(F.struct("idx", "digest", *entry))).alias("below")
    return nodes.groupBy("tree", F.floor(F.col("idx") / FANOUT).alias("idx")).agg(below, size, F.first("n").alias("below_n"))


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over ``nodes``: the links of every level to the next one, and the roots.

    A node has its ``tree``, place ``idx`` and number ``n`` there, a name ``node``, ``digest``, ``height`` and, if it is the root of
    a group's tree, ``subroot``.
    """
    links, levels = [], [nodes]
    size = nodes.agg(F.max("n")).first()[0] or 0
    while size > 1:
        runs = runs_of(levels[-1].where("n > 1"), "node", "height", "subroot")
        runs = cut(runs.select(
            "tree", "idx", "n", F.concat_ws("/", F.lit(len(levels)), "idx", "tree").alias("node"),
            digest(F.array_join("below.digest", "")).alias("digest"), (F.array_max("below.height") + 1).alias("height"),
            F.lit(None).cast("string").alias("subroot"), "below",
        ))
        below = runs.select(F.col("node").alias("ancestor"), F.col("below.digest").alias("digests"), F.posexplode("below").alias("place", "child"))
        links.append(below.select("child.node", "ancestor", siblings().alias("steps"), "child.height", "child.subroot"))
        levels.append(runs.drop("below"))
        size = -(-size // FANOUT)
    return links, functools.reduce(DataFrame.unionByName, [level.where("n = 1") for level in levels])


def jump(links: DataFrame, height: int) -> DataFrame:
    """Every node with all steps to the root: each round joins a node to its ancestor's entry and doubles the distance."""
    distance = 1
    while distance < height:
        far = links.where(F.col("height") > distance).select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("steps").alias("more"), F.col("subroot").alias("passed"))
        links = cut(links.join(stored(far, "ancestors"), "ancestor", "left").select(
            "node", F.coalesce("next", "ancestor").alias("ancestor"), F.coalesce(F.concat("steps", "more"), "steps").alias("steps"),
            "height", F.coalesce("subroot", "passed").alias("subroot"),
        ))
        distance *= 2
    return links


def manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """The rows of ``leaves`` with ``subroot`` (the root of their tree), ``root`` and ``steps``, their proof.

    ``leaves`` holds the group, the order column and ``leaf``, the row's digest (see :func:`row_digest`).  Its other columns
    are kept, but for those named like a new one.
    """
    kept = [F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "steps")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree")
    rows = cut(leaves.select(tree, F.col(order).alias("key"), F.col("leaf").alias("digest"), F.struct(*kept).alias("row")))
    runs = runs_of(numbered(rows, ["key", "digest"]), "row")
    # the only leaf of a tree is its root
    top = F.when(F.col("below_n") == 1, F.col("below.digest")[0]).otherwise(digest(F.array_join("below.digest", "")))
    runs = cut(runs.withColumns({"digest": top, "node": F.concat_ws("/", F.lit(0), "idx", "tree")}))

    none = F.lit(None).cast("string")
    links, subroots = grow(runs.select("tree", "idx", "n", "node", "digest", F.lit(1).alias("height"), none.alias("subroot")))
    subroots = subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("key"), "node", "digest", "height", F.col("digest").alias("subroot"))
    more, roots = grow(numbered(subroots, ["key"]).drop("key"))
    root = roots.first() or {"height": 0, "digest": None}

    links = functools.reduce(DataFrame.unionByName, links + more, rows.sparkSession.createDataFrame([], LINK))
    paths = jump(cut(links), root["height"]).where("height = 1").select("node", F.col("steps").alias("above"), "subroot")
    out = runs.select("node", "below_n", F.col("below.digest").alias("digests"), F.posexplode("below").alias("place", "child"))
    own = F.when(F.col("below_n") > 1, siblings()).otherwise(F.array().cast(STEPS))
    out = out.select("node", "child.row", own.alias("own")).join(paths, "node", "left")
    whole = F.lit(root["digest"]).cast("string")
    steps = F.coalesce(F.concat("own", "above"), "own").alias("steps")
    return out.select("row.*", F.coalesce("subroot", whole).alias("subroot"), whole.alias("root"), steps)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a row's digest and a proof lead to."""
    return F.aggregate(steps, leaf, lambda found, step: digest(step["before"], found, step["after"]))


def proof_digest(steps: Column) -> Column:
    """Digest of all sibling digests of a proof, from the leaf's own run up."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""))
