"""Dense surrogate keys and insert-only dimensions.

Keys are numbered ``offset + 1, offset + 2, ...`` in a total order of the
members.  Numbering does not funnel rows through one task: members are range
partitioned and sorted on the order, materialised with ``checkpoint()`` (so
the ids used below are stable even if an executor is lost), each row takes
its position inside its partition, and the per-partition counts (one row per
partition, a size bound fixed by the partition count) give each partition
its starting key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefold.session import cut

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def assign_dense_keys(df: DataFrame, order_cols: list[str], key_col: str, offset: int | Column = 0,
                      partitions: int | None = None, group_col: str | None = None) -> DataFrame:
    """Add ``key_col`` numbering the rows of ``df`` densely in ascending ``order_cols`` (NULL first).

    With ``group_col`` each group is numbered separately (``offset`` may then be
    a column, e.g. a per-group starting key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [group_col] if group_col else []
    order = _order(groups + order_cols)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = cut(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    with_part = ranged.withColumns({"_pid": F.shiftright("_mid", _ROW_BITS), "_local": local})
    # One row per (partition, group): bounded by partitions x groups, so broadcasting it is safe.
    counts = with_part.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", *groups, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    key = offset_col + F.col("_start") + (F.col("_local") - F.col("_first")) + 1
    return (
        with_part.join(F.broadcast(starts), ["_pid", *groups])
        .withColumn(key_col, key.cast("long"))
        .drop("_mid", "_pid", "_local", "_first", "_start")
    )


def max_key(dim: DataFrame, key_col: str) -> int:
    """Highest existing key, 0 for an empty dimension (one scalar to the driver)."""
    return dim.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("m")).first()["m"]


def grow_dimension(existing: DataFrame, batch: DataFrame, name_col: str, key_col: str,
                   run_ts: dt.datetime) -> DataFrame:
    """Insert-only dimension load: the existing rows plus keys for names first seen in ``batch``.

    Names compare as exact text; NULL names never become members.  New keys
    continue from the highest existing key in ascending code-point order of name.
    """
    names = batch.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    new = names.join(existing.select(name_col), name_col, "left_anti")
    keyed = assign_dense_keys(new, [name_col], key_col, max_key(existing, key_col))
    ts = F.lit(run_ts).cast("timestamp")
    added = keyed.select(name_col, key_col, ts.alias("lakehouse_inserted_date"), ts.alias("lakehouse_updated_date"))
    return existing.select(name_col, key_col, "lakehouse_inserted_date", "lakehouse_updated_date").unionByName(added)


def grow_dimensions(existing: dict[str, tuple[DataFrame, str, str]], batch: DataFrame,
                    run_ts: dt.datetime) -> dict[str, DataFrame]:
    """Several insert-only dimensions loaded from one batch in a single pass.

    ``existing`` maps a dimension name to (its rows, name column, key column).
    The batch is scanned once: every row yields a (dimension, name) pair per
    dimension, pairs are deduplicated with one shuffle, new pairs are found with
    one anti-join and numbered per dimension in one keyed pass.
    """
    pairs = batch.select(F.explode(F.array(*[
        F.struct(F.lit(which).alias("_dim"), F.col(name_col).alias("_name"))
        for which, (_, name_col, _) in existing.items()
    ])).alias("_p")).select("_p._dim", "_p._name").where(F.col("_name").isNotNull()).distinct()
    known = None
    for which, (dim, name_col, _) in existing.items():
        part = dim.select(F.lit(which).alias("_dim"), F.col(name_col).alias("_name"))
        known = part if known is None else known.unionByName(part)
    new = pairs.join(known, ["_dim", "_name"], "left_anti")
    # All highest keys in one small job (one row per dimension).
    tops = None
    for which, (dim, _, key_col) in existing.items():
        top = dim.agg(F.lit(which).alias("_dim"), F.coalesce(F.max(key_col), F.lit(0)).cast("long").alias("_max"))
        tops = top if tops is None else tops.unionByName(top)
    maxima = {r["_dim"]: r["_max"] for r in tops.collect()}
    offsets = F.create_map(*[x for which, m in maxima.items() for x in (F.lit(which), F.lit(m))])
    keyed = assign_dense_keys(new, ["_name"], "_key", offsets[F.col("_dim")], group_col="_dim")
    ts = F.lit(run_ts).cast("timestamp")
    out = {}
    for which, (dim, name_col, key_col) in existing.items():
        added = keyed.where(F.col("_dim") == which).select(
            F.col("_name").alias(name_col), F.col("_key").alias(key_col),
            ts.alias("lakehouse_inserted_date"), ts.alias("lakehouse_updated_date"))
        out[which] = dim.select(name_col, key_col, "lakehouse_inserted_date", "lakehouse_updated_date").unionByName(
            added)
    return out


def date_dimension(spark, start: dt.date, end: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Calendar days from ``start`` to ``end`` (both included), keyed by ``yyyyMMdd`` as bigint."""
    ts = F.lit(run_ts).cast("timestamp")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("calendar_date"))
    return days.select(
        "calendar_date",
        date_key(F.col("calendar_date")).alias("date_id"),
        ts.alias("lakehouse_inserted_date"),
        ts.alias("lakehouse_updated_date"),
    )


def date_key(d: Column) -> Column:
    """The date dimension key of a date: ``yyyyMMdd`` as bigint."""
    return F.year(d).cast("long") * 10000 + F.month(d) * 100 + F.dayofmonth(d)
