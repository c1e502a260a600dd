"""Type 2 history of the product dimension.

A product (``product_name``, exact text) carries one tracked attribute, its
group.  A batch gives each product one group: the group of its row with the
latest pricing date, then highest row id, then greatest group (NULL lowest).
A product with no open version opens one (New); a product whose open version
has a different group, compared null-safely, has that version closed at the
batch's run time and a new one opened (Changed).  New and Changed versions
take keys ``max(key) + 1`` onward in ascending (name, group) order.

``replay_history`` applies a whole sequence of batches at once, as a set
operation: per product, a version starts at each batch whose group differs
from the product's previous batch, so no loop over batches is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.operators.keys import assign_dense_keys, max_key


def batch_groups(typed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One group per product (and per ``by`` columns): from its latest row of the batch."""
    by = by or []
    # The highest row id of a day and group is found without sorting the rows; few rows are left to compare.
    days = (
        typed.where(F.col("product_name").isNotNull())
        .groupBy(*by, "product_name", "productgroup_name", "date_of_pricing")
        .agg(F.max("row_id").alias("row_id"))
    )
    pick = F.max(F.struct("date_of_pricing", "row_id", "productgroup_name")).alias("_pick")
    return (
        days.groupBy(*by, "product_name")
        .agg(pick)
        .select(*by, "product_name", F.col("_pick.productgroup_name").alias("productgroup_name"))
    )


def open_versions(history: DataFrame) -> DataFrame:
    """The open version (NULL end) of each product; the latest one if a store holds several."""
    pick = F.max(F.struct("start_date", "product_id", "productgroup_name")).alias("_open")
    return (
        history.where(F.col("end_date").isNull())
        .groupBy("product_name")
        .agg(pick)
        .select(
            "product_name",
            F.col("_open.product_id").alias("open_id"),
            F.col("_open.productgroup_name").alias("open_group"),
        )
    )


def apply_batch(history: DataFrame, groups: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The whole dimension after applying one batch's product groups at ``run_ts``."""
    history = history.select(
        "productgroup_name", "product_name", "product_id", "start_date", "end_date",
        "lakehouse_inserted_date", "lakehouse_updated_date",
    ).distinct()
    ts = F.lit(run_ts).cast("timestamp")
    compared = groups.join(open_versions(history), "product_name", "left")
    changes = compared.where(
        F.col("open_id").isNull() | ~F.col("productgroup_name").eqNullSafe(F.col("open_group"))
    )
    keyed = assign_dense_keys(changes, ["product_name", "productgroup_name"], "product_id",
                              max_key(history, "product_id"))
    opened = keyed.select(
        "productgroup_name", "product_name", "product_id",
        ts.alias("start_date"), F.lit(None).cast("timestamp").alias("end_date"),
        ts.alias("lakehouse_inserted_date"), ts.alias("lakehouse_updated_date"),
    )
    closing = keyed.where(F.col("open_id").isNotNull()).select(
        F.col("open_id").alias("product_id"), F.lit(True).alias("_close")
    )
    closed = history.join(closing, "product_id", "left").select(
        "productgroup_name", "product_name", "product_id", "start_date",
        F.when(F.col("_close"), ts).otherwise(F.col("end_date")).alias("end_date"),
        "lakehouse_inserted_date",
        F.when(F.col("_close"), ts).otherwise(F.col("lakehouse_updated_date")).alias("lakehouse_updated_date"),
    )
    return closed.unionByName(opened)


def replay_history(typed: DataFrame, batch_col: str, batch_ts_col: str) -> DataFrame:
    """Versions produced by applying every batch in ascending ``batch_ts_col`` order from empty.

    ``typed`` holds typed price rows with a batch id column and the batch's run
    time.  Keys continue across batches exactly as successive single-batch loads
    would number them.
    """
    per_batch = batch_groups(typed, by=[batch_ts_col, batch_col])
    series = Window.partitionBy("product_name").orderBy(batch_ts_col, batch_col)
    starts = (
        per_batch.withColumn("_prev", F.lag(F.struct("productgroup_name")).over(series))
        .where(F.col("_prev").isNull() | ~F.col("productgroup_name").eqNullSafe(F.col("_prev.productgroup_name")))
        .drop("_prev")
    )
    keyed = assign_dense_keys(starts, [batch_ts_col, batch_col, "product_name", "productgroup_name"], "product_id")
    versions = Window.partitionBy("product_name").orderBy(batch_ts_col, batch_col)
    return keyed.select(
        "productgroup_name",
        "product_name",
        "product_id",
        F.col(batch_ts_col).alias("start_date"),
        F.lead(batch_ts_col).over(versions).alias("end_date"),
    )
