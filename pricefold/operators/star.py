"""Star-schema key lookup: replacing names of price rows by dimension keys.

Every lookup is a left join, so a miss (or a NULL name) keeps the row with a
NULL key.  Dimensions are small relative to the fact batch; adaptive
execution broadcasts any whose measured size is under the broadcast
threshold and otherwise shuffles, so no side is broadcast blindly.  The date
key needs no join: the calendar covers every priced day, and a day's key is
``yyyyMMdd`` whatever the calendar's range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.operators.keys import date_key

FACT_COLUMNS = ["date_id", "state_id", "market_id", "product_id", "variety_id", "row_id",
                "arrival_in_tonnes", "minimum_price", "maximum_price", "modal_price",
                "lakehouse_inserted_date", "lakehouse_updated_date"]


def lookup_keys(typed: DataFrame, state: DataFrame, market: DataFrame, variety: DataFrame, product: DataFrame,
                run_ts: dt.datetime | str) -> DataFrame:
    """Fact rows of typed price rows: five keys, the row id and the four measures.

    All rows are of one load at ``run_ts``, which sees the open product versions; or ``run_ts`` names the
    column with the time of each row's load, which sees the versions that were open then.
    """
    versions = product.select(F.col("product_name").alias("_p_name"), F.col("productgroup_name").alias("_p_group"),
                              "product_id", "start_date", "end_date")
    still_open = F.col("end_date").isNull()
    if isinstance(run_ts, str):
        ts = F.col(run_ts)
        valid = (F.col("start_date") <= ts) & (still_open | (ts < F.col("end_date")))
    else:
        ts = F.lit(run_ts).cast("timestamp")
        valid = still_open
    joined = (
        typed.withColumn("date_id", date_key(F.col("date_of_pricing")))
        .join(state.select("state_name", "state_id"), "state_name", "left")
        .join(market.select("market_name", "market_id"), "market_name", "left")
        .join(variety.select("variety", "variety_id"), "variety", "left")
        .join(
            versions,
            (F.col("product_name") == F.col("_p_name")) & F.col("productgroup_name").eqNullSafe(F.col("_p_group")) & valid,
            "left",
        )
    )
    return joined.select(
        "date_id", "state_id", "market_id", "product_id", "variety_id", "row_id",
        "arrival_in_tonnes", "minimum_price", "maximum_price", "modal_price",
        ts.alias("lakehouse_inserted_date"), ts.alias("lakehouse_updated_date"),
    )
