"""The price fact: one row per typed silver row, names replaced by dimension keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import config, schemas
from pricefold.functions.cleanse import type_prices
from pricefold.operators import keys, scd2
from pricefold.operators.star import lookup_keys
from pricefold.plans import dimensions, inputs

KEY_COLUMNS = ["date_id", "state_id", "market_id", "product_id", "variety_id"]


def fact_prices(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """Fact rows of the price rows loaded after the fact mark, keyed by this run's dimensions."""
    fact, _ = _fact_and_markets(spark, folder, run_ts)
    return fact


def _fact_and_markets(spark: SparkSession, folder: str, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    known = inputs.marks(spark, folder)
    batch = type_prices(inputs.batch_after_mark(spark, folder, config.PROCESS_FACT, known))
    dims = dimensions.name_dimensions(spark, folder, run_ts, known)
    fact = lookup_keys(batch, dims["state"], dims["market"], dims["variety"],
                       dimensions.dim_product_scd2(spark, folder, run_ts, known), run_ts)
    return fact, dims["market"]


def key_misses(fact: DataFrame) -> DataFrame:
    """Per key column, the fact rows whose key is NULL, and all fact rows."""
    counts = fact.agg(F.count(F.lit(1)).alias("total_rows"),
                      *[F.count(F.when(F.col(k).isNull(), 1)).alias(k) for k in KEY_COLUMNS])
    pairs = ", ".join(f"'{k}', {k}" for k in KEY_COLUMNS)
    return counts.select(F.expr(f"stack({len(KEY_COLUMNS)}, {pairs}) AS (key_name, missing_rows)"), "total_rows")


def fact_key_misses(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """How many rows of this run's fact load could not resolve each key."""
    return key_misses(fact_prices(spark, folder, run_ts))


def daily_market_summary(fact: DataFrame, calendar: DataFrame, market: DataFrame) -> DataFrame:
    """Daily quotes, mean modal price and arrivals per market name, through the dimensions."""
    return (
        fact.where(F.col("date_id").isNotNull() & F.col("market_id").isNotNull())
        .join(calendar.select("date_id", "calendar_date"), "date_id")
        .join(market.select("market_id", "market_name"), "market_id")
        .groupBy("calendar_date", "market_name")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.avg(F.col("modal_price").cast("double")).alias("avg_modal_price"),
            F.sum("arrival_in_tonnes").alias("total_arrival"),
        )
    )


def fact_daily_market_summary(spark: SparkSession, folder: str,
                              run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """Daily prices per market read from the star schema of this run."""
    fact, market = _fact_and_markets(spark, folder, run_ts)
    return daily_market_summary(fact, dimensions.dim_date(spark, folder, run_ts), market)


def rebuilt_dimensions(spark: SparkSession, raw: DataFrame, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """Every dimension built from empty: names of all loaded rows, products by replaying every daily file."""
    ts = F.lit(run_ts).cast("timestamp")
    empty = {which: (spark.createDataFrame([], schemas.dimension_schema(name_col, key_col)), name_col, key_col)
             for which, (_, name_col, key_col) in dimensions.NAME_DIMENSIONS.items()}
    loaded = type_prices(raw.where(F.col("source_file_load_date").isNotNull()))
    products = scd2.replay_history(dimensions.file_batches(raw), "source_file_name", "batch_ts")
    return {**keys.grow_dimensions(empty, loaded, run_ts),
            "product": products.withColumns({c: ts for c in schemas.AUDIT_COLUMNS})}


def fact_rows(typed: DataFrame, dims: dict[str, DataFrame], run_ts: dt.datetime) -> DataFrame:
    """Typed price rows with their names replaced by the keys of ``dims``."""
    return lookup_keys(typed, dims["state"], dims["market"], dims["variety"], dims["product"], run_ts)


# Reference SQL (DuckDB dialect).  Placeholders: ``{typed}``, ``{fact_mark}``,
# ``{run_ts}`` and the dimension queries ``{dim_state}`` ... ``{dim_product}``.
FACT_LOOKUP_SQL = """
SELECT cal.date_id, ds.state_id, dm.market_id, dp.product_id, dv.variety_id, b.row_id, b.arrival_in_tonnes,
       b.minimum_price, b.maximum_price, b.modal_price, {run_ts} AS lakehouse_inserted_date,
       {run_ts} AS lakehouse_updated_date
FROM ({batch}) b
LEFT JOIN ({calendar}) cal ON b.date_of_pricing = cal.calendar_date
LEFT JOIN ({dim_state}) ds ON b.state_name = ds.state_name
LEFT JOIN ({dim_market}) dm ON b.market_name = dm.market_name
LEFT JOIN ({dim_variety}) dv ON b.variety = dv.variety
LEFT JOIN (SELECT * FROM ({dim_product}) WHERE end_date IS NULL) dp
  ON b.product_name = dp.product_name AND b.productgroup_name IS NOT DISTINCT FROM dp.productgroup_name
"""

FACT_BATCH_SQL = "SELECT * FROM ({typed}) WHERE source_file_load_date > {fact_mark}"
REBUILD_BATCH_SQL = "SELECT * FROM ({typed}) WHERE source_file_load_date IS NOT NULL"


def rebuilt_dimension_sql(name: str, key: str) -> str:
    return f"""
SELECT {name}, CAST(row_number() OVER (ORDER BY {name}) AS BIGINT) AS {key}
FROM (SELECT DISTINCT {name} FROM ({{batch}}) WHERE {name} IS NOT NULL)
"""


FACT_KEY_MISSES_SQL = """
SELECT key_name, missing_rows, total_rows FROM (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE date_id IS NULL) AS date_id,
         count(*) FILTER (WHERE state_id IS NULL) AS state_id, count(*) FILTER (WHERE market_id IS NULL) AS market_id,
         count(*) FILTER (WHERE product_id IS NULL) AS product_id,
         count(*) FILTER (WHERE variety_id IS NULL) AS variety_id
  FROM ({fact})
) UNPIVOT (missing_rows FOR key_name IN (date_id, state_id, market_id, product_id, variety_id))
"""

FACT_DAILY_MARKET_SUMMARY_SQL = """
SELECT cal.calendar_date, dm.market_name, count(*) AS quotes, avg(CAST(f.modal_price AS DOUBLE)) AS avg_modal_price,
       CAST(sum(f.arrival_in_tonnes) AS DECIMAL(28,2)) AS total_arrival
FROM ({fact}) f JOIN ({calendar}) cal ON f.date_id = cal.date_id JOIN ({dim_market}) dm ON f.market_id = dm.market_id
GROUP BY ALL
"""
