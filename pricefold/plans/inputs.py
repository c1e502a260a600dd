"""Shared inputs of the plans: the stored tables and the typed price rows derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import config, schemas
from pricefold.functions.cleanse import type_prices
from pricefold.operators.dedup import latest_price_rows
from pricefold.operators.nested import flatten_geocodes, flatten_weather
from pricefold.sources import runlog
from pricefold.sources.tables import (GEOCODE_RESPONSES, PRICE_FEED, RUN_LOG, WEATHER_RESPONSES,
                                      read_table)

RAW_COLUMNS = schemas.RAW_PRICE_FIELDS + ["source_file_load_date", "source_file_name"]


def price_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRICE_FEED).select(*RAW_COLUMNS)


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_LOG)


def loaded_after(raw: DataFrame, mark: dt.datetime) -> DataFrame:
    """Rows loaded strictly after ``mark``; a literal bound, so it reaches the Parquet scan."""
    return raw.where(F.col("source_file_load_date") > F.lit(mark).cast("timestamp"))


def batch_after_mark(spark: SparkSession, folder: str, process: str,
                     known_marks: dict[str, dt.datetime] | None = None) -> DataFrame:
    """Raw rows loaded after the process's completed mark in the run log."""
    mark = known_marks[process] if known_marks else runlog.read_mark(run_log(spark, folder), process)
    return loaded_after(price_feed(spark, folder), mark)


def marks(spark: SparkSession, folder: str) -> dict[str, dt.datetime]:
    """Every table-load process's completed mark, read from the run log in one small job."""
    processes = [config.PROCESS_SILVER, config.PROCESS_DIMENSIONS, config.PROCESS_PRODUCT_SCD2, config.PROCESS_FACT]
    return runlog.read_marks(run_log(spark, folder), processes)


def typed_loaded_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every price row with a load time, typed (the price side of the feature table)."""
    raw = price_feed(spark, folder).where(F.col("source_file_load_date").isNotNull())
    return type_prices(raw, keep=["source_file_load_date", "source_file_name"])


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One current version of each price row (see ``operators.dedup``)."""
    return latest_price_rows(price_feed(spark, folder))


def places(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_geocodes(read_table(spark, folder, GEOCODE_RESPONSES))


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_weather(read_table(spark, folder, WEATHER_RESPONSES))


def weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER_RESPONSES)


# Reference SQL (DuckDB dialect) used by the tests to state what the plans
# return.  TYPED_PRICES_SQL types every price_feed row by the silver rules;
# LATEST_ROWS_SQL keeps one current version per typed row id.
_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _decimal_sql(col: str, precision: int) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), {_NUMBER}) "
            f"THEN TRY_CAST(trim({col}) AS DECIMAL({precision},2)) END")


TYPED_PRICES_SQL = f"""
SELECT
  CASE WHEN regexp_full_match(date_of_pricing, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
       THEN CAST(try_strptime(date_of_pricing, '%d/%m/%Y') AS DATE) END AS date_of_pricing,
  CASE WHEN regexp_full_match(trim(row_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(row_id) AS BIGINT) END AS row_id,
  state_name, market_name, productgroup_name, product_name, variety, origin,
  {_decimal_sql('arrival_in_tonnes', 18)} AS arrival_in_tonnes,
  {_decimal_sql('minimum_price', 36)} AS minimum_price,
  {_decimal_sql('maximum_price', 36)} AS maximum_price,
  {_decimal_sql('modal_price', 36)} AS modal_price,
  source_file_load_date, source_file_name,
  date_of_pricing AS r_date_of_pricing, row_id AS r_row_id, state_name AS r_state_name,
  market_name AS r_market_name, productgroup_name AS r_productgroup_name, product_name AS r_product_name,
  variety AS r_variety, origin AS r_origin, arrival_in_tonnes AS r_arrival_in_tonnes,
  minimum_price AS r_minimum_price, maximum_price AS r_maximum_price, modal_price AS r_modal_price
FROM price_feed
"""

LATEST_ROWS_SQL = f"""
SELECT date_of_pricing, row_id, state_name, market_name, productgroup_name, product_name, variety, origin,
       arrival_in_tonnes, minimum_price, maximum_price, modal_price, source_file_load_date, source_file_name,
       copies
FROM (
  SELECT t.*, count(*) OVER (PARTITION BY row_id) AS copies,
         row_number() OVER (PARTITION BY row_id ORDER BY source_file_load_date DESC NULLS LAST,
           r_date_of_pricing DESC NULLS LAST, r_row_id DESC NULLS LAST, r_state_name DESC NULLS LAST,
           r_market_name DESC NULLS LAST, r_productgroup_name DESC NULLS LAST, r_product_name DESC NULLS LAST,
           r_variety DESC NULLS LAST, r_origin DESC NULLS LAST, r_arrival_in_tonnes DESC NULLS LAST,
           r_minimum_price DESC NULLS LAST, r_maximum_price DESC NULLS LAST, r_modal_price DESC NULLS LAST,
           source_file_name DESC) AS rn
  FROM ({TYPED_PRICES_SQL}) t
  WHERE row_id IS NOT NULL
) WHERE rn = 1
"""

FLAT_PLACES_SQL = """
SELECT query_name, CAST(u.pos - 1 AS INTEGER) AS position, u.r.admin1 AS state_name, u.r.admin2 AS district_name,
       u.r.country AS country_name, u.r.latitude AS latitude, u.r.longitude AS longitude,
       u.r.name AS market_name, u.r.population AS population
FROM geocode_responses,
     LATERAL (SELECT unnest(generate_series(1, len(results))) AS pos, unnest(results) AS r) u
"""

FLAT_WEATHER_SQL = """
SELECT marketName AS market_name,
       CASE WHEN regexp_full_match(daily.time[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(daily.time[i], '%Y-%m-%d') AS DATE) END AS weather_date,
       daily_units.temperature_2m_max AS temperature_unit,
       daily.temperature_2m_max[i] AS max_temperature, daily.temperature_2m_min[i] AS min_temperature,
       daily_units.rain_sum AS rainfall_unit, daily.rain_sum[i] AS rainfall,
       latitude, longitude, requested_latitude, requested_longitude
FROM weather_responses, LATERAL (SELECT unnest(generate_series(1, len(daily.time))) AS i) s
"""


def silver_mark_sql(process: str) -> str:
    """DuckDB scalar subquery of a process's completed mark."""
    return (f"(SELECT coalesce(max(processed_table_datetime), TIMESTAMPTZ '1900-01-01 00:00:00+00') "
            f"FROM run_log WHERE process_name = '{process}' AND process_status = 'Completed')")
