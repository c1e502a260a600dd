"""Market places from geocoding responses, and how prices match them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import config
from pricefold.functions.text import geocode_query, normalized_name
from pricefold.operators import features
from pricefold.plans import dimensions, inputs
from pricefold.sources.tables import WEATHER_RESPONSES, read_table

PLACE_FIELDS = ["state_name", "district_name", "country_name", "latitude", "longitude", "market_name",
                "population"]


def flatten_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """One place row per candidate of every landed geocoding response."""
    return inputs.places(spark, folder)


def best_places(spark: SparkSession, folder: str, country: str = config.HOME_COUNTRY) -> DataFrame:
    """The best-ranked home-country place of each (state, market name)."""
    return features.best_places(inputs.places(spark, folder), country)


def priced_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Each (state, market name) of the loaded price rows once; a busy market is one row before any join."""
    loaded = inputs.price_feed(spark, folder).where(F.col("source_file_load_date").isNotNull())
    return loaded.select("state_name", "market_name").distinct()


def priced_places(spark: SparkSession, folder: str, country: str = config.HOME_COUNTRY) -> DataFrame:
    """Distinct home-country places whose state and market name occur among the typed prices."""
    home = features.home_places(inputs.places(spark, folder), country)
    return home.join(priced_markets(spark, folder), ["state_name", "market_name"], "left_semi").select(*PLACE_FIELDS).distinct()


def geocode_requests(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """One geocoding request per market of the market dimension after this run's load."""
    markets = dimensions.dim_market(spark, folder, run_ts).select("market_name").where(
        F.col("market_name").isNotNull()).distinct()
    return markets.select("market_name", geocode_query(F.col("market_name")).alias("request_query"))


def _price_markets(spark: SparkSession, folder: str) -> DataFrame:
    raw = inputs.price_feed(spark, folder)
    rows = raw.where(F.col("source_file_load_date").isNotNull() & F.col("state_name").isNotNull()
                     & F.col("market_name").isNotNull())
    return rows.groupBy("state_name", "market_name").agg(F.count(F.lit(1)).alias("price_rows"))


def unmatched_price_places(spark: SparkSession, folder: str, country: str = config.HOME_COUNTRY) -> DataFrame:
    """Markets with prices but no home-country place of the same state and name."""
    places = inputs.places(spark, folder)
    home = features.home_places(places, country).select("state_name", "market_name")
    missing = _price_markets(spark, folder).join(home, ["state_name", "market_name"], "left_anti")
    known = places.where(F.col("market_name").isNotNull()).select("market_name").distinct().withColumn(
        "name_found_elsewhere", F.lit(True))
    return missing.join(known, "market_name", "left").select(
        "state_name", "market_name", "price_rows",
        F.coalesce("name_found_elsewhere", F.lit(False)).alias("name_found_elsewhere"))


def place_match_fanout(spark: SparkSession, folder: str, country: str = config.HOME_COUNTRY) -> DataFrame:
    """Per priced market: its places and weather series, whose product bounds the feature fan-out."""
    home = features.home_places(inputs.places(spark, folder), country).groupBy("state_name", "market_name").agg(
        F.count(F.lit(1)).alias("home_places"))
    series = read_table(spark, folder, WEATHER_RESPONSES).groupBy(F.col("marketName").alias("market_name")).agg(
        F.count(F.lit(1)).alias("weather_series"))
    out = (_price_markets(spark, folder).join(home, ["state_name", "market_name"], "left")
           .join(series, "market_name", "left"))
    hp = F.coalesce("home_places", F.lit(0))
    ws = F.coalesce("weather_series", F.lit(0))
    return out.select("state_name", "market_name", "price_rows", hp.alias("home_places"),
                      ws.alias("weather_series"), (hp * ws).alias("max_rows_per_price"))


def resolve_market_places(spark: SparkSession, folder: str, country: str = config.HOME_COUNTRY) -> DataFrame:
    """The home-country place of every priced market, found by its exact names or else by their normal forms.

    Spellings that differ in case or white space are one place, so all of them get the same coordinates.  Both sides
    are reduced before they meet: prices to their markets, places to one row per normal form.
    """
    home = features.home_places(inputs.places(spark, folder), country).dropna(
        subset=["state_name", "market_name", "latitude", "longitude"])
    form = [normalized_name(F.col(c)).alias(f"{c}_form") for c in ("state_name", "market_name")]
    keys = ["state_name_form", "market_name_form"]
    places = home.groupBy(*form).agg(F.min(F.struct("position", "latitude", "longitude")).alias("place"))
    exact = home.select("state_name", "market_name").distinct().withColumn("exact", F.lit(True))
    found = _price_markets(spark, folder).join(exact, ["state_name", "market_name"], "left")
    found = found.select("*", *form).join(places, keys, "left")
    match = F.when(F.col("exact"), "exact").when(F.col("place").isNotNull(), "normalized").otherwise("none")
    return found.select("state_name", "market_name", match.alias("match_type"), "place.latitude", "place.longitude", "price_rows")


# Reference SQL (DuckDB dialect); ``{places}`` is the flattened places, ``{typed}`` the typed prices.
BEST_PLACES_SQL = """
SELECT query_name, position, state_name, district_name, country_name, latitude, longitude, market_name, population
FROM (
  SELECT *, row_number() OVER (PARTITION BY state_name, market_name
                               ORDER BY position, latitude, longitude, query_name) AS rn
  FROM ({places}) WHERE country_name = 'India' AND state_name IS NOT NULL AND market_name IS NOT NULL
) WHERE rn = 1
"""

PRICED_PLACES_SQL = """
SELECT DISTINCT state_name, district_name, country_name, latitude, longitude, market_name, population
FROM ({places}) p
WHERE country_name = 'India' AND EXISTS (
  SELECT 1 FROM ({typed}) t WHERE t.source_file_load_date IS NOT NULL
    AND t.state_name = p.state_name AND t.market_name = p.market_name)
"""

PRICE_MARKETS_SQL = """
SELECT state_name, market_name, count(*) AS price_rows FROM price_feed
WHERE source_file_load_date IS NOT NULL AND state_name IS NOT NULL AND market_name IS NOT NULL GROUP BY ALL
"""

UNMATCHED_PRICE_PLACES_SQL = """
SELECT m.state_name, m.market_name, m.price_rows,
       EXISTS (SELECT 1 FROM ({places}) a WHERE a.market_name = m.market_name) AS name_found_elsewhere
FROM ({price_markets}) m
WHERE NOT EXISTS (SELECT 1 FROM ({places}) p WHERE p.country_name = 'India' AND p.state_name = m.state_name
                  AND p.market_name = m.market_name)
"""

PLACE_MATCH_FANOUT_SQL = """
SELECT *, home_places * weather_series AS max_rows_per_price FROM (
  SELECT m.state_name, m.market_name, m.price_rows,
         (SELECT count(*) FROM ({places}) p WHERE p.country_name = 'India' AND p.state_name = m.state_name
            AND p.market_name = m.market_name) AS home_places,
         (SELECT count(*) FROM weather_responses w WHERE w.marketName = m.market_name) AS weather_series
  FROM ({price_markets}) m
)
"""

RESOLVE_MARKET_PLACES_SQL = """
WITH home AS (
  SELECT *, {state_form} AS state_form, {market_form} AS market_form FROM ({places})
  WHERE country_name = 'India' AND state_name IS NOT NULL AND market_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state_form, market_form ORDER BY position, latitude, longitude) AS n FROM home)
  WHERE n = 1
)
SELECT m.state_name, m.market_name,
       CASE WHEN EXISTS (SELECT 1 FROM home h WHERE h.state_name = m.state_name AND h.market_name = m.market_name) THEN 'exact'
            WHEN b.position IS NOT NULL THEN 'normalized' ELSE 'none' END AS match_type,
       b.latitude, b.longitude, m.price_rows
FROM (SELECT *, {state_form} AS state_form, {market_form} AS market_form FROM ({price_markets})) m
LEFT JOIN best b USING (state_form, market_form)
"""
