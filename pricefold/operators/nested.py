"""Flattening of landed geocoding and weather responses.

Both are single generators over one scan, with no joins: ``posexplode`` of a
response's candidates, and of a weather series' ``time`` array with every
measure read at the same index (``get`` yields NULL past an array's end, so a
short or missing measure array never shifts the other values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.functions.cleanse import parse_iso_date

PLACE_COLUMNS = ["query_name", "position", "state_name", "district_name", "country_name",
                 "latitude", "longitude", "market_name", "population"]

WEATHER_COLUMNS = ["market_name", "weather_date", "temperature_unit", "max_temperature", "min_temperature",
                   "rainfall_unit", "rainfall", "latitude", "longitude", "requested_latitude", "requested_longitude"]


def flatten_geocodes(responses: DataFrame) -> DataFrame:
    """One place row per returned candidate; NULL or empty results give no rows."""
    exploded = responses.select("query_name", F.posexplode("results").alias("position", "r"))
    return exploded.select(
        "query_name",
        F.col("position").cast("int").alias("position"),
        F.col("r.admin1").alias("state_name"),
        F.col("r.admin2").alias("district_name"),
        F.col("r.country").alias("country_name"),
        F.col("r.latitude").alias("latitude"),
        F.col("r.longitude").alias("longitude"),
        F.col("r.name").alias("market_name"),
        F.col("r.population").alias("population"),
    )


def flatten_weather(responses: DataFrame) -> DataFrame:
    """One row per response and index of its ``daily.time`` array."""
    exploded = responses.select(
        F.col("marketName").alias("market_name"),
        "latitude", "longitude", "requested_latitude", "requested_longitude",
        F.col("daily_units.temperature_2m_max").alias("temperature_unit"),
        F.col("daily_units.rain_sum").alias("rainfall_unit"),
        F.col("daily.temperature_2m_max").alias("_tmax"),
        F.col("daily.temperature_2m_min").alias("_tmin"),
        F.col("daily.rain_sum").alias("_rain"),
        F.posexplode("daily.time").alias("_i", "_t"),
    )
    return exploded.select(
        "market_name",
        parse_iso_date(F.col("_t")).alias("weather_date"),
        "temperature_unit",
        F.get("_tmax", F.col("_i")).alias("max_temperature"),
        F.get("_tmin", F.col("_i")).alias("min_temperature"),
        "rainfall_unit",
        F.get("_rain", F.col("_i")).alias("rainfall"),
        "latitude", "longitude", "requested_latitude", "requested_longitude",
    )


def _missing_along_time(measure: str) -> Column:
    """Per response: days of the series whose value of ``measure`` is NULL or absent."""
    t = F.col("daily.time")
    values = F.transform(t, lambda _, i: F.get(F.col("daily." + measure), i))
    return F.coalesce(F.size(F.filter(values, lambda v: v.isNull())), F.lit(0))


def series_completeness(responses: DataFrame) -> DataFrame:
    """Per response, computed on its arrays without exploding them.

    ``days`` is the length of the time array; ``missing_*`` count days whose
    measure is NULL or past the end of a shorter array; ``first_date`` and
    ``last_date`` bound the parsed ISO dates.
    """
    dates = F.transform(F.col("daily.time"), lambda t: parse_iso_date(t))
    return responses.select(
        F.col("marketName").alias("market_name"), "requested_latitude", "requested_longitude",
        F.coalesce(F.size("daily.time"), F.lit(0)).alias("days"),
        _missing_along_time("temperature_2m_max").alias("missing_max"),
        _missing_along_time("temperature_2m_min").alias("missing_min"),
        _missing_along_time("rain_sum").alias("missing_rain"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
    )
