"""Daily weather series of geocoded places: requests, flattening and climate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.functions.text import weather_query
from pricefold.operators.nested import series_completeness
from pricefold.plans import inputs

PLACE = ["market_name", "requested_latitude", "requested_longitude"]


def flatten_weather(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed weather response and day of its series."""
    return inputs.weather(spark, folder)


def weather_requests(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """One 2023 daily weather request per distinct geocoded place (optionally the first ``limit``)."""
    places = inputs.places(spark, folder).where(
        F.col("market_name").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("market_name", "latitude", "longitude").distinct()
    if limit is not None:
        places = places.orderBy("market_name", "latitude", "longitude").limit(limit)
    return places.select(
        "market_name", "latitude", "longitude",
        weather_query(F.col("latitude").cast("string"), F.col("longitude").cast("string")).alias("request_query"),
    )


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested place: responses, days and missing values of its landed series."""
    per_response = series_completeness(inputs.weather_responses(spark, folder))
    return per_response.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("days").alias("days"),
        F.sum("missing_max").alias("missing_max"),
        F.sum("missing_min").alias("missing_min"),
        F.sum("missing_rain").alias("missing_rain"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def weather_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Hottest and wettest day of each requested place (ties to the earliest day)."""
    days = inputs.weather(spark, folder).where(F.col("weather_date").isNotNull())
    # Greatest value first, then earliest date: max over (value, -day).
    neg_day = -F.unix_date("weather_date")
    hot = F.max(F.when(F.col("max_temperature").isNotNull(), F.struct(F.col("max_temperature").alias("v"),
                                                                      neg_day.alias("d"))))
    wet = F.max(F.when(F.col("rainfall").isNotNull(), F.struct(F.col("rainfall").alias("v"), neg_day.alias("d"))))
    agg = days.groupBy(*PLACE).agg(hot.alias("_hot"), wet.alias("_wet"))
    return agg.select(
        *PLACE,
        F.date_from_unix_date(-F.col("_hot.d")).alias("hottest_date"), F.col("_hot.v").alias("hottest_temperature"),
        F.date_from_unix_date(-F.col("_wet.d")).alias("wettest_date"), F.col("_wet.v").alias("wettest_rainfall"),
    )


def weather_monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean temperatures, total rain and rainy days of each requested place."""
    days = inputs.weather(spark, folder).where(F.col("weather_date").isNotNull())
    return days.groupBy(*PLACE, F.trunc("weather_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("max_temperature").alias("avg_max_temperature"),
        F.avg("min_temperature").alias("avg_min_temperature"),
        F.sum("rainfall").alias("total_rainfall"),
        F.count(F.when(F.col("rainfall") > 0, 1)).alias("rainy_days"),
    )


# Reference SQL (DuckDB dialect); ``{weather}`` is the flattened weather rows.
WEATHER_REQUESTS_SQL = """
SELECT market_name, latitude, longitude,
       'latitude=' || CAST(latitude AS VARCHAR) || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&start_date=2023-01-01&end_date=2023-12-31&daily=temperature_2m_max,temperature_2m_min,rain_sum'
         AS request_query
FROM (SELECT DISTINCT market_name, latitude, longitude FROM ({places})
      WHERE market_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
"""

WEATHER_COVERAGE_SQL = """
SELECT r.market_name, r.requested_latitude, r.requested_longitude, r.responses,
       coalesce(f.days, 0) AS days, coalesce(f.missing_max, 0) AS missing_max,
       coalesce(f.missing_min, 0) AS missing_min, coalesce(f.missing_rain, 0) AS missing_rain,
       f.first_date, f.last_date
FROM (SELECT marketName AS market_name, requested_latitude, requested_longitude, count(*) AS responses
      FROM weather_responses GROUP BY ALL) r
LEFT JOIN (SELECT market_name, requested_latitude, requested_longitude, count(*) AS days,
                  count(*) FILTER (WHERE max_temperature IS NULL) AS missing_max,
                  count(*) FILTER (WHERE min_temperature IS NULL) AS missing_min,
                  count(*) FILTER (WHERE rainfall IS NULL) AS missing_rain,
                  min(weather_date) AS first_date, max(weather_date) AS last_date
           FROM ({weather}) GROUP BY ALL) f
  ON r.market_name IS NOT DISTINCT FROM f.market_name
 AND r.requested_latitude IS NOT DISTINCT FROM f.requested_latitude
 AND r.requested_longitude IS NOT DISTINCT FROM f.requested_longitude
"""

WEATHER_EXTREMES_SQL = """
SELECT market_name, requested_latitude, requested_longitude,
       arg_max(weather_date, (max_temperature, -epoch(weather_date)))
         FILTER (WHERE max_temperature IS NOT NULL) AS hottest_date,
       max(max_temperature) AS hottest_temperature,
       arg_max(weather_date, (rainfall, -epoch(weather_date))) FILTER (WHERE rainfall IS NOT NULL) AS wettest_date,
       max(rainfall) AS wettest_rainfall
FROM ({weather}) WHERE weather_date IS NOT NULL GROUP BY ALL
"""

WEATHER_MONTHLY_CLIMATE_SQL = """
SELECT market_name, requested_latitude, requested_longitude, CAST(date_trunc('month', weather_date) AS DATE) AS month,
       count(*) AS days, avg(max_temperature) AS avg_max_temperature, avg(min_temperature) AS avg_min_temperature,
       sum(rainfall) AS total_rainfall, count(*) FILTER (WHERE rainfall > 0) AS rainy_days
FROM ({weather}) WHERE weather_date IS NOT NULL GROUP BY ALL
"""
