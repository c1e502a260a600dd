"""The price feature table and the analyses and model built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import config
from pricefold.operators import features
from pricefold.plans import inputs


def price_features(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """Every loaded price joined to its market's home places and that market's daily weather."""
    joined = features.join_by_name(inputs.typed_loaded_prices(spark, folder), inputs.places(spark, folder),
                                   inputs.weather(spark, folder))
    return features.with_audit(joined, run_ts)


def price_features_best(spark: SparkSession, folder: str,
                        run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """Every loaded price joined to its market's best home place and that place's own weather."""
    joined = features.join_best(inputs.typed_loaded_prices(spark, folder), inputs.places(spark, folder),
                                inputs.weather(spark, folder))
    return features.with_audit(joined, run_ts)


def rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's mean modal price on rainy and on dry market days."""
    rows = price_features(spark, folder).where(
        F.col("product_name").isNotNull() & F.col("modal_price").isNotNull()
        & F.col("market_daily_rainfall").isNotNull())
    modal = F.col("modal_price").cast("double")
    rainy = F.col("market_daily_rainfall") > 0
    dry = F.col("market_daily_rainfall") == 0
    return rows.groupBy("product_name").agg(
        F.count(F.when(rainy, 1)).alias("rainy_rows"),
        F.count(F.when(dry, 1)).alias("dry_rows"),
        F.avg(F.when(rainy, modal)).alias("avg_modal_rainy"),
        F.avg(F.when(dry, modal)).alias("avg_modal_dry"),
    )


def _corr(x: F.Column, y: F.Column) -> tuple[F.Column, F.Column]:
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    # Pearson r from population moments; guarded so a constant side gives NULL, not a division by zero.
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    return n, F.when((n >= 2) & varies, r)


def weather_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each product's modal price with maximum temperature and with rain."""
    rows = price_features(spark, folder).where(F.col("product_name").isNotNull())
    modal = F.col("modal_price").cast("double")
    n_t, c_t = _corr(modal, F.col("market_max_temperature"))
    n_r, c_r = _corr(modal, F.col("market_daily_rainfall"))
    return rows.groupBy("product_name").agg(n_t.alias("n_temp"), c_t.alias("corr_temp"),
                                            n_r.alias("n_rain"), c_r.alias("corr_rain"))


# Reference SQL (DuckDB dialect).  ``{typed}``, ``{places}``, ``{weather}`` as in the other plans.
PRICE_FEATURES_SQL = """
SELECT DISTINCT p.date_of_pricing, p.row_id, p.state_name, p.market_name, p.productgroup_name, p.product_name,
       p.variety, p.origin, p.arrival_in_tonnes, p.minimum_price, p.maximum_price, p.modal_price,
       g.latitude AS market_latitude, g.longitude AS market_longitude, g.population AS market_population,
       w.temperature_unit, w.max_temperature AS market_max_temperature, w.min_temperature AS market_min_temperature,
       w.rainfall_unit, w.rainfall AS market_daily_rainfall,
       {run_ts} AS lakehouse_inserted_date, {run_ts} AS lakehouse_updated_date
FROM ({typed}) p
JOIN ({places}) g ON p.state_name = g.state_name AND p.market_name = g.market_name AND g.country_name = 'India'
JOIN ({weather}) w ON w.market_name = p.market_name AND w.weather_date = p.date_of_pricing
WHERE p.source_file_load_date IS NOT NULL
"""

PRICE_FEATURES_BEST_SQL = """
SELECT DISTINCT p.date_of_pricing, p.row_id, p.state_name, p.market_name, p.productgroup_name, p.product_name,
       p.variety, p.origin, p.arrival_in_tonnes, p.minimum_price, p.maximum_price, p.modal_price,
       g.latitude AS market_latitude, g.longitude AS market_longitude, g.population AS market_population,
       w.temperature_unit, w.max_temperature AS market_max_temperature, w.min_temperature AS market_min_temperature,
       w.rainfall_unit, w.rainfall AS market_daily_rainfall,
       {run_ts} AS lakehouse_inserted_date, {run_ts} AS lakehouse_updated_date
FROM ({typed}) p
JOIN (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY state_name, market_name
                                     ORDER BY position, latitude, longitude, query_name) AS rn
        FROM ({places}) WHERE country_name = 'India') WHERE rn = 1) g
  ON p.state_name = g.state_name AND p.market_name = g.market_name
JOIN ({weather}) w ON w.market_name = p.market_name AND w.requested_latitude = g.latitude
  AND w.requested_longitude = g.longitude AND w.weather_date = p.date_of_pricing
WHERE p.source_file_load_date IS NOT NULL
"""

RAIN_EFFECT_SQL = """
SELECT product_name, count(*) FILTER (WHERE market_daily_rainfall > 0) AS rainy_rows,
       count(*) FILTER (WHERE market_daily_rainfall = 0) AS dry_rows,
       avg(CAST(modal_price AS DOUBLE)) FILTER (WHERE market_daily_rainfall > 0) AS avg_modal_rainy,
       avg(CAST(modal_price AS DOUBLE)) FILTER (WHERE market_daily_rainfall = 0) AS avg_modal_dry
FROM ({features})
WHERE product_name IS NOT NULL AND modal_price IS NOT NULL AND market_daily_rainfall IS NOT NULL
GROUP BY ALL
"""

WEATHER_PRICE_CORRELATION_SQL = """
SELECT product_name,
       count(*) FILTER (WHERE modal_price IS NOT NULL AND market_max_temperature IS NOT NULL) AS n_temp,
       CASE WHEN n_temp >= 2 AND var_pop(CAST(modal_price AS DOUBLE)) FILTER (WHERE market_max_temperature IS NOT NULL) > 0
                 AND var_pop(market_max_temperature) FILTER (WHERE modal_price IS NOT NULL) > 0
            THEN corr(CAST(modal_price AS DOUBLE), market_max_temperature) END AS corr_temp,
       count(*) FILTER (WHERE modal_price IS NOT NULL AND market_daily_rainfall IS NOT NULL) AS n_rain,
       CASE WHEN n_rain >= 2 AND var_pop(CAST(modal_price AS DOUBLE)) FILTER (WHERE market_daily_rainfall IS NOT NULL) > 0
                 AND var_pop(market_daily_rainfall) FILTER (WHERE modal_price IS NOT NULL) > 0
            THEN corr(CAST(modal_price AS DOUBLE), market_daily_rainfall) END AS corr_rain
FROM ({features}) WHERE product_name IS NOT NULL GROUP BY ALL
"""
