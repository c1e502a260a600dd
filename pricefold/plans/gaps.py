"""Filling missing daily weather of a place from the nearest place that has it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.operators import spatial
from pricefold.plans import inputs
from pricefold.session import cut, work_dir

PLACE = ["requested_latitude", "requested_longitude"]
MEASURES = ["max_temperature", "min_temperature", "rainfall"]
MAX_KM = 100.0
#: How far each search for the nearest place goes, as parts of the greatest distance.
SEARCH = [1 / 32, 1 / 6, 1]


def place_days(weather: DataFrame) -> DataFrame:
    """One row per place on Earth and day, with the mean of each measure; repeated requests for a place count as one series."""
    valid = F.col(PLACE[0]).between(-90, 90) & F.col(PLACE[1]).between(-180, 180) & F.col("weather_date").isNotNull()
    return weather.where(valid).groupBy(*PLACE, "weather_date").agg(*[F.avg(m).alias(m) for m in MEASURES])


def nearest_values(gaps: DataFrame, days: DataFrame, km: float) -> DataFrame:
    """For each row of ``gaps``, as ``near_<measure>``, each measure of the nearest other place within ``km`` that has it that day."""
    located = [*PLACE, F.col(PLACE[0]).alias("latitude"), F.col(PLACE[1]).alias("longitude")]
    near = spatial.neighbours(days.select(*PLACE).distinct().select(*located), km, gaps.select(*PLACE).distinct().select(*located))
    near = near.select(*[F.col(f"a.{c}").alias(c) for c in PLACE], F.col("b").alias("donor"), "distance_km")
    own = days.where(" or ".join(f"{m} is not null" for m in MEASURES)).select(
        F.struct(*PLACE).alias("donor"), "weather_date", *MEASURES)
    offers = gaps.select(*PLACE, "weather_date").join(near, PLACE).join(own, ["donor", "weather_date"])
    nearest = [F.min(F.when(F.col(m).isNotNull(), F.struct("distance_km", "donor", m)))[m].alias(f"near_{m}") for m in MEASURES]
    return offers.groupBy(*PLACE, "weather_date").agg(*nearest)


def filled_days(days: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """``days`` with each missing measure taken from the nearest place within ``max_km`` that has its own that day.

    Only days with a gap look for neighbours, first close by and then farther off for what is still missing.  So a gap meets
    a few places, however densely they lie.
    """
    key = [*PLACE, "weather_date"]
    path = work_dir(days.sparkSession, "place-days")  # each search reads the days again
    days.write.parquet(path)
    days = days.sparkSession.read.schema(days.schema).parquet(path)
    gaps = cut(days.where(" or ".join(f"{m} is null" for m in MEASURES)).select(*key, *[F.col(m).isNull().alias(m) for m in MEASURES]))
    found = []
    for part in SEARCH:
        near = cut(gaps.join(nearest_values(gaps, days, max_km * part), key, "left"))
        open_ = [F.col(m) & F.col(f"near_{m}").isNull() for m in MEASURES]
        found.append(near.select(*key, *[F.when(F.col(m), F.col(f"near_{m}")).alias(f"near_{m}") for m in MEASURES]))
        gaps = near.select(*key, *[c.alias(m) for c, m in zip(open_, MEASURES)]).where(" or ".join(MEASURES))
        if gaps.isEmpty():
            break
    # a measure is found in one search at most
    offers = reduce(DataFrame.unionByName, found).groupBy(*key).agg(*[F.max(f"near_{m}").alias(f"near_{m}") for m in MEASURES])
    taken = [F.when(F.col(m).isNull() & F.col(f"near_{m}").isNotNull(), F.lit(m)) for m in MEASURES]
    return days.join(offers, key, "left").select(*key, *[F.coalesce(m, f"near_{m}").alias(m) for m in MEASURES],
                                                 F.array_compact(F.array(*taken)).alias("filled_fields"))


def fill_weather_gaps(spark: SparkSession, folder: str, max_km: float = MAX_KM) -> DataFrame:
    """Daily weather of every requested place, with gaps filled from nearby places."""
    return filled_days(place_days(inputs.weather(spark, folder)), max_km)


# Reference SQL (DuckDB dialect); ``{weather}`` is the flattened weather.
_NEAREST = """(SELECT {m} FROM near n JOIN own o ON o.requested_latitude = n.lat AND o.requested_longitude = n.lon
         WHERE n.requested_latitude = d.requested_latitude AND n.requested_longitude = d.requested_longitude
           AND o.weather_date = d.weather_date AND o.{m} IS NOT NULL ORDER BY n.km, n.lat, n.lon LIMIT 1)"""

FILL_WEATHER_GAPS_SQL = f"""
WITH own AS (
  SELECT requested_latitude, requested_longitude, weather_date, {', '.join(f'avg({m}) AS {m}' for m in MEASURES)} FROM ({{weather}})
  WHERE weather_date IS NOT NULL AND requested_latitude BETWEEN -90 AND 90 AND requested_longitude BETWEEN -180 AND 180 GROUP BY ALL
),
place AS (SELECT DISTINCT requested_latitude, requested_longitude FROM own),
near AS (
  SELECT * FROM (
    SELECT a.*, b.requested_latitude AS lat, b.requested_longitude AS lon,
           2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.requested_latitude - a.requested_latitude) / 2), 2)
             + cos(radians(a.requested_latitude)) * cos(radians(b.requested_latitude))
             * pow(sin(radians(b.requested_longitude - a.requested_longitude) / 2), 2)))) AS km
    FROM place a JOIN place b ON (a.requested_latitude, a.requested_longitude) <> (b.requested_latitude, b.requested_longitude)
  ) WHERE km <= 100
),
filled AS (SELECT d.*, {', '.join(f"{_NEAREST.replace('{m}', m)} AS near_{m}" for m in MEASURES)} FROM own d)
SELECT requested_latitude, requested_longitude, weather_date, {', '.join(f'coalesce({m}, near_{m}) AS {m}' for m in MEASURES)},
       list_filter([{', '.join(f"CASE WHEN {m} IS NULL AND near_{m} IS NOT NULL THEN '{m}' END" for m in MEASURES)}],
                   lambda x: x IS NOT NULL) AS filled_fields
FROM filled
"""
