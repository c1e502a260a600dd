"""Geocoding and weather service ingestion.

Requests are rows (one per market, one per place) built by Spark from the
dimensions and places.  ``fetch_requests`` performs the GETs on the executors
(see ``sources.http``).  Everything fetched is landed in the raw layer as
JSON lines in one write *before* anything reads it, so each request is sent once;
answers and failures land in folders of their own.  Landed bodies are parsed
with declared schemas; weather bodies are tagged with the market and the
coordinates that were requested, because the service answers for a nearby
grid point rather than the requested one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold import schemas
from pricefold.sources import http


def fetch_requests(requests: DataFrame, base_url: str, fetch: http.Fetch = http.urllib_fetch,
                   partitions: int | None = 16) -> DataFrame:
    """Call ``base_url?<request_query>`` for every request row; adds status, body and error.

    ``partitions`` bounds how many requests the service gets at a time.  With None, ``requests`` keeps its own
    partitions and their order.
    """
    urls = requests.withColumn("url", F.concat(F.lit(base_url.rstrip("?") + "?"), F.col("request_query")))
    return http.fetch_all(urls, "url", fetch, partitions)


def _answered() -> F.Column:
    """Status 200 and a JSON object; an error page sent with status 200 is a failure."""
    is_object = F.get_json_object("body", "$").startswith("{")
    return F.coalesce((F.col("status") == 200) & is_object, F.lit(False))


def land_responses(fetched: DataFrame, raw_path: str) -> None:
    """Replace the landing folder with the fetched rows, divided into ``answered=true`` and ``=false``."""
    fetched.withColumn("answered", _answered()).write.mode("overwrite").partitionBy("answered").json(raw_path)


def read_landed(spark: SparkSession, raw_path: str, request_schema: T.StructType, answered: bool = True) -> DataFrame:
    """The landed answers, or with ``answered=False`` the failed requests."""
    columns = T.StructType(list(request_schema.fields) + list(http.RESPONSE_FIELDS))
    schema = T.StructType(columns.fields + [T.StructField("answered", T.BooleanType())])
    return spark.read.schema(schema).json(raw_path).where(F.col("answered") == answered).select(*columns.names)


def geocodes_from_landed(landed: DataFrame) -> DataFrame:
    """Landed geocoding bodies as responses tagged with the requested name."""
    body = F.from_json("body", schemas.GEOCODE_BODY)
    return landed.select(F.col("market_name").alias("query_name"), body.alias("b")).select(
        "query_name", "b.results", "b.generationtime_ms")


def weather_from_landed(landed: DataFrame) -> DataFrame:
    """Landed weather bodies tagged with the market and the requested coordinates."""
    body = F.from_json("body", schemas.WEATHER_BODY)
    return landed.select(body.alias("b"), "market_name", "latitude", "longitude").select(
        *[F.col("b." + f.name).alias(f.name) for f in schemas.WEATHER_BODY.fields],
        F.col("market_name").alias("marketName"),
        F.col("latitude").alias("requested_latitude"),
        F.col("longitude").alias("requested_longitude"),
    )


def ingest_geocodes_job(spark: SparkSession, requests: DataFrame, fetched: DataFrame, raw_path: str) -> DataFrame:
    """Land fetched geocoding responses and return them parsed (one row per landed response)."""
    land_responses(fetched, raw_path)
    return geocodes_from_landed(read_landed(spark, raw_path, requests.schema))


def ingest_weather_job(spark: SparkSession, requests: DataFrame, fetched: DataFrame, raw_path: str) -> DataFrame:
    """Land fetched weather responses and return them parsed and tagged."""
    land_responses(fetched, raw_path)
    return weather_from_landed(read_landed(spark, raw_path, requests.schema))
