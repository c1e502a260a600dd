"""Reading the lakehouse's stored tables from a folder of Parquet tables.

A table ``name`` lives at ``<folder>/<name>.parquet``.  Scans select only the
columns a plan needs, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICE_FEED = "price_feed"
GEOCODE_RESPONSES = "geocode_responses"
WEATHER_RESPONSES = "weather_responses"
RUN_LOG = "run_log"
STATE_KEYS = "state_keys"
MARKET_KEYS = "market_keys"
VARIETY_KEYS = "variety_keys"
PRODUCT_HISTORY = "product_history"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))
