"""Constants shared by the jobs: process names, defaults and formats."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Default processing time stamped on rows written by a load.
DEFAULT_RUN_TS = dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=UTC)

# Mark used when a process has never completed.
FLOOR_MARK = dt.datetime(1900, 1, 1, 0, 0, 0, tzinfo=UTC)

# First daily file to ingest when the run log holds no completed ingestion.
FIRST_SOURCE_DATE = dt.date(2023, 1, 1)

# Default last day of a backfill.
DEFAULT_BACKFILL_END = dt.date(2024, 1, 10)

# Default calendar of the date dimension, both ends included.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

# Home country of the markets; places elsewhere are not joined to prices.
HOME_COUNTRY = "India"

# Process names written to and read from the run log.
PROCESS_INGEST = "daily_pricing_ingest"
PROCESS_SILVER = "daily_pricing_silver"
PROCESS_DIMENSIONS = "reportingDimensionTablesLoad"
PROCESS_PRODUCT_SCD2 = "reportingDimensionTablesLoadScdType2"
PROCESS_FACT = "reportingFactTableLoad"
PROCESS_REBUILD = "reportingTablesRebuild"
STATUS_COMPLETED = "Completed"

# Daily source files are named PW_MW_DR_<MMddyyyy>.csv.
SOURCE_FILE_PREFIX = "PW_MW_DR_"
SOURCE_FILE_SUFFIX = ".csv"
SOURCE_FILE_DATE_PATTERN = "MMddyyyy"

# Geocoding request options: ten candidates, English names, JSON.
GEOCODE_OPTIONS = "&count=10&language=en&format=json"

# Weather request: 2023 daily maximum and minimum temperature and rain.
WEATHER_START = "2023-01-01"
WEATHER_END = "2023-12-31"
WEATHER_DAILY_FIELDS = "temperature_2m_max,temperature_2m_min,rain_sum"

# Month from which prices are held out when scoring the price model.
MODEL_TEST_FROM = dt.date(2023, 12, 1)
