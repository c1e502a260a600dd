"""Declared schemas of the lakehouse tables.  Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve text fields of a daily price file, in file order.
RAW_PRICE_FIELDS = [
    "date_of_pricing",
    "row_id",
    "state_name",
    "market_name",
    "productgroup_name",
    "product_name",
    "variety",
    "origin",
    "arrival_in_tonnes",
    "minimum_price",
    "maximum_price",
    "modal_price",
]

# Text columns that pass through typing unchanged.
NAME_FIELDS = ["state_name", "market_name", "productgroup_name", "product_name", "variety", "origin"]

# Typed measure columns and their decimal types.
MEASURES = {
    "arrival_in_tonnes": T.DecimalType(18, 2),
    "minimum_price": T.DecimalType(36, 2),
    "maximum_price": T.DecimalType(36, 2),
    "modal_price": T.DecimalType(36, 2),
}

AUDIT_COLUMNS = ["lakehouse_inserted_date", "lakehouse_updated_date"]

RAW_PRICES = T.StructType(
    [T.StructField(f, T.StringType()) for f in RAW_PRICE_FIELDS]
    + [T.StructField("source_file_load_date", T.TimestampType())]
)

RAW_PRICES_WITH_FILE = T.StructType(RAW_PRICES.fields + [T.StructField("source_file_name", T.StringType())])

TYPED_PRICE_FIELDS = T.StructType(
    [
        T.StructField("date_of_pricing", T.DateType()),
        T.StructField("row_id", T.LongType()),
    ]
    + [T.StructField(f, T.StringType()) for f in NAME_FIELDS]
    + [T.StructField(f, t) for f, t in MEASURES.items()]
)

RUN_LOG = T.StructType(
    [
        T.StructField("process_name", T.StringType()),
        T.StructField("processed_file_table_date", T.DateType()),
        T.StructField("process_status", T.StringType()),
        T.StructField("processed_table_datetime", T.TimestampType()),
    ]
)

GEOCODE_RESULT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("feature_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("admin1_id", T.LongType()),
        T.StructField("admin2_id", T.LongType()),
        T.StructField("admin3_id", T.LongType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("admin1", T.StringType()),
        T.StructField("admin2", T.StringType()),
        T.StructField("admin3", T.StringType()),
    ]
)

# A geocoding response body as returned by the service.
GEOCODE_BODY = T.StructType(
    [
        T.StructField("results", T.ArrayType(GEOCODE_RESULT)),
        T.StructField("generationtime_ms", T.DoubleType()),
    ]
)

# A landed geocoding response: the body plus the name that was requested.
GEOCODE_RESPONSE = T.StructType([T.StructField("query_name", T.StringType())] + GEOCODE_BODY.fields)

WEATHER_UNITS = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("temperature_2m_max", T.StringType()),
        T.StructField("temperature_2m_min", T.StringType()),
        T.StructField("rain_sum", T.StringType()),
    ]
)

WEATHER_DAILY = T.StructType(
    [
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
        T.StructField("rain_sum", T.ArrayType(T.DoubleType())),
    ]
)

# A weather response body as returned by the service.
WEATHER_BODY = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("generationtime_ms", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.LongType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("daily_units", WEATHER_UNITS),
        T.StructField("daily", WEATHER_DAILY),
    ]
)

# A landed weather response: the body tagged with the market and requested point.
WEATHER_RESPONSE = T.StructType(
    WEATHER_BODY.fields
    + [
        T.StructField("marketName", T.StringType()),
        T.StructField("requested_latitude", T.DoubleType()),
        T.StructField("requested_longitude", T.DoubleType()),
    ]
)


def dimension_schema(name_col: str, key_col: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(name_col, T.StringType()),
            T.StructField(key_col, T.LongType()),
            T.StructField("lakehouse_inserted_date", T.TimestampType()),
            T.StructField("lakehouse_updated_date", T.TimestampType()),
        ]
    )


PRODUCT_DIMENSION = T.StructType(
    [
        T.StructField("productgroup_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("lakehouse_inserted_date", T.TimestampType()),
        T.StructField("lakehouse_updated_date", T.TimestampType()),
    ]
)

DATE_DIMENSION = T.StructType(
    [
        T.StructField("calendar_date", T.DateType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("lakehouse_inserted_date", T.TimestampType()),
        T.StructField("lakehouse_updated_date", T.TimestampType()),
    ]
)
