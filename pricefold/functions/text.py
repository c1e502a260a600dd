"""Text helpers: source file names and dates, name normal forms, request texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricefold import config


def file_name_for_date(d: Column) -> Column:
    """``PW_MW_DR_<MMddyyyy>.csv`` for a date column."""
    return F.concat(
        F.lit(config.SOURCE_FILE_PREFIX),
        F.date_format(d, config.SOURCE_FILE_DATE_PATTERN),
        F.lit(config.SOURCE_FILE_SUFFIX),
    )


def file_date_from_name(name: Column) -> Column:
    """The date encoded as MMddyyyy in a daily file name, NULL when absent or impossible."""
    digits = F.regexp_extract(name, r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, config.SOURCE_FILE_DATE_PATTERN))


def normalized_name(c: Column) -> Column:
    """Leading/trailing white space removed, inner runs made one space, lower-cased.

    White space is Unicode white space; accents are kept.
    """
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def form_encode(c: Column) -> Column:
    """``application/x-www-form-urlencoded`` encoding of the UTF-8 bytes of a text."""
    return F.url_encode(c)


def geocode_query(name: Column) -> Column:
    """Query text of a geocoding request for a market name sent as stored."""
    return F.concat(F.lit("name="), form_encode(name), F.lit(config.GEOCODE_OPTIONS))


def weather_query(lat_text: Column, lon_text: Column) -> Column:
    """Query text of a daily weather request for the configured year."""
    return F.concat(
        F.lit("latitude="), lat_text,
        F.lit("&longitude="), lon_text,
        F.lit(f"&start_date={config.WEATHER_START}&end_date={config.WEATHER_END}"
              f"&daily={config.WEATHER_DAILY_FIELDS}"),
    )


def utc_midnight(d: Column) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
