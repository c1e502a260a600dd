"""The raw price layer: daily files landed as headed CSV, exactly as received.

Files are written one folder per source file (``source_file_name=<name>``)
with dynamic partition overwrite, so landing a file again replaces it rather
than adding its rows twice.  Text survives byte for byte: surrounding spaces
are kept, an empty field is written quoted and read back as empty text while
NULL is written unquoted-empty and read back as NULL, embedded quotes,
commas and line breaks are quoted, and load times keep microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricefold import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Read-side NULL marker: unquoted empty fields become this and then NULL,
# while quoted empty fields stay empty text.  It cannot occur in CSV text.
_READ_NULL = "\u0000null\u0000"
FILE_COLUMN = "source_file_name"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": _READ_NULL,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def land(rows: DataFrame, raw_path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write raw rows (twelve text fields, load time, file name) as headed CSV, one folder per file."""
    (rows.select(*schemas.RAW_PRICE_FIELDS, "source_file_load_date", FILE_COLUMN)
     .write.mode("overwrite").options(**WRITE_OPTIONS)
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(FILE_COLUMN).csv(raw_path))


def scan(spark: SparkSession, raw_path: str, written_after: dt.datetime | None = None) -> DataFrame:
    """Read the raw folder with the declared schema (no inference); the file name comes from the folder.

    With ``written_after``, files last written more than a day before it are not opened (the day
    allows for clocks that differ between the storage and the jobs).
    """
    options = dict(READ_OPTIONS)
    if written_after is not None and written_after.year > 1970:
        bound = written_after.astimezone(dt.timezone.utc) - dt.timedelta(days=1)
        options |= {"modifiedAfter": bound.strftime("%Y-%m-%dT%H:%M:%S"), "timeZone": "UTC"}
    return spark.read.schema(schemas.RAW_PRICES).options(**options).csv(raw_path)


def register(spark: SparkSession, raw_path: str, view: str = "raw_daily_pricing") -> DataFrame:
    """Expose the raw folder to SQL as ``view`` with the declared schema and return it."""
    df = scan(spark, raw_path)
    df.createOrReplaceTempView(view)
    return spark.table(view)
