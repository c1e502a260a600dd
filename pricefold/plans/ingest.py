"""Landing sources in the raw layer: daily price files, reference tables and service responses.

Ingestion is driven by the run log.  ``ingest_prices_job`` lands the files
of the next unloaded dates (all of them in one parallel Spark job) and then
logs one completed row per landed file date; an absent file lands nothing
and is not logged.  If a file fails, only the files before it are landed and logged, so the
next run starts with it and lands the later ones once, with one load time.  Each file is its own output folder written with dynamic
partition overwrite, so a rerun lands no file twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import config, schemas
from pricefold.functions.text import file_date_from_name, file_name_for_date
from pricefold.plans import inputs
from pricefold.session import work_dir
from pricefold.sources import http, raw_prices, reference_db, runlog
from pricefold.sources.tables import read_table


def next_source_date(spark: SparkSession, folder: str, process: str = config.PROCESS_INGEST) -> DataFrame:
    """The next daily file to ingest: the day after the last completed one, and its name."""
    nxt = runlog.next_file_date(inputs.run_log(spark, folder), process)
    return nxt.select("next_file_date", file_name_for_date(F.col("next_file_date")).alias("file_name"))


def process_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Each process's restart position: completed and other runs, last file date, last load mark."""
    return runlog.process_marks(inputs.run_log(spark, folder))


def files_between(source: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of the source files whose names are the daily names of ``first`` .. ``last``."""
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    names = [f"{config.SOURCE_FILE_PREFIX}{day:%m%d%Y}{config.SOURCE_FILE_SUFFIX}" for day in days]
    # literal names, so the scan can skip other files
    return source.where(F.col("source_file_name").isin(names))


def landed_rows(files: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The twelve text fields unchanged, stamped with the load time, and the file name."""
    return files.select(*schemas.RAW_PRICE_FIELDS, F.lit(run_ts).cast("timestamp").alias("source_file_load_date"),
                        "source_file_name")


def http_price_source(spark: SparkSession, url_template: str, fetch=None, partitions: int | None = None):
    """A source for :func:`ingest_prices_job` that downloads each day's CSV over HTTP on the executors.

    ``url_template`` holds ``{file_name}``, e.g. ``https://host/daily/{file_name}``.
    Each file is a task of its own unless ``partitions`` sets fewer.  Files are downloaded once: their
    rows are stored in the shared work folder first.  A day whose download fails comes as one row with
    a ``fetch_error``; a day without a file gives no row.
    """
    def source(first: dt.date, last: dt.date) -> DataFrame:
        count = (last - first).days + 1
        numbers = spark.range(0, count, 1, min(partitions or count, count))
        days = numbers.select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("d"))
        names = days.select(file_name_for_date(F.col("d")).alias("source_file_name"))
        prefix, _, suffix = url_template.partition("{file_name}")
        files = names.withColumn("url", F.concat(F.lit(prefix), F.col("source_file_name"), F.lit(suffix)))
        fetched = http.fetch_csv_files(files, "url", "source_file_name", schemas.RAW_PRICE_FIELDS,
                                       fetch or http.urllib_fetch)
        path = work_dir(spark, "downloads")
        fetched.write.parquet(path)
        return spark.read.schema(fetched.schema).parquet(path).where(
            F.col("fetch_error").isNull() | (F.col("fetch_error") != http.NOT_FOUND))

    return source


def ingest_prices_job(spark: SparkSession, source, raw_path: str, log_path: str,
                      run_ts: dt.datetime = config.DEFAULT_RUN_TS, days: int = 1,
                      end_date: dt.date | None = None, process: str = config.PROCESS_INGEST,
                      stop_before_log: bool = False) -> list[dt.date]:
    """Land the files from the next unloaded date on (``days`` of them, or through ``end_date``).

    ``source`` is a DataFrame of raw rows with ``source_file_name``, or a callable
    ``(first_date, last_date) -> DataFrame`` such as :func:`http_price_source`, whose failed files
    are rows with a ``fetch_error``.  Returns the file dates landed and logged: those before the first
    failed one.  Files after it wait for the next run: landed now, they would be landed again then with a newer
    load time, and a silver load in between would have taken their rows already.
    """
    first = runlog.next_file_date(runlog.read(spark, log_path), process).first()["next_file_date"]
    last = end_date if end_date is not None else first + dt.timedelta(days=days - 1)
    if last < first:
        return []
    rows_in = source(first, last) if callable(source) else source
    chosen = files_between(rows_in, first, last)
    failed = F.col("fetch_error").isNotNull() if "fetch_error" in chosen.columns else F.lit(False)
    found = chosen.groupBy(file_date_from_name(F.col("source_file_name")).alias("d")).agg(
        F.bool_or(failed).alias("failed")).collect()
    present = sorted(r["d"] for r in found if not r["failed"])
    first_failed = min((r["d"] for r in found if r["failed"]), default=None)
    if first_failed is not None:
        present = [d for d in present if d < first_failed]
        chosen = files_between(chosen, first, first_failed - dt.timedelta(days=1))
    if present:
        raw_prices.land(landed_rows(chosen, run_ts), raw_path)
    if stop_before_log:
        return []
    runlog.append(spark, log_path, [(process, d, config.STATUS_COMPLETED, None) for d in present])
    return present


def _ingest_into_work(spark: SparkSession, folder: str, run_ts: dt.datetime, days: int = 1,
                      end_date: dt.date | None = None, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "ingest")
    raw_path, log_path = f"{work}/raw/daily_pricing", f"{work}/run_log"
    inputs.run_log(spark, folder).write.mode("overwrite").parquet(log_path)
    landed = ingest_prices_job(spark, inputs.price_feed(spark, folder), raw_path, log_path, run_ts, days, end_date)
    if not landed:
        return landed_rows(inputs.price_feed(spark, folder).limit(0), run_ts)
    return raw_prices.scan(spark, raw_path).select(*schemas.RAW_PRICE_FIELDS, "source_file_load_date",
                                                    "source_file_name")


def ingest_prices(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS,
                  days: int = 1) -> DataFrame:
    """Land the next unloaded daily file(s) of the price feed and return the landed rows."""
    return _ingest_into_work(spark, folder, run_ts, days=days)


def backfill_prices(spark: SparkSession, folder: str, end_date: dt.date = config.DEFAULT_BACKFILL_END,
                    run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """Land every daily file from the next unloaded date through ``end_date`` in one run."""
    return _ingest_into_work(spark, folder, run_ts, end_date=end_date)


def snapshot_reference_table(spark: SparkSession, folder: str, table: str = "reference.nation",
                             root: str | None = None) -> DataFrame:
    """Copy a whole reference table into ``root/<schema>/<table>`` as JSON lines and read it back.

    The stored table named like the table part stands in for the database
    table; with a database, pass ``reference_db.read_jdbc_table(...)`` to
    ``reference_db.snapshot`` instead.
    """
    source = read_table(spark, folder, table.rpartition(".")[2])
    root = root or work_dir(spark, "reference")
    written = reference_db.snapshot(source, root, table)
    return reference_db.read_snapshot(spark, written, source.schema)


# Reference SQL (DuckDB dialect).
NEXT_SOURCE_DATE_SQL = """
SELECT d AS next_file_date, 'PW_MW_DR_' || strftime(d, '%m%d%Y') || '.csv' AS file_name
FROM (SELECT coalesce(max(processed_file_table_date) + 1, DATE '2023-01-01') AS d FROM run_log
      WHERE process_name = 'daily_pricing_ingest' AND process_status = 'Completed')
"""

PROCESS_MARKS_SQL = """
SELECT process_name, count(*) FILTER (WHERE process_status = 'Completed') AS completed_runs,
       count(*) FILTER (WHERE process_status IS DISTINCT FROM 'Completed') AS other_runs,
       max(processed_file_table_date) FILTER (WHERE process_status = 'Completed') AS last_file_date,
       max(processed_table_datetime) FILTER (WHERE process_status = 'Completed') AS last_mark
FROM run_log GROUP BY process_name
"""

LANDED_FILES_SQL = """
SELECT date_of_pricing, row_id, state_name, market_name, productgroup_name, product_name, variety, origin,
       arrival_in_tonnes, minimum_price, maximum_price, modal_price, {run_ts} AS source_file_load_date,
       source_file_name
FROM price_feed, ({next_source_date}) n
WHERE source_file_name IN (
  SELECT 'PW_MW_DR_' || strftime(CAST(d AS DATE), '%m%d%Y') || '.csv'
  FROM generate_series(n.next_file_date, {last_date}, INTERVAL 1 DAY) t(d))
"""

SNAPSHOT_NATION_SQL = "SELECT * FROM nation"
