"""Raw → silver: typing new price rows, quarantining bad ones, keeping current versions.

``load_silver`` is the incremental load.  Its batch is bounded before writing
to ``(low, high]``, where ``low`` is the last logged mark and ``high`` the
batch's highest load time.  Rows are written to the silver partition named
after ``low`` with dynamic partition overwrite, and ``high`` is logged only
after the write succeeded, so a retry after a stop rewrites the same
partition instead of appending rows twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import config, schemas
from pricefold.functions.cleanse import failed_fields, type_prices
from pricefold.operators.dedup import latest_rows_with_order, merge_latest
from pricefold.plans import inputs
from pricefold.sources import files, runlog

SILVER_COLUMNS = schemas.RAW_PRICE_FIELDS + ["source_file_load_date", "lakehouse_inserted_date",
                                             "lakehouse_updated_date"]
BATCH_COLUMN = "load_batch"


def type_batch(raw_batch: DataFrame, run_ts: dt.datetime, strict: bool = False) -> DataFrame:
    """Typed silver rows of a raw batch, stamped with ``run_ts``."""
    ts = F.lit(run_ts).cast("timestamp")
    typed = type_prices(raw_batch, keep=["source_file_load_date"], strict=strict)
    return typed.withColumns({"lakehouse_inserted_date": ts, "lakehouse_updated_date": ts}).select(*SILVER_COLUMNS)


def load_silver(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS,
                strict: bool = False) -> DataFrame:
    """Typed rows of the raw rows loaded after the silver mark of the run log."""
    return type_batch(inputs.batch_after_mark(spark, folder, config.PROCESS_SILVER), run_ts, strict)


def batch_id(mark: dt.datetime) -> str:
    """Partition value naming the batch that starts after ``mark``."""
    return mark.astimezone(config.UTC).strftime("%Y%m%dT%H%M%S%f")


def load_silver_job(spark: SparkSession, raw: DataFrame, log_path: str, silver_path: str,
                    run_ts: dt.datetime = config.DEFAULT_RUN_TS, strict: bool = False,
                    stop_before_log: bool = False) -> dt.datetime | None:
    """Type and append the raw rows newer than the silver mark; log the new mark.

    Returns the logged mark, or None when no row was new.  ``stop_before_log``
    simulates a stop between the data write and the log write.
    """
    low = runlog.read_mark(runlog.read(spark, log_path), config.PROCESS_SILVER)
    candidates = inputs.loaded_after(raw, low)
    high = candidates.agg(F.max("source_file_load_date")).first()[0]
    if high is None:
        return None
    batch = candidates.where(F.col("source_file_load_date") <= F.lit(high).cast("timestamp"))
    rows = type_batch(batch, run_ts, strict).withColumn(BATCH_COLUMN, F.lit(batch_id(low)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(silver_path))
    if stop_before_log:
        return None
    runlog.append(spark, log_path, [(config.PROCESS_SILVER, None, config.STATUS_COMPLETED, high)])
    return high


def resume_silver_load(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS,
                       work: str | None = None) -> DataFrame:
    """Load silver, stop before logging, load again: the silver rows added by both runs.

    The run log starts as the folder's log.  After the rerun the log must hold
    exactly one new completed silver row, whose mark is the batch's highest
    load time; the function raises otherwise.
    """
    from pricefold.session import work_dir

    work = work or work_dir(spark, "resume-silver")
    log_path, silver_path = f"{work}/run_log", f"{work}/silver_prices"
    inputs.run_log(spark, folder).write.mode("overwrite").parquet(log_path)
    raw = inputs.price_feed(spark, folder)
    load_silver_job(spark, raw, log_path, silver_path, run_ts, stop_before_log=True)
    high = load_silver_job(spark, raw, log_path, silver_path, run_ts)
    log = runlog.read(spark, log_path).where(F.col("process_name") == config.PROCESS_SILVER)
    before = inputs.run_log(spark, folder).where(F.col("process_name") == config.PROCESS_SILVER).count()
    if log.count() != before + (1 if high is not None else 0):
        raise RuntimeError("silver load logged its batch more than once")
    if high is None:
        return type_batch(raw.limit(0), run_ts)
    return spark.read.parquet(silver_path).select(*SILVER_COLUMNS)


def validate_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with at least one non-null field that does not type, and which fields fail."""
    raw = inputs.price_feed(spark, folder)
    return raw.withColumn("failed_fields", failed_fields()).where(F.size("failed_fields") > 0)


def quarantine_job(raw: DataFrame, quarantine_path: str, passed_path: str, batch: str) -> None:
    """Write failing rows (with their failed fields) to quarantine, the others on unchanged.

    Both go to the partition named ``batch``, so running a batch again replaces its rows.
    """
    checked = raw.withColumn("failed_fields", failed_fields())
    good = F.size("failed_fields") == 0
    for rows, path in [(checked.where(~good), quarantine_path), (checked.where(good).drop("failed_fields"), passed_path)]:
        rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch}")


def latest_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One current typed row per row id: the last loaded version, with its number of copies."""
    return inputs.latest_prices(spark, folder)


def upsert_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows stored up to the silver mark, merged with the batch loaded after it."""
    raw = inputs.price_feed(spark, folder)
    mark = runlog.read_mark(inputs.run_log(spark, folder), config.PROCESS_SILVER)
    ts = F.col("source_file_load_date")
    stored = latest_rows_with_order(raw.where(ts.isNull() | (ts <= F.lit(mark).cast("timestamp"))))
    batch = latest_rows_with_order(raw.where(ts > F.lit(mark).cast("timestamp")))
    merged = merge_latest(stored, batch)
    return merged.select(*schemas.RAW_PRICE_FIELDS, "source_file_load_date", "source_file_name", "copies")


def upsert_latest_job(spark: SparkSession, raw: DataFrame, log_path: str, table_path: str,
                      process: str = "latest_price_rows") -> dt.datetime | None:
    """Merge the raw rows newer than the table's logged mark into the stored current rows.

    Each merge starts from the version of the last logged mark, writes a new version
    folder and then logs its mark.  A rerun of a logged batch finds nothing new, and a rerun
    after a stop before logging writes the same version again.
    """
    log = runlog.read(spark, log_path)
    low = runlog.read_mark(log, process)
    candidates = inputs.loaded_after(raw, low)
    high = candidates.agg(F.max("source_file_load_date")).first()[0]
    if high is None:
        return None
    batch = latest_rows_with_order(candidates.where(F.col("source_file_load_date") <= F.lit(high).cast("timestamp")))
    if any(version <= batch_id(low) for version in files.complete_versions(spark, table_path)):
        merged = merge_latest(files.read_latest(spark, table_path, batch_id(low)), batch)
    else:
        merged = batch
    files.write_version(merged, table_path, batch_id(high))
    runlog.append(spark, log_path, [(process, None, config.STATUS_COMPLETED, high)])
    return high


def read_latest_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the stored current-rows table."""
    df = files.read_latest(spark, table_path)
    return df.select(*schemas.RAW_PRICE_FIELDS, "source_file_load_date", "source_file_name", "copies")


# Reference SQL (DuckDB dialect); ``{typed}``, ``{latest}`` and ``{silver_mark}`` are filled in by the caller.
RUN_TS_SQL = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"

LOAD_SILVER_SQL = """
SELECT date_of_pricing, row_id, state_name, market_name, productgroup_name, product_name, variety, origin,
       arrival_in_tonnes, minimum_price, maximum_price, modal_price, source_file_load_date,
       {run_ts} AS lakehouse_inserted_date, {run_ts} AS lakehouse_updated_date
FROM ({typed}) WHERE source_file_load_date > {silver_mark}
"""

VALIDATE_PRICES_SQL = """
SELECT * FROM (
  SELECT r_date_of_pricing AS date_of_pricing, r_row_id AS row_id, r_state_name AS state_name,
         r_market_name AS market_name, r_productgroup_name AS productgroup_name, r_product_name AS product_name,
         r_variety AS variety, r_origin AS origin, r_arrival_in_tonnes AS arrival_in_tonnes,
         r_minimum_price AS minimum_price, r_maximum_price AS maximum_price, r_modal_price AS modal_price,
         source_file_load_date, source_file_name,
         list_filter([
           CASE WHEN r_date_of_pricing IS NOT NULL AND date_of_pricing IS NULL THEN 'date_of_pricing' END,
           CASE WHEN r_row_id IS NOT NULL AND row_id IS NULL THEN 'row_id' END,
           CASE WHEN r_arrival_in_tonnes IS NOT NULL AND arrival_in_tonnes IS NULL THEN 'arrival_in_tonnes' END,
           CASE WHEN r_minimum_price IS NOT NULL AND minimum_price IS NULL THEN 'minimum_price' END,
           CASE WHEN r_maximum_price IS NOT NULL AND maximum_price IS NULL THEN 'maximum_price' END,
           CASE WHEN r_modal_price IS NOT NULL AND modal_price IS NULL THEN 'modal_price' END],
         lambda x: x IS NOT NULL) AS failed_fields
  FROM ({typed})
) WHERE len(failed_fields) > 0
"""
