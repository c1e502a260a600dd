"""One day end to end: ingest → silver → dimensions → product history → fact, each step logged.

The lakehouse is a folder: raw CSV files, the silver table partitioned by
load batch, dimensions stored as complete versions, the fact partitioned by
load batch, and the run log.  Every step reads its own mark from the run log,
bounds its batch before writing, writes idempotently (a replayed batch
rewrites its own partition or version) and logs only after the write, so
the whole day can be rerun after a stop at any point without duplicating or
losing rows.  Steps run in order and stop on the first failure.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricefold import config, schemas
from pricefold.functions.cleanse import type_prices
from pricefold.operators import features as features_op
from pricefold.operators import keys, scd2
from pricefold.plans import facts, inputs, silver
from pricefold.plans.dimensions import NAME_DIMENSIONS, assert_dimensions, calendar_range, dimension_violations
from pricefold.plans.ingest import ingest_prices_job
from pricefold.session import work_dir
from pricefold.sources import files, raw_prices, runlog
from pricefold.sources.tables import PRODUCT_HISTORY, read_table


@dataclass(frozen=True)
class Lakehouse:
    """Paths of a lakehouse.

    The reporting tables (dimensions and fact) live in one folder per ``generation``.  Rebuilding
    them fills the next folder, and one write to the run log makes it the current one.  Silver prices and
    reporting tables together live in one folder per reset; a reset fills the next one with empty tables.
    """

    root: str
    generation: int = 0
    resets: int = 0

    @property
    def base(self) -> str:
        return f"{self.root}/reset-{self.resets}" if self.resets else self.root

    @property
    def raw_prices(self) -> str:
        return f"{self.root}/raw/daily_pricing"

    @property
    def silver_prices(self) -> str:
        return f"{self.base}/silver/daily_pricing"

    @property
    def run_log(self) -> str:
        return f"{self.root}/logs/process_runs"

    @property
    def reset_log(self) -> str:
        return f"{self.root}/logs/resets"

    @property
    def fact(self) -> str:
        return f"{self.base}/reporting/{self.generation}/fact_daily_pricing"

    def dimension(self, which: str) -> str:
        return f"{self.base}/reporting/{self.generation}/dim_{which}"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"


def current(spark: SparkSession, lake: Lakehouse) -> Lakehouse:
    """``lake`` with its current folders: the numbers of rebuilds logged and of resets completed."""
    rebuilds = runlog.read(spark, lake.run_log).where(
        (F.col("process_name") == config.PROCESS_REBUILD) & (F.col("process_status") == config.STATUS_COMPLETED))
    return replace(lake, generation=rebuilds.count(), resets=len(files.complete_versions(spark, lake.reset_log)))


def dimension_schemas() -> dict[str, StructType]:
    names = {which: schemas.dimension_schema(name_col, key_col) for which, (_, name_col, key_col) in NAME_DIMENSIONS.items()}
    return {**names, "product": schemas.PRODUCT_DIMENSION, "date": schemas.DATE_DIMENSION}


def create_missing_tables(spark: SparkSession, lake: Lakehouse) -> None:
    """Create every table that does not exist, empty and typed; existing ones stay as they are."""
    if not files.exists(spark, lake.run_log):
        runlog.log_rows(spark, []).write.parquet(lake.run_log)
    files.create_folder(spark, lake.raw_prices)
    dims = {which: spark.createDataFrame([], schema) for which, schema in dimension_schemas().items()}
    for which, empty in dims.items():
        if not files.complete_versions(spark, lake.dimension(which)):
            files.write_version(empty, lake.dimension(which), "0")
    typed = silver.type_batch(spark.createDataFrame([], schemas.RAW_PRICES), config.DEFAULT_RUN_TS)
    fact = facts.fact_rows(typed, dims, config.DEFAULT_RUN_TS)
    for path, empty in [(lake.silver_prices, typed), (lake.fact, fact)]:
        if not files.complete_versions(spark, path, f"{silver.BATCH_COLUMN}="):
            empty.write.mode("overwrite").parquet(f"{path}/{silver.BATCH_COLUMN}=empty")


def setup_lakehouse(spark: SparkSession, lake: Lakehouse, reset: bool = False) -> Lakehouse:
    """Create the tables of the lakehouse that do not exist yet; returns its current paths.

    Running it again is harmless.  With ``reset`` the silver prices and all reporting tables become empty; raw files and the run
    log stay, so later loads go on after the last logged marks, and :func:`rebuild_reporting` fills the
    reporting tables from the raw files again.  Nothing is deleted: the new empty tables get a folder of their own, and a
    mark written last makes it the current one.  A stop before that changes nothing.
    """
    lake = current(spark, lake)
    if reset:
        lake = replace(lake, resets=lake.resets + 1)
    create_missing_tables(spark, lake)
    if reset:
        files.write_version(spark.range(1), lake.reset_log, f"{lake.resets:06d}")
    return lake


def read_tables(spark: SparkSession, lake: Lakehouse) -> dict[str, DataFrame]:
    """Every table of the lakehouse by name, with its own columns only."""
    stored = {f"dim_{which}": files.read_latest(spark, lake.dimension(which)) for which in dimension_schemas()}
    return {
        "raw_prices": raw_prices.scan(spark, lake.raw_prices).select(*schemas.RAW_PRICES.fieldNames()),
        "run_log": runlog.read(spark, lake.run_log),
        "silver_prices": spark.read.parquet(lake.silver_prices).drop(silver.BATCH_COLUMN),
        "fact_prices": spark.read.parquet(lake.fact).drop(silver.BATCH_COLUMN),
        **stored,
    }


def store_known(spark: SparkSession, lake: Lakehouse, folder: str) -> None:
    """Store the run log and the reporting dimensions of ``folder`` in a new lakehouse."""
    inputs.run_log(spark, folder).write.mode("overwrite").parquet(lake.run_log)
    for which, (table, _, _) in NAME_DIMENSIONS.items():
        files.write_version(read_table(spark, folder, table), lake.dimension(which), "0")
    files.write_version(read_table(spark, folder, PRODUCT_HISTORY), lake.dimension("product"), "0")


def bootstrap(spark: SparkSession, lake: Lakehouse, folder: str) -> None:
    """Start a lakehouse from the stored run log and reporting dimensions of ``folder``."""
    store_known(spark, lake, folder)
    create_missing_tables(spark, lake)


def lakehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of all tables, and their rows after setup and after a reset, in a lakehouse started from ``folder``."""
    lake = Lakehouse(work_dir(spark, "lakehouse"))
    store_known(spark, lake, folder)
    runs = []
    for reset in (False, True):
        tables = read_tables(spark, setup_lakehouse(spark, lake, reset))
        runs.append({name: table.count() for name, table in tables.items()})
    rows = [(name, column, position, kind, runs[0][name], runs[1][name])
            for name, table in tables.items() for position, (column, kind) in enumerate(table.dtypes, 1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, column_type string, "
                                       "rows_after_setup bigint, rows_after_reset bigint")


def _batch(spark: SparkSession, lake: Lakehouse, process: str) -> tuple[DataFrame, dt.datetime, dt.datetime | None]:
    low = runlog.read_mark(runlog.read(spark, lake.run_log), process)
    rows = inputs.loaded_after(spark.read.parquet(lake.silver_prices), low)
    high = rows.agg(F.max("source_file_load_date")).first()[0]
    if high is not None:
        rows = rows.where(F.col("source_file_load_date") <= F.lit(high).cast("timestamp"))
    return rows, low, high


def _dimensions(spark: SparkSession, lake: Lakehouse) -> dict[str, DataFrame]:
    """Each dimension as of the last logged load."""
    marks = runlog.read_marks(runlog.read(spark, lake.run_log), [config.PROCESS_DIMENSIONS, config.PROCESS_PRODUCT_SCD2])
    names = silver.batch_id(marks[config.PROCESS_DIMENSIONS])
    dims = {which: files.read_latest(spark, lake.dimension(which), names) for which in NAME_DIMENSIONS}
    products = silver.batch_id(marks[config.PROCESS_PRODUCT_SCD2])
    return {**dims, "product": files.read_latest(spark, lake.dimension("product"), products)}


def load_dimensions(spark: SparkSession, lake: Lakehouse, run_ts: dt.datetime) -> None:
    rows, low, high = _batch(spark, lake, config.PROCESS_DIMENSIONS)
    if high is None:
        return
    existing = {which: (files.read_latest(spark, lake.dimension(which), silver.batch_id(low)), name_col, key_col)
                for which, (_, name_col, key_col) in NAME_DIMENSIONS.items()}
    for which, grown in keys.grow_dimensions(existing, rows, run_ts).items():
        files.write_version(grown, lake.dimension(which), silver.batch_id(high))
    # The calendar grows to cover the days of the batch.
    known = files.read_latest(spark, lake.dimension("date"), silver.batch_id(low)).select(F.col("calendar_date").alias("date_of_pricing"))
    first, last = calendar_range(known.unionByName(rows.select("date_of_pricing")))
    files.write_version(keys.date_dimension(spark, first, last, run_ts), lake.dimension("date"), silver.batch_id(high))
    runlog.append(spark, lake.run_log, [(config.PROCESS_DIMENSIONS, None, config.STATUS_COMPLETED, high)])


def load_product_history(spark: SparkSession, lake: Lakehouse, run_ts: dt.datetime) -> None:
    rows, low, high = _batch(spark, lake, config.PROCESS_PRODUCT_SCD2)
    if high is None:
        return
    # The new state is staged as its own version; the previous one stays readable until the log moves.
    history = files.read_latest(spark, lake.dimension("product"), silver.batch_id(low))
    nxt = scd2.apply_batch(history, scd2.batch_groups(rows), run_ts)
    files.write_version(nxt, lake.dimension("product"), silver.batch_id(high))
    runlog.append(spark, lake.run_log, [(config.PROCESS_PRODUCT_SCD2, None, config.STATUS_COMPLETED, high)])


def load_fact(spark: SparkSession, lake: Lakehouse, run_ts: dt.datetime) -> str | None:
    rows, low, high = _batch(spark, lake, config.PROCESS_FACT)
    if high is None:
        return None
    fact = facts.fact_rows(rows, _dimensions(spark, lake), run_ts)
    batch = silver.batch_id(low)
    (fact.withColumn(silver.BATCH_COLUMN, F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(silver.BATCH_COLUMN).parquet(lake.fact))
    runlog.append(spark, lake.run_log, [(config.PROCESS_FACT, None, config.STATUS_COMPLETED, high)])
    return batch


def run_day(spark: SparkSession, lake: Lakehouse, source: DataFrame, run_ts: dt.datetime) -> str | None:
    """Run every step once for the next unloaded day; returns the fact batch written, if any.

    The silver load opens only raw files written since its mark, which holds as long as ``run_ts``
    is not in the future: a file is written after the load time that its rows carry.
    """
    if run_ts > dt.datetime.now(config.UTC):
        raise ValueError(f"run_ts {run_ts} is in the future")
    lake = current(spark, lake)
    ingest_prices_job(spark, source, lake.raw_prices, lake.run_log, run_ts)
    if files.exists(spark, lake.raw_prices):
        mark = runlog.read_mark(runlog.read(spark, lake.run_log), config.PROCESS_SILVER)
        silver.load_silver_job(spark, raw_prices.scan(spark, lake.raw_prices, written_after=mark), lake.run_log,
                               lake.silver_prices, run_ts)
    if not files.exists(spark, lake.silver_prices):
        return None
    load_dimensions(spark, lake, run_ts)
    load_product_history(spark, lake, run_ts)
    check_dimensions(spark, lake)
    return load_fact(spark, lake, run_ts)


def check_dimensions(spark: SparkSession, lake: Lakehouse) -> None:
    """Fail the run before the fact load when any stored dimension is inconsistent."""
    dims = _dimensions(spark, lake)
    assert_dimensions(dimension_violations(dims["state"], dims["market"], dims["variety"], dims["product"]))


def rebuild_reporting(spark: SparkSession, lake: Lakehouse, raw: DataFrame,
                      run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> Lakehouse:
    """Replace all dimensions and the fact by tables built from every loaded row of ``raw``.

    The tables fill the next generation's folder.  The marks of the reporting loads then move to
    the highest load time of ``raw`` in the same log write that makes that generation current, so
    a stop before it changes nothing and a rerun starts again.
    """
    lake = current(spark, lake)
    new = replace(lake, generation=lake.generation + 1)
    for which, table in facts.rebuilt_dimensions(spark, raw, run_ts).items():
        files.write_version(table, new.dimension(which), "0")
    loaded = raw.where(F.col("source_file_load_date").isNotNull())
    priced = type_prices(loaded)
    files.write_version(keys.date_dimension(spark, *calendar_range(priced), run_ts), new.dimension("date"), "0")
    dims = {which: files.read_latest(spark, new.dimension(which)) for which in [*NAME_DIMENSIONS, "product"]}
    facts.fact_rows(priced, dims, run_ts).write.mode("overwrite").parquet(
        f"{new.fact}/{silver.BATCH_COLUMN}=rebuilt")
    high = loaded.agg(F.max("source_file_load_date")).first()[0]
    marks = [config.PROCESS_DIMENSIONS, config.PROCESS_PRODUCT_SCD2, config.PROCESS_FACT] if high else []
    runlog.append(spark, lake.run_log, [(config.PROCESS_REBUILD, None, config.STATUS_COMPLETED, run_ts)]
                  + [(process, None, config.STATUS_COMPLETED, high) for process in marks])
    return new


def rebuild_fact_prices(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """The whole fact after rebuilding the reporting tables from every loaded price row of ``folder``."""
    lake = rebuild_reporting(spark, Lakehouse(work_dir(spark, "rebuild")), inputs.price_feed(spark, folder), run_ts)
    return spark.read.parquet(lake.fact).drop(silver.BATCH_COLUMN)


def publish_features(spark: SparkSession, lake: Lakehouse, folder: str,
                     run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> str:
    """Replace the silver places and weather tables and both feature tables with new versions.

    Every table is written as the version named after ``run_ts``; readers keep
    seeing the previous complete version until the new one is written.
    """
    version = silver.batch_id(run_ts)
    files.write_version(inputs.places(spark, folder), lake.silver("geo_location"), version)
    files.write_version(inputs.weather(spark, folder), lake.silver("weather_data"), version)
    places = files.read_latest(spark, lake.silver("geo_location"))
    weather = files.read_latest(spark, lake.silver("weather_data"))
    prices = inputs.typed_loaded_prices(spark, folder)
    files.write_version(features_op.with_audit(features_op.join_by_name(prices, places, weather), run_ts),
                        lake.gold("price_prediction"), version)
    files.write_version(features_op.with_audit(features_op.join_best(prices, places, weather), run_ts),
                        lake.gold("price_prediction_best"), version)
    return version


def run_daily_load(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """Run the next day end to end in a fresh lakehouse started from ``folder``; returns the fact rows added."""
    lake = Lakehouse(work_dir(spark, "lakehouse"))
    bootstrap(spark, lake, folder)
    batch = run_day(spark, lake, inputs.price_feed(spark, folder), run_ts)
    return spark.read.parquet(lake.fact).where(F.col(silver.BATCH_COLUMN) == (batch or "empty")).drop(silver.BATCH_COLUMN)
