"""Reporting dimensions: insert-only state, market and variety keys, the calendar, and
the type 2 product dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold import config
from pricefold.functions.cleanse import parse_pricing_date, type_prices
from pricefold.functions.text import file_date_from_name, utc_midnight
from pricefold.operators import keys, scd2
from pricefold.plans import inputs
from pricefold.sources.tables import MARKET_KEYS, PRODUCT_HISTORY, STATE_KEYS, VARIETY_KEYS, read_table

NAME_DIMENSIONS = {
    "state": (STATE_KEYS, "state_name", "state_id"),
    "market": (MARKET_KEYS, "market_name", "market_id"),
    "variety": (VARIETY_KEYS, "variety", "variety_id"),
}


def _grow(spark: SparkSession, folder: str, which: str, run_ts: dt.datetime) -> DataFrame:
    table, name_col, key_col = NAME_DIMENSIONS[which]
    batch = inputs.batch_after_mark(spark, folder, config.PROCESS_DIMENSIONS)
    return keys.grow_dimension(read_table(spark, folder, table), batch, name_col, key_col, run_ts)


def name_dimensions(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS,
                    known_marks: dict[str, dt.datetime] | None = None) -> dict[str, DataFrame]:
    """The state, market and variety dimensions after this run's load, computed in one pass."""
    batch = inputs.batch_after_mark(spark, folder, config.PROCESS_DIMENSIONS, known_marks)
    existing = {which: (read_table(spark, folder, table), name_col, key_col)
                for which, (table, name_col, key_col) in NAME_DIMENSIONS.items()}
    return keys.grow_dimensions(existing, batch, run_ts)


def dim_state(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """The state dimension after adding the states first seen in the new price rows."""
    return _grow(spark, folder, "state", run_ts)


def dim_market(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """The market dimension after adding the market names first seen in the new price rows.

    Markets are keyed by name alone: same-named markets of different states share a key.
    """
    return _grow(spark, folder, "market", run_ts)


def dim_variety(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """The variety dimension after adding the varieties first seen in the new price rows."""
    return _grow(spark, folder, "variety", run_ts)


def calendar_range(days: DataFrame, column: str = "date_of_pricing") -> tuple[dt.date, dt.date]:
    """The default calendar, widened to hold every day of ``column`` (two scalars to the driver)."""
    first, last = days.agg(F.min(column), F.max(column)).first()
    return min(first or config.CALENDAR_START, config.CALENDAR_START), max(last or config.CALENDAR_END, config.CALENDAR_END)


def dim_date(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """The calendar dimension over a range that covers every priced day, keyed by ``yyyyMMdd``."""
    priced = inputs.price_feed(spark, folder).select(parse_pricing_date(F.col("date_of_pricing")).alias("date_of_pricing"))
    return keys.date_dimension(spark, *calendar_range(priced), run_ts)


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_HISTORY)


def dim_product_scd2(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS,
                     known_marks: dict[str, dt.datetime] | None = None) -> DataFrame:
    """The product dimension after applying the batch loaded since the product mark."""
    batch = type_prices(inputs.batch_after_mark(spark, folder, config.PROCESS_PRODUCT_SCD2, known_marks))
    return scd2.apply_batch(product_history(spark, folder), scd2.batch_groups(batch), run_ts)


def file_batches(raw: DataFrame) -> DataFrame:
    """Typed rows tagged with their daily file's date and the run time of its batch (next midnight UTC)."""
    typed = type_prices(raw, keep=["source_file_name"])
    file_date = file_date_from_name(F.col("source_file_name"))
    return typed.withColumn("batch_ts", utc_midnight(F.date_add(file_date, 1))).where(
        F.col("batch_ts").isNotNull()
    )


def product_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension rebuilt from empty by applying every daily file in date order."""
    batches = file_batches(inputs.price_feed(spark, folder))
    return scd2.replay_history(batches, "source_file_name", "batch_ts")


def product_asof(spark: SparkSession, folder: str,
                 as_of: dt.datetime = dt.datetime(2023, 5, 15, tzinfo=config.UTC)) -> DataFrame:
    """For each product, the version valid at ``as_of`` (latest start, then highest key)."""
    t = F.lit(as_of).cast("timestamp")
    valid = product_history(spark, folder).where(
        (F.col("start_date") <= t) & (F.col("end_date").isNull() | (t < F.col("end_date")))
    )
    pick = F.max(F.struct("start_date", "product_id", "productgroup_name", "end_date")).alias("_v")
    return valid.groupBy("product_name").agg(pick).select(
        "product_name",
        F.col("_v.productgroup_name").alias("productgroup_name"),
        F.col("_v.product_id").alias("product_id"),
        F.col("_v.start_date").alias("start_date"),
        F.col("_v.end_date").alias("end_date"),
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each current price row with the product version valid at 00:00 UTC of its pricing day."""
    rows = inputs.latest_prices(spark, folder).select(
        "row_id", "date_of_pricing", "product_name", "productgroup_name",
        utc_midnight(F.col("date_of_pricing")).alias("_at"),
    )
    versions = product_history(spark, folder).select(
        F.col("product_name").alias("_v_name"), "start_date", "end_date", "product_id",
        F.col("productgroup_name").alias("version_group"),
    )
    cond = (
        (F.col("product_name") == F.col("_v_name"))
        & (F.col("start_date") <= F.col("_at"))
        & (F.col("end_date").isNull() | (F.col("_at") < F.col("end_date")))
    )
    pick = F.max(F.struct("start_date", "product_id", "version_group")).alias("_v")
    return (
        rows.join(versions, cond, "left")
        .groupBy("row_id", "date_of_pricing", "product_name", "productgroup_name")
        .agg(pick)
        .select("row_id", "date_of_pricing", "product_name", "productgroup_name",
                F.col("_v.product_id").alias("product_id"), F.col("_v.version_group").alias("version_group"))
    )


def _name_violations(dim: DataFrame, which: str, name_col: str, key_col: str) -> DataFrame:
    dup_name = dim.where(F.col(name_col).isNotNull()).groupBy(name_col).count().where("count > 1").select(
        F.lit("duplicate_name").alias("problem"), F.col(name_col).alias("member"))
    dup_key = dim.where(F.col(key_col).isNotNull()).groupBy(key_col).count().where("count > 1").select(
        F.lit("duplicate_key").alias("problem"), F.col(key_col).cast("string").alias("member"))
    null_key = dim.where(F.col(key_col).isNull()).select(
        F.lit("null_key").alias("problem"), F.col(name_col).alias("member"))
    return dup_name.unionByName(dup_key).unionByName(null_key).select(
        F.lit(which).alias("dimension"), "problem", "member")


def product_violations(dim: DataFrame) -> DataFrame:
    """Key problems, products without exactly one open version, and overlapping versions."""
    dup_key = dim.where(F.col("product_id").isNotNull()).groupBy("product_id").count().where("count > 1").select(
        F.lit("duplicate_key").alias("problem"), F.col("product_id").cast("string").alias("member"))
    null_key = dim.where(F.col("product_id").isNull()).select(
        F.lit("null_key").alias("problem"), F.col("product_name").alias("member"))
    open_count = dim.groupBy("product_name").agg(F.count(F.when(F.col("end_date").isNull(), 1)).alias("n"))
    opens = open_count.where("n <> 1").select(F.lit("open_versions").alias("problem"),
                                               F.col("product_name").alias("member"))
    # Versions sorted by start overlap exactly when one starts before the latest end seen so far.
    nonempty = dim.where(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    far = F.lit(dt.datetime(9999, 12, 31, tzinfo=config.UTC)).cast("timestamp")
    earlier = Window.partitionBy("product_name").orderBy("start_date", "product_id").rowsBetween(
        Window.unboundedPreceding, -1)
    reach = nonempty.withColumn("_reach", F.max(F.coalesce("end_date", far)).over(earlier))
    overlap = reach.where(F.col("start_date") < F.col("_reach")).select(
        F.lit("overlap").alias("problem"), F.col("product_name").alias("member"))
    return dup_key.unionByName(null_key).unionByName(opens).unionByName(overlap).select(
        F.lit("product").alias("dimension"), "problem", "member")


def dimension_violations(state: DataFrame, market: DataFrame, variety: DataFrame, product: DataFrame) -> DataFrame:
    parts = [
        _name_violations(state, "state", "state_name", "state_id"),
        _name_violations(market, "market", "market_name", "market_id"),
        _name_violations(variety, "variety", "variety", "variety_id"),
        product_violations(product),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_dimensions(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """Violations found in the dimensions after a load; correct dimensions give no rows."""
    known = inputs.marks(spark, folder)
    dims = name_dimensions(spark, folder, run_ts, known)
    return dimension_violations(dims["state"], dims["market"], dims["variety"],
                                dim_product_scd2(spark, folder, run_ts, known))


def assert_dimensions(violations: DataFrame) -> None:
    """Fail the run when any violation is found."""
    found = violations.limit(20).collect()
    if found:
        raise RuntimeError("dimension check failed: " + "; ".join(
            f"{r.dimension}/{r.problem}/{r.member}" for r in found))


# Reference SQL (DuckDB dialect).  ``{dim_mark}``/``{product_mark}`` are the
# run log marks, ``{typed}`` the typed price rows, ``{run_ts}`` the run time.
def grow_dimension_sql(table: str, name: str, key: str) -> str:
    return f"""
WITH n AS (
  SELECT DISTINCT {name} FROM price_feed
  WHERE source_file_load_date > {{dim_mark}} AND {name} IS NOT NULL
    AND {name} NOT IN (SELECT {name} FROM {table})
)
SELECT {name}, {key}, lakehouse_inserted_date, lakehouse_updated_date FROM {table}
UNION ALL
SELECT {name}, CAST((SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY {name}) AS BIGINT),
       {{run_ts}}, {{run_ts}}
FROM n
"""


DIM_STATE_SQL = grow_dimension_sql("state_keys", "state_name", "state_id")
DIM_MARKET_SQL = grow_dimension_sql("market_keys", "market_name", "market_id")
DIM_VARIETY_SQL = grow_dimension_sql("variety_keys", "variety", "variety_id")

DIM_PRODUCT_SCD2_SQL = """
WITH h AS (SELECT DISTINCT productgroup_name, product_name, product_id, start_date, end_date,
                  lakehouse_inserted_date, lakehouse_updated_date FROM product_history),
b AS (
  SELECT product_name, productgroup_name FROM (
    SELECT product_name, productgroup_name,
           row_number() OVER (PARTITION BY product_name ORDER BY date_of_pricing DESC NULLS LAST,
                              row_id DESC NULLS LAST, productgroup_name DESC NULLS LAST) AS rn
    FROM ({typed}) WHERE source_file_load_date > {product_mark} AND product_name IS NOT NULL
  ) WHERE rn = 1
),
o AS (
  SELECT product_name, product_id AS open_id, productgroup_name AS open_group FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY start_date DESC, product_id DESC) AS rn
    FROM h WHERE end_date IS NULL
  ) WHERE rn = 1
),
c AS (
  SELECT b.product_name, b.productgroup_name, o.open_id FROM b LEFT JOIN o USING (product_name)
  WHERE o.open_id IS NULL OR b.productgroup_name IS DISTINCT FROM o.open_group
)
SELECT productgroup_name, product_name, product_id, start_date,
       CASE WHEN product_id IN (SELECT open_id FROM c WHERE open_id IS NOT NULL) THEN {run_ts} ELSE end_date END AS end_date,
       lakehouse_inserted_date,
       CASE WHEN product_id IN (SELECT open_id FROM c WHERE open_id IS NOT NULL) THEN {run_ts}
            ELSE lakehouse_updated_date END AS lakehouse_updated_date
FROM h
UNION ALL
SELECT productgroup_name, product_name,
       CAST((SELECT coalesce(max(product_id), 0) FROM h)
            + row_number() OVER (ORDER BY product_name, productgroup_name NULLS FIRST) AS BIGINT),
       {run_ts}, CAST(NULL AS TIMESTAMPTZ), {run_ts}, {run_ts}
FROM c
"""

PRODUCT_HISTORY_REPLAY_SQL = """
WITH t AS (
  SELECT *, CAST(try_strptime(regexp_extract(source_file_name, '([0-9]{8})', 1), '%m%d%Y') AS DATE) + 1
              AS batch_day
  FROM ({typed}) WHERE product_name IS NOT NULL
),
g AS (
  SELECT source_file_name, batch_day, product_name, productgroup_name FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file_name, product_name ORDER BY date_of_pricing DESC NULLS LAST,
                                 row_id DESC NULLS LAST, productgroup_name DESC NULLS LAST) AS rn
    FROM t WHERE batch_day IS NOT NULL
  ) WHERE rn = 1
),
s AS (
  SELECT *, lag(productgroup_name) OVER w AS prev_group, lag(source_file_name) OVER w AS prev_file
  FROM g WINDOW w AS (PARTITION BY product_name ORDER BY batch_day, source_file_name)
)
SELECT productgroup_name, product_name,
       CAST(row_number() OVER (ORDER BY batch_day, source_file_name, product_name, productgroup_name NULLS FIRST)
            AS BIGINT) AS product_id,
       timezone('UTC', CAST(batch_day AS TIMESTAMP)) AS start_date,
       timezone('UTC', CAST(lead(batch_day) OVER (PARTITION BY product_name ORDER BY batch_day, source_file_name) AS TIMESTAMP))
         AS end_date
FROM s WHERE prev_file IS NULL OR productgroup_name IS DISTINCT FROM prev_group
"""

DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS calendar_date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_id,
       {run_ts} AS lakehouse_inserted_date, {run_ts} AS lakehouse_updated_date
FROM (SELECT least(DATE '2023-01-01', min(date_of_pricing)) AS first, greatest(DATE '2025-12-31', max(date_of_pricing)) AS last
      FROM ({typed})), generate_series(first, last, INTERVAL 1 DAY) t(d)
"""

PRODUCT_ASOF_SQL = """
SELECT product_name, productgroup_name, product_id, start_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY start_date DESC, product_id DESC) AS rn
  FROM product_history
  WHERE start_date <= TIMESTAMPTZ '2023-05-15 00:00:00+00'
    AND (end_date IS NULL OR TIMESTAMPTZ '2023-05-15 00:00:00+00' < end_date)
) WHERE rn = 1
"""

PRODUCT_PRICE_HISTORY_SQL = """
SELECT row_id, date_of_pricing, product_name, productgroup_name, product_id, version_group FROM (
  SELECT l.row_id, l.date_of_pricing, l.product_name, l.productgroup_name, h.product_id,
         h.productgroup_name AS version_group,
         row_number() OVER (PARTITION BY l.row_id ORDER BY h.start_date DESC NULLS LAST,
                            h.product_id DESC NULLS LAST) AS rn
  FROM ({latest}) l LEFT JOIN product_history h
    ON l.product_name = h.product_name AND h.start_date <= timezone('UTC', CAST(l.date_of_pricing AS TIMESTAMP))
   AND (h.end_date IS NULL OR timezone('UTC', CAST(l.date_of_pricing AS TIMESTAMP)) < h.end_date)
) WHERE rn = 1
"""
