"""The fact table built batch by batch, as daily loads would have built it, and checked against a full rebuild.

A batch is one day's loaded rows.  Each grows the name dimensions and the product history first and then adds its
facts, which never change later.  All batches are applied at once, without a loop over days: a name's
key follows from the first batch that has it, a product's versions from the batches in which its group changes,
and a fact takes the product version that was open right after its own batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import config, schemas
from pricefold.functions.cleanse import type_prices
from pricefold.functions.text import utc_date, utc_midnight
from pricefold.llm.storing import stored
from pricefold.operators import scd2
from pricefold.operators.keys import assign_dense_keys
from pricefold.operators.star import lookup_keys
from pricefold.plans import daily, inputs
from pricefold.plans.dimensions import NAME_DIMENSIONS
from pricefold.session import work_dir
from pricefold.sources import files

COMPARED = ["date_id", "state_name", "market_name", "variety", "row_id", *schemas.MEASURES]


def load_batches(raw: DataFrame) -> DataFrame:
    """Typed rows with the day of their batch, ``batch_day``, and its run time, ``batch_ts``: the midnight that ends the day."""
    loaded = type_prices(raw.where(F.col("source_file_load_date").isNotNull()), keep=["source_file_load_date"])
    day = utc_date(F.col("source_file_load_date"))
    return loaded.withColumns({"batch_day": day, "batch_ts": utc_midnight(F.date_add(day, 1))}).drop("source_file_load_date")


def replay_names(batches: DataFrame) -> dict[str, DataFrame]:
    """The name dimensions after all batches: new names take the next keys in each batch, in code-point order."""
    pairs = F.array(*[F.struct(F.lit(which).alias("dim"), F.col(name).alias("name")) for which, (_, name, _) in NAME_DIMENSIONS.items()])
    names = batches.select("batch_ts", F.explode(pairs).alias("pair")).where(F.col("pair.name").isNotNull())
    first = names.groupBy("pair.dim", "pair.name").agg(F.min("batch_ts").alias("batch_ts"))
    keyed = stored(assign_dense_keys(first, ["batch_ts", "name"], "key", group_col="dim"), "replayed-names")
    return {
        which: keyed.where(F.col("dim") == which).select(
            F.col("name").alias(name), F.col("key").alias(key), *[F.col("batch_ts").alias(c) for c in schemas.AUDIT_COLUMNS])
        for which, (_, name, key) in NAME_DIMENSIONS.items()
    }


def replay_facts(batches: DataFrame, names: dict[str, DataFrame]) -> DataFrame:
    """All fact rows, each as its own batch added it."""
    products = stored(scd2.replay_history(batches, "batch_day", "batch_ts"), "replayed-products")
    return lookup_keys(batches, names["state"], names["market"], names["variety"], products, "batch_ts")


def with_names(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with names instead of the keys that the order of loads decides; without product keys and audit times."""
    for which, (_, name, key) in NAME_DIMENSIONS.items():
        fact = fact.join(dims[which].select(key, name), key, "left")
    return fact.select(*COMPARED)


def differing_facts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that ``a`` and ``b`` don't hold equally often, with ``surplus``, how much more often ``a`` has them."""
    both = a.withColumn("surplus", F.lit(1)).unionByName(b.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")


def assert_same_facts(a: DataFrame, b: DataFrame) -> None:
    """Fail the run when the two fact tables differ in any row or its number of copies."""
    found = differing_facts(a, b).limit(5).collect()
    if found:
        raise RuntimeError("incremental facts differ from a full rebuild: " + "; ".join(map(str, found)))


def fact_incremental_replay(spark: SparkSession, folder: str, run_ts: dt.datetime = config.DEFAULT_RUN_TS) -> DataFrame:
    """All facts of the price feed as batch-wise loads leave them, after a check against a full rebuild."""
    raw, root = inputs.price_feed(spark, folder), work_dir(spark, "replay")
    batches = load_batches(raw)
    names = replay_names(batches)
    replay_facts(batches, names).write.parquet(f"{root}/fact_prices")
    replayed = spark.read.parquet(f"{root}/fact_prices")
    rebuilt = daily.rebuild_reporting(spark, daily.Lakehouse(f"{root}/rebuild"), raw, run_ts)
    dims = {which: files.read_latest(spark, rebuilt.dimension(which)) for which in NAME_DIMENSIONS}
    whole = spark.read.parquet(rebuilt.fact)
    assert_same_facts(with_names(replayed, names), with_names(whole, dims))
    return replayed


# Reference SQL (DuckDB dialect); ``{typed}`` is the typed price rows.  Batches are the load days.
def _replayed_names_sql(name: str, key: str) -> str:
    return f"""(SELECT {name}, row_number() OVER (ORDER BY first, {name}) AS {key}
      FROM (SELECT {name}, min(batch) AS first FROM b WHERE {name} IS NOT NULL GROUP BY {name}))"""


FACT_INCREMENTAL_REPLAY_SQL = f"""
WITH b AS (
  SELECT *, CAST(timezone('UTC', source_file_load_date) AS DATE) + 1 AS batch FROM ({{typed}})
  WHERE source_file_load_date IS NOT NULL
),
picked AS (
  SELECT batch, product_name, productgroup_name,
         lag(batch) OVER w AS before, lag(productgroup_name) OVER w AS group_before
  FROM (SELECT *, row_number() OVER (PARTITION BY batch, product_name ORDER BY date_of_pricing DESC NULLS LAST,
                                     row_id DESC NULLS LAST, productgroup_name DESC NULLS LAST) AS n
        FROM b WHERE product_name IS NOT NULL)
  WHERE n = 1 WINDOW w AS (PARTITION BY product_name ORDER BY batch)
),
versions AS (
  SELECT product_name, productgroup_name, batch AS first, lead(batch) OVER (PARTITION BY product_name ORDER BY batch) AS next,
         row_number() OVER (ORDER BY batch, product_name) AS product_id
  FROM picked WHERE before IS NULL OR productgroup_name IS DISTINCT FROM group_before
)
SELECT CAST(strftime(b.date_of_pricing, '%Y%m%d') AS BIGINT) AS date_id, s.state_id, m.market_id, p.product_id, v.variety_id,
       b.row_id, b.arrival_in_tonnes, b.minimum_price, b.maximum_price, b.modal_price,
       timezone('UTC', CAST(b.batch AS TIMESTAMP)) AS lakehouse_inserted_date,
       timezone('UTC', CAST(b.batch AS TIMESTAMP)) AS lakehouse_updated_date
FROM b
LEFT JOIN {_replayed_names_sql('state_name', 'state_id')} s ON b.state_name = s.state_name
LEFT JOIN {_replayed_names_sql('market_name', 'market_id')} m ON b.market_name = m.market_name
LEFT JOIN {_replayed_names_sql('variety', 'variety_id')} v ON b.variety = v.variety
LEFT JOIN versions p ON b.product_name = p.product_name AND b.productgroup_name IS NOT DISTINCT FROM p.productgroup_name
  AND p.first <= b.batch AND (p.next IS NULL OR b.batch < p.next)
"""
