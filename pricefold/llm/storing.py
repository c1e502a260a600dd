"""Small results of a job, stored so that later steps know their size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricefold.session import work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written below the shared work folder and read again.

    That cuts their lineage, and Spark broadcasts them in a join exactly if their files are
    small enough, before it has moved the other side.
    """
    spark = rows.sparkSession
    path = work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
