"""Snapshots of reference database tables into the raw layer as JSON lines.

A table ``schema.table`` lands in ``<root>/<schema>/<table>``, replaced as a
whole on every run.  Large tables are read in parallel ranges of a numeric
column, with the bounds taken from the database first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a whole table over JDBC; with ``partition_column`` in ``num_partitions`` parallel ranges.

    Credentials come from ``properties`` supplied by the caller, never from code.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


#: Keeps microseconds, which Spark's default JSON format cuts.
TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def snapshot_folder(root: str, qualified_table: str) -> str:
    schema, _, table = qualified_table.rpartition(".")
    return f"{root.rstrip('/')}/{schema or 'default'}/{table}"


def snapshot(source: DataFrame, root: str, qualified_table: str) -> str:
    """Replace ``<root>/<schema>/<table>`` with the rows of ``source`` as JSON lines; returns the folder."""
    folder = snapshot_folder(root, qualified_table)
    source.write.mode("overwrite").options(ignoreNullFields="true", **TIMESTAMPS).json(folder)
    return folder


def read_snapshot(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read a snapshot back with the source table's schema, so types survive the JSON round trip."""
    return spark.read.schema(schema).options(**TIMESTAMPS).json(folder)
