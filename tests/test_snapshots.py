"""Snapshots of a reference database keep every value."""

from pricefold.sources.reference_db import read_snapshot, snapshot


def test_microseconds_and_nulls_survive(spark, scratch):
    rows = spark.sql("SELECT 1 AS id, TIMESTAMP '2023-05-06 07:08:09.123456' AS at UNION ALL SELECT 2, NULL")
    back = read_snapshot(spark, snapshot(rows, scratch, "shop.orders"), rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())
