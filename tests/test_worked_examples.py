"""Results worked out by hand from a few made-up rows."""

import datetime as dt

import pytest

from pricefold import config, schemas
from pricefold.plans import dimensions, reports

AT = dt.datetime(2023, 1, 1, tzinfo=config.UTC)


def day(n):
    return dt.datetime(2023, 3, n, tzinfo=config.UTC)


def price(row_id, date, product, modal, market="M", group="G"):
    fields = dict.fromkeys(schemas.RAW_PRICE_FIELDS, None) | {
        "row_id": str(row_id), "date_of_pricing": date, "product_name": product, "modal_price": modal,
        "state_name": "S", "market_name": market, "productgroup_name": group}
    return (*(fields[f] for f in schemas.RAW_PRICE_FIELDS), AT, "PW_MW_DR_03012023.csv")


def store(spark, folder, prices, history=()):
    spark.createDataFrame(prices, schemas.RAW_PRICES_WITH_FILE).write.parquet(f"{folder}/price_feed.parquet")
    versions = [(group, name, key, start, end, AT, AT) for group, name, key, start, end in history]
    spark.createDataFrame(versions, schemas.PRODUCT_DIMENSION).write.parquet(f"{folder}/product_history.parquet")


def test_each_kind_of_dimension_violation(spark):
    def names(name_col, key_col, rows):
        return spark.createDataFrame([(*r, AT, AT) for r in rows], schemas.dimension_schema(name_col, key_col))

    state = names("state_name", "state_id", [("A", 1), ("A", 2), ("B", 3)])
    market = names("market_name", "market_id", [("M", 7), ("N", 7)])
    variety = names("variety", "variety_id", [("V", None), ("W", 1)])
    product = spark.createDataFrame([(*r, AT, AT) for r in [
        ("G", "sound", 1, day(1), day(5)), ("H", "sound", 2, day(5), None),
        ("G", "closed", 3, day(1), day(5)),
        ("G", "crossing", 4, day(1), day(6)), ("H", "crossing", 5, day(5), None),
    ]], schemas.PRODUCT_DIMENSION)
    found = dimensions.dimension_violations(state, market, variety, product)
    assert sorted(map(tuple, found.collect())) == [
        ("market", "duplicate_key", "7"), ("product", "open_versions", "closed"), ("product", "overlap", "crossing"),
        ("state", "duplicate_name", "A"), ("variety", "null_key", "V")]
    with pytest.raises(RuntimeError, match="overlap/crossing"):
        dimensions.assert_dimensions(found)


def test_price_rows_get_the_version_of_their_day(spark, scratch):
    store(spark, scratch,
          [price(1, "04/03/2023", "rice", "1"), price(2, "05/03/2023", "rice", "1"), price(3, "28/02/2023", "rice", "1"),
           price(4, "05/03/2023", "tea", "1"), price(5, None, "rice", "1")],
          [("grain", "rice", 10, day(1), day(5)), ("cereal", "rice", 11, day(5), None)])
    got = dimensions.product_price_history(spark, scratch).collect()
    assert sorted((r.row_id, r.product_id, r.version_group) for r in got) == [
        (1, 10, "grain"), (2, 11, "cereal"), (3, None, None), (4, None, None), (5, None, None)]


def test_price_change_is_against_the_previous_quoted_day(spark, scratch):
    store(spark, scratch, [
        price(1, "01/03/2023", "rice", "10"), price(2, "01/03/2023", "rice", "30"),  # mean 20
        price(3, "04/03/2023", "rice", "25"),
        price(4, "03/03/2023", "rice", "NR"),  # no price that day
        price(5, "02/03/2023", "rice", "99", market="N"), price(6, "05/03/2023", "rice", "7", market=None)])
    got = reports.price_change_day_over_day(spark, scratch).collect()
    assert sorted((r.market_name, r.date_of_pricing.day, r.day_modal, r.prev_modal, r.change, r.pct_change)
                  for r in got) == [
        ("M", 1, 20.0, None, None, None), ("M", 4, 25.0, 20.0, 5.0, 0.25), ("N", 2, 99.0, None, None, None)]
