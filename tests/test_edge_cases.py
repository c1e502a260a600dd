"""Hand-built inputs for the typing, dimension, history, fact and flattening rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricefold import schemas
from pricefold.functions.cleanse import type_prices
from pricefold.functions.text import file_name_for_date, geocode_query, normalized_name
from pricefold.operators import keys, nested, scd2
from pricefold.operators.star import lookup_keys
from pricefold.sources import runlog

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 2, 1, tzinfo=UTC)


def raw_rows(spark, rows):
    """Raw price rows from dicts; unspecified fields are NULL."""
    full = [tuple(r.get(f) for f in schemas.RAW_PRICE_FIELDS) + (r.get("load"), r.get("file", "PW_MW_DR_01012023.csv"))
            for r in rows]
    return spark.createDataFrame(full, schemas.RAW_PRICES_WITH_FILE)


def test_pricing_dates(spark):
    df = raw_rows(spark, [{"date_of_pricing": v} for v in ["01/02/2020", "31/02/2020", "1/2/2020", "2020-02-01"]])
    got = [r.date_of_pricing for r in type_prices(df).collect()]
    assert got == [dt.date(2020, 2, 1), None, None, None]


def test_decimals_and_row_ids(spark):
    values = ["1.005", " 7 ", "NR", "NaN", "1,200", "", None]
    df = raw_rows(spark, [{"modal_price": v, "arrival_in_tonnes": v, "row_id": r}
                          for v, r in zip(values, ["12", "12.0", " 5 ", "-3", "9223372036854775808", "x", None])])
    rows = type_prices(df).collect()
    assert [r.modal_price for r in rows] == [Decimal("1.01"), Decimal("7.00"), None, None, None, None, None]
    assert [r.row_id for r in rows] == [12, None, 5, -3, None, None, None]
    overflow = type_prices(raw_rows(spark, [{"arrival_in_tonnes": "1e17"}])).first()
    assert overflow.arrival_in_tonnes is None


def test_strict_typing_raises(spark):
    df = raw_rows(spark, [{"date_of_pricing": "01/02/2020", "modal_price": "NR"}])
    with pytest.raises(Exception, match="modal_price"):
        type_prices(df, strict=True).collect()
    good = raw_rows(spark, [{"date_of_pricing": "01/02/2020", "modal_price": "5"}])
    assert type_prices(good, strict=True).first().modal_price == Decimal("5.00")


def test_names_pass_through_untrimmed(spark):
    df = raw_rows(spark, [{"market_name": " Río Bazar ", "state_name": "NORTH"}])
    r = type_prices(df).first()
    assert (r.market_name, r.state_name) == (" Río Bazar ", "NORTH")


def test_grow_dimension_keeps_keys_and_skips_nulls(spark):
    existing = spark.createDataFrame([("B", 1, RUN, RUN), ("D", 5, RUN, RUN)], schemas.dimension_schema("n", "k"))
    batch = spark.createDataFrame([("C",), ("A",), ("A",), ("B",), (None,)], "n string")
    got = {r.n: r.k for r in keys.grow_dimension(existing, batch, "n", "k", RUN).collect()}
    assert got == {"B": 1, "D": 5, "A": 6, "C": 7}


def test_grow_dimensions_numbers_each_dimension_separately(spark):
    a = spark.createDataFrame([("x", 3, RUN, RUN)], schemas.dimension_schema("state_name", "state_id"))
    b = spark.createDataFrame([], schemas.dimension_schema("market_name", "market_id"))
    batch = spark.createDataFrame([("y", "m2"), ("x", "m1"), ("z", None)], "state_name string, market_name string")
    out = keys.grow_dimensions({"state": (a, "state_name", "state_id"), "market": (b, "market_name", "market_id")},
                               batch, RUN)
    assert sorted((r.state_name, r.state_id) for r in out["state"].collect()) == [("x", 3), ("y", 4), ("z", 5)]
    assert sorted((r.market_name, r.market_id) for r in out["market"].collect()) == [("m1", 1), ("m2", 2)]


def test_dense_keys_across_many_partitions(spark):
    names = spark.range(0, 5000).select(F.format_string("n%05d", (F.col("id") * 7919) % 5000).alias("name"))
    got = keys.assign_dense_keys(names, ["name"], "key", 100, partitions=13).orderBy("key").collect()
    assert [r.key for r in got] == list(range(101, 5101))
    assert [r.name for r in got] == sorted(r.name for r in got)


def typed_batch(spark, rows):
    return spark.createDataFrame(rows, "product_name string, productgroup_name string, date_of_pricing date, "
                                       "row_id bigint")


EMPTY_HISTORY = schemas.PRODUCT_DIMENSION


def test_scd2_group_changes_give_three_versions(spark):
    history = spark.createDataFrame([], EMPTY_HISTORY)
    day = dt.date(2023, 1, 1)
    for i, group in enumerate(["A", "B", "B", "A"]):
        ts = dt.datetime(2023, 1, 2 + i, tzinfo=UTC)
        batch = typed_batch(spark, [("p", group, day, 1)])
        history = scd2.apply_batch(history, scd2.batch_groups(batch), ts).checkpoint()
    rows = sorted(history.collect(), key=lambda r: r.start_date)
    assert [r.productgroup_name for r in rows] == ["A", "B", "A"]
    assert [r.product_id for r in rows] == [1, 2, 3]
    assert rows[0].end_date == rows[1].start_date and rows[1].end_date == rows[2].start_date
    assert rows[2].end_date is None


def test_scd2_latest_row_picks_the_group(spark):
    batch = typed_batch(spark, [("p", "A", dt.date(2023, 1, 2), 5), ("p", "B", dt.date(2023, 1, 3), 1),
                                ("q", "X", dt.date(2023, 1, 3), 1), ("q", "Y", dt.date(2023, 1, 3), 2)])
    got = {r.product_name: r.productgroup_name for r in scd2.batch_groups(batch).collect()}
    assert got == {"p": "B", "q": "Y"}


def test_scd2_change_to_null_and_untouched_products(spark):
    t0 = dt.datetime(2023, 1, 1, tzinfo=UTC)
    history = spark.createDataFrame([("A", "p", 1, t0, None, t0, t0), ("K", "other", 2, t0, None, t0, t0)],
                                    EMPTY_HISTORY)
    batch = typed_batch(spark, [("p", None, dt.date(2023, 1, 2), 1)])
    rows = {(r.product_name, r.product_id): r for r in scd2.apply_batch(history, scd2.batch_groups(batch), RUN)
            .collect()}
    assert rows[("p", 1)].end_date == RUN.replace(tzinfo=None)
    assert rows[("p", 3)].productgroup_name is None and rows[("p", 3)].end_date is None
    assert rows[("other", 2)].end_date is None


def test_replay_matches_sequential_batches(spark):
    rows = [("p", "A", dt.date(2023, 1, 1), 1, "f1", dt.datetime(2023, 1, 2, tzinfo=UTC)),
            ("q", "X", dt.date(2023, 1, 1), 2, "f1", dt.datetime(2023, 1, 2, tzinfo=UTC)),
            ("p", "B", dt.date(2023, 1, 2), 3, "f2", dt.datetime(2023, 1, 3, tzinfo=UTC)),
            ("p", "B", dt.date(2023, 1, 3), 4, "f3", dt.datetime(2023, 1, 4, tzinfo=UTC)),
            ("q", None, dt.date(2023, 1, 3), 5, "f3", dt.datetime(2023, 1, 4, tzinfo=UTC)),
            ("p", "A", dt.date(2023, 1, 4), 6, "f4", dt.datetime(2023, 1, 5, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "product_name string, productgroup_name string, date_of_pricing date, "
                                     "row_id bigint, file string, ts timestamp")
    replayed = {(r.product_name, r.product_id, r.productgroup_name, r.start_date, r.end_date)
                for r in scd2.replay_history(df, "file", "ts").collect()}
    history = spark.createDataFrame([], EMPTY_HISTORY)
    for f, ts in [("f1", 2), ("f2", 3), ("f3", 4), ("f4", 5)]:
        batch = df.where(F.col("file") == f)
        history = scd2.apply_batch(history, scd2.batch_groups(batch), dt.datetime(2023, 1, ts, tzinfo=UTC)) \
            .checkpoint()
    sequential = {(r.product_name, r.product_id, r.productgroup_name, r.start_date, r.end_date)
                  for r in history.collect()}
    assert replayed == sequential


def test_fact_keeps_prices_and_misses(spark):
    typed = spark.createDataFrame(
        [(dt.date(2023, 3, 1), 1, "S", "M", "G", "P", "V", "o", Decimal("1.00"), Decimal("900.00"),
          Decimal("1400.00"), Decimal("1000.00")),
         (dt.date(2030, 1, 1), 2, "S", "unknown", "G", "P", "V", "o", None, None, None, None),
         (None, 3, None, "M", None, "P", "V", "o", None, None, None, None)],
        schemas.TYPED_PRICE_FIELDS)
    dim = lambda n, k, v: spark.createDataFrame([(v, 1, RUN, RUN)], schemas.dimension_schema(n, k))
    product = spark.createDataFrame([("G", "P", 7, RUN, None, RUN, RUN)], EMPTY_HISTORY)
    rows = {r.row_id: r for r in lookup_keys(typed, dim("state_name", "state_id", "S"), dim("market_name", "market_id", "M"),
                                             dim("variety", "variety_id", "V"), product, RUN).collect()}
    assert rows[1].minimum_price == Decimal("900.00") and rows[1].maximum_price == Decimal("1400.00")
    assert (rows[1].date_id, rows[1].product_id, rows[1].market_id) == (20230301, 7, 1)
    # the calendar covers every priced day, so only a row without a day has no date key
    assert (rows[2].market_id, rows[2].date_id, rows[2].state_id) == (None, 20300101, 1)
    assert (rows[3].market_id, rows[3].date_id, rows[3].state_id, rows[3].product_id) == (1, None, None, None)


def test_flatten_geocodes_edge_responses(spark):
    candidate = {"name": "Town", "admin1": None, "country": "India", "latitude": 1.0}
    rows = [("a", None, 1.0), ("b", [], 1.0), ("c", [candidate], 1.0)]
    df = spark.createDataFrame(rows, schemas.GEOCODE_RESPONSE)
    got = nested.flatten_geocodes(df).collect()
    assert [(r.query_name, r.position, r.state_name, r.market_name) for r in got] == [("c", 0, None, "Town")]


def test_flatten_weather_short_and_missing_arrays(spark):
    units = {"time": "iso8601", "temperature_2m_max": "°C", "temperature_2m_min": "°C", "rain_sum": "mm"}
    days = ["2023-01-01", "2023-01-02", "bad"]
    short = {"time": days, "temperature_2m_max": [1.0, 2.0, 3.0], "temperature_2m_min": [0.0, None, 0.0],
             "rain_sum": [0.5, 0.0]}
    no_rain = {"time": days, "temperature_2m_max": [1.0, 2.0, 3.0], "temperature_2m_min": [0.0, 0.0, 0.0],
               "rain_sum": None}
    rows = [(1.0, 2.0, 0.1, 0, "UTC", "UTC", 5.0, units, d, "M", 1.1, 2.1) for d in (short, no_rain)]
    got = nested.flatten_weather(spark.createDataFrame(rows, schemas.WEATHER_RESPONSE)).collect()
    assert len(got) == 6
    assert [r.rainfall for r in got[:3]] == [0.5, 0.0, None]
    assert [r.min_temperature for r in got[:3]] == [0.0, None, 0.0]
    assert all(r.rainfall is None for r in got[3:])
    assert [r.weather_date for r in got[:3]] == [dt.date(2023, 1, 1), dt.date(2023, 1, 2), None]
    assert got[0].requested_latitude == 1.1 and got[0].temperature_unit == "°C"


def test_request_texts(spark):
    df = spark.createDataFrame([("A & B",), ("Taé so",)], "m string")
    got = [r.q for r in df.select(geocode_query(F.col("m")).alias("q")).collect()]
    assert got == ["name=A+%26+B&count=10&language=en&format=json",
                   "name=Ta%C3%A9+so&count=10&language=en&format=json"]
    d = spark.createDataFrame([(dt.date(2023, 5, 1),)], "d date").select(file_name_for_date(F.col("d"))).first()[0]
    assert d == "PW_MW_DR_05012023.csv"


def test_normalized_names(spark):
    df = spark.createDataFrame([("  Río   BAZAR ",), ("rio bazar",)], "m string")
    assert [r.n for r in df.select(normalized_name(F.col("m")).alias("n")).collect()] == ["río bazar", "rio bazar"]


def test_next_file_date_from_log(spark):
    empty = spark.createDataFrame([], schemas.RUN_LOG)
    assert runlog.next_file_date(empty).first()[0] == dt.date(2023, 1, 1)
    log = spark.createDataFrame([("daily_pricing_ingest", dt.date(2023, 1, 31), "Completed", None),
                                 ("daily_pricing_ingest", dt.date(2023, 3, 1), "Failed", None),
                                 ("other", dt.date(2023, 6, 1), "Completed", None)], schemas.RUN_LOG)
    assert runlog.next_file_date(log).first()[0] == dt.date(2023, 2, 1)


def _price(spark, rows):
    return spark.createDataFrame(
        [(d, i, s, m, "G", "P", "V", "o", None, None, None, Decimal("100.00")) for d, i, s, m in rows],
        schemas.TYPED_PRICE_FIELDS)


def _places(spark, rows):
    return spark.createDataFrame(rows, "query_name string, position int, state_name string, district_name string, "
                                       "country_name string, latitude double, longitude double, market_name string, "
                                       "population bigint")


def _weather(spark, rows):
    return spark.createDataFrame(
        [(m, d, "°C", t, t - 10, "mm", r, lat + 0.01, lon + 0.01, lat, lon) for m, d, t, r, lat, lon in rows],
        "market_name string, weather_date date, temperature_unit string, max_temperature double, "
        "min_temperature double, rainfall_unit string, rainfall double, latitude double, longitude double, "
        "requested_latitude double, requested_longitude double")
