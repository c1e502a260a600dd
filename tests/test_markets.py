"""Nearby markets, forecasts, the price index, the calendar and the fact replay, on small made-up rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pricefold import schemas
from pricefold.plans import dimensions, forecast, inputs, replay, reports

START = dt.date(2023, 12, 1)


def kilometres(a, b):
    """By the angle between two directions from the Earth's centre."""
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    at = lambda lat, lon: (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
    return 2 * 6371 * math.asin(min(1, math.dist(at(lat, lon), at(lat2, lon2)) / 2))


def price_rows(spark, rows):
    """Typed rows of ``(state, market, product, day, modal price, arrival)``."""
    return spark.createDataFrame(rows, "state_name string, market_name string, product_name string, date_of_pricing date, modal_price string, "
                                       "arrival string").select("*", F.col("modal_price").cast("decimal(36,2)").alias("m"),
                                                               F.col("arrival").cast("decimal(18,2)").alias("arrival_in_tonnes")).drop("modal_price", "arrival").withColumnRenamed("m", "modal_price")


def test_forecast_beats_the_latest_price_and_ignores_later_rows(spark, data_root):
    rows = inputs.latest_prices(spark, f"{data_root}/sf0.01").cache()
    predicted = forecast.forecast(rows, START).cache()
    error, repeating = forecast.forecast_errors(rows, predicted, START)
    assert error <= 0.9 * repeating
    series = rows.dropna(subset=[*forecast.SERIES, "modal_price", "date_of_pricing"]).where(F.col("date_of_pricing") < F.lit(START))
    assert predicted.count() == 14 * series.select(*forecast.SERIES).distinct().count()
    before = forecast.forecast(rows.where(F.col("date_of_pricing") < F.lit(START)), START)
    both = predicted.join(before.withColumnRenamed("forecast_modal", "again"), [*forecast.SERIES, "forecast_date"])
    assert both.where(F.abs(F.col("again") / F.col("forecast_modal") - 1) < 1e-9).count() == predicted.count()


def test_forecast_of_odd_series(spark):
    """A constant price, one quote long ago in a product that doubled since, and prices without a logarithm."""
    days = [START - dt.timedelta(days=n) for n in range(1, 200)]
    rows = [("S", "M", "same", d, "50", None) for d in days[::9]]
    rows += [("S", m, "doubled", d, "200" if i < 100 else "100", None) for m in "MN" for i, d in enumerate(days)]
    rows += [("S", "late", "doubled", days[150], "10", None), ("S", "M", "free", days[3], "0", None), ("S", "M", "free", days[5], "7", None), ("S", "M", "nothing", days[0], "0", None)]
    rows += [("S", "M", "new", START, "5", None), ("S", None, "same", days[0], "5", None)]
    got = {}
    for r in forecast.forecast(price_rows(spark, rows), START).collect():
        got.setdefault((r.market_name, r.product_name), []).append(r.forecast_modal)
    assert {len(v) for v in got.values()} == {14} and ("M", "new") not in got
    assert got["M", "same"] == pytest.approx([50] * 14) and got["M", "nothing"] == [0] * 14
    assert got["late", "doubled"] == pytest.approx([20] * 14, rel=0.05)
    assert all(math.isfinite(x) for v in got.values() for x in v)
    assert forecast.forecast(price_rows(spark, []), START).isEmpty()


def test_price_index_is_100_in_the_base_month_and_ignores_the_price_unit(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    index = {(r.state_name, r.month): (r.products, r.price_index) for r in reports.state_price_index(spark, folder).collect()}
    assert index and all(v == pytest.approx(100) for (_, month), (_, v) in index.items() if month == dt.date(2023, 1, 1))
    latest = inputs.latest_prices
    monkeypatch.setattr(inputs, "latest_prices", lambda *a: latest(*a).withColumn("modal_price", F.col("modal_price") * 2))
    for r in reports.state_price_index(spark, folder).collect():
        assert index[r.state_name, r.month] == (r.products, pytest.approx(r.price_index))


def test_calendar_covers_days_outside_the_default_range(spark):
    days = spark.createDataFrame([(dt.date(2022, 12, 30),), (dt.date(2026, 1, 2),), (None,)], "date_of_pricing date")
    assert dimensions.calendar_range(days) == (dt.date(2022, 12, 30), dt.date(2026, 1, 2))
    assert dimensions.calendar_range(days.limit(0)) == (dt.date(2023, 1, 1), dt.date(2025, 12, 31))


def raw_rows(spark, rows):
    """Raw rows of ``(load day of January, state, group, product, pricing day)``."""
    full = [(day, str(i), state, "M", group, product, "V", "O", "1", "1", "3", "2", dt.datetime(2023, 1, loaded, 12), "f.csv")
            for i, (loaded, state, group, product, day) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RAW_PRICES_WITH_FILE)


def test_replayed_facts_keep_the_versions_and_keys_of_their_batch(spark):
    raw = raw_rows(spark, [(1, "Z", "g1", "P", "01/01/2022"), (2, "A", "g2", "P", "01/01/2023"), (2, "Z", "g1", "P", "01/01/2021"), (3, "B", "g2", "P", "03/01/2027"), (3, "A", None, "Q", None)])
    batches = replay.load_batches(raw)
    names = replay.replay_names(batches)
    got = replay.replay_facts(batches, names).orderBy("row_id").collect()
    assert [(r.date_id, r.state_id, r.product_id, r.lakehouse_inserted_date.day) for r in got] == [
        (20220101, 1, 1, 2), (20230101, 2, 2, 3), (20210101, 1, None, 3), (20270103, 3, 2, 4), (None, 2, 3, 4)]


def test_replay_finds_keys_without_sorting_the_prices(spark):
    batches = replay.load_batches(raw_rows(spark, [(1, "Z", "g1", "P", "01/01/2022"), (2, "A", "g2", "P", "01/01/2023")]))
    plan = replay.replay_facts(batches, replay.replay_names(batches))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 4 and "SortMergeJoin" not in plan


def test_any_difference_between_fact_tables_fails_the_run(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    replay.assert_same_facts(a, a.orderBy("k", ascending=False))
    with pytest.raises(RuntimeError, match="surplus=1"):
        replay.assert_same_facts(a, a.distinct())
