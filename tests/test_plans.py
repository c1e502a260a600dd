"""Physical plan shapes that the jobs rely on at scale."""

import datetime as dt

from pricefold.plans import features, forecast, geo, silver, weather


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_needs_no_join_or_shuffle(spark, data_root):
    p = plan(weather.flatten_weather(spark, f"{data_root}/sf0.001"))
    assert "Join" not in p and "Exchange" not in p and "Generate" in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_latest_rows_shuffle_once_with_partial_aggregation(spark, data_root):
    p = plan(silver.latest_price_rows(spark, f"{data_root}/sf0.001"))
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_max" in p


def test_silver_mark_reaches_the_scan(spark, data_root):
    p = plan(silver.load_silver(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(source_file_load_date), GreaterThan(source_file_load_date" in p


def test_feature_join_deduplicates_inputs_not_output(spark, data_root):
    df = features.price_features(spark, f"{data_root}/sf0.001")
    lines = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    # Distinct inputs make distinct outputs: the joined rows are projected, never aggregated again.
    assert lines[0].startswith("Project") and "Join" in lines[1]
    assert "PythonUDF" not in plan(df)


def test_feature_join_shuffles_prices_once(spark, data_root):
    for job in (features.price_features, features.price_features_best):
        shuffles = [line for line in plan(job(spark, f"{data_root}/sf0.001")).split("\n") if "Exchange hashpartitioning" in line]
        assert sum("date_of_pricing" in line for line in shuffles) == 2  # prices, and weather with its places
        assert not any("row_id" in line for line in shuffles)


def test_priced_places_join_distinct_markets(spark, data_root):
    p = geo.priced_places(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    after_join = p[p.index("LeftSemi"):]
    assert "Aggregate [state_name" in after_join


def test_forecast_sums_shuffle_series_once(spark, data_root):
    rows = silver.latest_price_rows(spark, f"{data_root}/sf0.001")
    p = plan(forecast.series_cells(rows, dt.date(2023, 12, 1)))
    assert p.count("Exchange hashpartitioning") == 2  # by row id for the current rows, then by series
