"""Every query with reference SQL returns exactly what the SQL states, on small and on odd tables."""

import pytest

import compare
from pricefold.plans import (
    daily, dimensions, facts, features, gaps, geo, ingest, repair, replay, reports, silver, weather,
)
from pricefold.plans.reference import reference_sql

QUERIES = {
    "load_silver": silver.load_silver,
    "resume_silver_load": silver.resume_silver_load,
    "validate_prices": silver.validate_prices,
    "repair_quarantined_prices": repair.repair_quarantined_prices,
    "latest_price_rows": silver.latest_price_rows,
    "upsert_latest_prices": silver.upsert_latest_prices,
    "dim_state": dimensions.dim_state,
    "dim_market": dimensions.dim_market,
    "dim_variety": dimensions.dim_variety,
    "dim_product_scd2": dimensions.dim_product_scd2,
    "dim_date": dimensions.dim_date,
    "product_history_replay": dimensions.product_history_replay,
    "product_asof": dimensions.product_asof,
    "product_price_history": dimensions.product_price_history,
    "fact_prices": facts.fact_prices,
    "fact_key_misses": facts.fact_key_misses,
    "fact_daily_market_summary": facts.fact_daily_market_summary,
    "rebuild_fact_prices": daily.rebuild_fact_prices,
    "fact_incremental_replay": replay.fact_incremental_replay,
    "resolve_market_places": geo.resolve_market_places,
    "state_price_index": reports.state_price_index,
    "flatten_geocodes": geo.flatten_geocodes,
    "best_places": geo.best_places,
    "priced_places": geo.priced_places,
    "unmatched_price_places": geo.unmatched_price_places,
    "place_match_fanout": geo.place_match_fanout,
    "flatten_weather": weather.flatten_weather,
    "fill_weather_gaps": gaps.fill_weather_gaps,
    "weather_requests": weather.weather_requests,
    "weather_coverage": weather.weather_coverage,
    "weather_extremes": weather.weather_extremes,
    "weather_monthly_climate": weather.weather_monthly_climate,
    "price_features": features.price_features,
    "price_features_best": features.price_features_best,
    "rain_effect": features.rain_effect,
    "weather_price_correlation": features.weather_price_correlation,
    "next_source_date": ingest.next_source_date,
    "process_marks": ingest.process_marks,
    "ingest_prices": ingest.ingest_prices,
    "backfill_prices": ingest.backfill_prices,
    "snapshot_reference_table": ingest.snapshot_reference_table,
    "daily_product_prices": reports.daily_product_prices,
    "monthly_market_prices": reports.monthly_market_prices,
    "arrivals_rollup": reports.arrivals_rollup,
    "top_markets_by_arrival": reports.top_markets_by_arrival,
    "price_change_day_over_day": reports.price_change_day_over_day,
    "modal_price_moving_average": reports.modal_price_moving_average,
    "market_price_rank": reports.market_price_rank,
    "price_volatility": reports.price_volatility,
    "market_activity": reports.market_activity,
    "price_spread": reports.price_spread,
    "product_seasonality": reports.product_seasonality,
    "price_inconsistencies": reports.price_inconsistencies,
    "product_group_changes": reports.product_group_changes,
    "file_load_report": reports.file_load_report,
    "late_files_report": reports.late_files_report,
    "market_name_variants": reports.market_name_variants,
    "market_reporting_gaps": reports.market_reporting_gaps,
}

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    compare.assert_same(QUERIES[name](spark, path), compare.duck(path), SQL[name])
