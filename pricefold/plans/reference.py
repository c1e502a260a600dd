"""Complete reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each plan module keeps its query's SQL beside its code, with placeholders
for shared parts (typed rows, current rows, dimensions).  ``reference_sql``
fills them in, giving one statement over views named after the stored tables.
"""

from __future__ import annotations

from pricefold import config
from pricefold.plans import (
    dimensions, facts, features, gaps, geo, ingest, inputs, nearby, repair, replay, reports, silver, streams, weather,
)

RUN_TS = silver.RUN_TS_SQL


def render(sql: str, **parts: str) -> str:
    """Replace ``{name}`` placeholders (only those given) without touching other braces."""
    for key, value in parts.items():
        sql = sql.replace("{" + key + "}", value)
    return sql


def _common() -> dict[str, str]:
    typed = inputs.TYPED_PRICES_SQL
    return {
        "typed": typed,
        "latest": inputs.LATEST_ROWS_SQL,
        "places": inputs.FLAT_PLACES_SQL,
        "weather": inputs.FLAT_WEATHER_SQL,
        "run_ts": RUN_TS,
        "silver_mark": inputs.silver_mark_sql(config.PROCESS_SILVER),
        "dim_mark": inputs.silver_mark_sql(config.PROCESS_DIMENSIONS),
        "product_mark": inputs.silver_mark_sql(config.PROCESS_PRODUCT_SCD2),
        "fact_mark": inputs.silver_mark_sql(config.PROCESS_FACT),
    }


def _full(sql: str, extra: dict[str, str] | None = None) -> str:
    parts = _common()
    parts.update(extra or {})
    # Two passes: substituted parts may themselves hold placeholders.
    return render(render(sql, **parts), **parts)


def _dims() -> dict[str, str]:
    return {
        "dim_state": _full(dimensions.DIM_STATE_SQL),
        "dim_market": _full(dimensions.DIM_MARKET_SQL),
        "dim_variety": _full(dimensions.DIM_VARIETY_SQL),
        "dim_product": _full(dimensions.DIM_PRODUCT_SCD2_SQL),
        "calendar": _full(dimensions.DIM_DATE_SQL),
    }


def _fact_sql() -> str:
    return _full(facts.FACT_LOOKUP_SQL, {"batch": _full(facts.FACT_BATCH_SQL), **_dims()})


def _rebuild_fact_sql() -> str:
    batch = _full(facts.REBUILD_BATCH_SQL)
    dims = {
        "dim_state": render(facts.rebuilt_dimension_sql("state_name", "state_id"), batch=batch),
        "dim_market": render(facts.rebuilt_dimension_sql("market_name", "market_id"), batch=batch),
        "dim_variety": render(facts.rebuilt_dimension_sql("variety", "variety_id"), batch=batch),
        "dim_product": _full(dimensions.PRODUCT_HISTORY_REPLAY_SQL),
        "calendar": _full(dimensions.DIM_DATE_SQL),
    }
    return _full(facts.FACT_LOOKUP_SQL, {"batch": batch, **dims})


def reference_sql() -> dict[str, str]:
    """Query name → complete DuckDB statement stating its result."""
    features_sql = _full(features.PRICE_FEATURES_SQL)
    price_markets = geo.PRICE_MARKETS_SQL
    out = {
        "load_silver": _full(silver.LOAD_SILVER_SQL),
        "resume_silver_load": _full(silver.LOAD_SILVER_SQL),
        "validate_prices": _full(silver.VALIDATE_PRICES_SQL),
        "repair_quarantined_prices": _full(repair.REPAIR_QUARANTINED_PRICES_SQL),
        "latest_price_rows": inputs.LATEST_ROWS_SQL,
        "upsert_latest_prices": inputs.LATEST_ROWS_SQL,
        "dim_state": _full(dimensions.DIM_STATE_SQL),
        "dim_market": _full(dimensions.DIM_MARKET_SQL),
        "dim_variety": _full(dimensions.DIM_VARIETY_SQL),
        "dim_product_scd2": _full(dimensions.DIM_PRODUCT_SCD2_SQL),
        "dim_date": _full(dimensions.DIM_DATE_SQL),
        "product_history_replay": _full(dimensions.PRODUCT_HISTORY_REPLAY_SQL),
        "product_asof": dimensions.PRODUCT_ASOF_SQL,
        "product_price_history": _full(dimensions.PRODUCT_PRICE_HISTORY_SQL),
        "fact_prices": _fact_sql(),
        "fact_key_misses": render(facts.FACT_KEY_MISSES_SQL, fact=_fact_sql()),
        "fact_daily_market_summary": _full(facts.FACT_DAILY_MARKET_SUMMARY_SQL, {"fact": _fact_sql(), **_dims()}),
        "rebuild_fact_prices": _rebuild_fact_sql(),
        "flatten_geocodes": inputs.FLAT_PLACES_SQL,
        "best_places": _full(geo.BEST_PLACES_SQL),
        "priced_places": _full(geo.PRICED_PLACES_SQL),
        "unmatched_price_places": _full(geo.UNMATCHED_PRICE_PLACES_SQL, {"price_markets": price_markets}),
        "place_match_fanout": _full(geo.PLACE_MATCH_FANOUT_SQL, {"price_markets": price_markets}),
        "resolve_market_places": _full(geo.RESOLVE_MARKET_PLACES_SQL, {
            "price_markets": price_markets, "state_form": reports.normal_form_sql("state_name"),
            "market_form": reports.normal_form_sql("market_name")}),
        "nearby_market_prices": _full(nearby.NEARBY_MARKET_PRICES_SQL, {"best_places": _full(geo.BEST_PLACES_SQL)}),
        "fact_incremental_replay": _full(replay.FACT_INCREMENTAL_REPLAY_SQL),
        "flatten_weather": inputs.FLAT_WEATHER_SQL,
        "fill_weather_gaps": _full(gaps.FILL_WEATHER_GAPS_SQL),
        "weather_requests": _full(weather.WEATHER_REQUESTS_SQL),
        "weather_coverage": _full(weather.WEATHER_COVERAGE_SQL),
        "weather_extremes": _full(weather.WEATHER_EXTREMES_SQL),
        "weather_monthly_climate": _full(weather.WEATHER_MONTHLY_CLIMATE_SQL),
        "price_features": features_sql,
        "price_features_best": _full(features.PRICE_FEATURES_BEST_SQL),
        "rain_effect": render(features.RAIN_EFFECT_SQL, features=features_sql),
        "weather_price_correlation": render(features.WEATHER_PRICE_CORRELATION_SQL, features=features_sql),
    }
    out.update({
        "next_source_date": ingest.NEXT_SOURCE_DATE_SQL,
        "process_marks": ingest.PROCESS_MARKS_SQL,
        "ingest_prices": render(ingest.LANDED_FILES_SQL, run_ts=RUN_TS, next_source_date=ingest.NEXT_SOURCE_DATE_SQL,
                                last_date="n.next_file_date"),
        "backfill_prices": render(ingest.LANDED_FILES_SQL, run_ts=RUN_TS,
                                  next_source_date=ingest.NEXT_SOURCE_DATE_SQL, last_date="DATE '2024-01-10'"),
        "snapshot_reference_table": ingest.SNAPSHOT_NATION_SQL,
        "stream_silver_prices": _full(streams.STREAM_SILVER_PRICES_SQL),
        "stream_daily_product_prices": _full(streams.STREAM_DAILY_PRODUCT_PRICES_SQL),
        "stream_price_features": render(streams.STREAM_PRICE_FEATURES_SQL, features=features_sql),
    })
    for name in ["daily_product_prices", "monthly_market_prices", "arrivals_rollup", "top_markets_by_arrival",
                 "price_change_day_over_day", "modal_price_moving_average", "market_price_rank",
                 "price_volatility", "market_activity", "price_spread", "product_seasonality",
                 "price_inconsistencies", "product_group_changes", "file_load_report", "late_files_report",
                 "market_name_variants", "market_reporting_gaps", "state_price_index"]:
        out[name] = _full(getattr(reports, name.upper() + "_SQL"))
    return out
