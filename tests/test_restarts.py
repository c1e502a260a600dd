"""Loads that stop between writing and logging, downloads that fail, and the loss of the reporting tables."""

import datetime as dt

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pricefold import config, schemas
from pricefold.operators.dedup import latest_price_rows
from pricefold.plans import daily, ingest, inputs, services, silver
from pricefold.sources import raw_prices, runlog

RUN = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


class Stopped(Exception):
    """Ends a job where a stop is wanted."""


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def stopped_before_log(monkeypatch, job):
    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(runlog, "append", stop)
        job()


def test_upsert_rerun_after_a_stop_counts_no_row_twice(spark, data_root, scratch, monkeypatch):
    raw = inputs.price_feed(spark, f"{data_root}/odd").where("source_file_load_date is not null")
    log, table = f"{scratch}/log", f"{scratch}/latest"
    half = raw.where(F.col("source_file_load_date") <= F.lit(dt.datetime(2023, 7, 1, tzinfo=config.UTC)))
    silver.upsert_latest_job(spark, half, log, table)
    for _ in range(2):
        stopped_before_log(monkeypatch, lambda: silver.upsert_latest_job(spark, raw, log, table))
    silver.upsert_latest_job(spark, raw, log, table)
    assert rows(silver.read_latest_table(spark, table)) == rows(latest_price_rows(raw))


def test_a_failed_day_is_loaded_by_the_next_run(spark, scratch):
    header = ",".join(schemas.RAW_PRICE_FIELDS)

    def day_file(day):  # a made-up file of one row, whose row id tells which task fetched it
        return f"{header}\n{day:%d/%m/%Y},{TaskContext.get().partitionId()},S,M,G,P,V,O,1,10,20,15\n"

    def service(failing, absent):
        def fetch(url):
            day = dt.datetime.strptime(url[-12:-4], "%m%d%Y")
            return (403, "") if day.day == failing else (404, "") if day.day == absent else (200, day_file(day))

        return ingest.http_price_source(spark, "https://prices.example/{file_name}", fetch)

    log, raw, table = f"{scratch}/log", f"{scratch}/raw", f"{scratch}/silver"

    def load(source, day):
        landed = ingest.ingest_prices_job(spark, source, raw, log, RUN + dt.timedelta(days=day), days=3)
        silver.load_silver_job(spark, raw_prices.scan(spark, raw), log, table)
        return [d.day for d in landed]

    assert load(service(2, 0), 0) == [1]
    assert runlog.next_file_date(runlog.read(spark, log)).first()[0] == dt.date(2023, 1, 2)
    # the next run starts with the failed day; a day without a file does not hold back the next one
    assert load(service(0, 3), 1) == [2, 4]
    assert load(service(0, 0), 2) == [5, 6, 7]
    landed = raw_prices.scan(spark, raw).collect()
    assert sorted(int(r.date_of_pricing[:2]) for r in landed) == [1, 2, 4, 5, 6, 7]
    assert sorted(r.date_of_pricing.day for r in spark.read.parquet(table).collect()) == [1, 2, 4, 5, 6, 7]
    assert len({r.row_id for r in landed}) > 1


def test_each_request_is_sent_once_and_lands_in_one_place(spark, scratch):
    sent = spark.sparkContext.accumulator(0)

    def fetch(url):  # made-up service
        sent.add(1)
        name = url.rpartition("=")[2]
        return {"page": (200, "<html>busy</html>"), "list": (200, "[1]"), "gone": (404, "{}")}.get(
            name, (200, '{"results": [{"name": "%s"}]}' % name))

    names = ["a", "b", "page", "list", "gone", "c"]
    requests = spark.createDataFrame([(n, f"name={n}") for n in names], "market_name string, request_query string")
    fetched = services.fetch_requests(requests, "https://places.example/search", fetch)
    got = services.ingest_geocodes_job(spark, requests, fetched, f"{scratch}/raw")
    assert sorted((r.query_name, r.results[0].name) for r in got.collect()) == [("a", "a"), ("b", "b"), ("c", "c")]
    failed = services.read_landed(spark, f"{scratch}/raw", requests.schema, answered=False)
    assert sorted(r.market_name for r in failed.collect()) == ["gone", "list", "page"]
    assert sent.value == len(names)


def test_rebuild_after_loss_and_next_day_adds_only_new_rows(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/sf0.001"
    lake = daily.Lakehouse(scratch)
    daily.setup_lakehouse(spark, lake)
    source = inputs.price_feed(spark, folder)
    daily.run_day(spark, lake, source, RUN)
    raw = raw_prices.scan(spark, lake.raw_prices)
    stopped_before_log(monkeypatch, lambda: daily.rebuild_reporting(spark, lake, raw, RUN))
    assert daily.current(spark, lake) == lake
    rebuilt = daily.rebuild_reporting(spark, lake, raw, RUN)
    assert daily.current(spark, lake) == rebuilt != lake
    before = spark.read.parquet(rebuilt.fact)
    assert before.count() == raw.count()
    assert before.where("state_id is null or market_id is null").count() == spark.read.parquet(lake.fact).where(
        "state_id is null or market_id is null").count()
    batch = daily.run_day(spark, lake, source, dt.datetime(2024, 2, 2, tzinfo=config.UTC))
    added = spark.read.parquet(rebuilt.fact).where(F.col(silver.BATCH_COLUMN) == batch)
    second = ingest.files_between(source, dt.date(2023, 1, 2), dt.date(2023, 1, 2))
    assert added.count() == second.count() > 0


def test_old_raw_files_are_not_opened(spark, data_root, scratch):
    feed = inputs.price_feed(spark, f"{data_root}/sf0.001").where("source_file_load_date is not null").limit(50)
    raw_prices.land(feed, scratch)
    now = dt.datetime.now(config.UTC)
    assert raw_prices.scan(spark, scratch, written_after=now).count() == 50
    assert raw_prices.scan(spark, scratch, written_after=now + dt.timedelta(days=3)).count() == 0
