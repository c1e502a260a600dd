"""Jobs that write: retries after a stop, reruns, round trips and restarts from a checkpoint."""

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import compare
from pricefold import config, schemas
from pricefold.plans import daily, ingest, inputs, silver
from pricefold.sources import raw_prices, runlog
from pricefold.operators.dedup import latest_price_rows

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 2, 1, tzinfo=UTC)


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_silver_retry_after_stop_adds_nothing_twice(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    log, table = f"{scratch}/log", f"{scratch}/silver"
    inputs.run_log(spark, folder).write.parquet(log)
    raw = inputs.price_feed(spark, folder)
    assert silver.load_silver_job(spark, raw, log, table, RUN, stop_before_log=True) is None
    high = silver.load_silver_job(spark, raw, log, table, RUN)
    expected = silver.load_silver(spark, folder, RUN)
    assert _multiset(spark.read.parquet(table).select(*silver.SILVER_COLUMNS)) == _multiset(expected)
    assert high == raw.agg(F.max("source_file_load_date")).first()[0]
    # A further run finds nothing newer than the logged mark.
    assert silver.load_silver_job(spark, raw, log, table, RUN) is None
    marks = runlog.read(spark, log).where(F.col("process_name") == config.PROCESS_SILVER).count()
    assert marks == inputs.run_log(spark, folder).where(F.col("process_name") == config.PROCESS_SILVER).count() + 1


def test_ingest_rerun_lands_no_file_twice(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    log, raw_path = f"{scratch}/log", f"{scratch}/raw"
    inputs.run_log(spark, folder).write.parquet(log)
    source = inputs.price_feed(spark, folder)
    ingest.ingest_prices_job(spark, source, raw_path, log, RUN, days=3, stop_before_log=True)
    landed = ingest.ingest_prices_job(spark, source, raw_path, log, RUN, days=3)
    assert landed, "some file of the next three days exists"
    got = raw_prices.scan(spark, raw_path)
    expected = ingest.files_between(source, landed[0], landed[0] + dt.timedelta(days=2))
    assert got.count() == expected.count()
    # The log moved past the landed dates, so the next run starts after them.
    nxt = runlog.next_file_date(runlog.read(spark, log)).first()[0]
    assert nxt == max(landed) + dt.timedelta(days=1)


def test_raw_csv_round_trip_is_exact(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    feed = inputs.price_feed(spark, folder)
    raw_prices.land(feed, f"{scratch}/raw")
    back = raw_prices.scan(spark, f"{scratch}/raw").select(*schemas.RAW_PRICE_FIELDS, "source_file_load_date",
                                                            "source_file_name")
    assert _multiset(back) == _multiset(feed)


def test_daily_load_twice_moves_every_mark(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    lake = daily.Lakehouse(scratch)
    daily.bootstrap(spark, lake, folder)
    source = inputs.price_feed(spark, folder)
    first = daily.run_day(spark, lake, source, RUN)
    second = daily.run_day(spark, lake, source, dt.datetime(2024, 2, 2, tzinfo=UTC))
    assert first is not None and second is not None and first != second
    fact_rows = spark.read.parquet(lake.fact).count()
    silver_rows = spark.read.parquet(lake.silver_prices).count()
    assert fact_rows == silver_rows
    marks = runlog.process_marks(runlog.read(spark, lake.run_log)).collect()
    assert {r.process_name for r in marks} >= {config.PROCESS_INGEST, config.PROCESS_SILVER, config.PROCESS_FACT}


def _split_feed(data_root, scratch, parts):
    table = pq.read_table(f"{data_root}/odd/price_feed.parquet")
    os.makedirs(f"{scratch}/all")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{scratch}/all/part-{i:03d}.parquet")
    return sorted(glob.glob(f"{scratch}/all/*.parquet"))


def test_snapshot_replaces_folder(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = ingest.snapshot_reference_table(spark, folder, "reference.nation", scratch).count()
    again = ingest.snapshot_reference_table(spark, folder, "reference.nation", scratch)
    assert again.count() == first == 25
    assert os.path.isdir(f"{scratch}/reference/nation")


def test_ingest_from_http_source_logs_only_fetched_days(spark, scratch):
    # Made-up CSV body standing in for the first day's file; the second day's download fails.
    header = ",".join(f.upper() for f in schemas.RAW_PRICE_FIELDS)
    body = header + "\n01/01/2023,1,S,M,G,P,V,O,1.0,10,20,15\n01/01/2023,2,S,M,G,P,V,O,,NR,20, 15 \n"

    def fetch(url):
        return (200, body) if url.endswith("PW_MW_DR_01012023.csv") else (503, "")

    log, raw_path = f"{scratch}/log", f"{scratch}/raw"
    source = ingest.http_price_source(spark, "https://prices.example/daily/{file_name}", fetch)
    landed = ingest.ingest_prices_job(spark, source, raw_path, log, RUN, days=2)
    assert landed == [dt.date(2023, 1, 1)]
    rows = raw_prices.scan(spark, raw_path).orderBy("row_id").collect()
    assert [(r.row_id, r.arrival_in_tonnes, r.modal_price) for r in rows] == [("1", "1.0", "15"), ("2", "", " 15 ")]
    assert runlog.next_file_date(runlog.read(spark, log)).first()[0] == dt.date(2023, 1, 2)


def _counts(spark, lake):
    return {name: table.count() for name, table in daily.read_tables(spark, lake).items()}


def test_upsert_job_merges_batches_and_ignores_a_rerun(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    raw = inputs.price_feed(spark, folder)
    log, table = f"{scratch}/log", f"{scratch}/latest"
    spark.createDataFrame([], schemas.RUN_LOG).write.parquet(log)
    mid = dt.datetime(2023, 7, 1, tzinfo=UTC)
    ts = F.col("source_file_load_date")
    silver.upsert_latest_job(spark, raw.where(ts <= F.lit(mid)), log, table)
    silver.upsert_latest_job(spark, raw, log, table)
    assert silver.upsert_latest_job(spark, raw, log, table) is None
    got = silver.read_latest_table(spark, table)
    # Rows never loaded (NULL load time) are not picked up by a load-time batch; every other id matches.
    only_loaded = inputs.price_feed(spark, folder).where(ts.isNotNull())
    assert _multiset(got) == _multiset(latest_price_rows(only_loaded))


def test_quarantine_splits_rows_and_passes_good_ones_unchanged(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    raw = inputs.price_feed(spark, folder)
    for _ in range(2):  # the second run replaces the first
        silver.quarantine_job(raw, f"{scratch}/quarantine", f"{scratch}/passed", "a")
    bad = spark.read.parquet(f"{scratch}/quarantine").drop(silver.BATCH_COLUMN)
    good = spark.read.parquet(f"{scratch}/passed").drop(silver.BATCH_COLUMN)
    assert bad.count() + good.count() == raw.count()
    assert _multiset(bad) == _multiset(silver.validate_prices(spark, folder))
    assert _multiset(good.unionByName(bad.drop("failed_fields"))) == _multiset(raw)
