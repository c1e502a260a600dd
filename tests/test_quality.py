"""Approximate and learned results checked against exact answers and a baseline."""

import math

from pyspark.sql import functions as F

from pricefold.plans import inputs, model, reports
from pricefold.sources import http


def test_approx_markets_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = reports.approx_markets_per_day(spark, folder)
    exact = inputs.typed_loaded_prices(spark, folder).where(F.col("date_of_pricing").isNotNull()).groupBy(
        "date_of_pricing").agg(F.count_distinct("market_name").alias("exact"), F.count(F.lit(1)).alias("q"))
    rows = approx.join(exact, "date_of_pricing", "full_outer").collect()
    assert rows
    for r in rows:
        assert r.quotes == r.q
        assert abs(r.markets - r.exact) <= max(0.05 * r.exact, 0), (r.date_of_pricing, r.markets, r.exact)
        assert r.exact == 0 or r.markets >= 1


def test_approx_quantiles_within_one_percent_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {r.product_name: r for r in reports.approx_price_quantiles(spark, folder).collect()}
    latest = inputs.latest_prices(spark, folder).where(
        F.col("product_name").isNotNull() & F.col("modal_price").isNotNull())
    values = latest.groupBy("product_name").agg(F.sort_array(F.collect_list("modal_price")).alias("v")).collect()
    assert len(values) == len(approx)
    for r in values:
        a, v, n = approx[r.product_name], r.v, len(r.v)
        assert a.n == n
        for q, got in [(0.5, a.median_modal), (0.9, a.p90_modal)]:
            exact_rank = math.ceil(q * n)
            tol = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= tol


def test_price_model_beats_product_mean(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    predictions = model.price_model(spark, folder, model_path=f"{scratch}/model")
    assert spark.read.parquet(f"{scratch}/model/predictions").exceptAll(predictions).isEmpty()
    assert predictions.count() == predictions.select("row_id").distinct().count() > 0
    assert predictions.where(F.isnan("predicted_modal_price") | F.col("predicted_modal_price").isNull()).count() == 0
    mae, baseline = model.mean_absolute_errors(spark, folder, predictions)
    assert mae <= 0.9 * baseline


def test_fetch_failures_come_back_as_rows(spark):
    def fetch(url):  # a stand-in service made up for this test
        if "boom" in url:
            raise TimeoutError("timed out")
        if "missing" in url:
            return 404, "{}"
        return 200, '{"ok": true}'

    requests = spark.createDataFrame([("https://x/ok",), ("https://x/boom",), ("https://x/missing",)], "url string")
    got = {r.url: r for r in http.fetch_all(requests, "url", fetch, partitions=2, attempts=2, backoff=0).collect()}
    assert got["https://x/ok"].status == 200 and got["https://x/ok"].body == '{"ok": true}'
    assert got["https://x/boom"].status is None and "timed out" in got["https://x/boom"].error
    assert got["https://x/missing"].status == 404


def test_daily_csv_files_are_fetched_and_parsed_on_executors(spark):
    # Made-up CSV bodies standing in for two daily files; one file is missing.
    bodies = {
        "https://x/PW_MW_DR_01022023.csv": "DATE_OF_PRICING,ROW_ID,MARKET_NAME,MODAL_PRICE\n"
                                           "02/01/2023,1, Río ,\"1,200\"\n02/01/2023,2,B,\n",
        "https://x/PW_MW_DR_01032023.csv": "DATE_OF_PRICING,ROW_ID,MARKET_NAME,MODAL_PRICE\n03/01/2023,3,C,900\n",
    }

    def fetch(url):
        return (200, bodies[url]) if url in bodies else (404, "")

    names = ["PW_MW_DR_01022023.csv", "PW_MW_DR_01032023.csv", "PW_MW_DR_01042023.csv"]
    files = spark.createDataFrame([(f"https://x/{n}", n) for n in names], "url string, source_file_name string")
    fields = ["date_of_pricing", "row_id", "market_name", "modal_price"]
    rows = http.fetch_csv_files(files, "url", "source_file_name", fields, fetch, partitions=2, attempts=1,
                                backoff=0).collect()
    got = sorted((r.source_file_name, r.row_id, r.market_name, r.modal_price, r.fetch_error) for r in rows)
    assert got == [
        ("PW_MW_DR_01022023.csv", "1", " Río ", "1,200", None),
        ("PW_MW_DR_01022023.csv", "2", "B", "", None),
        ("PW_MW_DR_01032023.csv", "3", "C", "900", None),
        ("PW_MW_DR_01042023.csv", None, None, None, "HTTP 404"),
    ]
