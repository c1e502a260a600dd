"""Forecasting each product's daily price in each market.

Prices are multiplicative, so the model is additive in the log price: a product has a level per period of
``PERIOD_DAYS`` that all its markets share, and a series (a product in a market) keeps a constant distance from it, its
premium.  Both are fitted in turn, each as the mean of what the other leaves.  A series with few quotes thus learns from all
markets where its product went since its last quote.  A forecast adds up

* the product's latest level and half of its last change, carried on (a damped trend),
* the premium of the series, and
* its recent deviation from both, in which a quote counts ``1/e`` of one ``MEMORY_DAYS`` younger, shrunk towards zero.

A series is one row with one cell per period, which holds sums, so a fitting pass joins the small table of product
levels and never shuffles the quotes again.  Prices of 0 or less have no logarithm and are left out; a series without any other
repeats its latest price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import config
from pricefold.plans import inputs
from pricefold.session import cut

SERIES = ["state_name", "market_name", "product_name"]
HORIZON_DAYS = 14
PERIOD_DAYS = 14
MEMORY_DAYS = 15.0
DAMPING = 0.5
SHRINK = 3.0
PASSES = 5


def series_cells(rows: DataFrame, start: dt.date) -> DataFrame:
    """One row per series: its latest price, and sums of log prices per period before ``start`` (period 0 is the latest)."""
    known = rows.dropna(subset=[*SERIES, "date_of_pricing", "modal_price"]).where(F.col("date_of_pricing") < F.lit(start))
    # All further groups lie within a series, so one shuffle serves them all.
    prices = known.select(*SERIES, "date_of_pricing", F.col("modal_price").cast("double").alias("price")).repartition(*SERIES)
    days = prices.groupBy(*SERIES, "date_of_pricing").agg(F.avg("price").alias("price"))
    age = F.datediff(F.lit(start), "date_of_pricing")
    log_price, weight = F.when(F.col("price") > 0, F.log("price")), F.exp(-age / MEMORY_DAYS)
    periods = days.groupBy(*SERIES, F.floor((age - 1) / PERIOD_DAYS).cast("int").alias("period")).agg(
        F.max(F.struct("date_of_pricing", "price")).alias("last"), F.count(log_price).alias("n"), F.sum(log_price).alias("total"),
        F.sum(F.when(log_price.isNotNull(), weight)).alias("weight"), F.sum(log_price * weight).alias("recent"))
    cell = F.when(F.col("n") > 0, F.struct("period", "n", "total", "weight", "recent"))
    return periods.groupBy(*SERIES).agg(F.max("last")["price"].alias("last_price"), F.array_sort(F.collect_list(cell)).alias("cells"))


def summed(part) -> Column:
    """Sum of an expression over the cells of a series."""
    return F.aggregate("cells", F.lit(0.0), lambda total, cell: total + part(cell))


def level_at(cell: Column) -> Column:
    return F.col("levels")[cell["period"]]


def product_levels(series: DataFrame) -> DataFrame:
    """Each product's log price level per period, as a map; the mean of what its series' premiums leave."""
    cells = series.select("product_name", "premium", F.explode("cells").alias("cell"))
    level = (F.sum(F.col("cell.total") - F.col("cell.n") * F.col("premium")) / F.sum("cell.n")).alias("level")
    levels = cells.groupBy("product_name", F.col("cell.period").alias("period")).agg(level)
    return levels.groupBy("product_name").agg(F.map_from_entries(F.collect_list(F.struct("period", "level"))).alias("levels"))


def fit(series: DataFrame, passes: int = PASSES) -> DataFrame:
    """``series`` with its product's ``levels`` and its own ``premium``."""
    quotes = summed(lambda cell: cell["n"])
    fitted = cut(series.withColumn("premium", summed(lambda cell: cell["total"]) / F.nullif(quotes, F.lit(0.0))))
    for _ in range(passes):
        fitted = fitted.drop("levels").join(product_levels(fitted), "product_name", "left")
        left = summed(lambda cell: cell["total"] - cell["n"] * level_at(cell))
        fitted = cut(fitted.withColumn("premium", left / F.nullif(quotes, F.lit(0.0))))
    return fitted


def forecast(rows: DataFrame, start: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """Prices of every series of ``rows`` on ``days`` days from ``start`` on, from rows priced before ``start``."""
    fitted = fit(series_cells(rows, start))
    latest = F.array_min(F.map_keys("levels"))
    level, before = F.col("levels")[latest], F.col("levels")[latest + 1]
    trend = DAMPING * F.coalesce(level - before, F.lit(0.0)) / PERIOD_DAYS
    deviation = summed(lambda cell: cell["recent"] - cell["weight"] * (level_at(cell) + F.col("premium"))) / (
        summed(lambda cell: cell["weight"]) + SHRINK)
    base = fitted.select(*SERIES, "last_price", (level + F.col("premium") + deviation).alias("base"), trend.alias("trend"))
    ahead = base.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    log_price = F.col("base") + F.col("trend") * (F.col("day") + PERIOD_DAYS / 2)
    return ahead.select(*SERIES, F.date_add(F.lit(start), F.col("day")).alias("forecast_date"),
                        F.coalesce(F.exp(log_price), "last_price").alias("forecast_modal"))


def price_forecast(spark: SparkSession, folder: str, start: dt.date = config.MODEL_TEST_FROM) -> DataFrame:
    """Each series' daily modal price for two weeks from ``start`` on."""
    return forecast(inputs.latest_prices(spark, folder), start)


def forecast_errors(rows: DataFrame, predicted: DataFrame, start: dt.date) -> tuple[float, float]:
    """Mean absolute error of the forecasts, and of repeating each series' latest price, over the quoted days."""
    known = rows.dropna(subset=[*SERIES, "date_of_pricing", "modal_price"])
    days = known.groupBy(*SERIES, "date_of_pricing").agg(F.avg(F.col("modal_price").cast("double")).alias("price"))
    last = days.where(F.col("date_of_pricing") < F.lit(start)).groupBy(*SERIES).agg(F.max_by("price", "date_of_pricing").alias("last"))
    quoted = predicted.withColumnRenamed("forecast_date", "date_of_pricing").join(days, [*SERIES, "date_of_pricing"]).join(last, SERIES)
    return tuple(quoted.agg(F.avg(F.abs(F.col("forecast_modal") - F.col("price"))), F.avg(F.abs(F.col("last") - F.col("price")))).first())
