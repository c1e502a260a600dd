"""A price model trained on the feature table.

Prices are multiplicative in their drivers (a product's level times a
market's premium, and so on), so the model is additive in the log modal
price: an overall mean, one effect per value of each category (product,
market, state, variety, origin) and a linear term in the day's weather and
arrivals.  Category effects are fitted by backfitting: each pass sets a
category's effects to the shrunk mean residual of its rows.  The passes work on
the sum of log prices and the number of rows of each combination of categories,
not on the rows themselves.
Effects are tables, never driver-side vectors, so the model grows with the
number of distinct values without limit; only the three numeric
coefficients come from Spark ML's linear regression.

Each price row appears once per matching place and weather series in the
feature table, so rows are first reduced to one per row id (weather averaged)
to avoid weighting fanned-out rows more; a row id quoted on several days counts
with its latest day.  The last month is held out and
scored; predictions are per distinct test row id.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold import config
from pricefold.plans import features
from pricefold.session import work_dir

CATEGORIES = ["product_name", "market_name", "state_name", "variety", "origin"]
NUMERIC = ["max_temperature", "daily_rainfall", "arrival"]
SHRINK = 0.5
PASSES = 4


def model_rows(feature_rows: DataFrame) -> DataFrame:
    """One row per row id: its categories, mean weather and arrivals, and the label."""
    rows = feature_rows.where(F.col("row_id").isNotNull() & F.col("modal_price").isNotNull())
    latest = ["date_of_pricing", "modal_price", *CATEGORIES]
    drivers = {"max_temperature": F.col("market_max_temperature"), "daily_rainfall": F.col("market_daily_rainfall"),
               "arrival": F.col("arrival_in_tonnes").cast("double")}
    # A price's feature rows lie together by state, market and day, so they are summed up where they are.
    prices = rows.groupBy("row_id", *latest).agg(
        *[F.sum(c).alias(name) for name, c in drivers.items()], *[F.count(c).alias(f"n_{name}") for name, c in drivers.items()])
    grouped = prices.groupBy("row_id").agg(
        F.max(F.struct(*latest)).alias("latest"),
        *[F.coalesce(F.try_divide(F.sum(name), F.sum(f"n_{name}")), F.lit(0.0)).alias(name) for name in NUMERIC])
    return grouped.select("row_id", "latest.*", *NUMERIC).withColumn("modal_price", F.col("modal_price").cast("double"))


def _labelled(rows: DataFrame) -> DataFrame:
    """Category values as non-null labels, so NULL is a category of its own and joins are plain equi-joins."""
    return rows.withColumns({c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null")) for c in CATEGORIES})


def _effect(c: str) -> str:
    return f"effect_{c}"


def _add_effects(labelled: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    for c, table in effects.items():
        labelled = labelled.join(table, c, "left").withColumn(_effect(c), F.coalesce(_effect(c), F.lit(0.0)))
    return labelled


def with_effects(rows: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    """Rows with the effect of each of their categories; a value not seen in training has none."""
    return _add_effects(_labelled(rows), effects)


def _stored(table: DataFrame, path: str) -> DataFrame:
    """The table read back from files, whose size tells Spark whether a join needs to shuffle the other side."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


class AdditivePriceModel:
    """Fitted model: mean log price, category effect tables, numeric regression."""

    def __init__(self, mean: float, effects: dict[str, DataFrame], numeric: LinearRegressionModel):
        self.mean, self.effects, self.numeric = mean, effects, numeric

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = self.numeric.transform(
            VectorAssembler(inputCols=NUMERIC, outputCol="numeric").transform(with_effects(rows, self.effects)))
        log_price = F.lit(self.mean) + sum((F.col(_effect(c)) for c in CATEGORIES), F.lit(0.0)) + F.col("numeric_part")
        return scored.select("row_id", F.exp(log_price).alias("predicted_modal_price"))

    def save(self, path: str) -> None:
        spark = self.effects[CATEGORIES[0]].sparkSession
        for c, table in self.effects.items():
            table.write.mode("overwrite").parquet(f"{path}/effects/{c}")
        self.numeric.write().overwrite().save(f"{path}/numeric")
        spark.createDataFrame([(json.dumps({"mean": self.mean, "categories": CATEGORIES, "numeric": NUMERIC}),)],
                              "meta string").write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "AdditivePriceModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        effects = {c: spark.read.parquet(f"{path}/effects/{c}") for c in meta["categories"]}
        return AdditivePriceModel(meta["mean"], effects, LinearRegressionModel.load(f"{path}/numeric"))


def train(rows: DataFrame, passes: int = PASSES, shrink: float = SHRINK) -> AdditivePriceModel:
    """Fit the additive log-price model on rows with a positive modal price."""
    data = rows.where(F.col("modal_price") > 0).withColumn("y", F.log("modal_price"))
    cells = _labelled(data).groupBy(*CATEGORIES).agg(F.sum("y").alias("total"), F.count(F.lit(1)).alias("n"))
    folder = work_dir(rows.sparkSession, "price-effects")
    cells = _stored(cells, f"{folder}/cells")
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0]
    effects: dict[str, DataFrame] = {}
    for n in range(passes):
        for c in CATEGORIES:
            others = {o: table for o, table in effects.items() if o != c}
            known: Column = sum((F.col(_effect(o)) for o in others), F.lit(0.0))
            residual = F.col("total") - F.col("n") * (F.lit(mean) + known)
            table = _add_effects(cells, others).groupBy(c).agg((F.sum(residual) / (F.sum("n") + shrink)).alias(_effect(c)))
            effects[c] = _stored(table, f"{folder}/{n}/{c}")
    # The numeric drivers explain what the category effects leave.
    left = F.col("y") - F.lit(mean) - sum((F.col(_effect(c)) for c in CATEGORIES), F.lit(0.0))
    assembled = VectorAssembler(inputCols=NUMERIC, outputCol="numeric").transform(
        with_effects(data, effects).withColumn("residual", left))
    numeric = LinearRegression(featuresCol="numeric", labelCol="residual", predictionCol="numeric_part",
                               regParam=0.01).fit(assembled)
    return AdditivePriceModel(mean, effects, numeric)


def price_model(spark: SparkSession, folder: str, test_from: dt.date = config.MODEL_TEST_FROM,
                model_path: str | None = None) -> DataFrame:
    """Train on prices before ``test_from``, store the model, and predict each later row id.

    The predictions are stored beside the model, in ``predictions``.
    """
    model_path = model_path or work_dir(spark, "price-model")
    rows = _stored(model_rows(features.price_features(spark, folder)), work_dir(spark, "price-rows"))
    model = train(rows.where(F.col("date_of_pricing") < F.lit(test_from)))
    model.save(model_path)
    predicted = model.predict(rows.where(F.col("date_of_pricing") >= F.lit(test_from)))
    predicted.write.mode("overwrite").parquet(f"{model_path}/predictions")
    return spark.read.schema(predicted.schema).parquet(f"{model_path}/predictions")


def mean_absolute_errors(spark: SparkSession, folder: str, predictions: DataFrame,
                         test_from: dt.date = config.MODEL_TEST_FROM) -> tuple[float, float]:
    """(model MAE, baseline MAE) over test row ids; the baseline predicts the product's training mean."""
    rows = model_rows(features.price_features(spark, folder))
    before = F.col("date_of_pricing") < F.lit(test_from)
    means = rows.where(before).groupBy("product_name").agg(F.avg("modal_price").alias("_pm"))
    overall = rows.where(before).agg(F.avg("modal_price")).first()[0]
    test = rows.where(F.col("date_of_pricing") >= F.lit(test_from)).join(means, "product_name", "left").join(
        predictions, "row_id")
    base = F.abs(F.col("modal_price") - F.coalesce("_pm", F.lit(overall)))
    err = F.abs(F.col("modal_price") - F.col("predicted_modal_price"))
    r = test.agg(F.avg(err).alias("m"), F.avg(base).alias("b")).first()
    return r["m"], r["b"]
