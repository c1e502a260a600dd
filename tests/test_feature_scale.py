"""How the work of the feature join and of the price model is divided, on a few made-up rows."""

import datetime as dt

from pyspark.sql import functions as F
from pricefold.plans import model

DAY = dt.date(2023, 5, 1)


def test_effects_are_files_of_known_size(spark):
    category = {c: F.concat(F.lit(c), F.col("id") % 3) for c in model.CATEGORIES}
    rows = spark.range(30).select(F.col("id").alias("row_id"), (F.col("id") % 3 + 10.0).alias("modal_price"),
                                  *[c.alias(name) for name, c in category.items()], *[F.rand(1).alias(n) for n in model.NUMERIC])
    fitted = model.train(rows)
    assert all(table.inputFiles() and table.count() == 3 for table in fitted.effects.values())
    predicted = {r.row_id: r.predicted_modal_price for r in fitted.predict(rows).collect()}
    assert all(abs(predicted[i] - (i % 3 + 10)) < 0.5 for i in range(30))
