"""Repaired price rows and filled weather gaps, on small made-up rows."""

import datetime as dt

from pricefold import schemas
from pricefold.functions.cleanse import failed_fields
from pricefold.plans import gaps, repair, silver

DAY = dt.date(2023, 5, 1)


def quarantined(spark, changes):
    """Raw rows that fail typing: a good row with some fields changed."""
    good = dict(zip(schemas.RAW_PRICE_FIELDS, ["01/05/2023", "7", "S", "M", "G", "P", "V", "O", "1.5", "10", "30", "20"]))
    rows = [(*{**good, **c}.values(), None, f"{i}.csv") for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, schemas.RAW_PRICES_WITH_FILE).withColumn("failed_fields", failed_fields())


def test_only_values_with_one_clear_meaning_are_repaired(spark):
    repairable = [
        ({"date_of_pricing": " 1/5/2023"}, "date_of_pricing", DAY), ({"date_of_pricing": "2023-05-01"}, "date_of_pricing", DAY),
        ({"row_id": "-123.00"}, "row_id", -123), ({"modal_price": " 1,200.005 "}, "modal_price", 1200.01), ({"arrival_in_tonnes": "-1,234,567"}, "arrival_in_tonnes", -1234567),
    ]
    hopeless = [{"date_of_pricing": "31/02/2023"}, {"date_of_pricing": "1/5/23"}, {"row_id": "1.5"}, {"row_id": "99999999999999999999.0"}, {"modal_price": "NR"},
                {"modal_price": "12,00"}, {"modal_price": "1200,300"}, {"row_id": "5.0", "modal_price": "NR"}]
    rows = quarantined(spark, [change for change, _, _ in repairable] + hopeless)
    fixed, left = repair.split_repaired(rows)
    got = {r.source_file_name: r for r in fixed.collect()}
    assert set(got) == {f"{i}.csv" for i in range(len(repairable))} and left.count() == len(hopeless)
    for i, (_, field, value) in enumerate(repairable):
        row = got[f"{i}.csv"]
        assert row.repaired_fields == [field] and (row[field] == value or float(row[field]) == value) and row.maximum_price == 30


def test_gaps_take_the_nearest_own_value_of_that_day(spark):
    later = DAY + dt.timedelta(days=1)
    rows = [
        (10.0, 20.0, DAY, None, 5.0, None), (10.0, 20.0, later, None, None, None),
        (10.1, 20.0, DAY, None, 9.0, 1.0),  # nearest, but without a maximum
        (10.0, 20.3, DAY, 30.0, 9.0, 2.0), (9.7, 20.0, DAY, 31.0, 9.0, 2.0), (12.0, 20.0, later, 40.0, 9.0, 2.0), (95.0, 20.0, DAY, 1.0, 1.0, 1.0),
    ]
    weather = spark.createDataFrame(rows, "requested_latitude double, requested_longitude double, weather_date date, max_temperature double, min_temperature double, rainfall double")
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in gaps.filled_days(gaps.place_days(weather)).collect()}
    assert len(got) == 6
    assert got[10.0, 20.0, DAY] == (30.0, 5.0, 1.0, ["max_temperature", "rainfall"])
    assert got[10.1, 20.0, DAY] == (30.0, 9.0, 1.0, ["max_temperature"]) and got[10.0, 20.0, later] == (None, None, None, [])
