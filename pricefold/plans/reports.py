"""Price analytics over the current version of each price row.

All reports start from ``latest_price_rows`` (one typed row per row id) and
are aggregations or windows over it.  Windows always run on data already
reduced to one row per series and day, so a window partition holds at most a
series' trading days, never a hot key's raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.functions.cleanse import type_prices
from pricefold.functions.text import file_date_from_name, normalized_name, utc_date
from pricefold.plans import inputs

MARKET = ["state_name", "market_name"]


def _nonnull(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _modal() -> F.Column:
    return F.col("modal_price").cast("double")


def daily_summary(rows: DataFrame) -> DataFrame:
    """Per (pricing day, product): quotes, price range, mean modal price and arrivals."""
    return _nonnull(rows, "date_of_pricing", "product_name").groupBy("date_of_pricing", "product_name").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("minimum_price").alias("min_price"),
        F.max("maximum_price").alias("max_price"),
        F.avg(_modal()).alias("avg_modal_price"),
        F.sum("arrival_in_tonnes").alias("total_arrival"),
    )


def daily_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's prices and arrivals across all markets for each trading day."""
    return daily_summary(inputs.latest_prices(spark, folder))


def monthly_market_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly modal price level of each product in each market."""
    rows = _nonnull(inputs.latest_prices(spark, folder), "date_of_pricing", *MARKET, "product_name")
    return rows.groupBy(*MARKET, "product_name", F.trunc("date_of_pricing", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg(_modal()).alias("avg_modal_price"),
        F.min("modal_price").alias("min_modal_price"),
        F.max("modal_price").alias("max_modal_price"),
    )


def arrivals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals by state and product group with state subtotals and a grand total."""
    rows = inputs.latest_prices(spark, folder)
    return rows.rollup("state_name", "productgroup_name").agg(
        (F.grouping("state_name") + F.grouping("productgroup_name")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("quotes"),
        F.sum("arrival_in_tonnes").alias("total_arrival"),
    ).select("level", "state_name", "productgroup_name", "quotes", "total_arrival")


def top_markets_by_arrival(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` markets with the largest total arrivals of each product."""
    rows = _nonnull(inputs.latest_prices(spark, folder), "product_name", *MARKET, "arrival_in_tonnes")
    totals = rows.groupBy("product_name", *MARKET).agg(F.sum("arrival_in_tonnes").alias("total_arrival"))
    w = Window.partitionBy("product_name").orderBy(F.desc("total_arrival"), "state_name", "market_name")
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("product_name", "rank", *MARKET, "total_arrival"))


def _series_days(rows: DataFrame, series: list[str]) -> DataFrame:
    """Per series and day: the mean of the day's non-null modal prices (days without one left out)."""
    priced = rows.where(F.col("date_of_pricing").isNotNull() & F.col("modal_price").isNotNull())
    return priced.groupBy(*series, "date_of_pricing").agg(F.avg(_modal()).alias("day_modal"))


def price_change_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' daily modal price against its previous quoted day."""
    series = ["state_name", "market_name", "product_name", "variety"]
    rows = _nonnull(inputs.latest_prices(spark, folder), "state_name", "market_name", "product_name")
    days = _series_days(rows, series)
    w = Window.partitionBy(*series).orderBy("date_of_pricing")
    prev = F.lag(F.struct("date_of_pricing", "day_modal")).over(w)
    out = days.withColumn("_prev", prev).select(
        *series, "date_of_pricing", "day_modal",
        F.col("_prev.date_of_pricing").alias("prev_date"), F.col("_prev.day_modal").alias("prev_modal"),
    )
    change = F.col("day_modal") - F.col("prev_modal")
    return out.withColumn("change", change).withColumn(
        "pct_change", F.when(F.col("prev_modal") != 0, change / F.col("prev_modal")))


def modal_price_moving_average(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day average of each product's daily modal price in each market."""
    group = ["state_name", "market_name", "product_name"]
    rows = _nonnull(inputs.latest_prices(spark, folder), *group)
    daily = _series_days(rows, group).withColumn("_day", F.unix_date("date_of_pricing"))
    w = Window.partitionBy(*group).orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        *group, "date_of_pricing", "day_modal",
        F.avg("day_modal").over(w).alias("ma_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def market_price_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Markets quoting a product on a day, ranked from most to least expensive."""
    rows = _nonnull(inputs.latest_prices(spark, folder), "date_of_pricing", "product_name", *MARKET,
                    "modal_price")
    per_market = rows.groupBy("date_of_pricing", "product_name", *MARKET).agg(F.avg(_modal()).alias("day_modal"))
    group = Window.partitionBy("date_of_pricing", "product_name")
    return per_market.select(
        "date_of_pricing", "product_name", *MARKET, "day_modal",
        F.dense_rank().over(group.orderBy(F.desc("day_modal"))).alias("price_rank"),
        F.count(F.lit(1)).over(group).alias("markets_quoting"),
    )


def price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each product's modal price within each market over the whole period."""
    group = ["state_name", "market_name", "product_name"]
    rows = _nonnull(inputs.latest_prices(spark, folder), *group, "modal_price")
    stats = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(_modal()).alias("mean_modal"),
        F.stddev_samp(_modal()).alias("stddev_modal"))
    return stats.where(F.col("n") >= 2).withColumn(
        "cv", F.when(F.col("mean_modal") != 0, F.col("stddev_modal") / F.col("mean_modal")))


def market_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per market: rows, trading days, products, first and last day."""
    rows = _nonnull(inputs.latest_prices(spark, folder), *MARKET)
    return rows.groupBy(*MARKET).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("date_of_pricing").alias("trading_days"),
        F.count_distinct("product_name").alias("products"),
        F.min("date_of_pricing").alias("first_date"),
        F.max("date_of_pricing").alias("last_date"),
    )


def price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Mean relative spread (max - min) / modal of each product per month."""
    rows = _nonnull(inputs.latest_prices(spark, folder), "product_name", "date_of_pricing", "minimum_price",
                    "maximum_price", "modal_price").where(F.col("modal_price") > 0)
    ratio = (F.col("maximum_price") - F.col("minimum_price")).cast("double") / _modal()
    return rows.groupBy("product_name", F.trunc("date_of_pricing", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(ratio).alias("avg_spread_ratio"))


def product_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's monthly mean modal price relative to its mean over the whole period."""
    rows = _nonnull(inputs.latest_prices(spark, folder), "product_name", "date_of_pricing", "modal_price")
    monthly = rows.groupBy("product_name", F.trunc("date_of_pricing", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_modal()).alias("_sum"))
    product = Window.partitionBy("product_name")
    period = F.sum("_sum").over(product) / F.sum("rows").over(product)
    return monthly.select(
        "product_name", "month", "rows", (F.col("_sum") / F.col("rows")).alias("month_avg"),
        period.alias("period_avg"),
    ).withColumn("seasonal_index", F.when(F.col("period_avg") != 0, F.col("month_avg") / F.col("period_avg")))


def price_inconsistencies(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows whose minimum, maximum and modal prices contradict each other."""
    rows = _nonnull(inputs.latest_prices(spark, folder), "minimum_price", "maximum_price", "modal_price")
    lo, hi, mode = F.col("minimum_price"), F.col("maximum_price"), F.col("modal_price")
    issues = F.array_compact(F.array(
        F.when(lo > hi, F.lit("min_above_max")),
        F.when(mode < lo, F.lit("modal_below_min")),
        F.when(mode > hi, F.lit("modal_above_max")),
    ))
    return rows.select("row_id", "date_of_pricing", "market_name", "product_name", "minimum_price",
                       "maximum_price", "modal_price", issues.alias("issues")).where(F.size("issues") > 0)


def product_group_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products reported under several groups, with when each group was used."""
    rows = _nonnull(inputs.latest_prices(spark, folder), "product_name", "productgroup_name")
    pairs = rows.groupBy("product_name", "productgroup_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date_of_pricing").alias("first_date"),
        F.max("date_of_pricing").alias("last_date"))
    groups = F.count(F.lit(1)).over(Window.partitionBy("product_name"))
    return pairs.withColumn("groups", groups).where(F.col("groups") >= 2)


def approx_markets_per_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct markets (HyperLogLog++) and exact quotes per pricing day."""
    rows = inputs.typed_loaded_prices(spark, folder).where(F.col("date_of_pricing").isNotNull())
    return rows.groupBy("date_of_pricing").agg(
        F.approx_count_distinct("market_name", rsd).alias("markets"), F.count(F.lit(1)).alias("quotes"))


def approx_price_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each product's modal price."""
    rows = _nonnull(inputs.latest_prices(spark, folder), "product_name", "modal_price")
    q = F.percentile_approx("modal_price", [0.5, 0.9], accuracy)
    return rows.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "product_name", "n", F.col("_q")[0].alias("median_modal"), F.col("_q")[1].alias("p90_modal"))


def market_reporting_gaps(spark: SparkSession, folder: str, min_missing_days: int = 1) -> DataFrame:
    """Runs of calendar days between two trading days of a market on which it quoted nothing.

    Feeds that stop reporting show up as long gaps; the window runs over each
    market's distinct trading days, so it never holds more than a calendar of rows.
    """
    rows = _nonnull(inputs.latest_prices(spark, folder), *MARKET, "date_of_pricing")
    days = rows.select(*MARKET, "date_of_pricing").distinct()
    prev = F.lag("date_of_pricing").over(Window.partitionBy(*MARKET).orderBy("date_of_pricing"))
    missing = F.datediff(F.col("date_of_pricing"), F.col("_prev")) - 1
    return (days.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
            .withColumn("missing_days", missing.cast("int")).where(F.col("missing_days") >= min_missing_days)
            .select(*MARKET, F.date_add("_prev", 1).alias("gap_start"), F.date_sub("date_of_pricing", 1).alias("gap_end"),
                    "missing_days"))


def file_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily source file: rows, repeats, distinct row ids and load times."""
    raw = inputs.price_feed(spark, folder)
    # Collapse identical rows first (map-side combine), then count per file.
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy("source_file_name").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("row_id").alias("distinct_row_ids"),
        F.min("source_file_load_date").alias("first_load"),
        F.max("source_file_load_date").alias("last_load"),
        F.sum(F.when(F.col("source_file_load_date").isNull(), F.col("_n")).otherwise(0)).alias("null_loads"),
    ).select("source_file_name", file_date_from_name(F.col("source_file_name")).alias("file_date"), "rows",
             "distinct_rows", "distinct_row_ids", "first_load", "last_load", "null_loads")


def late_files_report(spark: SparkSession, folder: str, late_days: int = 2) -> DataFrame:
    """Files that landed more than ``late_days`` after their date, or hold backdated rows."""
    raw = inputs.price_feed(spark, folder)
    typed = type_prices(raw, keep=["source_file_load_date", "source_file_name"])
    file_date = file_date_from_name(F.col("source_file_name"))
    per_file = typed.groupBy("source_file_name").agg(
        F.min("source_file_load_date").alias("first_load"),
        F.count(F.when(F.col("date_of_pricing") < file_date, 1)).alias("backdated_rows"),
    ).withColumn("file_date", file_date_from_name(F.col("source_file_name")))
    days_late = F.datediff(utc_date(F.col("first_load")), F.col("file_date")).cast("int")
    return (per_file.where(F.col("first_load").isNotNull()).withColumn("days_late", days_late)
            .where((F.col("days_late") > late_days) | (F.col("backdated_rows") > 0))
            .select("source_file_name", "file_date", "first_load", "days_late", "backdated_rows"))


def market_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Market names spelled several ways that differ only in case or white space."""
    names = inputs.price_feed(spark, folder).where(F.col("market_name").isNotNull())
    spellings = names.groupBy("market_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        spellings.groupBy(normalized_name(F.col("market_name")).alias("normalized_name"))
        .agg(F.array_sort(F.collect_list("market_name")).alias("variants"), F.sum("_n").alias("rows"))
        .where(F.size("variants") >= 2)
    )


def state_price_index(spark: SparkSession, folder: str, base_month: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Monthly price level of each state for the products and quantities it traded in ``base_month`` (index 100).

    A month is compared with the base month only over the products that have a price in both, so a product that pauses
    doesn't move the index.
    """
    rows = _nonnull(inputs.latest_prices(spark, folder), "state_name", "product_name", "date_of_pricing")
    month = F.trunc("date_of_pricing", "month").alias("month")
    months = rows.groupBy("state_name", "product_name", month).agg(
        F.avg(_modal()).alias("price"), F.sum("arrival_in_tonnes").cast("double").alias("arrival"))
    # one row per month of a product in a state, so its base month is found without a join
    product = Window.partitionBy("state_name", "product_name")
    base = F.when(F.col("month") == F.lit(base_month), F.struct("price", F.col("arrival").alias("weight")))
    basket = months.withColumn("base", F.max(base).over(product)).where(
        (F.col("base.price") > 0) & (F.col("base.weight") > 0) & F.col("price").isNotNull())
    value = lambda price: F.sum(F.col(price) * F.col("base.weight"))
    return basket.groupBy("state_name", "month").agg(
        F.count(F.lit(1)).alias("products"), (100 * value("price") / value("base.price")).alias("price_index"))


# Reference SQL (DuckDB dialect) stating what each report returns; ``{latest}``
# is replaced by the current-rows query and ``{typed}`` by the typed rows.
DAILY_PRODUCT_PRICES_SQL = """
SELECT date_of_pricing, product_name, count(*) AS quotes, min(minimum_price) AS min_price,
       max(maximum_price) AS max_price, avg(CAST(modal_price AS DOUBLE)) AS avg_modal_price,
       CAST(sum(arrival_in_tonnes) AS DECIMAL(28,2)) AS total_arrival
FROM ({latest}) WHERE date_of_pricing IS NOT NULL AND product_name IS NOT NULL
GROUP BY ALL
"""

MONTHLY_MARKET_PRICES_SQL = """
SELECT state_name, market_name, product_name, CAST(date_trunc('month', date_of_pricing) AS DATE) AS month,
       count(*) AS quotes, avg(CAST(modal_price AS DOUBLE)) AS avg_modal_price,
       min(modal_price) AS min_modal_price, max(modal_price) AS max_modal_price
FROM ({latest})
WHERE date_of_pricing IS NOT NULL AND state_name IS NOT NULL AND market_name IS NOT NULL
  AND product_name IS NOT NULL
GROUP BY ALL
"""

ARRIVALS_ROLLUP_SQL = """
SELECT CAST(grouping(state_name) + grouping(productgroup_name) AS INTEGER) AS level, state_name,
       productgroup_name, count(*) AS quotes, CAST(sum(arrival_in_tonnes) AS DECIMAL(28,2)) AS total_arrival
FROM ({latest}) GROUP BY ROLLUP (state_name, productgroup_name)
"""

TOP_MARKETS_BY_ARRIVAL_SQL = """
SELECT product_name, CAST(rank AS INTEGER) AS rank, state_name, market_name, total_arrival FROM (
  SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY total_arrival DESC, state_name, market_name)
              AS rank
  FROM (
    SELECT product_name, state_name, market_name, CAST(sum(arrival_in_tonnes) AS DECIMAL(28,2)) AS total_arrival
    FROM ({latest})
    WHERE product_name IS NOT NULL AND state_name IS NOT NULL AND market_name IS NOT NULL
      AND arrival_in_tonnes IS NOT NULL
    GROUP BY ALL
  )
) WHERE rank <= 5
"""

PRICE_CHANGE_DAY_OVER_DAY_SQL = """
WITH d AS (
  SELECT state_name, market_name, product_name, variety, date_of_pricing,
         avg(CAST(modal_price AS DOUBLE)) AS day_modal
  FROM ({latest})
  WHERE state_name IS NOT NULL AND market_name IS NOT NULL AND product_name IS NOT NULL
    AND date_of_pricing IS NOT NULL AND modal_price IS NOT NULL
  GROUP BY ALL
), p AS (
  SELECT *, lag(date_of_pricing) OVER w AS prev_date, lag(day_modal) OVER w AS prev_modal FROM d
  WINDOW w AS (PARTITION BY state_name, market_name, product_name, variety ORDER BY date_of_pricing)
)
SELECT *, day_modal - prev_modal AS change,
       CASE WHEN prev_modal <> 0 THEN (day_modal - prev_modal) / prev_modal END AS pct_change
FROM p
"""

MODAL_PRICE_MOVING_AVERAGE_SQL = """
WITH d AS (
  SELECT state_name, market_name, product_name, date_of_pricing, avg(CAST(modal_price AS DOUBLE)) AS day_modal
  FROM ({latest})
  WHERE state_name IS NOT NULL AND market_name IS NOT NULL AND product_name IS NOT NULL
    AND date_of_pricing IS NOT NULL AND modal_price IS NOT NULL
  GROUP BY ALL
)
SELECT a.state_name, a.market_name, a.product_name, a.date_of_pricing, a.day_modal,
       avg(b.day_modal) AS ma_7d, CAST(count(*) AS INTEGER) AS days_in_window
FROM d a JOIN d b ON a.state_name = b.state_name AND a.market_name = b.market_name
  AND a.product_name = b.product_name AND b.date_of_pricing BETWEEN a.date_of_pricing - 6 AND a.date_of_pricing
GROUP BY a.state_name, a.market_name, a.product_name, a.date_of_pricing, a.day_modal
"""

MARKET_PRICE_RANK_SQL = """
WITH m AS (
  SELECT date_of_pricing, product_name, state_name, market_name, avg(CAST(modal_price AS DOUBLE)) AS day_modal
  FROM ({latest})
  WHERE date_of_pricing IS NOT NULL AND product_name IS NOT NULL AND state_name IS NOT NULL
    AND market_name IS NOT NULL AND modal_price IS NOT NULL
  GROUP BY ALL
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY date_of_pricing, product_name ORDER BY day_modal DESC)
               AS INTEGER) AS price_rank,
       count(*) OVER (PARTITION BY date_of_pricing, product_name) AS markets_quoting
FROM m
"""

PRICE_VOLATILITY_SQL = """
SELECT state_name, market_name, product_name, count(*) AS n, avg(CAST(modal_price AS DOUBLE)) AS mean_modal,
       stddev_samp(CAST(modal_price AS DOUBLE)) AS stddev_modal,
       CASE WHEN avg(CAST(modal_price AS DOUBLE)) <> 0
            THEN stddev_samp(CAST(modal_price AS DOUBLE)) / avg(CAST(modal_price AS DOUBLE)) END AS cv
FROM ({latest})
WHERE state_name IS NOT NULL AND market_name IS NOT NULL AND product_name IS NOT NULL AND modal_price IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

MARKET_ACTIVITY_SQL = """
SELECT state_name, market_name, count(*) AS quotes, count(DISTINCT date_of_pricing) AS trading_days,
       count(DISTINCT product_name) AS products, min(date_of_pricing) AS first_date,
       max(date_of_pricing) AS last_date
FROM ({latest}) WHERE state_name IS NOT NULL AND market_name IS NOT NULL GROUP BY ALL
"""

PRICE_SPREAD_SQL = """
SELECT product_name, CAST(date_trunc('month', date_of_pricing) AS DATE) AS month, count(*) AS n,
       avg(CAST(maximum_price - minimum_price AS DOUBLE) / CAST(modal_price AS DOUBLE)) AS avg_spread_ratio
FROM ({latest})
WHERE product_name IS NOT NULL AND date_of_pricing IS NOT NULL AND minimum_price IS NOT NULL
  AND maximum_price IS NOT NULL AND modal_price IS NOT NULL AND modal_price > 0
GROUP BY ALL
"""

PRODUCT_SEASONALITY_SQL = """
WITH r AS (
  SELECT product_name, CAST(date_trunc('month', date_of_pricing) AS DATE) AS month,
         CAST(modal_price AS DOUBLE) AS m
  FROM ({latest})
  WHERE product_name IS NOT NULL AND date_of_pricing IS NOT NULL AND modal_price IS NOT NULL
), p AS (SELECT product_name, avg(m) AS period_avg FROM r GROUP BY ALL)
SELECT r.product_name, month, count(*) AS rows, avg(m) AS month_avg, any_value(period_avg) AS period_avg,
       CASE WHEN any_value(period_avg) <> 0 THEN avg(m) / any_value(period_avg) END AS seasonal_index
FROM r JOIN p USING (product_name) GROUP BY r.product_name, month
"""

PRICE_INCONSISTENCIES_SQL = """
SELECT * FROM (
  SELECT row_id, date_of_pricing, market_name, product_name, minimum_price, maximum_price, modal_price,
         list_filter([CASE WHEN minimum_price > maximum_price THEN 'min_above_max' END,
                      CASE WHEN modal_price < minimum_price THEN 'modal_below_min' END,
                      CASE WHEN modal_price > maximum_price THEN 'modal_above_max' END], lambda x: x IS NOT NULL)
           AS issues
  FROM ({latest})
  WHERE minimum_price IS NOT NULL AND maximum_price IS NOT NULL AND modal_price IS NOT NULL
) WHERE len(issues) > 0
"""

PRODUCT_GROUP_CHANGES_SQL = """
SELECT * FROM (
  SELECT *, count(*) OVER (PARTITION BY product_name) AS groups FROM (
    SELECT product_name, productgroup_name, count(*) AS rows, min(date_of_pricing) AS first_date,
           max(date_of_pricing) AS last_date
    FROM ({latest}) WHERE product_name IS NOT NULL AND productgroup_name IS NOT NULL GROUP BY ALL
  )
) WHERE groups >= 2
"""

FILE_LOAD_REPORT_SQL = """
SELECT source_file_name,
       CAST(try_strptime(regexp_extract(source_file_name, '([0-9]{8})', 1), '%m%d%Y') AS DATE) AS file_date,
       count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM price_feed q WHERE q.source_file_name = f.source_file_name))
         AS distinct_rows,
       count(DISTINCT row_id) AS distinct_row_ids, min(source_file_load_date) AS first_load,
       max(source_file_load_date) AS last_load, count(*) FILTER (WHERE source_file_load_date IS NULL) AS null_loads
FROM price_feed f GROUP BY source_file_name
"""

LATE_FILES_REPORT_SQL = """
SELECT * FROM (
  SELECT source_file_name, any_value(file_date) AS file_date, min(source_file_load_date) AS first_load,
         CAST(CAST(timezone('UTC', min(source_file_load_date)) AS DATE) - any_value(file_date) AS INTEGER) AS days_late,
         count(*) FILTER (WHERE date_of_pricing < file_date) AS backdated_rows
  FROM (SELECT *, CAST(try_strptime(regexp_extract(source_file_name, '([0-9]{8})', 1), '%m%d%Y') AS DATE)
                    AS file_date FROM ({typed}))
  GROUP BY source_file_name
) WHERE first_load IS NOT NULL AND (days_late > 2 OR backdated_rows > 0)
"""

MARKET_REPORTING_GAPS_SQL = """
SELECT state_name, market_name, prev + 1 AS gap_start, date_of_pricing - 1 AS gap_end,
       CAST(date_of_pricing - prev - 1 AS INTEGER) AS missing_days
FROM (
  SELECT *, lag(date_of_pricing) OVER (PARTITION BY state_name, market_name ORDER BY date_of_pricing) AS prev
  FROM (SELECT DISTINCT state_name, market_name, date_of_pricing FROM ({latest})
        WHERE state_name IS NOT NULL AND market_name IS NOT NULL AND date_of_pricing IS NOT NULL)
) WHERE prev IS NOT NULL AND date_of_pricing - prev - 1 >= 1
"""

def normal_form_sql(name: str) -> str:
    return f"lower(regexp_replace(regexp_replace({name}, '\\s+', ' ', 'g'), '^ | $', '', 'g'))"


MARKET_NAME_VARIANTS_SQL = f"""
SELECT normalized_name, list_sort(list(market_name)) AS variants, sum(n) AS rows FROM (
  SELECT {normal_form_sql('market_name')} AS normalized_name, market_name, count(*) AS n
  FROM price_feed WHERE market_name IS NOT NULL GROUP BY market_name
) GROUP BY normalized_name HAVING count(*) >= 2
"""

STATE_PRICE_INDEX_SQL = """
WITH m AS (
  SELECT state_name, product_name, CAST(date_trunc('month', date_of_pricing) AS DATE) AS month,
         avg(CAST(modal_price AS DOUBLE)) AS price, CAST(sum(arrival_in_tonnes) AS DOUBLE) AS arrival
  FROM ({latest}) WHERE state_name IS NOT NULL AND product_name IS NOT NULL AND date_of_pricing IS NOT NULL GROUP BY ALL
)
SELECT m.state_name, m.month, count(*) AS products,
       100 * sum(m.price * b.arrival) / sum(b.price * b.arrival) AS price_index
FROM m JOIN m b ON m.state_name = b.state_name AND m.product_name = b.product_name
WHERE b.month = DATE '2023-01-01' AND b.price > 0 AND b.arrival > 0 AND m.price IS NOT NULL
GROUP BY ALL
"""
