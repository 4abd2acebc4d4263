"""Monthly revenue series, seeded holdout split, linear trend and forecast.

Every step is written for a set of independent series keyed by ``groups``
(a constant ``series_key`` for the overall series, ``country_name`` for one
series per country), so every join below is an equi-join on the series key.  The series themselves are tiny (one row per month), so their
windows are cheap; the only work that grows with the data is the daily
aggregation of the facts, which is an ordinary partial-plus-final aggregate.

The seeded split depends only on each series' length ``n``.  The distinct
lengths (at most the number of months) are fetched to the driver, their test
positions are drawn there, and the result is joined back as a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import money_total, month_label
from tillroll.functions.holdout import holdout_positions

HORIZON = 12

# Key column of the single overall series.
OVERALL = ("series_key",)


def daily_sales(dated: DataFrame) -> DataFrame:
    """Revenue per invoice date (a null date forms its own group)."""
    return dated.groupBy("invoice_date").agg(money_total("total_price").alias("total_price"))


def daily_sales_ordered(dated: DataFrame) -> DataFrame:
    return daily_sales(dated).orderBy(F.col("invoice_date").asc_nulls_last())


def monthly_rollup(dated: DataFrame, groups: tuple[str, ...] = OVERALL) -> DataFrame:
    """Revenue per ``yyyy-MM`` month (and group) as double; empty months absent.

    Days are summed exactly as decimals first and converted to double once
    per month, so the result does not depend on the order of the lines.
    """
    if groups == OVERALL:
        dated = dated.withColumn(OVERALL[0], F.lit(0))
    days = (dated.where(F.col("invoice_date").isNotNull())
                 .groupBy(*groups, "invoice_date")
                 .agg(money_total("total_price").alias("total_price")))
    return (days.groupBy(*groups, month_label("invoice_date").alias("month"))
                .agg(F.sum("total_price").cast("double").alias("sales")))


def month_index(monthly: DataFrame, groups: tuple[str, ...] = OVERALL) -> DataFrame:
    """Number each series' months 1..n in time order; gaps leave no holes."""
    w = Window.partitionBy(*groups).orderBy("month")
    return monthly.withColumn("month_index", F.row_number().over(w).cast("long"))


def _series_lengths(indexed: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    return indexed.groupBy(*groups).agg(F.max("month_index").alias("n"))


def holdout_split(indexed: DataFrame, groups: tuple[str, ...] = OVERALL, test_size: float = 0.2,
                  seed: int = 42, require_months: int = 0) -> DataFrame:
    """Flag the seeded, shuffled 20 percent of each series' months as test.

    With ``require_months``, a series shorter than that raises ``ValueError``
    (an empty input counts as a series of length 0).
    """
    lengths = _series_lengths(indexed, groups)
    distinct_n = sorted(r["n"] for r in lengths.select("n").distinct().collect())
    if require_months and (not distinct_n or distinct_n[0] < require_months):
        shortest = distinct_n[0] if distinct_n else 0
        raise ValueError(f"a trend needs at least {require_months} months of sales, got {shortest}")
    spark = indexed.sparkSession
    schema = T.StructType([T.StructField("n", T.LongType(), False),
                           T.StructField("month_index", T.LongType(), False)])
    tests = spark.createDataFrame(
        [(n, p) for n in distinct_n for p in holdout_positions(n, test_size, seed)], schema)
    flagged = indexed.join(F.broadcast(lengths), list(groups), "inner")
    return (flagged.join(F.broadcast(tests.withColumn("is_test", F.lit(True))),
                         ["n", "month_index"], "left")
                   .select(*groups, "month", "sales", "month_index",
                           F.coalesce("is_test", F.lit(False)).alias("is_test")))


def trend_fit(split: DataFrame, groups: tuple[str, ...] = OVERALL) -> DataFrame:
    """Least-squares line ``sales = intercept + slope * month_index`` per series.

    Fitted on the training months only.  One training month gives a flat line
    through it.  Series with fewer than two months in total are dropped.
    """
    lengths = split.groupBy(*groups).agg(F.count(F.lit(1)).alias("_months"))
    train = split.where(~F.col("is_test"))
    x, y = F.col("month_index").cast("double"), F.col("sales")
    fit = train.groupBy(*groups).agg(
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_intercept"),
        F.avg(y).alias("_mean"), F.count(F.lit(1)).alias("train_months"))
    single = F.col("train_months") == 1
    fitted = fit.select(
        *groups,
        F.when(single, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(single, F.col("_mean")).otherwise(F.col("_intercept")).alias("intercept"),
        "train_months")
    long_enough = lengths.where(F.col("_months") >= 2)
    return fitted.join(F.broadcast(long_enough), list(groups), "left_semi")


def predictions(split: DataFrame, fit: DataFrame, groups: tuple[str, ...] = OVERALL) -> DataFrame:
    """Actual and predicted sales of each test month."""
    test = split.where(F.col("is_test"))
    return test.join(F.broadcast(fit), list(groups)).select(
        *groups, "month_index", F.col("sales").alias("actual"),
        (F.col("intercept") + F.col("slope") * F.col("month_index")).alias("predicted"))


def holdout_mse(pred: DataFrame, groups: tuple[str, ...] = OVERALL) -> DataFrame:
    return pred.groupBy(*groups).agg(
        F.avg(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("mse"),
        F.count(F.lit(1)).alias("test_months"))


def forecast(split: DataFrame, fit: DataFrame, groups: tuple[str, ...] = OVERALL,
             horizon: int = HORIZON) -> DataFrame:
    """Month indices n+1..n+horizon of each series with the fitted line's value."""
    lengths = _series_lengths(split, groups)
    ahead = lengths.join(F.broadcast(fit), list(groups)).select(*groups, "slope", "intercept", F.explode(
        F.sequence(F.col("n") + 1, F.col("n") + horizon)).alias("month_index"))
    return ahead.select(*groups, F.col("month_index").cast("long"),
                        (F.col("intercept") + F.col("slope") * F.col("month_index"))
                        .alias("forecast_sales"))


def history_and_forecast(split: DataFrame, fit: DataFrame, groups: tuple[str, ...] = OVERALL,
                         horizon: int = HORIZON) -> DataFrame:
    history = split.select(F.lit("history").alias("series"), "month_index", "sales")
    ahead = forecast(split, fit, groups, horizon).select(
        F.lit("forecast").alias("series"), "month_index", F.col("forecast_sales").alias("sales"))
    return history.unionByName(ahead).orderBy("month_index")

