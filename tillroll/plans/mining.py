"""Segmentation and forecasting jobs over a stored star schema.

Both read only the fact and the time dimension (country jobs also the
customer and country dimensions), and ignore the dashboard filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecasting as fc
from tillroll.operators import demand, movement, recommendations, repurchase
from tillroll.operators import segmentation as seg
from tillroll.operators.star import customer_countries, sales_time_join
from tillroll.operators.star import sales_star_join as star_view
from tillroll.session import run_concurrently, run_folder
from tillroll.sources.tables import Star, read_star

COUNTRY = ("country_name",)


def dated_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales_time_join(read_star(spark, folder))


def country_dated_sales(star: Star) -> DataFrame:
    """Dated facts with the customer's country, as the sales view joins them."""
    return sales_time_join(star).join(customer_countries(star), "customer_id")


# Segmentation

def _drop_key(df: DataFrame) -> DataFrame:
    return df.drop(*fc.OVERALL)


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_key(seg.customer_totals(dated_sales(spark, folder)))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_key(seg.customer_rfm(dated_sales(spark, folder)))


def rfm_standardize(spark: SparkSession, folder: str) -> DataFrame:
    z = seg.rfm_standardize(seg.customer_rfm(dated_sales(spark, folder)))
    return z.select("customer_id", *seg.Z_FEATURES)


def clustered_customers(spark: SparkSession, folder: str, runs: int = 8, seed: int = 42) -> DataFrame:
    """Customer RFM rows with their cluster; fewer than four customers raise."""
    rfm = seg.customer_rfm(dated_sales(spark, folder))
    return _drop_key(seg.cluster_customers(rfm, runs=runs, seed=seed, require_k=True))


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clustered_customers(spark, folder).select("customer_id", "cluster")


SEGMENT_COLUMNS = ["customer_id", "total_spend", "purchase_frequency", "recency", "cluster"]


def run_segmentation(spark: SparkSession, folder: str, out: str, x_feature: str = "total_spend",
                     y_feature: str = "recency") -> DataFrame:
    """Segment the customers and write ``customers``, ``summary`` and ``points``.

    The labelled customers are stored first; the cluster summary and the
    scatter data are computed from the stored table as concurrent jobs.
    Returns the stored customers.
    """
    clustered_customers(spark, folder).write.parquet(f"{out}/customers")
    stored = spark.read.parquet(f"{out}/customers")
    run_concurrently(
        lambda: seg.cluster_summary(stored).coalesce(1).write.parquet(f"{out}/summary"),
        lambda: seg.cluster_points(stored, x_feature, y_feature).write.parquet(f"{out}/points"))
    return stored.select(*SEGMENT_COLUMNS)


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    return run_segmentation(spark, folder, run_folder(spark, "segment_customers"))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return seg.cluster_summary(clustered_customers(spark, folder))


def cluster_points(spark: SparkSession, folder: str, x_feature: str = "total_spend",
                   y_feature: str = "recency") -> DataFrame:
    return seg.cluster_points(clustered_customers(spark, folder), x_feature, y_feature)


def segment_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    rfm = seg.customer_rfm(country_dated_sales(read_star(spark, folder)), COUNTRY)
    return seg.cluster_customers(rfm, COUNTRY).select(
        "country_name", "customer_id", "recency", "purchase_frequency", "total_spend", "cluster")


def segment_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Customers' segments month by month, under the segmentation of all sales."""
    dated = dated_sales(spark, folder)
    return movement.segment_movement(dated, movement.fit_segments(dated))


def repurchase_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Who will buy again within 90 days, with a check against the latest 90 days."""
    return repurchase.repurchase_prediction(dated_sales(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each customer that it hasn't bought yet, with a check against the latest 90 days."""
    return recommendations.recommend_products(dated_sales(spark, folder))


# Forecasting

def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of every product for the next three months, with a low and a high estimate."""
    return demand.product_demand_forecast(dated_sales(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return fc.daily_sales(dated_sales(spark, folder))


def daily_sales_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return fc.daily_sales_ordered(dated_sales(spark, folder))


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_key(fc.monthly_rollup(dated_sales(spark, folder))).orderBy("month")


def stored_monthly(spark: SparkSession, folder: str, out: str,
                   groups: tuple[str, ...] = fc.OVERALL) -> DataFrame:
    """Aggregate the facts to monthly series once and store them under ``out``.

    Everything after this step (index, split, fit, forecast) reads the stored
    series, a few rows per month, instead of aggregating the facts again.
    """
    if groups == fc.OVERALL:
        dated = dated_sales(spark, folder)
    else:
        dated = star_view(read_star(spark, folder)).where(F.col("country_name").isNotNull())
    fc.monthly_rollup(dated, groups).coalesce(1).write.parquet(f"{out}/monthly")
    return spark.read.parquet(f"{out}/monthly")


def _indexed(spark: SparkSession, folder: str) -> DataFrame:
    monthly = stored_monthly(spark, folder, run_folder(spark, "monthly_series"))
    return fc.month_index(monthly)


def month_index(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_key(_indexed(spark, folder)).orderBy("month_index")


def _split(spark: SparkSession, folder: str) -> DataFrame:
    split = fc.holdout_split(_indexed(spark, folder), require_months=2)
    return split


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_key(fc.holdout_split(_indexed(spark, folder))).orderBy("month_index")


def trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_key(fc.trend_fit(_split(spark, folder)))


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    split = _split(spark, folder)
    return _drop_key(fc.predictions(split, fc.trend_fit(split))).orderBy("month_index")


def holdout_mse(spark: SparkSession, folder: str) -> DataFrame:
    split = _split(spark, folder)
    return _drop_key(fc.holdout_mse(fc.predictions(split, fc.trend_fit(split))))


def history_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    split = _split(spark, folder)
    return fc.history_and_forecast(split, fc.trend_fit(split))


def run_forecast(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Fit the trend and write ``forecast``, ``holdout_mse``, ``holdout_predictions``
    and ``history_and_forecast`` under ``out``; returns the stored forecast.

    The facts are aggregated once into the stored monthly series; the split,
    fit and outputs are small jobs over it, written concurrently.
    """
    split = fc.holdout_split(fc.month_index(stored_monthly(spark, folder, out)),
                             require_months=2)
    fit = fc.trend_fit(split)
    pred = fc.predictions(split, fit)
    outputs = {
        "forecast": _drop_key(fc.forecast(split, fit)),
        "holdout_mse": _drop_key(fc.holdout_mse(pred)),
        "holdout_predictions": _drop_key(pred),
        "history_and_forecast": fc.history_and_forecast(split, fit),
    }
    run_concurrently(*[lambda df=df, name=name: df.coalesce(1).write.parquet(f"{out}/{name}")
                       for name, df in outputs.items()])
    return spark.read.parquet(f"{out}/forecast").orderBy("month_index")


def forecast_sales(spark: SparkSession, folder: str) -> DataFrame:
    return run_forecast(spark, folder, run_folder(spark, "forecast_sales"))


def forecast_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """One forecast per country of the sales view (all four dimensions join)."""
    monthly = stored_monthly(spark, folder, run_folder(spark, "forecast_by_country"), COUNTRY)
    split = fc.holdout_split(fc.month_index(monthly, COUNTRY), COUNTRY)
    return (fc.forecast(split, fc.trend_fit(split, COUNTRY), COUNTRY)
              .orderBy("country_name", "month_index"))
