"""Further reports from the same tables: retention, returns, baskets and the history of dimension values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, dimensions, history, restatements, retention, returns
from tillroll.operators.star import sales_time_join
from tillroll.plans.loading import raw_lines, stored_clean_lines
from tillroll.sources.tables import read_star


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return retention.customer_cohorts(sales_time_join(read_star(spark, folder)))


def invoice_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return retention.invoice_cancellations(raw_lines(spark, folder))


def resent_lines(spark: SparkSession, folder: str) -> DataFrame:
    return retention.resent_lines(raw_lines(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return retention.duplicate_lines(raw_lines(spark, folder))


def trace_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The purchases that returned units reverse, so that a return can be charged to the month of sale."""
    return returns.trace_returns(raw_lines(spark, folder))


def basket_rules(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Products, by their current description, that are often on the same invoice."""
    clean = stored_clean_lines(spark, folder)
    names = dimensions.build_product_dim(clean).select(F.col("product_id").alias("StockCode"),
                                                       F.col("description").alias("product"))
    sold = clean.select(F.col("InvoiceNo").alias("basket"), "StockCode").join(names, "StockCode")
    return baskets.basket_rules(sold, min_support)


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Countries of customers and descriptions of products over time, for reports as of the time of sale."""
    return history.dimension_history(stored_clean_lines(spark, folder))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """What each monthly report said about every month of sale, and how that changed since the report before."""
    return restatements.sales_restatements(raw_lines(spark, folder))
