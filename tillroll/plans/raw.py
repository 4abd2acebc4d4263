"""Dashboard and RFM figures straight from raw invoice lines.

These jobs clean the raw lines, store them once under a fresh run folder, and
run the ordinary reports on the star built from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reporting
from tillroll.operators import segmentation as seg
from tillroll.operators.forecasting import OVERALL
from tillroll.operators.reporting import NO_FILTER, SalesFilter
from tillroll.operators.star import sales_time_join
from tillroll.plans.loading import built_star


def raw_lines_dashboard(spark: SparkSession, folder: str,
                        filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.headline_figures(reporting.filtered_sales(built_star(spark, folder), filters))


def raw_lines_top_products(spark: SparkSession, folder: str,
                           filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.top_products(reporting.filtered_sales(built_star(spark, folder), filters))


def rfm_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    rfm = seg.customer_rfm(sales_time_join(built_star(spark, folder)))
    return rfm.drop(*OVERALL)
