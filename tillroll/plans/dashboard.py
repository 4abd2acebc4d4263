"""Dashboard jobs over a stored star schema.

Each job takes ``(spark, folder)`` with the five star tables in ``folder``
and optional :class:`SalesFilter` values; ``None`` switches a filter off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, reporting, star as star_ops
from tillroll.operators.reporting import NO_FILTER, SalesFilter
from tillroll.plans.exports import export_filtered_csv
from tillroll.session import run_concurrently, run_folder
from tillroll.sources.tables import read_star


def _view(spark: SparkSession, folder: str, filters: SalesFilter) -> DataFrame:
    return reporting.filtered_sales(read_star(spark, folder), filters)


def sales_star_join(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.sales_star_join(read_star(spark, folder))


def sales_time_join(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.sales_time_join(read_star(spark, folder))


def star_orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.star_orphan_facts(read_star(spark, folder))


def filtered_sales(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    return _view(spark, folder, filters)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.date_bounds(_view(spark, folder, NO_FILTER))


def country_options(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    view = star_ops.sales_star_join(read_star(spark, folder), start_date, end_date)
    return reporting.country_options(view, start_date, end_date)


def product_options(spark: SparkSession, folder: str, start_date=None, end_date=None,
                    country: str | None = None) -> DataFrame:
    view = star_ops.sales_star_join(read_star(spark, folder), start_date, end_date)
    return reporting.product_options(view, start_date, end_date, country)


def run_dashboard(spark: SparkSession, folder: str, filters: SalesFilter, out: str) -> DataFrame:
    """Every output of the dashboard for one set of filters, written under ``out``.

    ``headline`` (total sales, customers, products), ``country_options`` and
    ``product_options`` (the cascading filter choices), ``top_products``,
    ``country_share``, ``monthly_sales`` and the CSV ``export`` of the
    filtered rows.  The star is joined once, for the date range that all
    outputs share, and cached while they are computed: the export reads it
    first (filling the cache), then the aggregates run as concurrent jobs over
    it.  Returns the headline row.
    """
    dated = star_ops.cached_sales_view(read_star(spark, folder), filters.start_date, filters.end_date)
    view = reporting.filter_sales(dated, filters)
    try:
        export_filtered_csv(view, f"{out}/export")
        outputs = {
            "headline": reporting.headline_figures(view),
            "top_products": reporting.top_products(view),
            "country_share": reporting.country_share(view),
            "monthly_sales": reporting.monthly_sales(view),
            "country_options": reporting.country_options(dated, filters.start_date, filters.end_date),
            "product_options": reporting.product_options(dated, filters.start_date, filters.end_date,
                                                         filters.country),
        }
        run_concurrently(*[lambda df=df, name=name: df.coalesce(1).write.parquet(f"{out}/{name}")
                           for name, df in outputs.items()])
    finally:
        dated.unpersist()
    return spark.read.parquet(f"{out}/headline")


def sales_dashboard(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    """Run the whole dashboard; returns the headline figures."""
    return run_dashboard(spark, folder, filters, run_folder(spark, "sales_dashboard"))


def kpi_total_sales(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.kpi_total_sales(_view(spark, folder, filters))


def kpi_customers(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.kpi_customers(_view(spark, folder, filters))


def kpi_products(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.kpi_products(_view(spark, folder, filters))


def sales_by_country(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.sales_by_country(_view(spark, folder, filters))


def country_share(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.country_share(_view(spark, folder, filters))


def monthly_sales(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.monthly_sales(_view(spark, folder, filters))


def units_by_product(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.units_by_product(_view(spark, folder, filters))


def top_products(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.top_products(_view(spark, folder, filters))


def kpis_by_country(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return reporting.kpis_by_country(_view(spark, folder, SalesFilter(start_date, end_date)))


def kpis_by_month(spark: SparkSession, folder: str, filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.kpis_by_month(_view(spark, folder, filters))


def monthly_sales_by_country(spark: SparkSession, folder: str,
                             filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.monthly_sales_by_country(_view(spark, folder, filters))


def top_products_by_country(spark: SparkSession, folder: str, start_date=None,
                            end_date=None) -> DataFrame:
    return reporting.top_products_by_country(_view(spark, folder, SalesFilter(start_date, end_date)))


def top_products_by_month(spark: SparkSession, folder: str,
                          filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.top_products_by_month(_view(spark, folder, filters))


def sales_rollup_year_month(spark: SparkSession, folder: str,
                            filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.sales_rollup_year_month(_view(spark, folder, filters))


def country_share_by_month(spark: SparkSession, folder: str,
                           filters: SalesFilter = NO_FILTER) -> DataFrame:
    return reporting.country_share_by_month(_view(spark, folder, filters))


def approx_customer_count(spark: SparkSession, folder: str,
                          filters: SalesFilter = NO_FILTER) -> DataFrame:
    return approx.approx_customer_count(_view(spark, folder, filters))


def approx_product_count(spark: SparkSession, folder: str,
                         filters: SalesFilter = NO_FILTER) -> DataFrame:
    return approx.approx_product_count(_view(spark, folder, filters))


def approx_monthly_customers(spark: SparkSession, folder: str,
                             filters: SalesFilter = NO_FILTER) -> DataFrame:
    return approx.approx_monthly_customers(_view(spark, folder, filters))


def approx_top_products(spark: SparkSession, folder: str,
                        filters: SalesFilter = NO_FILTER) -> DataFrame:
    return approx.approx_top_products(_view(spark, folder, filters))


def approx_price_quantiles(spark: SparkSession, folder: str,
                           filters: SalesFilter = NO_FILTER) -> DataFrame:
    return approx.approx_price_quantiles(_view(spark, folder, filters))
