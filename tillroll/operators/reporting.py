"""Dashboard reports over the denormalised sales view.

The filters are plain predicates, so Catalyst pushes the country and product
tests into the dimension scans and the date test into the time scan.  Every
report is one aggregation (partial aggregation before the shuffle, final after
it) whose output is bounded by the number of groups it reports: countries,
months or product descriptions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import money_display, money_total, month_label, safe_ratio
from tillroll.operators.star import _as_date, sales_star_join
from tillroll.sources.tables import Star

TOP_N = 10


@dataclass(frozen=True)
class SalesFilter:
    """Dashboard filters; ``None`` switches a filter off.

    The date range applies only when both ends are set and includes both
    whole days.  Country and product match the text exactly.
    """

    start_date: object = None
    end_date: object = None
    country: str | None = None
    product: str | None = None

    @property
    def has_dates(self) -> bool:
        return self.start_date is not None and self.end_date is not None


NO_FILTER = SalesFilter()


def filter_date_range(view: DataFrame, start_date=None, end_date=None,
                      column: str = "invoice_date") -> DataFrame:
    start, end = _as_date(start_date), _as_date(end_date)
    if start is None or end is None:
        return view
    return view.where(F.col(column).between(F.lit(start), F.lit(end)))


def filter_country(view: DataFrame, country: str | None) -> DataFrame:
    return view if country is None else view.where(F.col("country_name") == F.lit(country))


def filter_product(view: DataFrame, product: str | None) -> DataFrame:
    return view if product is None else view.where(F.col("description") == F.lit(product))


def filter_sales(view: DataFrame, filters: SalesFilter = NO_FILTER) -> DataFrame:
    """Apply the date, country and product filters in turn."""
    view = filter_date_range(view, filters.start_date, filters.end_date)
    view = filter_country(view, filters.country)
    return filter_product(view, filters.product)


def filtered_sales(star: Star, filters: SalesFilter = NO_FILTER) -> DataFrame:
    """The sales view of the star restricted by the dashboard filters."""
    view = sales_star_join(star, filters.start_date, filters.end_date)
    return filter_sales(view, filters)


def date_bounds(view: DataFrame) -> DataFrame:
    """First and last invoice date; both null on an empty view."""
    return view.agg(F.min("invoice_date").alias("min_date"),
                    F.max("invoice_date").alias("max_date"))


def country_options(view: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Distinct country names left after the date filter, sorted."""
    v = filter_date_range(view, start_date, end_date)
    return (v.select("country_name").where(F.col("country_name").isNotNull())
             .distinct().orderBy("country_name"))


def product_options(view: DataFrame, start_date=None, end_date=None,
                    country: str | None = None) -> DataFrame:
    """Distinct descriptions left after the date and country filters, sorted."""
    v = filter_country(filter_date_range(view, start_date, end_date), country)
    return (v.select("description").where(F.col("description").isNotNull())
             .distinct().orderBy("description"))


def headline_figures(view: DataFrame) -> DataFrame:
    """Total sales, distinct customers and distinct products in one pass."""
    return view.agg(money_total("total_price").alias("total_sales"),
                    F.count_distinct("customer_id").alias("customers"),
                    F.count_distinct("description").alias("products"))


def kpi_total_sales(view: DataFrame) -> DataFrame:
    total = view.agg(money_total("total_price").alias("total_sales"))
    return total.select("total_sales", money_display("total_sales").alias("display"))


def kpi_customers(view: DataFrame) -> DataFrame:
    return view.agg(F.count_distinct("customer_id").alias("customers"))


def kpi_products(view: DataFrame) -> DataFrame:
    return view.agg(F.count_distinct("description").alias("products"))


def sales_by_country(view: DataFrame) -> DataFrame:
    """Revenue per customer country, sorted by name."""
    return (view.where(F.col("country_name").isNotNull())
                .groupBy("country_name").agg(money_total("total_price").alias("total_price"))
                .orderBy("country_name"))


def country_share(view: DataFrame) -> DataFrame:
    """Revenue per country and its share of the filtered total.

    The window spans the per-country totals only (one row per country).
    """
    by_country = sales_by_country(view)
    total = F.sum("total_price").over(Window.partitionBy())
    return (by_country.withColumn("share", safe_ratio(F.col("total_price"), total))
                      .orderBy("country_name"))


def with_month(view: DataFrame) -> DataFrame:
    return view.withColumn("month", month_label("invoice_date"))


def monthly_sales(view: DataFrame) -> DataFrame:
    """Revenue per ``yyyy-MM`` month with sales, in month order."""
    return (view.where(F.col("invoice_date").isNotNull())
                .groupBy(month_label("invoice_date").alias("month"))
                .agg(money_total("total_price").alias("total_price"))
                .orderBy("month"))


def units_by_product(view: DataFrame) -> DataFrame:
    """Units sold per description; codes sharing a description merge."""
    return (view.where(F.col("description").isNotNull())
                .groupBy("description").agg(F.sum("quantity").alias("quantity")))


def _ranked(df: DataFrame, n: int) -> DataFrame:
    order = [F.col("quantity").desc(), F.col("description").asc()]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "description", "quantity").orderBy("rank")


def top_products(view: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` best sellers by units; ties go to the earlier description.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    partition keeps its own ``n`` best and only those reach the final merge.
    """
    return _ranked(units_by_product(view), n)


def top_products_by(view: DataFrame, group: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` best sellers within each value of ``group``.

    Units are summed per (group, description) first, so the ranking window
    sees one row per product of each group, never the lines themselves.
    """
    units = (view.where(F.col("description").isNotNull() & F.col(group).isNotNull())
                 .groupBy(group, "description").agg(F.sum("quantity").alias("quantity")))
    w = Window.partitionBy(group).orderBy(F.col("quantity").desc(), F.col("description").asc())
    return (units.withColumn("rank", F.row_number().over(w).cast("int"))
                 .where(F.col("rank") <= n)
                 .select(group, "rank", "description", "quantity")
                 .orderBy(group, "rank"))


def top_products_by_country(view: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_products_by(view, "country_name", n)


def top_products_by_month(view: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_products_by(with_month(view.where(F.col("invoice_date").isNotNull())), "month", n)


def kpis_by_country(view: DataFrame) -> DataFrame:
    """The three headline figures for every country in one aggregation."""
    return (view.where(F.col("country_name").isNotNull())
                .groupBy("country_name")
                .agg(money_total("total_price").alias("total_sales"),
                     F.count_distinct("customer_id").alias("customers"),
                     F.count_distinct("description").alias("products"))
                .orderBy("country_name"))


def kpis_by_month(view: DataFrame) -> DataFrame:
    """The three headline figures for every month; counts are per month."""
    return (view.where(F.col("invoice_date").isNotNull())
                .groupBy(month_label("invoice_date").alias("month"))
                .agg(money_total("total_price").alias("total_sales"),
                     F.count_distinct("customer_id").alias("customers"),
                     F.count_distinct("description").alias("products"))
                .orderBy("month"))


def monthly_sales_by_country(view: DataFrame) -> DataFrame:
    return (view.where(F.col("country_name").isNotNull() & F.col("invoice_date").isNotNull())
                .groupBy("country_name", month_label("invoice_date").alias("month"))
                .agg(money_total("total_price").alias("total_price"))
                .orderBy("country_name", "month"))


def country_share_by_month(view: DataFrame) -> DataFrame:
    """Each country's share of its month's revenue (window over monthly totals)."""
    cells = monthly_sales_by_country(view)
    month_total = F.sum("total_price").over(Window.partitionBy("month"))
    return (cells.withColumn("share", safe_ratio(F.col("total_price"), month_total))
                 .orderBy("country_name", "month"))


def _money(c) -> "F.Column":
    return F.coalesce(c, F.lit(0)).cast("decimal(28,3)")


def sales_rollup_year_month(view: DataFrame) -> DataFrame:
    """Revenue by (year, month), yearly subtotals and a grand total.

    The lines are aggregated once to (year, month); subtotals and the total
    are re-aggregated from those few rows; the three branches share one
    shuffle of the lines.  The total comes from a global aggregate, so it is
    present (as 0) even on an empty view.
    """
    cells = (view.groupBy("year", "month")
                 .agg(F.sum("total_price").alias("total_price"))
                 .where(F.col("year").isNotNull() & F.col("month").isNotNull()))
    months = cells.select(F.lit("month").alias("level"), "year", "month",
                          _money(F.col("total_price")).alias("total_price"))
    years = (cells.groupBy("year")
                  .agg(_money(F.sum("total_price")).alias("total_price"))
                  .select(F.lit("year").alias("level"), "year",
                          F.lit(None).cast("int").alias("month"), "total_price"))
    total = cells.agg(_money(F.sum("total_price")).alias("total_price")).select(
        F.lit("total").alias("level"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"), "total_price")
    return (months.unionByName(years).unionByName(total)
                  .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def filtered_export_rows(view: DataFrame) -> DataFrame:
    """The filtered rows as exported: ``month`` becomes the ``yyyy-MM`` label."""
    return view.select("sales_id", "quantity", "total_price", "invoice_date", "year",
                       month_label("invoice_date").alias("month"), "customer_id",
                       "country_name", "description")
