"""Building the star schema from cleaned lines.

"Latest value wins" takes two aggregations: the latest date of each distinct
value of a key, which is a hash aggregation combined before the shuffle, and
over that much smaller table the maximum of ``(has_date, date, value)``.  A
customer or product with millions of lines costs one row per value and
partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import time_key
from tillroll.sources.tables import Star


def latest_value(value: str, date: str = "InvoiceDate") -> Column:
    """Aggregate: the non-null ``value`` on the latest ``date``.

    Lines without a date count only when no line has one; ties on the date
    go to the greatest value in binary order.  Null when every value is null.
    """
    v, d = F.col(value), F.col(date)
    candidate = F.struct(d.isNotNull().alias("dated"), d.alias("d"), v.alias("v"))
    return F.max(F.when(v.isNotNull(), candidate))["v"]


def latest_dates(lines: DataFrame, key: str, value: str, date: str = "InvoiceDate") -> DataFrame:
    """Each distinct ``(key, value)`` with its latest ``date``."""
    return lines.groupBy(key, value).agg(F.max(date).alias(date))


def build_time_dim(clean: DataFrame, date: str = "InvoiceDate") -> DataFrame:
    """One row per distinct invoice date: ``yyyyMMdd`` key, date, year, month."""
    d = F.col("invoice_date")
    return (clean.select(F.col(date).alias("invoice_date"))
                 .where(d.isNotNull()).distinct()
                 .select(time_key(d).alias("time_key"), d,
                         F.year(d).cast("int").alias("year"),
                         F.month(d).cast("int").alias("month")))


def build_country_dim(clean: DataFrame, country: str = "Country") -> DataFrame:
    """One row per distinct country text, numbered by binary sort order.

    The window runs over the distinct names only (a few hundred at most), so
    its single partition holds the country list, never the lines.
    """
    names = clean.select(F.col(country).alias("country_name")).where(
        F.col("country_name").isNotNull()).distinct()
    return names.select(F.row_number().over(Window.orderBy("country_name")).cast("int")
                        .alias("country_id"), "country_name")


def build_customer_dim(clean: DataFrame, country_dim: DataFrame | None = None,
                       customer: str = "CustomerID", country: str = "Country",
                       date: str = "InvoiceDate") -> DataFrame:
    """One row per customer with the id of the country of its latest purchase."""
    if country_dim is None:
        country_dim = build_country_dim(clean, country)
    latest = (latest_dates(clean, customer, country, date).groupBy(F.col(customer).alias("customer_id"))
                   .agg(latest_value(country, date).alias("country_name")))
    return (latest.join(country_dim, "country_name", "left")
                  .select("customer_id", F.col("country_id").cast("int")))


def build_product_dim(clean: DataFrame, code: str = "StockCode",
                      description: str = "Description", date: str = "InvoiceDate") -> DataFrame:
    """One row per stock code with its latest description."""
    return (latest_dates(clean, code, description, date).groupBy(F.col(code).alias("product_id"))
                 .agg(latest_value(description, date).alias("description"))
                 .where(F.col("product_id").isNotNull()))


def build_sales_fact(clean: DataFrame, id_column: str = "line_id") -> DataFrame:
    """One fact row per cleaned line, keyed to the dimensions.

    ``sales_id`` is the line's stable id from the scan (see
    :func:`tillroll.sources.tables.line_id`), so repeated lines stay distinct
    facts without a shuffle.
    """
    return clean.select(
        F.col(id_column).alias("sales_id"),
        time_key("InvoiceDate").alias("time_key"),
        F.col("CustomerID").alias("customer_id"),
        F.col("StockCode").alias("product_id"),
        F.col("Quantity").alias("quantity"),
        F.col("TotalPrice").cast("decimal(18,3)").alias("total_price"),
    )


def build_star(clean: DataFrame, id_column: str = "line_id") -> Star:
    """The fact and the four dimensions of the cleaned lines."""
    country_dim = build_country_dim(clean)
    return Star(
        sales_fact=build_sales_fact(clean, id_column),
        time_dim=build_time_dim(clean),
        customer_dim=build_customer_dim(clean, country_dim),
        country_dim=country_dim,
        product_dim=build_product_dim(clean),
    )


def dimension_conflicts(clean: DataFrame) -> DataFrame:
    """Customers seen in several countries and codes seen with several descriptions.

    One row per ``(kind, code)`` with two or more distinct non-null values,
    their count and the value that wins under the latest-value rule.
    """
    def conflicts(kind: str, key: str, value: str) -> DataFrame:
        return (latest_dates(clean, key, value).groupBy(F.col(key).cast("string").alias("code"))
                     .agg(F.count_distinct(value).alias("n_values"),
                          latest_value(value).alias("winner"))
                     .where(F.col("n_values") >= 2)
                     .select(F.lit(kind).alias("kind"), "code", "n_values", "winner"))

    return conflicts("customer", "CustomerID", "Country").unionByName(
        conflicts("product", "StockCode", "Description"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once; empty for a valid dimension."""
    return df.groupBy(key).count().where(F.col("count") > 1)


DIMENSION_KEYS = {"time_dim": "time_key", "customer_dim": "customer_id",
                  "country_dim": "country_id", "product_dim": "product_id"}


def assert_one_row_per_key(star: Star) -> None:
    """Raise if any dimension holds a key twice (one job checks all four)."""
    found = None
    for name, key in DIMENSION_KEYS.items():
        dup = duplicate_keys(getattr(star, name), key).select(
            F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key"))
        found = dup if found is None else found.unionByName(dup)
    row = found.limit(1).first()
    if row is not None:
        raise ValueError(f"{row['dimension']} has key {row['key']} on more than one row")
