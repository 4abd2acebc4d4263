"""Joins over the sales star schema.

All joins are inner equi-joins.  No join carries a broadcast hint: Spark's
size-checked automatic broadcast (and, with adaptive execution, the runtime
sizes) chooses a broadcast hash join for the small dimensions and a
shuffled join with skew splitting when a dimension outgrows the threshold.

A date range is also turned into a ``time_key`` range on the fact itself;
because keys are ``yyyyMMdd`` integers, the range reaches the fact's Parquet
scan as a pushed filter and skips row groups, which the join alone could not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import SALES_VIEW_COLUMNS
from tillroll.sources.tables import Star


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def key_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def fact_in_dates(fact: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Facts whose ``time_key`` lies in the inclusive date range (both ends set)."""
    start, end = _as_date(start_date), _as_date(end_date)
    if start is None or end is None:
        return fact
    return fact.where(F.col("time_key").between(key_of(start), key_of(end)))


def customer_countries(star: Star) -> DataFrame:
    """Customer to country name; a customer listed twice keeps both rows."""
    return star.customer_dim.join(star.country_dim, "country_id")


def sales_star_join(star: Star, start_date=None, end_date=None) -> DataFrame:
    """The denormalised sales view: each fact with date, country and product.

    Facts with a null or unknown key drop out; a key repeated in a dimension
    repeats the fact, exactly as the inner joins define.
    """
    fact = fact_in_dates(star.sales_fact, start_date, end_date)
    return (fact.join(star.time_dim, "time_key")
                .join(customer_countries(star), "customer_id")
                .join(star.product_dim, "product_id")
                .select(*SALES_VIEW_COLUMNS))


def cached_sales_view(star: Star, start_date=None, end_date=None) -> DataFrame:
    """The sales view, persisted for repeated dashboard queries; ``unpersist`` when done.

    Opt-in: filters applied after caching no longer reach the source scans,
    so cache only a view that many queries share (for example one date range
    explored with several country and product choices).
    """
    return sales_star_join(star, start_date, end_date).persist()


def sales_time_join(star: Star) -> DataFrame:
    """Each fact with its invoice date; other dimensions are not consulted."""
    return (star.sales_fact.join(star.time_dim, "time_key")
                .select("sales_id", "customer_id", "product_id", "quantity",
                        "total_price", "invoice_date"))


def _missing(label: str, failed: Column) -> Column:
    return F.when(failed, F.lit(label))


def star_orphan_facts(star: Star) -> DataFrame:
    """Facts that the sales view loses, with the links that fail.

    Each link is checked with a left join against the distinct keys of its
    dimension, so a key listed twice in a dimension cannot duplicate a fact.
    """
    fact = star.sales_fact
    times = star.time_dim.select("time_key", F.lit(True).alias("_has_time")).distinct()
    countries = star.country_dim.select("country_id").distinct()
    custs = (star.customer_dim.join(countries.withColumn("_ok", F.lit(True)), "country_id", "left")
                 .groupBy("customer_id")
                 .agg(F.lit(True).alias("_has_customer"),
                      F.max(F.coalesce("_ok", F.lit(False))).alias("_has_country")))
    prods = star.product_dim.select("product_id", F.lit(True).alias("_has_product")).distinct()
    checked = (fact.join(times, "time_key", "left")
                   .join(custs, "customer_id", "left")
                   .join(prods, "product_id", "left"))
    no_time = F.col("_has_time").isNull()
    no_customer = F.col("_has_customer").isNull()
    no_country = F.col("_has_customer").isNotNull() & ~F.col("_has_country")
    no_product = F.col("_has_product").isNull()
    missing = F.filter(F.array(_missing("time", no_time), _missing("customer", no_customer),
                               _missing("country", no_country), _missing("product", no_product)),
                       lambda x: x.isNotNull())
    return (checked.where(no_time | no_customer | no_country | no_product)
                   .select("sales_id", "time_key", "customer_id", "product_id",
                           missing.alias("missing")))
