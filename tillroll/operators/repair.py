"""Repairing a star so that every sale counts exactly once on the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import NO_DESCRIPTION
from tillroll.sources.tables import Star

NO_COUNTRY = "No Country"


def repair_star(star: Star) -> Star:
    """One fact row per sale, and dimensions with one row for every key, used ones included.

    Copies of a sale are dropped.  A customer with several countries keeps the
    one with the smallest id that the country dimension knows, a product with
    several descriptions the greatest real one.  Keys that a dimension lacks get
    a row: the date that ``yyyyMMdd`` spells, ``No Country``, ``No Description``.
    Repairing a repaired star changes nothing.
    """
    fact = star.sales_fact.dropDuplicates(["sales_id"])
    return Star(fact, _time_dim(star), *_customer_and_country_dims(star), _product_dim(star))


def _used(star: Star, key: str, listed: DataFrame) -> DataFrame:
    """The distinct non-null keys of the facts and of the dimension itself."""
    return (star.sales_fact.select(key).distinct().unionByName(listed.select(key))
            .where(F.col(key).isNotNull()).distinct())


def _time_dim(star: Star) -> DataFrame:
    known = star.time_dim.groupBy("time_key").agg(F.max("invoice_date").alias("known_date"))
    spelled = F.try_to_date(F.col("time_key").cast("string"), "yyyyMMdd")
    days = _used(star, "time_key", star.time_dim).join(known, "time_key", "left").select(
        "time_key", F.coalesce("known_date", spelled).alias("invoice_date"))
    return days.select("*", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))


def _customer_and_country_dims(star: Star) -> tuple[DataFrame, DataFrame]:
    countries = (star.country_dim.where(F.col("country_id").isNotNull()).groupBy("country_id")
                 .agg(F.max("country_name").alias("country_name")))
    known = countries.agg(F.min(F.when(F.col("country_name") == NO_COUNTRY, F.col("country_id"))).alias("none"),
                          F.max("country_id").alias("last")).first()
    none = known["none"] if known["none"] is not None else (known["last"] or 0) + 1
    links = (star.customer_dim.join(countries, "country_id").groupBy("customer_id")
             .agg(F.min(F.when(F.col("country_id") != none, F.col("country_id"))).alias("linked")))
    customers = _used(star, "customer_id", star.customer_dim).join(links, "customer_id", "left").select(
        "customer_id", F.coalesce("linked", F.lit(none)).cast("int").alias("country_id"))
    if known["none"] is None:
        added = star.country_dim.sparkSession.range(1).select(
            F.lit(none).cast("int").alias("country_id"), F.lit(NO_COUNTRY).alias("country_name"))
        countries = countries.unionByName(added)
    return customers, countries


def _product_dim(star: Star) -> DataFrame:
    text = F.col("description")
    names = (star.product_dim.where(text.isNotNull()).groupBy("product_id", "description").count()
             .groupBy("product_id").agg(F.max(F.struct((text != NO_DESCRIPTION).alias("real"), text)).alias("best")))
    return _used(star, "product_id", star.product_dim).join(names, "product_id", "left").select(
        "product_id", F.coalesce("best.description", F.lit(NO_DESCRIPTION)).alias("description"))


def keys_without_one_row(star: Star) -> DataFrame:
    """Keys in use that don't have exactly one dimension row, with the dimension's name."""
    found = None
    for name, key in (("time_dim", "time_key"), ("customer_dim", "customer_id"), ("product_dim", "product_id")):
        rows = getattr(star, name).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        used = star.sales_fact.select(key).where(F.col(key).isNotNull()).distinct()
        wrong = (used.join(rows, key, "left").where(F.coalesce("rows", F.lit(0)) != 1)
                 .select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key")))
        found = wrong if found is None else found.unionByName(wrong)
    return found


def complete_sales_view(star: Star) -> DataFrame:
    """The sales of a repaired star with their names; sales without a customer stay."""
    customers = star.customer_dim.join(star.country_dim, "country_id").select("customer_id", "country_name")
    return (star.sales_fact.join(star.time_dim, "time_key", "left").join(customers, "customer_id", "left")
            .join(star.product_dim, "product_id", "left")
            .select("sales_id", "quantity", "total_price", "invoice_date", "customer_id",
                    F.coalesce("country_name", F.lit(NO_COUNTRY)).alias("country_name"),
                    F.coalesce("description", F.lit(NO_DESCRIPTION)).alias("description")))
