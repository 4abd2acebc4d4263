"""Every value that a customer or product had, with the dates it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(lines: DataFrame, kind: str, code: str, value: str, date: str = "InvoiceDate") -> DataFrame:
    """Unbroken periods of one value per code.

    A code's value on a date is the greatest of that date in binary order, and
    holds until a later date brings another one; the last period is open.  A
    value that comes back starts a new period.  Lines without value or date are
    ignored.  A window holds a row for each date of a code, not its lines.
    """
    days = (lines.where(F.col(value).isNotNull() & F.col(date).isNotNull())
            .groupBy(F.col(code).cast("string").alias("code"), F.col(date).alias("valid_from"))
            .agg(F.max(value).alias("value")))
    in_order = Window.partitionBy("code").orderBy("valid_from")
    changed = ~F.col("value").eqNullSafe(F.lag("value").over(in_order))
    starts = days.withColumn("changed", changed).where("changed")
    return starts.select(F.lit(kind).alias("kind"), "code", "value", "valid_from",
                         F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"))


def dimension_history(clean: DataFrame) -> DataFrame:
    """Periods of every customer's countries and every product's descriptions in cleaned lines."""
    return (value_periods(clean, "customer", "CustomerID", "Country")
            .unionByName(value_periods(clean, "product", "StockCode", "Description")))
