"""How reported months changed afterwards, as late lines arrived and the cleaning bounds moved.

The report of a month cleans all lines received by its end.  Lines are summed
once by month of receipt, month of sale, quantity and price; every report is
worked out from these sums, with percentile bounds of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_label
from tillroll.operators import cleaning
from tillroll.operators.quantiles import exact_percentiles
from tillroll.session import ensure_checkpoint_dir


def _months(first: dt.datetime, last: dt.datetime) -> list[str]:
    numbers = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [f"{n // 12:04}-{n % 12 + 1:02}" for n in numbers]


def sales_restatements(raw: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Lines, sales and the change of sales of every month of sale, by report.

    There is a report for each calendar month between the first and the last
    receipt.  It has a row for each month of sale that it or an earlier report
    knows, with zeros where nothing is left.  Lines without a date of sale count
    for the bounds only.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    ruled = cleaning.row_rules(raw)
    sums = (ruled.groupBy(month_label("received_at").alias("received"), month_label("InvoiceDate").alias("month"),
                          "Quantity", "UnitPrice").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    span = raw.agg(F.min("received_at"), F.max("received_at")).first()
    reports = _months(*span) if span[0] else []

    by_report = sums.select("*", F.explode(F.array(*map(F.lit, reports)).cast("array<string>")).alias("report")) \
        .where(F.col("report") >= F.col("received"))
    measures = F.array(*[F.struct(F.concat_ws(" ", F.lit(m), "report").alias("measure"),
                                  F.col(m).cast("double").alias("value")) for m in cleaning.TRIM_MEASURES])
    values = by_report.select(F.inline(measures), "n").where(F.col("value").isNotNull())
    found = exact_percentiles(values, [lower, upper])
    types = {f.name: f.dataType for f in raw.schema.fields}
    inside = F.lit(False)
    for report in reports:
        if all(f"{m} {report}" in found for m in cleaning.TRIM_MEASURES):
            bounds = cleaning.Bounds({m: tuple(round(v, 9) for v in found[f"{m} {report}"]) for m in cleaning.TRIM_MEASURES})
            inside = F.when(F.col("report") == report, cleaning.within_bounds(by_report, bounds)).otherwise(inside)
    revenue = F.sum((F.col("Quantity") * F.col("UnitPrice")).cast("decimal(18,3)") * F.col("n"))
    reported = (by_report.where(inside & F.col("month").isNotNull()).groupBy("report", "month")
                .agg(F.sum("n").alias("n_lines"), revenue.cast("decimal(28,3)").alias("sales")))

    # From here on there is at most a row for each report and month.
    known = reported.groupBy("month").agg(F.min("report").alias("first"))
    every = (known.select("month", "first", F.explode(F.array(*map(F.lit, reports)).cast("array<string>")).alias("report"))
             .where(F.col("report") >= F.col("first")).drop("first"))
    nothing = F.lit(0).cast("decimal(28,3)")
    before = F.lag("sales", 1).over(Window.partitionBy("month").orderBy("report"))
    return (every.join(reported, ["report", "month"], "left")
            .select("report", "month", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("sales", nothing).alias("sales"))
            .withColumn("change", (F.col("sales") - F.coalesce(before, nothing)).cast("decimal(28,3)")))
