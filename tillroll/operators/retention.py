"""Customer cohorts and cancelled invoices: two further views of the sales data.

Both are plain grouped aggregations.  The cohort table first reduces the
facts to distinct (customer, month) pairs, a table bounded by customers times
months, and joins each pair to its customer's first month, so no customer's
history is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_label, safe_ratio


def customer_cohorts(dated: DataFrame) -> DataFrame:
    """Retention by first-purchase month.

    ``cohort`` is the ``yyyy-MM`` month of a customer's first purchase,
    ``months_since`` the whole months from the cohort to a later month,
    ``customers`` how many of the cohort bought in that month,
    ``cohort_size`` the cohort's customers and ``retention`` their ratio.
    Facts without a customer or a date are ignored.
    """
    active = (dated.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
                   .select("customer_id", F.trunc("invoice_date", "month").alias("month"))
                   .distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    pairs = active.join(first, "customer_id")
    offset = F.months_between("month", "cohort_month").cast("long")
    counts = (pairs.groupBy("cohort_month", offset.alias("months_since"))
                   .agg(F.count(F.lit(1)).alias("customers")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
                  .select(month_label("cohort_month").alias("cohort"), "months_since",
                          "customers", "cohort_size",
                          safe_ratio(F.col("customers"), F.col("cohort_size")).alias("retention"))
                  .orderBy("cohort", "months_since"))


def invoice_cancellations(raw: DataFrame) -> DataFrame:
    """Cancelled invoices per month and country from the raw lines.

    A cancellation is an invoice number starting with ``C``.  Per
    ``yyyy-MM`` month of the invoice time and country text (lines without a
    date or country are left out): cancelled invoices, all invoices, their
    ratio, and the lines, units and value returned (cancelled quantities are
    negative, so units and value are reported as positive amounts).
    """
    cancel = F.col("InvoiceNo").startswith("C")
    returned_units = F.when(cancel & (F.col("Quantity") < 0), -F.col("Quantity"))
    returned_value = F.when(cancel & (F.col("Quantity") < 0),
                            (-F.col("Quantity") * F.col("UnitPrice")).cast("decimal(18,3)"))
    grouped = (raw.where(F.col("InvoiceDate").isNotNull() & F.col("Country").isNotNull())
                  .groupBy(month_label(F.to_date("InvoiceDate")).alias("month"),
                           F.col("Country").alias("country"))
                  .agg(F.count_distinct(F.when(cancel, F.col("InvoiceNo"))).alias("cancelled_invoices"),
                       F.count_distinct("InvoiceNo").alias("invoices"),
                       F.count(F.when(cancel, F.lit(1))).alias("cancelled_lines"),
                       F.coalesce(F.sum(returned_units), F.lit(0)).cast("long").alias("units_returned"),
                       F.coalesce(F.sum(returned_value), F.lit(0)).cast("decimal(28,3)")
                       .alias("value_returned")))
    return (grouped.withColumn("cancellation_rate",
                               safe_ratio(F.col("cancelled_invoices"), F.col("invoices")))
                   .select("month", "country", "cancelled_invoices", "invoices", "cancellation_rate",
                           "cancelled_lines", "units_returned", "value_returned")
                   .orderBy("month", "country"))


LINE_FIELDS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
               "CustomerID", "Country"]


def resent_lines(raw: DataFrame, resend_prefix: str = "store_resend_") -> DataFrame:
    """Lines of re-sent workbooks that were received earlier in another file.

    A line of a file whose name starts with ``resend_prefix`` is matched, on
    every line field (nulls equal to nulls), with lines that arrived earlier in
    any other file, re-sent ones included.  The earliest receipt is reported
    with its file (the first by name if several arrived at once) and the delay
    in whole minutes.  Every repeated line is reported, even if its file holds
    it twice.  Two receipts per line are enough to compare with: the earliest,
    and for lines of that same file the earliest in another one.
    """
    receipts = raw.groupBy(*LINE_FIELDS, "source_file").agg(F.min("received_at").alias("received_at"))
    in_order = Window.partitionBy(*LINE_FIELDS).orderBy("received_at", "source_file")
    earliest = (receipts.withColumn("place", F.row_number().over(in_order)).where("place <= 2")
                .groupBy(*[F.col(c).alias(f"o_{c}") for c in LINE_FIELDS])
                .agg(F.sort_array(F.collect_list(F.struct("received_at", "source_file"))).alias("receipts"))
                .where(F.size("receipts") > 1))
    again = raw.where(F.col("source_file").startswith(resend_prefix))
    matched = again.join(earliest, [again[c].eqNullSafe(earliest[f"o_{c}"]) for c in LINE_FIELDS])
    others = F.filter("receipts", lambda r: (r["source_file"] != F.col("source_file"))
                      & (r["received_at"] < F.col("received_at")))
    delay = F.timestamp_diff("MINUTE", F.col("original.received_at"), F.col("received_at"))
    return (matched.withColumn("original", F.get(others, F.lit(0))).where(F.col("original").isNotNull())
            .select("InvoiceNo", "StockCode", "InvoiceDate", "source_file", "received_at",
                    F.col("original.source_file").alias("original_file"),
                    F.col("original.received_at").alias("original_received_at"),
                    delay.cast("long").alias("delay_minutes")))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines that arrived more than once, identical in every column.

    One row per distinct repeated line (nulls compare equal) with ``copies``,
    the number of times it arrived.  The cleaning keeps such repeats; this
    report shows where they come from.  Nearly all lines are distinct, so they are
    dealt out before counting: a task then holds the lines of one partition, not
    all of a large file's.
    """
    columns = raw.columns
    return (raw.repartition(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") > 1)
               .select(*columns, "copies"))
