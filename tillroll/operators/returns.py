"""Tracing returned units to the purchases they reverse, last bought first.

Lines are summed to one purchase and one return per invoice and time before
anything is matched.  Products that a customer never returned, and purchases
after the last return, can't take part and are dropped, so what is left is
small next to the lines.  The rest is dealt by customer and product: a customer
with many products is spread over many tasks.  Each task reads its events in
order and keeps a stack of the purchases that still have units.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACED = ("customer_id bigint, stock_code string, return_invoice string, returned_at timestamp_ntz, "
          "sale_invoice string, sold_at timestamp_ntz, units bigint")


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the events of a partition, which holds whole products of a customer in order."""
    product, open_purchases = None, []
    for batch in batches:
        matched = []
        for customer, code, at, returned, invoice, units in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (customer, code) != product:
                product, open_purchases = (customer, code), []
            if not returned:
                open_purchases.append([invoice, at, units])
                continue
            while units and open_purchases:
                latest = open_purchases[-1]
                reversed_units = min(units, latest[2])
                matched.append((customer, code, invoice, at, latest[0], latest[1], reversed_units))
                units -= reversed_units
                latest[2] -= reversed_units
                if not latest[2]:
                    open_purchases.pop()
            if units:
                matched.append((customer, code, invoice, at, None, None, units))
        times, texts, whole = pa.timestamp("us"), pa.string(), pa.int64()
        columns = zip(*matched, strict=True) if matched else [()] * 7
        types = (whole, texts, texts, times, texts, times, whole)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                              names=["customer_id", "stock_code", "return_invoice", "returned_at", "sale_invoice",
                                     "sold_at", "units"])


def trace_returns(lines: DataFrame) -> DataFrame:
    """One row per return and purchase that it reverses, with the units reversed.

    ``lines`` are raw invoice lines; those without customer, time or quantity
    are ignored.  Within a customer and product, in order of time, each returned
    unit reverses the latest bought unit that isn't reversed yet.  At equal times
    purchases come before returns, and each kind goes by invoice number.  Units
    that were never bought before their return make one row without a purchase.
    """
    events = (lines.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull() & (F.col("Quantity") != 0))
              .groupBy("CustomerID", "StockCode", "InvoiceDate", (F.col("Quantity") < 0).alias("returned"), "InvoiceNo")
              .agg(F.sum(F.abs("Quantity")).alias("units")))
    product = Window.partitionBy("CustomerID", "StockCode")
    last_return = F.max(F.when(F.col("returned"), F.col("InvoiceDate"))).over(product)
    return (events.withColumn("last_return", last_return).where(F.col("InvoiceDate") <= F.col("last_return"))
            .drop("last_return")  # the window has put all events of a product in one partition
            .sortWithinPartitions("CustomerID", "StockCode", "InvoiceDate", "returned", "InvoiceNo")
            .mapInArrow(_match, TRACED))
