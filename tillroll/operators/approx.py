"""Approximate reports for very large filtered views.

The distinct counts use Spark's HyperLogLog++ sketch and the quantiles its
mergeable quantile summary: both are fixed-size aggregation buffers, so memory
does not grow with the number of distinct values.  The approximate best
sellers use weighted Misra-Gries summaries: each partition keeps at most
``capacity`` counters of units sold and as many of units returned, and all of
them are merged by an ordinary grouped sum.  The error of every estimate is at
most ``(U + R) / (capacity + 1)``, where ``U`` units were sold and ``R`` returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_label

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
PRICE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
SUMMARY_CAPACITY = 4000


def approx_customer_count(view: DataFrame) -> DataFrame:
    return view.agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"))


def approx_product_count(view: DataFrame) -> DataFrame:
    return view.agg(F.approx_count_distinct("description", DISTINCT_RSD).alias("products"))


def approx_monthly_customers(view: DataFrame) -> DataFrame:
    return (view.where(F.col("invoice_date").isNotNull())
                .groupBy(month_label("invoice_date").alias("month"))
                .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"))
                .orderBy("month"))


def approx_price_quantiles(view: DataFrame, probabilities=PRICE_QUANTILES,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability with an approximate quantile of ``total_price``."""
    q = view.agg(F.percentile_approx("total_price", list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"),
                         F.col("q").alias("value"))
    return (q.where(F.col("q").isNotNull())
             .select(F.inline(pairs))
             .select(F.col("p").cast("double"), F.col("value").cast("decimal(18,3)"))
             .orderBy("p"))


def _summarise(capacity: int):
    def add(counters: pd.Series, lines: pd.DataFrame) -> pd.Series:
        counters = counters.add(lines.groupby("description", sort=False)["quantity"].sum(), fill_value=0)
        if len(counters) > capacity:
            ordered = counters.sort_values(ascending=False, kind="stable")
            kept = ordered.iloc[:capacity] - ordered.iloc[capacity]
            counters = kept[kept > 0]
        return counters

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Returned units are counted apart: their purchases may be in another partition.
        sold, returned = pd.Series(dtype="int64"), pd.Series(dtype="int64")
        for pdf in batches:
            sold = add(sold, pdf[pdf["quantity"] > 0])
            returned = add(returned, pdf[pdf["quantity"] < 0].assign(quantity=lambda d: -d["quantity"]))
        for counters in (sold, -returned):
            yield pd.DataFrame({"description": counters.index.astype(object),
                                "quantity": counters.values.astype("int64")})
    return summarise


def approx_top_products(view: DataFrame, n: int = 10,
                        capacity: int = SUMMARY_CAPACITY) -> DataFrame:
    """Approximate ``n`` best sellers by units with bounded memory per task."""
    lines = (view.where(F.col("description").isNotNull() & F.col("quantity").isNotNull())
                 .select("description", "quantity"))
    summaries = lines.mapInPandas(_summarise(capacity), "description string, quantity long")
    merged = summaries.groupBy("description").agg(F.sum("quantity").alias("quantity"))
    order = [F.col("quantity").desc(), F.col("description").asc()]
    top = merged.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "description", "quantity").orderBy("rank")
