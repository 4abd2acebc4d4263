"""Which customers will buy again soon, learned from what earlier customers did.

A day is looked at with the sales up to it.  To predict what follows, a
logistic regression is trained on the customers as they stood one horizon
earlier, whose next purchases are known by that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import money_total

HORIZON_DAYS = 90


def customers_as_of(dated: DataFrame, day: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Customers with a sale by ``day``: their features then, and whether they ``bought`` in the days after.

    ``bought`` looks past ``day`` and is for training and checks only; it is
    false where the data end before the horizon.
    """
    date, until = F.col("invoice_date"), F.lit(day)
    known = date <= until
    next_sales = F.count(F.when(~known & (date <= F.date_add(until, horizon)), 1))
    recent = F.count(F.when(known & (date > F.date_sub(until, horizon)), 1))
    totals = dated.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        money_total(F.when(known, F.col("total_price"))).cast("decimal(28,3)").alias("total_spend"),
        F.count(F.when(known, F.col("sales_id"))).alias("purchase_frequency"),
        F.datediff(until, F.max(F.when(known, date))).cast("long").alias("recency"),
        F.datediff(until, F.min(F.when(known, date))).alias("age"), recent.alias("recent"),
        (next_sales > 0).alias("bought"))
    return totals.where(F.col("recency").isNotNull()).withColumn("as_of", until)


def _inputs() -> list[Column]:
    """Counts and amounts on a log scale, as one sale more matters less the more there are."""
    return [F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))).alias(f"log_{name}")
            for name in ("total_spend", "purchase_frequency", "recency", "age", "recent")]


def _vectors(customers: DataFrame) -> DataFrame:
    names = ["log_total_spend", "log_purchase_frequency", "log_recency", "log_age", "log_recent"]
    return VectorAssembler(inputCols=names, outputCol="features").transform(customers.select("*", *_inputs()))


def with_probability(customers: DataFrame, training: DataFrame, regularisation: float = 0.01) -> DataFrame:
    """Add each customer's chance to buy within the horizon, learned from ``training``.

    Without two different outcomes to learn from, everyone gets the share seen,
    or 0.5 if there was no one to learn from.
    """
    labelled = _vectors(training).select("features", F.col("bought").cast("double").alias("label")).persist()
    share = labelled.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        labelled.unpersist()
        return customers.withColumn("probability", F.lit(0.5 if share is None else share))
    model = LogisticRegression(regParam=regularisation).fit(labelled)
    labelled.unpersist()
    scored = model.transform(_vectors(customers))
    return scored.select(*customers.columns, vector_to_array("probability")[1].alias("probability"))


def repurchase_prediction(dated: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Predictions as of the latest sale, and as of one horizon earlier with what happened since.

    One row per day and customer with a sale by then.  Each day's model sees no
    sale after that day.  Sales without a customer are ignored; without any
    sales there are no rows.
    """
    known = dated.where(F.col("customer_id").isNotNull())
    latest = known.agg(F.max("invoice_date")).first()[0] or dt.date(1970, 1, 1)
    days = [latest - dt.timedelta(days=horizon * n) for n in range(3)]
    now, before, earlier = (customers_as_of(dated, day, horizon) for day in days)
    columns = ["as_of", "customer_id", "total_spend", "purchase_frequency", "recency", "bought", "probability"]
    upcoming = with_probability(now, before).withColumn("bought", F.lit(None).cast("boolean"))
    return upcoming.select(*columns).unionByName(with_probability(before, earlier).select(*columns))
