"""Products that customers haven't bought yet and are likely to buy.

Customers and products that are linked by purchases, over however many steps,
form a circle, and recommendations stay inside it: what other people buy says
nothing about customers who share no product with them.  Within a circle the
products with most buyers lead.  Whether all buyers count, or only recent ones,
is learned: the span that would have found most purchases in the period before.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.graphs import connected_components
from tillroll.session import ensure_checkpoint_dir

PICKS = 10
HORIZON_DAYS = 90
#: Days of purchases to choose from; None is all of them.
SPANS = (None, 180, 90)


def _circles(bought: DataFrame) -> DataFrame:
    """``(product_id, circle)`` for every product."""
    # Products get even numbers and customers odd ones, so that both fit one graph.
    product = F.shiftleft(F.xxhash64("product_id"), 1)
    customer = F.shiftleft(F.xxhash64("customer_id"), 1) + 1
    links = bought.select("product_id", product.alias("product"), customer.alias("customer"))
    found = connected_components(bought.sparkSession, links, "product", "customer")
    return (links.select("product_id", "product").distinct().join(found, F.col("product") == F.col("id"), "left")
            .select("product_id", F.coalesce("component", "product").alias("circle")))


def _picks(bought: DataFrame, circles: DataFrame, as_of: dt.date, span: int | None, n: int) -> DataFrame:
    """The ``n`` leading products of each customer's circle that it hasn't bought, with their rank.

    A customer with ``m`` products finds ``n`` others among the first ``m + n``, so
    that many are looked at and no more.  Products without recent buyers follow
    by all their buyers; equal ones go by code.
    """
    recent = F.lit(True) if span is None else F.col("first_bought") > F.lit(as_of - dt.timedelta(days=span))
    buyers = bought.groupBy("product_id").agg(F.count(F.when(recent, 1)).alias("recent"), F.count("*").alias("all"))
    lead = Window.partitionBy("circle").orderBy(F.desc("recent"), F.desc("all"), "product_id")
    places = buyers.join(circles, "product_id").select("circle", "product_id", F.row_number().over(lead).alias("place"))
    customers = (bought.join(circles, "product_id").groupBy("customer_id")
                 .agg(F.first("circle").alias("circle"), F.count("*").alias("m")))
    looked_at = customers.select("customer_id", "circle", F.explode(F.sequence(F.lit(1), F.col("m") + n)).alias("place"))
    in_order = Window.partitionBy("customer_id").orderBy("place")
    return (looked_at.join(places, ["circle", "place"]).join(bought, ["customer_id", "product_id"], "left_anti")
            .withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= n)
            .select("customer_id", "rank", "product_id"))


def _beyond_circles(bought: DataFrame, picks: DataFrame, n: int) -> DataFrame:
    """Fill up customers whose circle has too few open products with the leading ones of all circles."""
    lead = Window.orderBy(F.desc("buyers"), "product_id")  # one row a product
    places = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).select(
        "product_id", F.row_number().over(lead).alias("place"))
    counts = picks.groupBy("customer_id").agg(F.count("*").alias("found"))
    lacking = (bought.groupBy("customer_id").agg(F.count("*").alias("m")).join(counts, "customer_id", "left")
               .withColumn("found", F.coalesce("found", F.lit(0))).where(F.col("found") < n))
    taken = bought.select("customer_id", "product_id").unionByName(picks.select("customer_id", "product_id"))
    looked_at = lacking.select("customer_id", "found", F.explode(F.sequence(F.lit(1), F.col("m") + n)).alias("place"))
    in_order = Window.partitionBy("customer_id").orderBy("place")
    more = (looked_at.join(places, "place").join(taken, ["customer_id", "product_id"], "left_anti")
            .withColumn("rank", (F.col("found") + F.row_number().over(in_order)).cast("int")).where(F.col("rank") <= n))
    return picks.unionByName(more.select("customer_id", "rank", "product_id"))


def recommend_products(dated: DataFrame, n: int = PICKS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``n`` products for every customer, as of the latest purchase and of one horizon earlier.

    ``bought`` says whether the customer bought the product in the days after; it
    is null for the latest day.  Only purchases up to a day enter its
    recommendations.  Customers get fewer only if they have bought nearly
    everything that others bought.  Returns and sales without a customer are no
    purchases, and repeated rows change nothing.
    """
    columns = ["as_of", "customer_id", "rank", "product_id", "bought"]
    ensure_checkpoint_dir(dated.sparkSession)
    purchases = dated.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))
    first = purchases.groupBy("customer_id", "product_id").agg(
        F.min("invoice_date").alias("first_bought"), F.max("invoice_date").alias("last_bought")).checkpoint()
    latest = first.agg(F.max("last_bought")).first()[0] or dt.date(1970, 1, 1)

    def known(day: dt.date) -> DataFrame:
        return first.where(F.col("first_bought") <= F.lit(day)).select("customer_id", "product_id", "first_bought")

    def checked(picks: DataFrame, day: dt.date) -> DataFrame:
        """Open products are new to the customer, so what it buys next is its first purchase of them."""
        later = first.where((F.col("first_bought") > F.lit(day)) & (F.col("first_bought") <= F.date_add(F.lit(day), horizon)))
        return picks.join(later.select("customer_id", "product_id", F.lit(True).alias("bought")),
                          ["customer_id", "product_id"], "left").withColumn("bought", F.coalesce("bought", F.lit(False)))

    days = [latest - dt.timedelta(days=horizon * back) for back in range(3)]
    circles = {day: _circles(known(day)) for day in days}
    out = None
    for day, before in itertools.pairwise(days):
        found = [checked(_picks(known(before), circles[before], before, span, n), before).where("bought").count()
                 for span in SPANS]
        picks = _picks(known(day), circles[day], day, SPANS[found.index(max(found))], n).checkpoint()
        rows = _beyond_circles(known(day), picks, n)
        rows = rows.withColumn("bought", F.lit(None).cast("boolean")) if day == latest else checked(rows, day)
        rows = rows.withColumn("as_of", F.lit(day)).select(*columns)
        out = rows if out is None else out.unionByName(rows)
    return out
