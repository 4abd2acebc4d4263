"""Products bought together on the same invoices.

A pair can't be more frequent than its rarer product, so products below the
minimum support are dropped before any pair is formed.  What is left of a basket
is at most ``(mean basket size) / min_support`` products, however long the
invoice was, and pairs are counted inside the tasks before they are shuffled.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_rules(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Support, confidence and lift of every ordered pair of products bought together.

    ``baskets`` has a row for each ``basket`` and ``product`` in it; repeated rows
    change nothing.  Pairs in fewer than ``min_support`` of all baskets are left
    out; the share is compared exactly.  No baskets give no rules.
    """
    held = baskets.select("basket", "product").distinct()
    total = held.select("basket").distinct().count()
    least = max(1, math.ceil(Decimal(str(min_support)) * total))
    frequent = held.groupBy("product").count().where(F.col("count") >= least)
    kept = held.join(frequent.select("product"), "product", "left_semi")
    pairs = (kept.groupBy("basket").agg(F.sort_array(F.collect_list("product")).alias("products"))
             .select("products", F.posexplode("products").alias("at", "first"))
             .select("first", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("second"))
             .groupBy("first", "second").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") >= least))
    both_ways = F.array(F.struct(F.col("first").alias("antecedent"), F.col("second").alias("consequent")),
                        F.struct(F.col("second").alias("antecedent"), F.col("first").alias("consequent")))
    size_a = frequent.select(F.col("product").alias("antecedent"), F.col("count").alias("n_a"))
    size_b = frequent.select(F.col("product").alias("consequent"), F.col("count").alias("n_b"))
    together, all_baskets = F.col("baskets").cast("double"), F.lit(float(total))
    return (pairs.select("baskets", F.inline(both_ways)).join(size_a, "antecedent").join(size_b, "consequent")
            .select("antecedent", "consequent", "baskets", (together / all_baskets).alias("support"),
                    (together / F.col("n_a")).alias("confidence"),
                    (together * all_baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
