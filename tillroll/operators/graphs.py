"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import bound_batches, run_folder


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a table once and read it back, so that nothing computes it again.

    Its shuffle files are removed with the end of the write.  Jobs of many steps
    would otherwise keep those of every step on the executors' disks.
    """
    bound_batches(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with ``low``, the smallest of ``u`` and all its neighbours."""
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(low, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _lowest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    stars = _lowest_neighbour(edges)
    return (stars.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(stars.select("u", F.col("low").alias("v"))).where("u > v").distinct())


def connected_components(spark: SparkSession, links: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component)`` for every linked id that isn't the smallest of its component.

    ``component`` is the smallest id reachable; ids that are missing from the
    result are their own component.  Alternating star contraction takes a
    number of rounds that grows with the logarithm of the longest chain; a
    well-linked id meets only its aggregated neighbours, never a list of them.
    Null ids and links of an id to itself are ignored.
    """
    folder = run_folder(spark, "components")
    edges = stored(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                   .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") > F.col("v")))
                   .distinct(), f"{folder}/0")
    state, turn = None, 0
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state, turn = mark, turn + 1
        edges = stored(_small_star(_large_star(edges)), f"{folder}/{turn}")
