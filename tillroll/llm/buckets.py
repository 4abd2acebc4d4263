"""Groups of similar items from keys that similar items are likely to share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, sized, stored
from tillroll.session import run_folder


def similar_groups(spark: SparkSession, keyed: DataFrame, sketches: DataFrame, possible: Callable[[str, str], Column],
                   verify: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """``(id, component)`` of every item that isn't the smallest of its group.

    ``keyed`` has a row ``(key, id)``, or some, for each key of an item, both numbers.
    ``verify`` keeps the similar ones of pairs ``(a, b)``.  ``sketches`` has an
    ``id`` and a small ``sketch`` for each item, and ``possible`` tells from two
    sketches if items may be similar; it never rules out similar ones.  The items of a
    key are first compared with the one that meets most others over all of its
    keys, and with a neighbour in that order: the versions closest to a common
    original come first, so a large group joins in few pairs.  Then the
    items of a key that are still in different groups are compared with each
    other.  Two similar items that share a key are thus always in one group.
    """
    by_key = Window.partitionBy("key")
    members = stored(keyed.select("key", "id", F.min("id").over(by_key).alias("low"), F.max("id").over(by_key).alias("high"))
                     .where("low < high").select("key", "id").distinct(), f"{folder}/members")
    met = (members.join(members.groupBy("key").agg(F.count("*").alias("n")), "key")
           .groupBy("id").agg(F.sum("n").alias("met")))
    by_met = Window.partitionBy("key").orderBy(F.desc("met"), "id")
    central = members.join(met, "id").select("id", F.first("id").over(by_met).alias("first"), F.lag("id").over(by_met).alias("last"))
    chained = stored(_ordered(central.select("id", F.explode(F.array("first", "last")).alias("other"))), f"{folder}/chained")
    links = stored(verify(chained), f"{folder}/links")
    groups = connected_components(spark, links, "a", "b")

    placed = members.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    crowded = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 2")
    split = (placed.join(crowded, "key", "left_semi").groupBy("key")
             .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key"))
    rows = placed.join(split, "key").join(sketches, "id")
    others = rows.select("key", F.col("id").alias("other"), F.col("component").alias("other_component"),
                         F.col("sketch").alias("other_sketch"))
    across = _ordered(rows.join(others, "key").where("component < other_component")
                      .where(possible("sketch", "other_sketch")).select("id", "other"))
    more = stored(verify(across.join(chained, ["a", "b"], "left_anti")), f"{folder}/more")
    return connected_components(spark, links.union(more), "a", "b") if more.take(1) else groups


def _ordered(pairs: DataFrame) -> DataFrame:
    return (pairs.where("id <> other")
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def with_line_texts(pairs: DataFrame, places: DataFrame, docs: DataFrame,
                    clean: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Add the texts ``x`` and ``y`` of the lines that stand for the items of pairs ``(a, b)``.

    ``places`` has an ``id`` and a struct ``at`` of a document's ``id`` and a
    ``line`` number for each item; ``docs`` has ``id`` and ``text``.  ``clean``
    is applied once to each line, however many pairs it is in.  The result has
    all shuffle partitions even if it is small, as comparing texts takes long.
    """
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
              .join(places.withColumnRenamed("id", "item"), "item").select("item", "at.id", "at.line"))
    folder = run_folder(docs.sparkSession, "line_texts")
    wanted = stored(wanted, f"{folder}/wanted")
    lines = (docs.join(sized(wanted.select("id").distinct()), "id", "left_semi")
             .select("id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line", "text")))
    # Lines that nobody asked for are dropped before any text is shuffled.
    texts = stored(lines.join(sized(wanted), ["id", "line"]).select("item", clean(F.col("text")).alias("text"))
                   .dropDuplicates(["item"]),
                   f"{folder}/texts")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pairs.join(texts.select(F.col("item").alias("a"), F.col("text").alias("x")), "a").repartition(parts, "b")
            .join(texts.select(F.col("item").alias("b"), F.col("text").alias("y")), "b"))
