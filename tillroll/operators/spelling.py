"""One name for all spellings of a country or product description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names are sent to all tasks up to this many spellings of a kind (about 100 MB); beyond, lines are shuffled by spelling.
BROADCAST_SPELLINGS = 1_000_000
_SPACE = r"\p{IsWhite_Space}+"


def plain_form(text: Column) -> Column:
    """What all spellings of a name share: lower case, no outer white space, single inner spaces."""
    return F.trim(F.regexp_replace(F.lower(text), _SPACE, " "))


def names_by_spelling(clean: DataFrame) -> DataFrame:
    """Each spelling in cleaned lines with its lines and the name that stands for it.

    The name is the spelling on most lines, ties to the greatest in binary order.
    Countries and products never mix; missing countries are no spelling.
    """
    entries = F.array(F.struct(F.lit("country").alias("kind"), F.col("Country").alias("spelling")),
                      F.struct(F.lit("product").alias("kind"), F.col("Description").alias("spelling")))
    spellings = (clean.select(F.inline(entries)).where(F.col("spelling").isNotNull())
                 .groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("n_lines"))
                 .withColumn("plain", plain_form(F.col("spelling"))))
    names = spellings.groupBy("kind", "plain").agg(F.max(F.struct("n_lines", "spelling"))["spelling"].alias("name"))
    return spellings.join(names, ["kind", "plain"]).select("kind", "spelling", "name", "n_lines")


def with_unified_names(clean: DataFrame, names: DataFrame) -> DataFrame:
    """Cleaned lines with every country and description replaced by its name.

    Most lines have the same few countries, so shuffling by country would put
    them all in one task.
    """
    for kind, column in (("country", "Country"), ("product", "Description")):
        of_kind = names.where(F.col("kind") == kind).select(F.col("spelling").alias(column), F.col("name").alias("_name"))
        if of_kind.count() <= BROADCAST_SPELLINGS:
            of_kind = F.broadcast(of_kind)
        clean = clean.join(of_kind, column, "left").withColumn(column, F.col("_name")).drop("_name")
    return clean
