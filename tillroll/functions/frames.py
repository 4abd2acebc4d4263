"""Small DataFrame helpers: column names and feature columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case (as SQL engines fold unquoted names)."""
    return df.toDF(*[c.lower() for c in df.columns])


def rename_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Give the columns new names in order; the count must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def feature_projection(df: DataFrame, features: list[str], keep: list[str] = ()) -> DataFrame:
    """The ``keep`` columns and the ``features`` as doubles, for a model's input."""
    return df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
