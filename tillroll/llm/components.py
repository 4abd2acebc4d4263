"""Joins with sides of a checked size, and the graph helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.graphs import connected_components, stored

__all__ = ["connected_components", "sized", "stored"]

#: A table of ids is broadcast up to this many rows (about 100 MB); beyond, it is shuffled.
BROADCAST_ROWS = 4_000_000


def sized(ids: DataFrame) -> DataFrame:
    """Mark a table of narrow rows for broadcast if it is small enough; count it first."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
