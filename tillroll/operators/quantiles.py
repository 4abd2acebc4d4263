"""Exact percentiles by distributed selection of ranks.

The values' range is cut into slices, and each slice is reduced to its number
of values, its smallest and its greatest.  Only the slices that hold a wanted
rank are cut again, between their own smallest and greatest value, until those
are equal.  So no task and no driver ever holds the distinct values: every pass
is one map-side combined aggregation to some thousand rows.  For whole numbers
and everyday prices one pass is enough.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The first cut takes this many slices for each doubling of the value, as its range is not known yet.
SLICES_PER_DOUBLING = 1024
#: Later cuts take so many slices of equal width.
SLICES = 1024


class Slice(NamedTuple):
    """A slice of one part of the values: how many values of that part lie below it, how many in it."""

    low: float
    high: float
    before: int
    count: int


def _sliced(values: DataFrame, part: Column, position: Column) -> dict[object, list[Slice]]:
    """The slices of each part, in order; ``position`` must not fall as the value grows."""
    counted = (values.select(part.alias("part"), position.cast("long").alias("position"), "value", "n")
               .where(F.col("part").isNotNull()).groupBy("part", "position")
               .agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")))
    slices: dict[object, list[Slice]] = {}
    for row in sorted(counted.collect(), key=lambda r: r["position"]):
        known = slices.setdefault(row["part"], [])
        before = known[-1].before + known[-1].count if known else 0
        known.append(Slice(row["low"], row["high"], before, row["n"]))
    return slices


def exact_percentiles(values: DataFrame, probabilities: list[float]) -> dict[str, list[float]]:
    """Linearly interpolated percentiles of each measure, at position ``p * (n - 1)`` of its sorted values.

    ``values`` has the columns ``measure``, ``value`` (double, neither null nor
    NaN) and ``n``, how often the value counts.  Measures without values are
    missing from the result.
    """
    value = F.col("value")
    doublings = F.signum(value) * F.floor(F.log2(1 + F.abs(value)) * SLICES_PER_DOUBLING)
    by_measure = _sliced(values, F.col("measure"), doublings)
    positions = {m: [p * (slices[-1].before + slices[-1].count - 1) for p in probabilities]
                 for m, slices in by_measure.items()}
    found: dict[tuple[str, int], float] = {}
    #: For each rank not found yet: the slices it is in, and how many values lie below all of them.
    wanted = {(m, rank): (by_measure[m], 0) for m, at in positions.items()
              for position in at for rank in (math.floor(position), math.ceil(position))}
    while wanted:
        parts: dict[tuple[str, Slice], int] = {}
        narrowed = {}
        for (measure, rank), (slices, below) in wanted.items():
            holding = next(s for s in slices if rank - below < s.before + s.count)
            if holding.low == holding.high:
                found[measure, rank] = holding.low
            else:
                part = parts.setdefault((measure, holding), len(parts))
                narrowed[measure, rank] = (part, below + holding.before)
        if not parts:
            break
        part = position = F.lit(None)
        for (measure, s), number in parts.items():
            inside = (F.col("measure") == measure) & value.between(s.low, s.high)
            part = F.when(inside, number).otherwise(part)
            position = F.when(inside, F.floor((value - s.low) / (s.high - s.low) * SLICES)).otherwise(position)
        sliced = _sliced(values, part, position)
        wanted = {key: (sliced[number], below) for key, (number, below) in narrowed.items()}

    def interpolated(measure: str, position: float) -> float:
        low, high = math.floor(position), math.ceil(position)
        if low == high:
            return found[measure, low]
        return (high - position) * found[measure, low] + (position - low) * found[measure, high]

    return {m: [interpolated(m, position) for position in at] for m, at in positions.items()}
