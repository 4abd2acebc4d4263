"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that replaces a missing product description.
NO_DESCRIPTION = "No Description"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: str | Column) -> Column:
    """The calendar date of a timestamp as written; 23:59 stays on its day."""
    return F.to_date(col(ts))


def time_key(date: str | Column) -> Column:
    """A date as the integer ``yyyyMMdd``; it sorts like the date."""
    d = col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_label(date: str | Column) -> Column:
    """The ``yyyy-MM`` text of a date."""
    return F.date_format(col(date), "yyyy-MM")


def money_total(c: str | Column) -> Column:
    """Sum of a money column; nulls ignored and 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast("decimal(28,3)"))


def money_display(amount: str | Column) -> Column:
    """Dollar text: ``$1,234.50``; half-up rounding to cents; ``-$`` when negative.

    ``format_number`` rounds half-even, so the amount is first rounded half-up
    with ``round``, which is exact on decimals.
    """
    a = col(amount)
    cents = F.round(F.abs(a), 2)
    digits = F.format_number(cents, 2)
    return F.when(a.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(a < 0, F.lit("-$")).otherwise(F.lit("$")), digits))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as double; null when the denominator is 0."""
    n, d = col(numerator).cast("double"), col(denominator).cast("double")
    return F.when(d != 0, n / d)


def unit_interval(*parts: str | Column) -> Column:
    """A deterministic pseudo-random number in (0, 1) from a hash of ``parts``.

    Unlike ``rand()``, the value depends only on the row's content, so it is
    the same when a lost partition is recomputed or the input is repartitioned.
    """
    h = F.xxhash64(*[col(p) if not isinstance(p, (int, float)) else F.lit(p) for p in parts])
    bits = F.pmod(h, F.lit(1 << 52))
    return (bits.cast("double") + 0.5) / float(1 << 52)


def row_checksum(df) -> tuple:
    """Order-free checksum of a DataFrame's rows: count and two hash sums.

    Two DataFrames with the same multiset of rows have the same checksum; it
    is one aggregation pass with no shuffle of the rows themselves.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    g = F.xxhash64(F.lit(7), *[F.col(c) for c in df.columns])
    row = df.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)")),
                 F.sum(g.cast("decimal(38,0)"))).first()
    return tuple(row)
