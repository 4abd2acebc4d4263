"""Cleaning of raw invoice lines into priced sale lines.

The order of the steps matters: row rules first (guests, non-positive
quantities, missing descriptions, day dates), then exact percentile bounds
measured on the rows that remain, then a trim on both bounds together, then
the line total.  Trimming one measure before measuring the other would give
different bounds.

The percentiles are exact and selected by rank (see
:mod:`tillroll.operators.quantiles`): each pass over the two measured columns
is one aggregation to counts of value ranges, whatever the number of lines or
distinct prices.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import NO_DESCRIPTION, calendar_date
from tillroll.operators.quantiles import exact_percentiles

TRIM_MEASURES = ("Quantity", "UnitPrice")

BOUNDS_SCHEMA = T.StructType([T.StructField("measure", T.StringType()),
                              T.StructField("lower", T.DoubleType()),
                              T.StructField("upper", T.DoubleType())])


def drop_missing_customer(df: DataFrame, column: str = "CustomerID") -> DataFrame:
    """Keep only lines that name a customer."""
    return df.where(F.col(column).isNotNull())


def fill_description(df: DataFrame, column: str = "Description",
                     text: str = NO_DESCRIPTION) -> DataFrame:
    """Replace a missing description with ``text``; other text is untouched."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(text)))


def positive_quantity(df: DataFrame, column: str = "Quantity") -> DataFrame:
    """Drop returns, cancellations, zero and missing quantities."""
    return df.where(F.col(column) > 0)


def normalize_invoice_date(df: DataFrame, column: str = "InvoiceDate") -> DataFrame:
    """Reduce the invoice timestamp to its calendar date; null stays null."""
    return df.withColumn(column, calendar_date(column))


def line_total(df: DataFrame, quantity: str = "Quantity", price: str = "UnitPrice",
               out: str = "TotalPrice") -> DataFrame:
    """Append quantity times unit price, exact, as ``decimal(18,3)``."""
    return df.withColumn(out, (F.col(quantity) * F.col(price)).cast(T.DecimalType(18, 3)))


def row_rules(raw: DataFrame) -> DataFrame:
    """The row-by-row cleaning steps that precede the percentile trim."""
    return (raw.transform(drop_missing_customer)
               .transform(fill_description)
               .transform(positive_quantity)
               .transform(normalize_invoice_date))


def _measures_frame(df: DataFrame, measures) -> DataFrame:
    schema = T.StructType([T.StructField("measure", T.StringType(), False),
                           T.StructField("ord", T.IntegerType(), False)])
    return df.sparkSession.createDataFrame([(m, i) for i, m in enumerate(measures)], schema)


def measured_values(df: DataFrame, measures=TRIM_MEASURES) -> DataFrame:
    """One ``(measure, value)`` row per non-null value of each measure."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in measures])
    return (df.select(F.inline(pairs))
              .where(F.col("value").isNotNull() & ~F.isnan("value")))


def approx_outlier_bounds(lines: DataFrame, measures=TRIM_MEASURES, lower: float = 0.01,
                          upper: float = 0.99, accuracy: int = 10000) -> DataFrame:
    """Percentile bounds from Spark's mergeable quantile summary.

    Memory is fixed by ``accuracy`` whatever the number of distinct values;
    each bound is a value of the column whose rank is within ``n / accuracy``
    of the exact rank.
    """
    pct = (measured_values(lines, measures).groupBy("measure")
           .agg(F.percentile_approx("value", [lower, upper], accuracy).alias("p")))
    bounds = pct.select("measure", F.col("p")[0].alias("lower"), F.col("p")[1].alias("upper"))
    return (F.broadcast(_measures_frame(lines, measures))
            .join(bounds, "measure", "left")
            .orderBy("ord").select("measure", "lower", "upper"))


@dataclass(frozen=True)
class Bounds:
    """Inclusive trim bounds per measure, as measured by :func:`percentile_bounds`."""

    values: dict  # measure -> (lower, upper); either may be None

    def table(self, spark: SparkSession) -> DataFrame:
        """One row ``(measure, lower, upper)`` per measure."""
        return spark.createDataFrame([(m, lo, hi) for m, (lo, hi) in self.values.items()], BOUNDS_SCHEMA)


def percentile_bounds(values: DataFrame, measures=TRIM_MEASURES, lower: float = 0.01,
                      upper: float = 0.99) -> Bounds:
    """Exact, linearly interpolated percentiles of each measure, rounded to 9 decimals.

    ``values`` holds ``measure``, ``value`` and ``n``, how often the value
    counts.  A measure with no values has null bounds.
    """
    found = exact_percentiles(values, [lower, upper])
    return Bounds({m: tuple(round(v, 9) for v in found[m]) if m in found else (None, None) for m in measures})


def outlier_bounds(lines: DataFrame, measures=TRIM_MEASURES, lower: float = 0.01,
                   upper: float = 0.99) -> Bounds:
    """The percentile bounds of ``lines``; nulls and NaN are ignored."""
    return percentile_bounds(measured_values(lines, measures).withColumn("n", F.lit(1)), measures, lower, upper)


def literal_bound(value: float, dtype: T.DataType, side: str):
    """The tightest literal of the column's own type equivalent to ``value``.

    ``x >= 1.07`` on an integer column is ``x >= 2``; on ``decimal(12,3)``
    ``x <= 84.9004`` is ``x <= 84.900``.  Keeping the literal in the column's
    type makes the comparison exact and lets Parquet filters push down.
    """
    d = Decimal(repr(value))
    rounding = ROUND_CEILING if side == "lower" else ROUND_FLOOR
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.lit(int(d.to_integral_value(rounding=rounding))).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        q = Decimal(1).scaleb(-dtype.scale)
        return F.lit(d.quantize(q, rounding=rounding)).cast(dtype)
    return F.lit(value).cast(dtype)


def within_bounds(lines: DataFrame, bounds: Bounds) -> Column:
    """Whether all measures of a line lie within their bounds, inclusive.

    Never true for a null value or a measure with null bounds.
    """
    cond = F.lit(True)
    types = {f.name: f.dataType for f in lines.schema.fields}
    for measure, (lo, hi) in bounds.values.items():
        if lo is None or hi is None:
            cond = cond & F.lit(False)
            continue
        c = F.col(measure)
        cond = cond & (c >= literal_bound(lo, types[measure], "lower")) \
                    & (c <= literal_bound(hi, types[measure], "upper"))
    return cond


def trim_outliers(lines: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep lines whose measures all lie within their bounds."""
    return lines.where(within_bounds(lines, bounds))


def clean_lines(raw: DataFrame, lower: float = 0.01, upper: float = 0.99,
                work: DataFrame | None = None) -> tuple[DataFrame, Bounds]:
    """Clean raw lines; returns the lazy cleaned lines and the bounds used.

    Measuring the bounds takes a few aggregation jobs over two pruned columns
    of ``raw``; the cleaned lines are then a single map-only pass: filter, trim
    and derive.  ``work`` may give the same rows laid out for the heavy pass
    (for example spread over more partitions); by default it is ``raw``.
    """
    bounds = outlier_bounds(row_rules(raw), TRIM_MEASURES, lower, upper)
    ruled = row_rules(raw if work is None else work)
    return line_total(trim_outliers(ruled, bounds)), bounds
