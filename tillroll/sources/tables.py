"""Readers for the Parquet tables the jobs consume.

Every reader applies a fixed schema.  Column pruning and predicate pushdown
reach the Parquet scan because the readers return plain, lazy scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def line_id() -> Column:
    """A stable, unique id for each row of a Parquet file scan.

    It combines a 64-bit hash of the file path with the row's position in the
    file, both taken from the scan's hidden ``_metadata`` column.  The id needs
    no shuffle and is the same when a lost task is recomputed.
    """
    return F.concat_ws(
        "-",
        F.lower(F.hex(F.xxhash64(F.col("_metadata.file_path")))),
        F.col("_metadata.row_index").cast("string"),
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster before heavy per-row work.

    A scan yields one task per file split; a small input (a single file or
    row group) can leave most cores idle through the writes that follow.
    When the scan has fewer partitions than the default parallelism, the rows
    are dealt round-robin over that many partitions; a large input with
    enough splits is left as it is, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_invoice_lines(spark: SparkSession, path: str, with_line_id: bool = False) -> DataFrame:
    """Raw invoice lines from a Parquet file or folder.

    With ``with_line_id`` an extra ``line_id`` column identifies each physical
    row; the star loader uses it as the fact's ``sales_id``.
    """
    df = spark.read.schema(schemas.RAW_LINES).parquet(path)
    if with_line_id:
        df = df.select(*schemas.RAW_COLUMNS, line_id().alias("line_id"))
    return df


@dataclass(frozen=True)
class Star:
    """The five tables of the sales star schema."""

    sales_fact: DataFrame
    time_dim: DataFrame
    customer_dim: DataFrame
    country_dim: DataFrame
    product_dim: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.STAR_SCHEMAS}


def read_star(spark: SparkSession, folder: str) -> Star:
    """The star tables stored as ``<folder>/<table>.parquet``."""
    return Star(**{name: read_table(spark, folder, name, schema)
                   for name, schema in schemas.STAR_SCHEMAS.items()})


def star_writes(star: Star, folder: str, mode: str = "errorifexists") -> list:
    """One write action per star table, to ``<folder>/<table>.parquet``."""
    return [lambda df=df, name=name: df.write.mode(mode).parquet(table_path(folder, name))
            for name, df in star.tables().items()]


def write_star(star: Star, folder: str, mode: str = "errorifexists") -> None:
    """Write the five star tables, as concurrent jobs."""
    from tillroll.session import run_concurrently
    run_concurrently(*star_writes(star, folder, mode))
