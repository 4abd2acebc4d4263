"""Jobs that clean raw invoice lines and load them into the star schema.

Each job takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<name>.parquet``, and returns a DataFrame.  Jobs that must persist
results write them under a fresh run folder inside the shared checkpoint
root and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.operators import cleaning, dimensions
from tillroll.session import run_concurrently, run_folder
from tillroll.sources.csv_files import write_csv
from tillroll.sources.tables import (Star, line_id, read_invoice_lines, read_star, spread,
                                     star_writes, table_path)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(folder, "invoice_lines"))


def clean_in_memory(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned lines as a lazy plan (the bounds are measured eagerly)."""
    cleaned, _ = cleaning.clean_lines(raw_lines(spark, folder))
    return cleaned.select(*schemas.CLEAN_COLUMNS)


def store_cleaned(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Clean ``raw``; write the bounds (``bounds``) and lines (``clean_lines``) under ``out``."""
    cleaned, bounds = cleaning.clean_lines(raw, work=spread(raw))
    bounds.table(spark).coalesce(1).write.parquet(f"{out}/bounds")
    cleaned.select(*schemas.CLEAN_COLUMNS).write.parquet(f"{out}/clean_lines")
    return spark.read.schema(_clean_schema()).parquet(f"{out}/clean_lines")


def stored_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned lines, written once for jobs that read them several times."""
    return store_cleaned(spark, raw_lines(spark, folder), run_folder(spark, "cleaned"))


def run_cleaning(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Clean ``raw`` and persist the result under ``out``.

    Writes the four bounds (``bounds``), the cleaned lines as Parquet
    (``clean_lines``) and as CSV (``clean_csv``); returns the stored lines.
    Once the bounds are known the cleaning is a map-only pass, so the two
    writes run as concurrent jobs over the same plan.  The bounds are measured
    on ``raw`` as read (two columns); the writes run over ``raw`` spread across
    the cluster when its scan is narrow.
    """
    cleaned, bounds = cleaning.clean_lines(raw, work=spread(raw))
    bounds.table(spark).coalesce(1).write.parquet(f"{out}/bounds")
    lines = cleaned.select(*schemas.CLEAN_COLUMNS)
    run_concurrently(lambda: lines.write.parquet(f"{out}/clean_lines"),
                     lambda: write_csv(lines, f"{out}/clean_csv"))
    return spark.read.schema(_clean_schema()).parquet(f"{out}/clean_lines")


def _clean_schema() -> T.StructType:
    fields = [T.StructField(f.name, T.DateType() if f.name == "InvoiceDate" else f.dataType)
              for f in schemas.RAW_LINES.fields]
    return T.StructType(fields + [T.StructField("TotalPrice", T.DecimalType(18, 3))])


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw lines, persisting bounds, table and CSV; return the lines."""
    return run_cleaning(spark, raw_lines(spark, folder), run_folder(spark, "clean_transactions"))


def run_star_load(spark: SparkSession, raw: DataFrame, out: str) -> Star:
    """Clean ``raw``, build the star from the stored lines and write it.

    The star reads the stored cleaned table, so the five outputs share one
    cleaning; ``sales_id`` is each stored line's scan id.  The CSV export and
    the five tables are written as concurrent jobs.  The dimensions are
    checked for one row per key before the star is returned, read back.
    """
    stored = store_cleaned(spark, raw, f"{out}/cleaning")
    return write_checked_star(spark, stored.select("*", line_id().alias("line_id")), f"{out}/star",
                              lambda: write_csv(stored, f"{out}/cleaning/clean_csv"))


def write_checked_star(spark: SparkSession, lines: DataFrame, out: str, *other_writes) -> Star:
    """Build the star of cleaned lines with ids, write it beside ``other_writes``, and check its keys."""
    run_concurrently(*other_writes, *star_writes(dimensions.build_star(lines, "line_id"), out))
    star = read_star(spark, out)
    dimensions.assert_one_row_per_key(star)
    return star


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw lines into a star; returns the written sales fact."""
    return run_star_load(spark, raw_lines(spark, folder),
                         run_folder(spark, "load_star_schema")).sales_fact


def built_star(spark: SparkSession, folder: str) -> Star:
    """The star of the raw lines for reports that read it once: cleaned and stored, the tables left lazy."""
    return dimensions.build_star(stored_clean_lines(spark, folder).select("*", line_id().alias("line_id")))


# Single cleaning steps over the raw lines.

def drop_missing_customer(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_missing_customer(raw_lines(spark, folder))


def fill_description(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_description(raw_lines(spark, folder))


def positive_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.positive_quantity(raw_lines(spark, folder))


def normalize_invoice_date(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_invoice_date(raw_lines(spark, folder))


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.line_total(raw_lines(spark, folder))


def _trim_input(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.positive_quantity(cleaning.drop_missing_customer(raw_lines(spark, folder)))


def outlier_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.outlier_bounds(_trim_input(spark, folder)).table(spark)


def approx_outlier_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.approx_outlier_bounds(_trim_input(spark, folder))


def trim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    lines = _trim_input(spark, folder)
    return cleaning.trim_outliers(lines, cleaning.outlier_bounds(lines))


# Dimensions and their conflicts, from the cleaned lines.

def build_time_dim(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_time_dim(clean_in_memory(spark, folder))


def build_country_dim(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_country_dim(clean_in_memory(spark, folder))


def build_customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_customer_dim(clean_in_memory(spark, folder))


def build_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_product_dim(clean_in_memory(spark, folder))


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dimension_conflicts(clean_in_memory(spark, folder))
