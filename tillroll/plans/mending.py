"""Jobs that complete or mend the warehouse: legacy sales, broken keys, names typed in many ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import cleaning, repair, spelling
from tillroll.plans.exports import run_csv_source
from tillroll.plans.loading import raw_lines, store_cleaned, write_checked_star
from tillroll.session import run_folder
from tillroll.sources.tables import Star, line_id, read_star, read_table, write_star

LINE_COLUMNS = ["StockCode", "Description", "Quantity", "InvoiceDate", "CustomerID", "Country", "TotalPrice", "line_id"]


def backfill_star(spark: SparkSession, raw: DataFrame, exported: DataFrame, out: str) -> Star:
    """The star of the raw lines and of exported sales whose invoice no raw line has.

    ``exported`` holds good rows of legacy exports, read from storage.  They were
    trimmed when they were written, so the raw lines alone set the bounds, and
    apply to themselves alone.  An invoice counts as known if any raw line has
    its number, even one that cleaning drops; a missing number is unknown.
    Ids come from the stored rows: no two rows share one.
    """
    clean = store_cleaned(spark, raw, f"{out}/cleaning").select("*", line_id().alias("line_id"))
    sales = cleaning.fill_description(cleaning.positive_quantity(cleaning.drop_missing_customer(exported)))
    only_exported = (sales.select("*", line_id().alias("line_id"))
                     .join(raw.select("InvoiceNo").distinct(), "InvoiceNo", "left_anti"))
    lines = clean.select(LINE_COLUMNS).unionByName(only_exported.select(LINE_COLUMNS))
    return write_checked_star(spark, lines, f"{out}/star")


def legacy_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw lines and the legacy exports into one star; returns its sales fact."""
    out = run_folder(spark, "legacy_backfill")
    exported = run_csv_source(read_table(spark, folder, "csv_rows", schemas.CSV_ROWS), f"{out}/exports")
    return backfill_star(spark, raw_lines(spark, folder), exported, out).sales_fact


def repair_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repaired star and return its sales view: every sale once, none lost."""
    out = run_folder(spark, "repair_star")
    write_star(repair.repair_star(read_star(spark, folder)), out)
    star = read_star(spark, out)
    if wrong := repair.keys_without_one_row(star).first():
        raise ValueError(f"key {wrong['key']} in use has no single row in {wrong['dimension']}")
    return repair.complete_sales_view(star)


def unify_names(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star with one name per country and description; returns the names of all spellings."""
    out = run_folder(spark, "unify_names")
    clean = store_cleaned(spark, raw_lines(spark, folder), f"{out}/cleaning")
    spelling.names_by_spelling(clean).write.parquet(f"{out}/names")
    names = spark.read.parquet(f"{out}/names")
    write_checked_star(spark, spelling.with_unified_names(clean.select("*", line_id().alias("line_id")), names), f"{out}/star")
    return names
