"""Jobs that read or write files: legacy CSV exports, the dashboard's CSV
export and the materialised sales view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.columns import row_checksum
from tillroll.operators import reporting
from tillroll.operators.reporting import NO_FILTER, SalesFilter
from tillroll.operators.star import sales_star_join
from tillroll.session import run_folder, shared_root
from tillroll.sources import csv_lines, versioned
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.tables import read_star, read_table, spread

EXPORT_SCHEMA = T.StructType([
    T.StructField("sales_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total_price", T.DecimalType(18, 3)),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("description", T.StringType()),
])

VIEW_SCHEMA = T.StructType([
    T.StructField("sales_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total_price", T.DecimalType(18, 3)),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])


# Legacy CSV exports

def run_csv_source(rows: DataFrame, out: str) -> DataFrame:
    """Parse export lines in one pass and store them under ``out/lines``.

    The table is partitioned by ``status``: ``good`` rows hold the typed
    fields, ``quarantine`` rows the line's text and the reason it failed.
    Returns the good rows, read back.
    """
    csv_lines.parse_export_lines(rows).select(*csv_lines.stored_columns()).write \
        .partitionBy("status").parquet(f"{out}/lines")
    return csv_lines.stored_good_rows(rows.sparkSession, f"{out}/lines")


def clean_csv_source(spark: SparkSession, folder: str) -> DataFrame:
    rows = spread(read_table(spark, folder, "csv_rows", schemas.CSV_ROWS))
    return run_csv_source(rows, run_folder(spark, "clean_csv_source"))


# Dashboard CSV export

def export_filtered_csv(view: DataFrame, out: str) -> DataFrame:
    """Write the filtered rows with a ``yyyy-MM`` month label as CSV; return them read back.

    The read-back is compared with the rows written by an order-free checksum
    (one pass over each side, no shuffle), so a value that does not
    round-trip fails the job.
    """
    rows = reporting.filtered_export_rows(view)
    write_csv(rows, out)
    back = read_csv(view.sparkSession, out, EXPORT_SCHEMA)
    if row_checksum(back) != row_checksum(rows):
        raise ValueError(f"CSV export under {out} does not round-trip")
    return back


def filtered_csv_export(spark: SparkSession, folder: str,
                        filters: SalesFilter = NO_FILTER) -> DataFrame:
    view = reporting.filtered_sales(read_star(spark, folder), filters)
    return export_filtered_csv(view, run_folder(spark, "filtered_csv_export"))


# Materialised sales view

def materialize_sales_view(view: DataFrame, target: str) -> str:
    """Publish the view as a new version of ``target``, partitioned by year and month."""
    return versioned.publish(view, target, ["year", "month"])


def read_sales_view(spark: SparkSession, target: str, start_date=None,
                    end_date=None) -> DataFrame:
    """The current materialised view, optionally restricted to a date range.

    The date range is also stated on the partition columns, so only the
    partitions of the months in range are listed and read.
    """
    view = versioned.read_current(spark, target, VIEW_SCHEMA).select(*schemas.SALES_VIEW_COLUMNS)
    if start_date is None or end_date is None:
        return view
    start, end = dt.date.fromisoformat(str(start_date)), dt.date.fromisoformat(str(end_date))
    ym = F.col("year") * 100 + F.col("month")
    return view.where(ym.between(start.year * 100 + start.month, end.year * 100 + end.month)
                      & F.col("invoice_date").between(F.lit(start), F.lit(end)))


def materialized_sales_view(spark: SparkSession, folder: str) -> DataFrame:
    target = f"{shared_root(spark)}/tillroll/materialized_sales_view"
    materialize_sales_view(sales_star_join(read_star(spark, folder)), target)
    return read_sales_view(spark, target)
