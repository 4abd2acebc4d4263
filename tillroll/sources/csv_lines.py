"""Parsing legacy cleaned CSV exports line by line, with a quarantine.

Input is one row per physical line: ``(file_name, line_no, line)``.  Each
line is split into fields with RFC 4180 quoting (a quoted field may hold
commas; a doubled quote inside quotes is one quote; quoted text is kept
exactly, spaces included) using Spark's regular-expression functions, so the
parse runs in the JVM with no Python per row.  Every field is then typed and
checked with ``try_`` casts; a line that fails any check is quarantined with
the reason of its first failure instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import CLEAN_CSV, CSV_EXPORT_HEADER

EXPORT_FIELDS = CSV_EXPORT_HEADER.split(",")

# One field: quoted (doubled quotes allowed inside) or a run without quotes and commas.
# Possessive, so that long fields take no stack.
_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_LINE = f"^(?:{_FIELD})(?:,(?:{_FIELD}))*$"
_NEXT_FIELD = f",({_FIELD})"
_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _unquote(f: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes."""
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(f.startswith('"'), inner).otherwise(f)


def split_fields(text: Column) -> Column:
    """The line's fields, unquoted; an empty field becomes null."""
    # With a comma before the first field too, an empty one is found like any other.
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_NEXT_FIELD), 1)
    return F.transform(raw, lambda f: F.nullif(_unquote(f), F.lit("")))


def parse_export_lines(rows: DataFrame) -> DataFrame:
    """Split and type the lines; adds ``record`` (struct) and ``reason`` columns.

    A leading byte-order mark is ignored.  Header and empty lines are removed
    first (they are neither good nor bad).  ``reason`` is null for a good line.
    """
    text = F.regexp_replace(F.col("line"), "^\ufeff", "")
    lines = rows.select("file_name", "line_no", "line", text.alias("text")).where(
        (F.col("text") != "") & (F.col("text") != CSV_EXPORT_HEADER))
    parsed = lines.withColumn("f", split_fields(F.col("text")))

    def field(name: str) -> Column:
        return F.get(F.col("f"), EXPORT_FIELDS.index(name))

    def matches(name: str, pattern: str) -> Column:
        return F.coalesce(field(name).rlike(pattern), F.lit(False))

    typed = F.struct(
        field("InvoiceNo").alias("InvoiceNo"),
        field("StockCode").alias("StockCode"),
        field("Description").alias("Description"),
        field("Quantity").try_cast("bigint").alias("Quantity"),
        F.try_to_date(field("InvoiceDate"), "yyyy-MM-dd").alias("InvoiceDate"),
        field("UnitPrice").try_cast("decimal(12,3)").alias("UnitPrice"),
        field("CustomerID").try_cast("bigint").alias("CustomerID"),
        field("Country").alias("Country"),
        field("TotalPrice").try_cast("decimal(18,3)").alias("TotalPrice"),
    )
    r = F.col("record")
    reason = (
        F.when(~F.col("text").rlike(_LINE), F.lit("malformed quoting"))
         .when(F.size("f") != len(EXPORT_FIELDS),
               F.concat(F.lit("expected 9 fields, found "), F.size("f").cast("string")))
         .when(~matches("Quantity", _INTEGER) | r["Quantity"].isNull(),
               F.lit("Quantity is not an integer"))
         .when(~matches("InvoiceDate", _DATE) | r["InvoiceDate"].isNull(),
               F.lit("InvoiceDate is not a valid yyyy-MM-dd date"))
         .when(~matches("UnitPrice", _DECIMAL) | r["UnitPrice"].isNull(),
               F.lit("UnitPrice is not a decimal"))
         .when(field("CustomerID").isNotNull()
               & (~matches("CustomerID", _INTEGER) | r["CustomerID"].isNull()),
               F.lit("CustomerID is not an integer"))
         .when(~matches("TotalPrice", _DECIMAL) | r["TotalPrice"].isNull(),
               F.lit("TotalPrice is not a decimal")))
    return parsed.withColumn("record", typed).withColumn("reason", reason)


STORED = T.StructType(
    [f for f in CLEAN_CSV.fields]
    + [T.StructField("text", T.StringType()), T.StructField("reason", T.StringType()),
       T.StructField("status", T.StringType())])


def stored_columns() -> list[Column]:
    """Columns of the stored parse: typed fields, text, reason and status."""
    return [
        F.col("file_name"), F.col("line_no"),
        *[F.col("record")[c].alias(c) for c in CLEAN_CSV.fieldNames()
          if c not in ("file_name", "line_no")],
        F.col("line").alias("text"), F.col("reason"),
        F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
         .alias("status"),
    ]


def stored_good_rows(spark, path: str) -> DataFrame:
    """Good rows of a stored parse (only the ``status=good`` partition is read)."""
    stored = spark.read.schema(STORED).parquet(path)
    return stored.where(F.col("status") == "good").select(*CLEAN_CSV.fieldNames())


def stored_quarantine(spark, path: str) -> DataFrame:
    stored = spark.read.schema(STORED).parquet(path)
    return stored.where(F.col("status") == "quarantine").select(
        "file_name", "line_no", "text", "reason")


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the lines that passed every check."""
    cols = [c for c in CLEAN_CSV.fieldNames() if c not in ("file_name", "line_no")]
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[F.col("record")[c].alias(c) for c in cols])


def quarantined(parsed: DataFrame) -> DataFrame:
    """Lines that failed a check, with their text and the first reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("line").alias("text"), "reason")
