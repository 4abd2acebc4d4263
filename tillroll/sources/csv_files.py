"""CSV sink and source that keep text byte for byte.

Spark's CSV defaults trim unquoted spaces and escape quotes with a
backslash; these helpers write RFC 4180 style instead (quotes doubled, text
padded with spaces or holding commas and line breaks kept as is) and read it
back with the same rules and a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of UTF-8 CSV parts with a header and no index column.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    (df.write.mode(mode).options(**CSV_OPTIONS)
       .option("quoteAll", "false").option("emptyValue", '""').option("nullValue", "")
       .csv(path))


#: Stands for an unquoted empty field while parsing; it must differ from the empty string.
_NULL = "\x00"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a fixed, never inferred, schema.

    ``multiLine`` lets quoted fields hold line breaks; an unquoted empty field
    reads as null and a quoted empty field as the empty string.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
                 .option("multiLine", "true").option("mode", "FAILFAST")
                 .option("nullValue", _NULL).option("emptyValue", "")
                 .csv(path))
