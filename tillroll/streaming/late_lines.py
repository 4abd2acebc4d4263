"""Report of invoice lines that arrived long after their invoice time.

A stateless filter over the stream, written with the Parquet file sink: the
sink's own commit log makes the output exactly-once across restarts, and a
batch read of the output folder sees only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.streaming.lines import run_until_caught_up

LATE_LINES = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("delay_minutes", T.LongType()),
])

_MICROS_PER_DAY = 86_400_000_000


def late_lines(lines: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Lines received more than ``max_delay_days`` after their invoice time."""
    delay = F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), F.col("received_at"))
    return (lines.where(F.col("InvoiceDate").isNotNull() & F.col("received_at").isNotNull()
                        & (delay > F.lit(max_delay_days * _MICROS_PER_DAY)))
                 .select("InvoiceNo", "StockCode", "InvoiceDate", "source_file", "received_at",
                         F.floor(delay / F.lit(60_000_000)).cast("long").alias("delay_minutes")))


def report_late_lines(lines: DataFrame, out: str, checkpoint: str,
                      max_delay_days: int = 7) -> DataFrame:
    """Append the late lines to ``out`` until the input is consumed; return the report."""
    query = (late_lines(lines, max_delay_days).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    run_until_caught_up(query)
    return lines.sparkSession.read.schema(LATE_LINES).parquet(out)
