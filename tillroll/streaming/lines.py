"""Invoice lines as a Structured Streaming source, and a restartable runner.

Store workbooks land as files in one folder (already converted to Parquet in
the raw-line schema).  The file source picks files up oldest first, at most
``max_files_per_trigger`` per micro-batch, and records the files of each
batch in its checkpoint, so a restarted query neither skips nor repeats a
file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.sources.tables import line_id


#: By default the file source skips files a week older than the newest one it has seen.
_ANY_AGE = "36500d"


def invoice_line_stream(spark: SparkSession, landing: str,
                        max_files_per_trigger: int | None = None,
                        with_line_id: bool = False,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the raw invoice lines landing in ``landing``.

    Each micro-batch has a fixed cost, for its state above all.  With many small
    files, ``max_bytes_per_trigger`` makes fewer batches than
    a number of files does; only one of the two can be given.
    """
    reader = spark.readStream.schema(schemas.RAW_LINES).option("maxFileAge", _ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    lines = reader.parquet(landing)
    if with_line_id:
        lines = lines.select(*schemas.RAW_COLUMNS, line_id().alias("line_id"))
    return lines


def counts(lines: DataFrame) -> DataFrame:
    """The lines a running total counts: the row rules of the cleaning job.

    Customer, invoice time and unit price present, quantity above zero.  The
    percentile trim is not applied: it needs the whole, final input.
    """
    return lines.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull()
                       & F.col("UnitPrice").isNotNull() & (F.col("Quantity") > 0))


def line_revenue() -> Column:
    return (F.col("Quantity") * F.col("UnitPrice")).cast("decimal(18,3)")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
