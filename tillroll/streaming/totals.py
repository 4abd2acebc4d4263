"""Running totals over arriving invoice lines, kept as an upserted table.

A streaming aggregation keeps one state row per key in Spark's state store
(checkpointed with the query).  In ``update`` mode each micro-batch emits
only the keys it changed, with their new totals; the sink writes those rows
to ``<out>/changes/batch_id=<n>/attempt=<id>`` (a replayed batch writes a new
attempt, see :mod:`tillroll.streaming.attempts`).  The current table is the
newest row of each key, so the result is exactly-once and independent of how
files were batched.

There is no watermark: a line may arrive weeks late and must still update
its day, so state is kept for every key (days, months, customers or product
descriptions), which is what the tables being maintained hold anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.errors import AnalysisException

from tillroll.functions.columns import NO_DESCRIPTION, month_label
from tillroll.sources import versioned
from tillroll.streaming.attempts import ATTEMPT, new_attempt, one_attempt_per_key
from tillroll.streaming.lines import counts, line_revenue, run_until_caught_up

BATCH = "batch_id"
#: State partitions of totals by day, month or product. Each costs every micro-batch a task and 40 KB of metrics.
FEW_KEYS = 16


def _write_changes(out: str):
    def write(changes: DataFrame, batch_id: int) -> None:
        (changes.withColumn(BATCH, F.lit(batch_id).cast("long"))
                .withColumn(ATTEMPT, F.lit(new_attempt()))
                .write.mode("append").partitionBy(BATCH, ATTEMPT).parquet(f"{out}/changes"))
    return write


def maintain(lines: DataFrame, keys: list[Column], aggregates: list[Column], out: str,
             checkpoint: str, partitions: int | None = None) -> None:
    """Run a keyed streaming aggregation until the available input is consumed.

    The state has as many partitions as any shuffle, but at most ``partitions``.
    A checkpoint keeps the number it began with.
    """
    totals = lines.groupBy(*keys).agg(*aggregates)
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(_write_changes(out))
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    conf = lines.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(min(int(before), partitions or int(before))))
    try:
        query = writer.start()  # takes its own copy of the settings
    finally:
        conf.set("spark.sql.shuffle.partitions", before)
    run_until_caught_up(query)


def _snapshot(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame | None:
    """The newest compacted snapshot (rows tagged with the last batch it covers)."""
    try:
        path = versioned.current_path(spark, f"{out}/snapshots")
    except (FileNotFoundError, AnalysisException):
        return None
    return spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])) \
        .parquet(path)


def current(spark: SparkSession, out: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table: the row of each key from the newest batch that changed it.

    Reads the newest snapshot (see :func:`compact`) and only the batches after
    it; older change partitions are pruned by their ``batch_id``.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType()),
                                         T.StructField(ATTEMPT, T.StringType())])
    changes = spark.read.schema(full).parquet(f"{out}/changes")
    snapshot = _snapshot(spark, out, schema)
    if snapshot is not None:
        through = snapshot.agg(F.max(BATCH)).first()[0]
        if through is not None:
            changes = changes.where(F.col(BATCH) > F.lit(through))
    changes = one_attempt_per_key(changes, BATCH)
    if snapshot is not None:
        changes = changes.unionByName(snapshot)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def compact(spark: SparkSession, out: str, schema: T.StructType, keys: list[str]) -> str:
    """Publish the current table as a snapshot so later reads skip older batches.

    Safe to run while the stream runs: the snapshot covers the batches up to
    the newest one it read, and readers add only batches after that.  Nothing
    is deleted; old change folders can be removed by retention policy.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    newest = spark.read.schema(full).parquet(f"{out}/changes").agg(F.max(BATCH)).first()[0]
    if newest is None:
        raise ValueError(f"no changes under {out} to compact")
    # Rows of batches newer than ``newest`` that land meanwhile may enter the
    # snapshot; readers still take those batches' own rows, which are newer.
    state = current(spark, out, schema, keys)
    return versioned.publish(state.withColumn(BATCH, F.lit(newest).cast("long")),
                             f"{out}/snapshots")


DAILY = T.StructType([T.StructField("invoice_date", T.DateType()),
                      T.StructField("revenue", T.DecimalType(28, 3)),
                      T.StructField("lines", T.LongType())])
MONTHLY = T.StructType([T.StructField("month", T.StringType()),
                        T.StructField("revenue", T.DecimalType(28, 3)),
                        T.StructField("lines", T.LongType())])
CUSTOMERS = T.StructType([T.StructField("customer_id", T.LongType()),
                          T.StructField("spend", T.DecimalType(28, 3)),
                          T.StructField("lines", T.LongType()),
                          T.StructField("last_purchase_date", T.DateType())])
PRODUCT_UNITS = T.StructType([T.StructField("description", T.StringType()),
                              T.StructField("quantity", T.LongType())])


def _revenue_and_lines() -> list[Column]:
    return [F.sum(line_revenue()).cast("decimal(28,3)").alias("revenue"),
            F.count(F.lit(1)).alias("lines")]


def daily_sales(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    maintain(counts(lines), [F.to_date("InvoiceDate").alias("invoice_date")],
             _revenue_and_lines(), out, checkpoint, FEW_KEYS)
    return current(lines.sparkSession, out, DAILY, ["invoice_date"]).orderBy("invoice_date")


def monthly_sales(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    maintain(counts(lines), [month_label(F.to_date("InvoiceDate")).alias("month")],
             _revenue_and_lines(), out, checkpoint, FEW_KEYS)
    return current(lines.sparkSession, out, MONTHLY, ["month"]).orderBy("month")


def customer_totals(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    maintain(counts(lines), [F.col("CustomerID").alias("customer_id")],
             [F.sum(line_revenue()).cast("decimal(28,3)").alias("spend"),
              F.count(F.lit(1)).alias("lines"),
              F.max(F.to_date("InvoiceDate")).alias("last_purchase_date")], out, checkpoint)
    return current(lines.sparkSession, out, CUSTOMERS, ["customer_id"])


def top_products(lines: DataFrame, out: str, checkpoint: str, n: int = 10) -> DataFrame:
    """Units per description maintained by key; the top ``n`` read from that table."""
    maintain(counts(lines),
             [F.coalesce(F.col("Description"), F.lit(NO_DESCRIPTION)).alias("description")],
             [F.sum("Quantity").alias("quantity")], out, checkpoint, FEW_KEYS)
    units = current(lines.sparkSession, out, PRODUCT_UNITS, ["description"])
    order = [F.col("quantity").desc(), F.col("description").asc()]
    top = units.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "description", "quantity").orderBy("rank")
