"""Keeping the star schema current as store workbooks arrive.

Arriving lines are stored once and never rewritten:

* ``lines/attempt=<id>`` holds the lines of one micro-batch after the row rules
  (customer present, description filled, quantity above zero, day date), with
  their line total and a stable line id;
* ``ledger`` names the landed files that an attempt covers.  Its entry is one
  small file, written after the lines.  An attempt without an entry was cut off
  and is ignored, and a file in the ledger is skipped when a batch is replayed,
  so every landed file counts exactly once.  A workbook may land in several
  files; each is a landed file of its own.

The percentile trim needs bounds over all lines, and any new file can move them.
So the fact is not a copy: it is the stored lines inside the published bounds,
a filter that the Parquet scan applies.  Publishing works from the last
published state and reads, besides the new lines, only what moved:

* the value counts of quantity and price are added to, and give the bounds;
* ``values``, the latest date of every value that a key had, takes in new lines
  and older ones that the bounds now let in;
* where older lines have left the bounds, the values they had are looked up
  again among the remaining lines.

Dimension rows follow from ``values`` by "latest invoice date wins, ties to the
greatest value", so the result does not depend on arrival order, batching or
restarts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.operators import cleaning, dimensions
from tillroll.session import run_concurrently
from tillroll.sources import versioned
from tillroll.sources.tables import Star, read_table, table_path
from tillroll.streaming.attempts import ATTEMPT, new_attempt
from tillroll.streaming.lines import run_until_caught_up

FILE = "landed_file"
LEDGER = T.StructType([T.StructField(FILE, T.StringType()), T.StructField("source_file", T.StringType()),
                       T.StructField(ATTEMPT, T.StringType())])
COUNTS = T.StructType([T.StructField("measure", T.StringType()), T.StructField("value", T.DoubleType()),
                       T.StructField("n", T.LongType())])
VALUES = T.StructType([T.StructField("kind", T.StringType()), T.StructField("code", T.StringType()),
                       T.StructField("value", T.StringType()), T.StructField("date", T.DateType())])
LINES = T.StructType([T.StructField(f.name, T.DateType() if f.name == "InvoiceDate" else f.dataType)
                      for f in schemas.RAW_LINES.fields]
                     + [T.StructField("TotalPrice", T.DecimalType(18, 3)), T.StructField("line_id", T.StringType()),
                        T.StructField(FILE, T.StringType()), T.StructField(ATTEMPT, T.StringType())])
DIMENSIONS = {"time_dim": schemas.TIME_DIM, "customer_dim": schemas.CUSTOMER_DIM,
              "country_dim": schemas.COUNTRY_DIM, "product_dim": schemas.PRODUCT_DIM}


def _if_exists(read, spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The table that ``read`` returns, or an empty one if nothing was written yet."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The landed files taken in so far, each with the attempt that holds its lines."""
    entries = _if_exists(lambda: spark.read.schema(LEDGER).parquet(f"{root}/ledger"), spark, LEDGER)
    compacted = _if_exists(lambda: versioned.read_current(spark, f"{root}/compacted", LEDGER), spark, LEDGER)
    return entries.join(compacted, FILE, "left_anti").select(*LEDGER.names).unionByName(compacted)


def _not_taken_in(batch: DataFrame, root: str) -> DataFrame:
    """The lines of landed files that aren't in the ledger yet.

    The ledger has a short row for each file.  It goes to the lines, as Spark would
    shuffle them all where it can't tell the ledger's size.
    """
    landed = batch.withColumn(FILE, F.substring_index("line_id", "-", 1))
    return landed.join(F.broadcast(ledger(batch.sparkSession, root).select(FILE)), FILE, "left_anti")


def stage_batch(root: str):
    """A ``foreachBatch`` function that stores the lines of landed files not in the ledger yet."""
    def stage(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        fresh = _not_taken_in(batch, root)
        cleaning.line_total(cleaning.row_rules(fresh)).write.parquet(f"{root}/lines/{ATTEMPT}={attempt}")
        (fresh.select(FILE, "source_file").distinct().withColumn(ATTEMPT, F.lit(attempt))
         .coalesce(1).write.mode("append").parquet(f"{root}/ledger"))
    return stage


def ingest(lines: DataFrame, root: str) -> None:
    """Store every newly landed file; returns once the landed files are processed.

    ``lines`` must carry a ``line_id`` column (see
    :func:`tillroll.streaming.lines.invoice_line_stream`).
    """
    query = (lines.writeStream.foreachBatch(stage_batch(root))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def _lines_of(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """The stored lines of the attempts that ``files`` names; only their folders are read."""
    attempts = [r[ATTEMPT] for r in files.select(ATTEMPT).distinct().collect()]
    stored = _if_exists(lambda: spark.read.schema(LINES).parquet(f"{root}/lines"), spark, LINES)
    return stored.where(F.col(ATTEMPT).isin(attempts))


def compact(spark: SparkSession, root: str) -> None:
    """Gather the lines of many small attempts in one; later reads open fewer files.

    Nothing is deleted: published stars keep reading the attempts they name,
    which a retention policy can remove later.
    """
    files, attempt = ledger(spark, root), new_attempt()
    _lines_of(spark, root, files).drop(ATTEMPT).write.parquet(f"{root}/lines/{ATTEMPT}={attempt}")
    versioned.publish(files.withColumn(ATTEMPT, F.lit(attempt)), f"{root}/compacted")


def _value_dates(lines: DataFrame) -> DataFrame:
    """Every value that the lines give a day, country, customer or product, with its latest date."""
    def entry(kind: str, code: str, value=None):
        text = F.lit(None) if value is None else F.col(value)
        return F.struct(F.lit(kind).alias("kind"), F.col(code).cast("string").alias("code"),
                        text.cast("string").alias("value"))

    entries = F.array(entry("day", "InvoiceDate"), entry("country", "Country"),
                      entry("customer", "CustomerID", "Country"), entry("product", "StockCode", "Description"))
    return (lines.select(F.inline(entries), F.col("InvoiceDate").alias("date"))
            .where(F.col("code").isNotNull()).groupBy("kind", "code", "value").agg(F.max("date").alias("date")))


def _matching(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Rows whose kind, code and value are (``left_semi``) or aren't (``left_anti``) among ``others``."""
    others = others.select(*(F.col(c).alias(f"other_{c}") for c in ("kind", "code", "value")))
    same = [rows[c].eqNullSafe(others[f"other_{c}"]) for c in ("kind", "code", "value")]
    return rows.join(others, same, how)


class Published(NamedTuple):
    """One published state: what it covers and what the next one builds on."""

    path: str
    files: DataFrame
    counts: DataFrame
    values: DataFrame
    bounds: cleaning.Bounds


def _read_published(spark: SparkSession, path: str) -> Published:
    bounds = spark.read.schema(cleaning.BOUNDS_SCHEMA).parquet(f"{path}/bounds").collect()
    return Published(path, spark.read.schema(LEDGER).parquet(f"{path}/files"),
                     spark.read.schema(COUNTS).parquet(f"{path}/counts"),
                     spark.read.schema(VALUES).parquet(f"{path}/values"),
                     cleaning.Bounds({r["measure"]: (r["lower"], r["upper"]) for r in bounds}))


def _last_published(spark: SparkSession, root: str) -> Published | None:
    try:
        return _read_published(spark, versioned.current_path(spark, f"{root}/star"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _new_values(spark: SparkSession, root: str, last: Published | None, fresh: DataFrame,
                bounds: cleaning.Bounds) -> DataFrame:
    """``values`` after the fresh lines, and after the lines that the bounds let in or out."""
    entered = _value_dates(fresh.where(cleaning.within_bounds(fresh, bounds)))
    if last is None:
        return entered
    if last.bounds == bounds:
        found = last.values.unionByName(entered)
    else:
        older = _lines_of(spark, root, last.files)
        before, now = (F.coalesce(cleaning.within_bounds(older, b), F.lit(False)) for b in (last.bounds, bounds))
        left = _value_dates(older.where(before & ~now))
        found = (_matching(last.values, left, "left_anti").unionByName(entered)
                 .unionByName(_value_dates(older.where(now & ~before)))
                 .unionByName(_matching(_value_dates(older.where(before & now)), left, "left_semi")))
    return found.groupBy("kind", "code", "value").agg(F.max("date").alias("date"))


def _dimension_tables(values: DataFrame) -> dict[str, DataFrame]:
    def of(kind: str) -> DataFrame:
        return values.where(F.col("kind") == kind)

    countries = dimensions.build_country_dim(of("country"), "code")
    customers = of("customer").withColumn("code", F.col("code").cast("long"))
    return {"time_dim": dimensions.build_time_dim(of("day"), "date"), "country_dim": countries,
            "customer_dim": dimensions.build_customer_dim(customers, countries, "code", "value", "date"),
            "product_dim": dimensions.build_product_dim(of("product"), "code", "value", "date")}


def publish(spark: SparkSession, root: str) -> Star:
    """Publish the star over everything ingested so far and return it.

    The state and the dimensions are written under a fresh version folder and
    checked for one row per dimension key before the version is recorded, so
    readers of :func:`current_star` never see a half-written or invalid star.
    """
    last = _last_published(spark, root)
    version, path = versioned.new_version(f"{root}/star")
    ledger(spark, root).write.parquet(f"{path}/files")
    files = spark.read.schema(LEDGER).parquet(f"{path}/files")
    if last is not None:
        files = files.join(last.files, FILE, "left_anti")
    fresh = _lines_of(spark, root, files).join(files.select(FILE), FILE, "left_semi")

    counts = cleaning.measured_values(fresh).withColumn("n", F.lit(1).cast("long"))
    if last is not None:
        counts = counts.unionByName(last.counts)
    counts.groupBy("measure", "value").agg(F.sum("n").alias("n")).write.parquet(f"{path}/counts")
    bounds = cleaning.percentile_bounds(spark.read.schema(COUNTS).parquet(f"{path}/counts"))
    bounds.table(spark).coalesce(1).write.parquet(f"{path}/bounds")

    _new_values(spark, root, last, fresh, bounds).write.parquet(f"{path}/values")
    tables = _dimension_tables(spark.read.schema(VALUES).parquet(f"{path}/values"))
    run_concurrently(*(lambda name=name, df=df: df.write.parquet(table_path(path, name))
                       for name, df in tables.items()))
    star = _star_at(spark, root, path)
    dimensions.assert_one_row_per_key(star)
    versioned.commit(spark, f"{root}/star", version, path)
    return star


def _star_at(spark: SparkSession, root: str, path: str) -> Star:
    published = _read_published(spark, path)
    lines = cleaning.trim_outliers(_lines_of(spark, root, published.files), published.bounds)
    return Star(sales_fact=dimensions.build_sales_fact(lines, "line_id"),
                **{name: read_table(spark, path, name, schema) for name, schema in DIMENSIONS.items()})


def current_star(spark: SparkSession, root: str) -> Star:
    """The newest published star."""
    return _star_at(spark, root, versioned.current_path(spark, f"{root}/star"))
