"""Versioned table folders that are replaced atomically.

A table is a folder of immutable versions, ``<target>/v=<version>``, plus a
small log ``<target>/_versions`` with one appended record per completed
version.  A writer writes a whole new version and only then appends its
record; readers resolve the newest recorded version.  A reader therefore sees
either the old table or the new one, never a half-written mix, on any file
system Spark can write to.  Old versions are left for the operator's
retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([T.StructField("version", T.StringType()),
                            T.StructField("path", T.StringType()),
                            T.StructField("committed_at", T.TimestampNTZType())])


def _new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def new_version(target: str) -> tuple[str, str]:
    """A fresh ``(version, path)`` under ``target``; nothing is written yet."""
    version = _new_version()
    return version, f"{target.rstrip('/')}/v={version}"


def commit(spark: SparkSession, target: str, version: str, path: str) -> None:
    """Record a completely written version; readers switch to it from now on."""
    record = spark.createDataFrame(
        [(version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _LOG_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/_versions")


def publish(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``target``; returns the version's path."""
    version, path = new_version(target)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit(df.sparkSession, target, version, path)
    return path


def current_path(spark: SparkSession, target: str) -> str:
    """Path of the newest committed version of ``target``."""
    log = spark.read.schema(_LOG_SCHEMA).parquet(f"{target.rstrip('/')}/_versions")
    row = log.orderBy(F.col("version").desc()).select("path").first()
    if row is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return row["path"]


def read_current(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(current_path(spark, target))
