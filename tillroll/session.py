"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Both sides of an exchange with Python hold several copies of a batch, in every task.
BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs expect.

    Adaptive execution (partition coalescing, skew-join splitting) stays on,
    the session time zone is UTC so dates never shift, streaming state lives
    in RocksDB (off-heap, so per-customer running totals do not fill the
    executor heap), and the UI is off.  On a cluster ``master`` is left to
    ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named in ``spark.checkpoint.dir``.  When that setting is
    missing and Spark runs in local mode, a fresh folder is created and
    registered; on a cluster the setting is required, because a folder local
    to the driver machine is not visible to executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of about ``BATCH_BYTES``, unless the session has a bound of its own.

    Spark's default takes 10,000 rows or 64 MiB, which is much memory for long
    texts.  The setting is read when a result is computed, so it stays.
    """
    if _BATCH_KEY not in spark.conf.getAll:
        spark.conf.set(_BATCH_KEY, str(BATCH_BYTES))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by registering the shared root."""
    shared_root(spark)


def run_concurrently(*actions) -> list:
    """Run independent Spark actions (callables) at the same time; return their results.

    Each action submits its own job; Spark schedules their tasks side by side,
    so small jobs (a dimension write, a CSV export) fill cores that one job
    alone would leave idle.  The first error is raised after all finish.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


__all__ = ["build_session", "shared_root", "run_folder", "bound_batches", "local_path",
           "ensure_checkpoint_dir", "is_local", "run_concurrently"]
