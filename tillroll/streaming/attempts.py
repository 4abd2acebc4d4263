"""Idempotent outputs for replayed micro-batches, without deleting anything.

A micro-batch (or a landed file) may be processed more than once: after a
failure Structured Streaming replays the batch with the same data.  Instead
of overwriting what an earlier attempt wrote, every attempt appends its rows
under a fresh partition ``<base>/<key>=<value>/attempt=<id>``; an append is
committed (its files become visible) only when the attempt's Spark job
succeeds, and nothing is ever deleted.  Readers keep,
for each key, the rows of one committed attempt (the greatest id), so a
replayed batch or a re-landed file counts exactly once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTEMPT = "attempt"


def new_attempt() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def one_attempt_per_key(rows: DataFrame, key: str, keep_attempt: bool = False) -> DataFrame:
    """Rows of the newest attempt of each key (``rows`` carries both columns).

    The attempts are few (one per batch or file and retry), so the choice is
    made on the distinct (key, attempt) pairs and applied with a semi-join.
    """
    chosen = (rows.select(key, ATTEMPT).distinct()
                  .groupBy(key).agg(F.max(ATTEMPT).alias(ATTEMPT)))
    kept = rows.join(chosen, [key, ATTEMPT], "left_semi")
    return kept if keep_attempt else kept.drop(ATTEMPT)
