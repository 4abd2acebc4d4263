"""Tables that are written once between the steps of a job."""

import tempfile
import time

from pyspark.sql import functions as F

from tillroll.operators.graphs import stored


def _shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(at).getName().startswith("shuffle_") for at in range(files.size()))


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n"))
    table = stored(counts, tempfile.mkdtemp(prefix="stored-") + "/counts")
    for _ in range(50):
        if _shuffle_files(spark) <= before:
            break
        time.sleep(0.2)
    assert _shuffle_files(spark) <= before
    assert {r.k: r.n for r in table.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}
