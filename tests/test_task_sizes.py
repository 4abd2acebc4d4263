"""Plans that keep one task's share of the lines small, whatever the table's files and commonest values."""

import pandas as pd
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.graphs import stored
from tillroll.operators.retention import duplicate_lines
from tillroll.operators.spelling import names_by_spelling, with_unified_names
from tillroll.streaming.lines import invoice_line_stream


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_counted_after_lines_are_dealt_out(spark):
    lines = spark.createDataFrame([("1", "A", None), ("1", "A", None), ("1", None, "A")],
                                  "InvoiceNo string, StockCode string, Description string")
    repeats = duplicate_lines(lines)
    plan = _plan(repeats)
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert [tuple(r) for r in repeats.collect()] == [("1", "A", None, 2)]


def test_lines_are_not_shuffled_by_country_to_unify_names(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.createDataFrame([("UK", "Mug"), ("UK", "mug"), ("uk", "Mug"), (None, "Cup")], "Country string, Description string")
        unified = with_unified_names(lines, names_by_spelling(lines))
        assert "SortMergeJoin Country" not in _plan(unified) and "SortMergeJoin [Country" not in _plan(unified)
        assert sorted(map(tuple, unified.select("Country", "Description").collect()), key=str) == [
            ("UK", "Mug"), ("UK", "Mug"), ("UK", "Mug"), (None, "Cup")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_small_files_share_a_micro_batch(spark, data_dir, tmp_path):
    lines = spark.read.schema(schemas.RAW_LINES).parquet(f"{data_dir}/sf0.001/invoice_lines.parquet").limit(12)
    lines.repartition(4).write.parquet(f"{tmp_path}/landing")
    batches = {}
    for limit in (1 << 30, 1):
        (invoice_line_stream(spark, f"{tmp_path}/landing", max_bytes_per_trigger=limit).writeStream
         .foreachBatch(lambda batch, number, limit=limit: batches.setdefault(limit, []).append(batch.count()))
         .option("checkpointLocation", f"{tmp_path}/state{limit}").trigger(availableNow=True).start().awaitTermination())
    assert batches[1 << 30] == [12] and len(batches[1]) == 4 and sum(batches[1]) == 12


def test_long_texts_reach_python_a_few_megabytes_at_a_time(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"rows": [len(batch)], "bytes": [int(batch["text"].str.len().sum())]})

    texts = spark.range(0, 2_000, numPartitions=1).select(F.repeat(F.lit("mug "), 2_500).alias("text"))
    found = stored(texts.mapInPandas(sizes, "rows long, bytes long"), f"{tmp_path}/sizes").collect()
    assert sum(row["rows"] for row in found) == 2_000
    assert max(row["bytes"] for row in found) < 5_000_000
