"""Streaming jobs: resume from checkpoints, independence of batching, replays."""

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import cleaning
from tillroll.operators import dimensions
from tillroll.session import run_folder
from tillroll.streaming import late_lines, star_load, totals
from tillroll.streaming.lines import invoice_line_stream

DAY = dt.datetime(2024, 3, 1, 10, 0)


def made_up_lines(n_files=6, per_file=5):
    """Invented store lines: one file per day, one late line and one guest per file."""
    files = []
    for f in range(n_files):
        rows = []
        for i in range(per_file):
            invoiced = DAY + dt.timedelta(days=f, minutes=i)
            late = i == 0 and f > 2
            rows.append((f"{500 + f}", f"P{i % 3}", None if i == 1 else f"item {i % 3}",
                         i + 1, invoiced - dt.timedelta(days=20) if late else invoiced,
                         Decimal("1.250") * (i + 1), None if i == 4 else 100 + (f % 2),
                         "UK" if f % 2 else "FR", f"store_drop_{f:03d}.xlsx",
                         invoiced + dt.timedelta(hours=3)))
        files.append((f"store_drop_{f:03d}.xlsx", rows))
    return files


def land(spark, landing, files):
    os.makedirs(landing, exist_ok=True)
    for name, rows in files:
        path = f"{landing}/{name}"
        spark.createDataFrame(rows, schemas.RAW_LINES).coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
        part = [p for p in os.listdir(path + ".tmp") if p.endswith(".parquet")][0]
        os.replace(f"{path}.tmp/{part}", f"{path}.parquet")


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def batch_daily(spark, files):
    rows = [r for _, rs in files for r in rs]
    df = spark.createDataFrame(rows, schemas.RAW_LINES)
    from tillroll.streaming.lines import counts, line_revenue
    return {(r[0], r[1], r[2]) for r in counts(df).groupBy(F.to_date("InvoiceDate")).agg(
        F.sum(line_revenue()).cast("decimal(28,3)"), F.count(F.lit(1))).collect()}


def test_daily_totals_resume_after_stop(spark, folder):
    files = made_up_lines()
    land(spark, f"{folder}/landing", files[:3])
    first = totals.daily_sales(invoice_line_stream(spark, f"{folder}/landing", 1),
                               f"{folder}/out", f"{folder}/ck")
    assert {tuple(r) for r in first.collect()} == batch_daily(spark, files[:3])
    land(spark, f"{folder}/landing", files[3:])
    second = totals.daily_sales(invoice_line_stream(spark, f"{folder}/landing", 1),
                                f"{folder}/out", f"{folder}/ck")
    assert {tuple(r) for r in second.collect()} == batch_daily(spark, files)


def test_result_does_not_depend_on_batching(spark, folder):
    files = made_up_lines()
    land(spark, f"{folder}/landing", files)
    one = totals.customer_totals(invoice_line_stream(spark, f"{folder}/landing", 1),
                                 f"{folder}/out1", f"{folder}/ck1")
    all_ = totals.customer_totals(invoice_line_stream(spark, f"{folder}/landing", 100),
                                  f"{folder}/out2", f"{folder}/ck2")
    assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in all_.collect())


def test_late_lines_exactly_once(spark, folder):
    files = made_up_lines()
    land(spark, f"{folder}/landing", files[:4])
    late_lines.report_late_lines(invoice_line_stream(spark, f"{folder}/landing", 2),
                                 f"{folder}/late", f"{folder}/ck")
    land(spark, f"{folder}/landing", files[4:])
    out = late_lines.report_late_lines(invoice_line_stream(spark, f"{folder}/landing", 2),
                                       f"{folder}/late", f"{folder}/ck").collect()
    assert len(out) == 3
    assert all(r["delay_minutes"] == 20 * 24 * 60 + 180 for r in out)


def test_replayed_batch_counts_once(spark, folder):
    files = made_up_lines(3)
    land(spark, f"{folder}/landing", files)
    stream = invoice_line_stream(spark, f"{folder}/landing", 1, with_line_id=True)
    star_load.ingest(stream, f"{folder}/state")
    batch = spark.read.schema(schemas.RAW_LINES).parquet(f"{folder}/landing/store_drop_001.xlsx.parquet")
    from tillroll.sources.tables import line_id
    replay = batch.select("*", line_id().alias("line_id"))
    star_load.stage_batch(f"{folder}/state")(replay, 99)
    star = star_load.publish(spark, f"{folder}/state")
    rows = [r for _, rs in files for r in rs]
    expected_clean, _ = cleaning.clean_lines(spark.createDataFrame(rows, schemas.RAW_LINES))
    assert star.sales_fact.count() == expected_clean.count()
    dims = dimensions.build_star(expected_clean.withColumn("line_id", F.lit("x")), "line_id")
    assert sorted(star.customer_dim.collect()) == sorted(dims.customer_dim.collect())
    assert sorted(star.product_dim.collect()) == sorted(dims.product_dim.collect())


def test_compaction_keeps_the_table(spark, folder):
    files = made_up_lines()
    land(spark, f"{folder}/landing", files[:3])
    totals.daily_sales(invoice_line_stream(spark, f"{folder}/landing", 1), f"{folder}/out", f"{folder}/ck")
    before = {tuple(r) for r in totals.current(spark, f"{folder}/out", totals.DAILY,
                                               ["invoice_date"]).collect()}
    totals.compact(spark, f"{folder}/out", totals.DAILY, ["invoice_date"])
    after = {tuple(r) for r in totals.current(spark, f"{folder}/out", totals.DAILY,
                                              ["invoice_date"]).collect()}
    assert before == after == batch_daily(spark, files[:3])
    land(spark, f"{folder}/landing", files[3:])
    final = totals.daily_sales(invoice_line_stream(spark, f"{folder}/landing", 1),
                               f"{folder}/out", f"{folder}/ck")
    assert {tuple(r) for r in final.collect()} == batch_daily(spark, files)


def test_staging_compaction_keeps_the_star(spark, folder):
    files = made_up_lines()
    land(spark, f"{folder}/landing", files[:3])
    star_load.ingest(invoice_line_stream(spark, f"{folder}/landing", 1, with_line_id=True),
                     f"{folder}/state")
    star_load.publish(spark, f"{folder}/state")
    star_load.compact(spark, f"{folder}/state")
    land(spark, f"{folder}/landing", files[3:])
    star_load.ingest(invoice_line_stream(spark, f"{folder}/landing", 1, with_line_id=True),
                     f"{folder}/state")
    star = star_load.publish(spark, f"{folder}/state")
    rows = [r for _, rs in files for r in rs]
    expected, _ = cleaning.clean_lines(spark.createDataFrame(rows, schemas.RAW_LINES))
    assert star.sales_fact.count() == expected.count()
    got = sorted(tuple(r) for r in star.sales_fact.drop("sales_id").collect())
    want = sorted(tuple(r) for r in dimensions.build_sales_fact(
        expected.withColumn("line_id", F.lit("x"))).drop("sales_id").collect())
    assert got == want


def test_pieces_of_one_workbook_all_count(spark, folder):
    """Two landed files carry the same workbook name; the second also brings a repeated line."""
    (name, rows), = made_up_lines(1)
    for i, piece in enumerate((rows[:2], rows[1:])):
        land(spark, f"{folder}/landing", [(f"{name}.{i}", piece)])
        star_load.ingest(invoice_line_stream(spark, f"{folder}/landing", 1, with_line_id=True), f"{folder}/state")
    star = star_load.publish(spark, f"{folder}/state")
    expected, _ = cleaning.clean_lines(spark.createDataFrame(rows[:2] + rows[1:], schemas.RAW_LINES))
    assert star.sales_fact.count() == expected.count() > 0


def as_sets(star):
    return {name: sorted(map(str, df.drop("sales_id").collect())) for name, df in star.tables().items()}


def test_star_follows_bounds_that_later_files_move(spark, folder):
    """Every publish equals a batch load: lines leave and enter the bounds, and dimension rows with them."""
    def store_line(day, code, text, quantity, price, customer, country, file):
        when = None if day is None else DAY + dt.timedelta(days=day)
        return (f"{quantity}", code, text, quantity, when, Decimal(price), customer, country, file, DAY)

    waves = [
        [store_line(i % 7, f"P{i % 5}", f"item {i % 5}", 1 + i % 40, "1.5", i % 6, "UK", "a") for i in range(150)]
        + [store_line(90, "P9", "rare", 41, "2", 7, "Malta", "a"), store_line(8, "P1", "renamed", 41, "2", 1, "FR", "a")],
        [store_line(i % 9, f"P{i % 4}", None, 10 + i % 3, "1.5", i % 9, "DE", "b") for i in range(400)]
        + [store_line(None, "P8", "undated", 11, "1.5", 8, None, "b")],
        [store_line(3, "P2", "item 2", 90 + i, "7", 3, "UK", "c") for i in range(60)],
    ]
    rows = []
    for i, wave in enumerate(waves):
        land(spark, f"{folder}/landing", [(f"wave_{i}", wave)])
        rows += wave
        star_load.ingest(invoice_line_stream(spark, f"{folder}/landing", 1, with_line_id=True), f"{folder}/state")
        star = star_load.publish(spark, f"{folder}/state")
        expected, _ = cleaning.clean_lines(spark.createDataFrame(rows, schemas.RAW_LINES))
        batch = as_sets(dimensions.build_star(expected.withColumn("line_id", F.lit("x")), "line_id"))
        assert as_sets(star) == batch
        assert as_sets(star_load.current_star(spark, f"{folder}/state")) == batch
        if i == 0:
            published = star
            first = batch
    assert as_sets(published) == first  # an older version stays readable


@pytest.mark.parametrize("job", ["daily_sales", "monthly_sales", "top_products"])
def test_totals_of_few_keys_have_few_state_partitions(spark, folder, job):
    land(spark, f"{folder}/landing", made_up_lines(2))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        getattr(totals, job)(invoice_line_stream(spark, f"{folder}/landing"), f"{folder}/out", f"{folder}/ck").collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in os.listdir(f"{folder}/ck/state/0") if p.isdigit()]) == totals.FEW_KEYS


def test_arriving_lines_are_not_shuffled_to_leave_out_known_files(spark):
    lines = spark.range(0, 1000, numPartitions=4).select(F.format_string("file%d-%d", F.col("id") % 3, "id").alias("line_id"))
    fresh = star_load._not_taken_in(lines, f"{run_folder(spark, 'ledger')}/state")
    assert fresh.count() == 1000
    shuffled = re.findall(r"Exchange hashpartitioning[^\n]*\n([^\n]*)", fresh._jdf.queryExecution().toString())
    assert not [rows for rows in shuffled if "line_id" in rows]
