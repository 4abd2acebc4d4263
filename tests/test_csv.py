"""CSV source with quarantine, and the CSV sink's byte-for-byte round trip."""

import csv
import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation

import duckdb
from pyspark.sql import types as T

from tillroll.sources.csv_lines import parse_export_lines
from tillroll import schemas
from tillroll.plans.exports import EXPORT_SCHEMA, export_filtered_csv, run_csv_source
from tillroll.session import run_folder
from tillroll.sources import csv_lines
from tillroll.sources.csv_files import read_csv, write_csv

HEADER = schemas.CSV_EXPORT_HEADER


def _decimal(text, scale):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    try:
        return Decimal(text).quantize(Decimal(1).scaleb(-scale))
    except InvalidOperation:
        return None


def brute_force_parse(rows):
    """Independent parser built on Python's csv module, for comparison."""
    good = []
    for file_name, line_no, line in rows:
        text = line[1:] if line.startswith("﻿") else line
        if text == "" or text == HEADER:
            continue
        quoted_ok = re.fullmatch(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*', text)
        fields = next(csv.reader([text])) if quoted_ok else []
        if len(fields) != 9:
            continue
        fields = [f if f != "" else None for f in fields]
        inv, code, desc, qty, date, price, cust, country, total = fields
        if qty is None or not re.fullmatch(r"-?[0-9]+", qty):
            continue
        if date is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
            continue
        try:
            day = dt.date.fromisoformat(date)
        except ValueError:
            continue
        p, t = _decimal(price, 3), _decimal(total, 3)
        if p is None or t is None:
            continue
        if cust is not None and not re.fullmatch(r"-?[0-9]+", cust):
            continue
        good.append((file_name, line_no, inv, code, desc, int(qty), day, p,
                     int(cust) if cust is not None else None, country, t))
    return good


def test_csv_source_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{folder}/csv_rows.parquet'").fetchall()
    df = spark.createDataFrame(rows, schemas.CSV_ROWS)
    got = sorted(tuple(r) for r in run_csv_source(df, run_folder(spark, "test_csv")).collect())
    assert got == sorted(brute_force_parse(rows))


def test_csv_source_reasons(spark):
    # Made-up export lines covering each kind of defect.
    lines = [
        "﻿" + HEADER,
        '1,A,"MUG, ""BIG""",2,2024-01-05,1.50,7,UK,3.00',
        "2,B,LAMP,2,2024-02-30,1.50,7,UK,3.00",
        "3,C,LAMP,two,2024-01-05,1.50,7,UK,3.00",
        "4;D;LAMP;2;2024-01-05;1.50;7;UK;3.00",
        "",
        HEADER,
        "5,E,LAMP,2,2024-01-05,1.50,,UK,3.00",
        '6,F,LAMP," 2",2024-01-05,1.50,7,UK,3.00',
        "7,G,LAMP,2,2024-01-05,1.50,7,UK",
        "8,H,LAMP,2,05/01/2024,1.50,7,UK,3.00",
        "9,I,LAMP,2,2024-01-05,$1.50,7,UK,3.00",
        ",J,LAMP,2,2024-01-05,1.50,7,,3.00",
    ]
    rows = [("f.csv", i + 1, text) for i, text in enumerate(lines)]
    parsed = csv_lines.parse_export_lines(spark.createDataFrame(rows, schemas.CSV_ROWS))
    good = {r["line_no"]: r for r in csv_lines.good_rows(parsed).collect()}
    bad = {r["line_no"]: r["reason"] for r in csv_lines.quarantined(parsed).collect()}
    assert sorted(good) == [2, 8, 13]
    assert good[13]["InvoiceNo"] is None and good[13]["StockCode"] == "J" and good[13]["Country"] is None
    assert good[2]["Description"] == 'MUG, "BIG"'
    assert good[8]["CustomerID"] is None
    assert set(bad) == {3, 4, 5, 9, 10, 11, 12}
    assert "date" in bad[3] and "Quantity" in bad[4] and "Quantity" in bad[9]
    assert "fields" in bad[10] and "UnitPrice" in bad[12]


def test_csv_sink_round_trips_text(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    # Made-up text with the awkward cases: quotes, commas, padding, line breaks.
    texts = ['say "hi"', "a, b", "  padded  ", "two\nlines", "Müller's café", None, '""', "\\", ""]
    df = spark.createDataFrame(list(enumerate(texts)), schema)
    out = run_folder(spark, "test_csv_sink")
    write_csv(df, out)
    back = sorted(tuple(r) for r in read_csv(spark, out, schema).collect())
    assert back == sorted(enumerate(texts), key=lambda r: r[0])


def test_filtered_export_round_trip(spark, data_dir):
    from tillroll.operators.reporting import SalesFilter, filtered_sales
    from tillroll.sources.tables import read_star
    star = read_star(spark, os.path.join(data_dir, "sf0.01"))
    view = filtered_sales(star, SalesFilter("2024-03-01", "2024-05-31"))
    back = export_filtered_csv(view, run_folder(spark, "test_export"))
    assert back.schema == EXPORT_SCHEMA
    assert back.count() == view.count()
    assert {r["month"] for r in back.select("month").distinct().collect()} == {
        "2024-03", "2024-04", "2024-05"}


def test_stored_quarantine_keeps_bad_lines_with_reasons(spark):
    # Made-up export lines: one good, two bad, one header.
    lines = [HEADER, "1,A,LAMP,2,2024-01-05,1.50,7,UK,3.00", "2,B,LAMP,x,2024-01-05,1.50,7,UK,3.00",
             "3,C,LAMP,2,2024-13-01,1.50,7,UK,3.00"]
    rows = spark.createDataFrame([("q.csv", i + 1, t) for i, t in enumerate(lines)], schemas.CSV_ROWS)
    out = run_folder(spark, "test_quarantine")
    good = run_csv_source(rows, out)
    assert [r["line_no"] for r in good.collect()] == [2]
    bad = {r["line_no"]: r for r in csv_lines.stored_quarantine(spark, f"{out}/lines").collect()}
    assert sorted(bad) == [3, 4]
    assert bad[3]["text"] == lines[2] and "Quantity" in bad[3]["reason"]
    assert "date" in bad[4]["reason"]


def test_long_quoted_fields_parse(spark):
    # A made-up description far beyond the usual length, with quotes and commas.
    text = 'wide, "lamp" ' * 8000
    quoted = text.replace('"', '""')
    rows = spark.createDataFrame([("q.csv", 1, f'1,A,"{quoted}",2,2024-01-05,1.50,7,UK,3.00')], schemas.CSV_ROWS)
    parsed = parse_export_lines(rows).first()
    assert parsed["reason"] is None and parsed["record"]["Description"] == text
