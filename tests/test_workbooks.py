"""Workbook source: header mapping, sparse cells, shared and inline strings, dates."""

import datetime as dt
import tempfile
import time
import zipfile
from decimal import Decimal
from io import BytesIO
from xml.etree import ElementTree

import pyarrow as pa

from tillroll.schemas import RAW_LINES
from tillroll.sources.workbooks import _decoder, _kind, read_workbooks

from .xlsx import write_workbook

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
          "CustomerID", "Country"]


def test_two_workbooks_become_raw_lines(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-", dir="/tmp")
    # Made-up store lines; 45296.5 is the serial day number of 2024-01-05 12:00.
    write_workbook(f"{folder}/store_a.xlsx", [
        [HEADER,
         ["1001", "A", "MUG, BLUE", 2, 45296.5, 1.5, 7, "UK"],
         ["1001", "B", None, 3, 45296.5, 2.25, None, "UK"],
         ["C1002", "A", 'say "hi"', -1, "2024-01-06 09:30:00", 1.5, 8, "France"]],
        [["ignored second sheet"]],
    ])
    write_workbook(f"{folder}/store_b.xlsx", [
        [HEADER + ["source_file"],
         ["2001", 90001, "  padded  ", 10, 45297, 0.85, 9, "Germany ", "resent.xlsx"],
         [],
         ["2002", "C", "Crème brûlée", 1, 45297.25, 12, 9, "Germany", None]],
    ], shared=False)
    rows = {(r["InvoiceNo"], r["StockCode"]): r for r in read_workbooks(spark, folder).collect()}
    assert len(rows) == 5
    first = rows[("1001", "A")]
    assert first["Description"] == "MUG, BLUE"
    assert first["InvoiceDate"] == dt.datetime(2024, 1, 5, 12, 0)
    assert first["UnitPrice"] == Decimal("1.500") and first["Quantity"] == 2
    assert first["source_file"] == "store_a.xlsx" and first["received_at"] is not None
    assert rows[("1001", "B")]["Description"] is None
    assert rows[("1001", "B")]["CustomerID"] is None
    assert rows[("C1002", "A")]["InvoiceDate"] == dt.datetime(2024, 1, 6, 9, 30)
    assert rows[("C1002", "A")]["Description"] == 'say "hi"'
    assert rows[("2001", "90001")]["Description"] == "  padded  "
    assert rows[("2001", "90001")]["Country"] == "Germany "
    assert rows[("2001", "90001")]["source_file"] == "resent.xlsx"
    assert rows[("2002", "C")]["InvoiceDate"] == dt.datetime(2024, 1, 6, 6, 0)
    assert rows[("2002", "C")]["source_file"] == "store_b.xlsx"
    assert rows[("2002", "C")]["Description"] == "Crème brûlée"


def test_cells_of_the_wrong_type_are_reported(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-", dir="/tmp")
    # Made-up store lines with a quantity and a date that nobody can read.
    write_workbook(f"{folder}/store_c.xlsx", [[HEADER, ["1", "A", "mug", "two", "soon", 1.5, 7, "UK"],
                                               ["2", "A", "mug", 2, 45296, 1.5, None, "UK"]]])
    rows = {r["InvoiceNo"]: r for r in read_workbooks(spark, folder, report_unread=True).collect()}
    assert rows["1"]["unread_cells"] == ["Quantity: two", "InvoiceDate: soon"]
    assert rows["1"]["Quantity"] is None and rows["2"]["unread_cells"] == []


def test_rows_after_one_that_is_not_plain_are_read_once(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-", dir="/tmp")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    # Made-up lines: a comment, a styled empty cell, a formula, rich text and character references.
    rows = ['<row r="1"><c r="A1" t="inlineStr"><is><t>InvoiceNo</t></is></c><c r="B1" t="str"><v>Description</v></c>'
            '<c r="C1" t="str"><v>UnitPrice</v></c></row>',
            '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="inlineStr"><is><t>A &amp;lt; B &quot;C&quot;</t></is></c>'
            '<c r="C2"><v>1.0005</v></c></row>',
            '<row r="3"><!-- <c r="A3"><v>9</v></c> --><c r="A3"><v>2</v></c><c r="B3" s="1"/><c r="C3"><f>1+1</f><v>2</v></c></row>',
            '<row r="4"><c r="A4"><v>3</v></c><c r="B4" t="inlineStr"><is><r><t>tea</t></r><r><t> tin &#65;</t></r></is></c></row>']
    for name, kept in (("plain", rows[:2]), ("mixed", rows[:4])):
        write_workbook(f"{folder}/{name}-base.xlsx", [[["InvoiceNo"]]])
        with zipfile.ZipFile(f"{folder}/{name}-base.xlsx") as base, zipfile.ZipFile(f"{folder}/{name}.xlsx", "w") as out:
            for part in base.namelist():
                sheet = f'<worksheet {ns}><sheetData>{"".join(kept)}</sheetData></worksheet>'.encode()
                out.writestr(part, sheet if part.endswith("sheet1.xml") else base.read(part))
    found = read_workbooks(spark, folder).select("source_file", "InvoiceNo", "Description", "UnitPrice").collect()
    first = ("1", 'A &lt; B "C"', Decimal("1.000"))
    assert sorted(map(tuple, found), key=str) == [
        ("mixed.xlsx", *first), ("mixed.xlsx", "2", None, Decimal("2.000")), ("mixed.xlsx", "3", "tea tin A", None),
        ("plain.xlsx", *first)]


def test_tasks_read_plain_rows_in_little_time(spark):
    """Plain rows must not be parsed a tag at a time, which takes most of the time of large workbooks."""
    folder = tempfile.mkdtemp(prefix="workbooks-", dir="/tmp")
    # Made-up store lines.
    lines = [[str(i), "A", f"mug {i}", i, 45296.5, 1.5, 7, "UK"] for i in range(20_000)]
    write_workbook(f"{folder}/store.xlsx", [[HEADER, *lines]], shared=False)
    with zipfile.ZipFile(f"{folder}/store.xlsx") as file:
        sheet = file.read("xl/worksheets/sheet1.xml")
    started = time.process_time()
    for _ in ElementTree.iterparse(BytesIO(sheet)):
        pass
    parsing = time.process_time() - started
    columns = [(f.name, *_kind(f.dataType)) for f in RAW_LINES.fields]
    with open(f"{folder}/store.xlsx", "rb") as file:
        files = pa.RecordBatch.from_pydict({"path": ["/store.xlsx"], "time": [dt.datetime(2024, 1, 5)], "content": [file.read()]})
    started = time.process_time()
    assert sum(map(len, _decoder(columns, False)([files]))) == len(lines)
    assert time.process_time() - started < parsing
