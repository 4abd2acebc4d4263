"""Reading a folder of store workbooks (``.xlsx``) as raw invoice lines.

Spark has no Excel source, so the workbooks are read with the ``binaryFile``
source (one row per file: path, modification time, bytes) and decoded by
``mapInArrow``: each task unzips its files and streams the first sheet's XML.
Rows of plain cells are matched by one pattern; from the first other row on, a
sheet is read with ``xml.etree.iterparse``, which takes several times as long.  Files are spread over tasks, so a folder of
thousands of workbooks decodes in parallel; a single workbook cannot be split
(its XML is compressed as a whole), which bounds one task's work by the size
of one workbook.

The first row is the header.  Cells are matched to the raw-line columns by
header name and typed by the fixed schema: text, whole numbers, decimals and
timestamps (Excel serial day numbers or ISO text).  Missing cells are null.
``source_file`` defaults to the workbook's file name and ``received_at`` to
its modification time when the sheet has no such column.

Cells are gathered by column and typed a column at a time; only columns with a
cell that doesn't fit are typed cell by cell.

The decoding functions are built inside :func:`_decoder` and use only the
standard library and pyarrow, so executors need nothing else installed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll import schemas

_KINDS = {T.StringType: ("text", pa.string()), T.LongType: ("int", pa.int64()), T.IntegerType: ("int", pa.int32()),
          T.TimestampNTZType: ("timestamp", pa.timestamp("us")), T.DateType: ("date", pa.date32()),
          T.DoubleType: ("float", pa.float64())}


def _kind(dtype: T.DataType) -> tuple[str, pa.DataType]:
    if isinstance(dtype, T.DecimalType):
        return "decimal", pa.decimal128(dtype.precision, dtype.scale)
    for cls, kind in _KINDS.items():
        if isinstance(dtype, cls):
            return kind
    raise TypeError(f"unsupported workbook column type {dtype}")


UNREAD = "unread_cells"


def _decoder(columns: list[tuple[str, str, pa.DataType]], report_unread: bool, batch_rows: int = 10000):
    """Build the ``mapInArrow`` function that returns the ``(name, kind, type)`` columns."""

    def decode(batches):
        import datetime as dt
        import posixpath
        import re
        import zipfile
        from decimal import Decimal, InvalidOperation
        from io import BytesIO
        from itertools import islice
        from xml.etree import ElementTree as ET
        from xml.sax.saxutils import unescape

        import pyarrow as pa
        import pyarrow.compute as pc

        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        row_tag, cell_tag, inline_tag, value_tag, text_tag = (main + tag for tag in ("row", "c", "is", "v", "t"))
        rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
        pkg_rel = "{http://schemas.openxmlformats.org/package/2006/relationships}"
        plain_cell = re.compile(r'<c r="([A-Z]+)\d+"(?: s="\d+")?(?: t="inlineStr"><is><t(?: xml:space="preserve")?>([^<]*)'
                                r'</t></is>|(?: t="(s|b|str|e|d|n)")?><v>([^<]*)</v>)</c>')
        quotes = {"&quot;": '"', "&apos;": "'"}
        epoch = dt.datetime(1899, 12, 30)
        epoch_ms = (epoch - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)

        def text_of(node):
            if len(node) == 1 and node[0].tag == text_tag:
                return node[0].text or ""
            return "".join(t.text or "" for t in node.iter(text_tag))

        def first_sheet(zf):
            wb = ET.fromstring(zf.read("xl/workbook.xml"))
            sheet = wb.find(f"{main}sheets/{main}sheet")
            rid = sheet.get(f"{rel_ns}id")
            rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.iter(f"{pkg_rel}Relationship"):
                if rel.get("Id") == rid:
                    target = rel.get("Target")
                    if target.startswith("/"):
                        return target.lstrip("/")
                    return posixpath.normpath(posixpath.join("xl", target))
            raise ValueError("workbook has no first sheet")

        def shared_strings(zf):
            if "xl/sharedStrings.xml" not in zf.namelist():
                return []
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            return [text_of(si) for si in root.iter(f"{main}si")]

        def column_index(letters):
            n = 0
            for ch in letters:
                n = n * 26 + (ord(ch) - 64)
            return n - 1

        def cell_value(c, strings):
            """The cell's text or number; nothing for an empty text."""
            t = c.get("t", "n")
            if t == "inlineStr":
                node = c.find(inline_tag)
                return (text_of(node) or None) if node is not None else None
            return plain_value(t, c.findtext(value_tag), strings)

        def plain_value(t, text, strings):
            if not text:
                return None
            if t == "s":
                return strings[int(text)] or None
            if t == "b":
                return text == "1"
            if t in ("str", "e", "d"):
                return text
            return float(text) if "." in text or "e" in text or "E" in text else int(text)

        def typed(value, kind, scale):
            if value is None:
                return None
            if kind == "text":
                if isinstance(value, float) and value.is_integer():
                    return str(int(value))
                return str(value)
            if kind == "int":
                if isinstance(value, str):
                    value = value.strip()
                    return int(value) if re.fullmatch(r"-?\d+", value) else None
                return int(value) if float(value).is_integer() else None
            if kind == "decimal":
                try:
                    return Decimal(str(value)).quantize(Decimal(1).scaleb(-scale))
                except InvalidOperation:
                    return None
            if kind == "float":
                try:
                    return float(value)
                except ValueError:
                    return None
            if kind in ("timestamp", "date"):
                if isinstance(value, (int, float)) and not isinstance(value, bool):
                    # Serial day number; rounded to the millisecond Excel stores.
                    ts = epoch + dt.timedelta(milliseconds=round(float(value) * 86_400_000))
                else:
                    try:
                        ts = dt.datetime.fromisoformat(str(value).strip())
                    except ValueError:
                        return None
                return ts.date() if kind == "date" else ts
            return value

        def converted(values, kind, dtype):
            """The values as a whole column; an error if one of them needs a closer look."""
            if kind == "decimal":
                return pa.array(values, pa.float64()).cast(pa.string()).cast(dtype)
            if kind == "timestamp":
                if isinstance(next((v for v in values if v is not None), None), str):
                    return pa.array(values, pa.string()).cast(dtype)
                days = pa.array(values, pa.float64())
                ms = pc.round(pc.multiply(days, 86_400_000.0), round_mode="half_to_even").cast(pa.int64())
                return pc.add(ms, epoch_ms).cast(pa.timestamp("ms")).cast(dtype)
            if kind == "date":
                raise pa.ArrowInvalid("dates are read one by one")
            return pa.array(values, dtype)

        def column_of(values, kind, dtype):
            if not any(isinstance(v, bool) for v in values):
                try:
                    return converted(values, kind, dtype)
                except (pa.ArrowException, OverflowError, TypeError, ValueError):
                    pass
            scale = getattr(dtype, "scale", 0)
            return pa.array([typed(v, kind, scale) for v in values], dtype)

        def plain_rows(sheet, strings):
            """Each row's filled cells, by column number; nothing in place of the first row with other XML."""
            places, rest, started = {}, b"", False
            while part := sheet.read(1 << 20):
                rows, end, rest = (rest + part).rpartition(b"</row>")
                if not started:
                    head, started, rows = rows.partition(b"<sheetData>")
                    named = re.search(rb"encoding=.([\w-]+)", head)
                    if not started or f'xmlns="{main[1:-1]}"'.encode() not in head or named and named[1].lower() != b"utf-8":
                        yield None
                        return
                rows = rows.decode()
                if "\r" in rows or "&#" in rows:
                    yield None
                    return
                for row in rows.split("</row>"):
                    cells, tags = {}, 1
                    for letters, text, t, value in plain_cell.findall(row):
                        if (idx := places.get(letters)) is None:
                            idx = places[letters] = column_index(letters)
                        if text:
                            tags += 6
                        elif value:
                            tags += 4
                            text = value
                        if "&" in text:
                            text = unescape(text, quotes)
                        if value:
                            text = plain_value(t, text, strings)
                        if text is not None:
                            cells[idx] = text
                    # Every tag belongs to the row or to a cell that was matched.
                    if row.count("<") != tags:
                        yield None
                        return
                    yield cells
            if b"<row" in rest:
                yield None

        def parsed_rows(sheet, strings):
            """Each row's filled cells, by column number."""
            for _, elem in ET.iterparse(sheet):
                if elem.tag != row_tag:
                    continue
                cells = {}
                for idx, c in enumerate(elem.iter(cell_tag)):
                    if ref := c.get("r"):
                        idx = column_index(ref.rstrip("0123456789"))
                    if (value := cell_value(c, strings)) is not None:
                        cells[idx] = value
                elem.clear()
                yield cells

        def rows_of(content):
            zf = zipfile.ZipFile(BytesIO(content))
            strings, name, done = shared_strings(zf), first_sheet(zf), 0
            with zf.open(name) as sheet:
                for cells in plain_rows(sheet, strings):
                    if cells is None:
                        break
                    done += 1
                    yield cells
                else:
                    return
            with zf.open(name) as sheet:
                yield from islice(parsed_rows(sheet, strings), done, None)

        def batch_of(rows, header, file_name, modified):
            found, unread = {}, [[] for _ in rows]
            for name, kind, dtype in columns:
                at = header.get(name)
                values = [cells.get(at) for cells in rows]
                column = column_of(values, kind, dtype)
                if report_unread and column.null_count > values.count(None):
                    for own, value, read in zip(unread, values, column.is_valid().to_pylist()):
                        if value is not None and not read:
                            own.append(f"{name}: {value}")
                default = {"source_file": file_name, "received_at": modified}.get(name)
                found[name] = column if default is None else column.fill_null(pa.scalar(default, dtype))
            if report_unread:
                found[UNREAD] = pa.array(unread, pa.list_(pa.string()))
            return pa.RecordBatch.from_pydict(found)

        for files in batches:
            for path, mtime, content in zip(*files.columns):
                about = posixpath.basename(path.as_py()), mtime.as_py().replace(tzinfo=None)
                rows = rows_of(content.as_buffer())
                header = {str(v).strip(): i for i, v in next(rows, {}).items()}
                some = []
                for cells in rows:
                    if cells:
                        some.append(cells)
                    if len(some) >= batch_rows:
                        yield batch_of(some, header, *about)
                        some = []
                if some:
                    yield batch_of(some, header, *about)

    return decode


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType = schemas.RAW_LINES,
                   report_unread: bool = False) -> DataFrame:
    """Raw lines of every ``*.xlsx`` workbook under ``path``, in ``schema``.

    A cell that doesn't fit its column's type reads as null.  With
    ``report_unread`` an extra column ``unread_cells`` lists those of each line
    as ``column: value``, so that they can be counted or sent back.
    """
    columns = [(f.name, *_kind(f.dataType)) for f in schema.fields]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path)
             .select("path", "modificationTime", "content"))
    if report_unread:
        schema = T.StructType([*schema.fields, T.StructField(UNREAD, T.ArrayType(T.StringType()))])
    return files.mapInArrow(_decoder(columns, report_unread), schema)
