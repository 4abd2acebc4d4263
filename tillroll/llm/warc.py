"""Write web pages as WARC archives, and read archives back into one ordered capture index.

Pages become WARC/1.1 records through Spark's text writer, whose line
separator is the blank lines that end a record.  Of pages with equal payloads
one is a full response and the others are short revisit records.

The index follows external merging.  Each archive gives a run of captures,
sorted where the archive is read.  The runs are cut at common key ranges, and
for each range one task merges its pieces of all runs with a loser tree by URL
key and time.  Ranges follow each other, so ``position`` orders all captures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import sized, stored
from tillroll.session import run_folder

#: Payloads from this size on are stored once.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32_000_000
_END = "\r\n\r\n"
_COLUMNS = "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, " \
           "record_type string, refers_to long, archive string, offset long"
_ORDER = ["url_key", "captured_at", "page_id"]


def _header(name: str, value: Column) -> Column:
    """A header line; left out where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\r\n]+", " "), F.lit("\r\n")),
                      F.lit(""))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", time_col: str | None = None) -> None:
    """Write one record per page to archives of about ``ARCHIVE_BYTES`` below ``folder``.

    Null payloads are empty.  Without ``time_col`` the time of writing is the
    capture time.  Rows without an id are left out.
    """
    at = F.col(time_col) if time_col else F.lit(pd.Timestamp.now("UTC").to_pydatetime())
    rows = (pages.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), at.alias("at"),
                    F.coalesce(F.col(payload_col), F.lit("")).alias("body"))
            .withColumn("digest", F.sha2("body", 256)).withColumn("size", F.octet_length("body")))
    known = rows.select("id", "digest", "size")
    first = (known.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("id").alias("response"), F.count("*").alias("n")).where("n > 1").select("digest", "response"))
    # Only the ids are joined, so that payloads move once, to their archive.
    revisits = (known.where(F.col("size") >= MIN_REVISIT_BYTES).join(first, "digest").where("id > response")
                .select("id", F.col("response").alias("refers_to")).distinct())
    rows = rows.join(sized(revisits), "id", "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"),
                    F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("body")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.format_string("<urn:page:%d>", "id")),
        _header("WARC-Target-URI", F.col("url")), _header("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "refers_to"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    total = known.agg(F.sum("size")).first()[0] or 0
    rows.select(record.alias("value")).repartition(1 + total // ARCHIVE_BYTES).write.option("lineSep", _END).text(folder)


def parse_archive(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and content block of every record of an archive."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        lines = data[at:head].decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        end = head + 4 + int(headers["Content-Length"])
        yield at, headers, data[head + 4:end]
        at = end + 4


def url_key(url: str | None) -> str:
    """A URL's host from the top domain down, then its path and query: pages of a site sort together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return f"){url}"
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _page(uri: str | None) -> int | None:
    return int(uri.removeprefix("<urn:page:").removesuffix(">")) if uri else None


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of every archive, each archive's sorted by URL key, time and page."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                run = []
                for offset, headers, block in parse_archive(data):
                    http, body = block.split(b"\r\n\r\n", 1)
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    if headers["WARC-Type"] == "response" and hashlib.sha256(body).hexdigest() != digest:
                        raise ValueError(f"damaged record at {offset} in {path}")
                    url = headers.get("WARC-Target-URI")
                    size = len(body) if headers["WARC-Type"] == "response" else int(http.rsplit(b": ", 1)[1])
                    run.append((url_key(url), headers.get("WARC-Date", ""), _page(headers["WARC-Record-ID"]), url, size,
                                digest, headers["WARC-Type"], _page(headers.get("WARC-Refers-To")), path, offset))
                run.sort(key=lambda capture: capture[:3])
                if run:
                    frame = pd.DataFrame(run, columns=[c.split()[0] for c in _COLUMNS.split(", ")])
                    yield frame.astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInPandas(read, _COLUMNS)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison for each level and item."""
    if not runs:
        return
    k = len(runs)
    readers = [iter(run) for run in runs]
    # An exhausted run sorts after every item; the run's number settles ties.
    heads = [(0, item, i) if (item := next(r, None)) is not None else (1, (), i) for i, r in enumerate(readers)]
    tree = [-1] * k  # tree[1:] hold the losers of each match, tree[0] the winner
    for i in range(k):
        winner, node = i, (i + k) // 2
        while node and tree[node] >= 0:
            if heads[tree[node]] < heads[winner]:
                tree[node], winner = winner, tree[node]
            node //= 2
        tree[node] = winner
    while not heads[tree[0]][0]:
        winner = tree[0]
        yield heads[winner][1]
        item = next(readers[winner], None)
        heads[winner] = (0, item, winner) if item is not None else (1, (), winner)
        node = (winner + k) // 2
        while node:
            if heads[tree[node]] < heads[winner]:
                tree[node], winner = winner, tree[node]
            node //= 2
        tree[0] = winner


def capture_index(captures: DataFrame) -> DataFrame:
    """All captures in one order by URL key, time and page; ``position`` grows along it.

    A range of keys is one task's work.  Captures of one URL can be divided
    between ranges, since time and page are part of the key.
    """
    names = captures.columns

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for row in batch.itertuples(index=False, name=None):
                runs.setdefault(row[8], []).append(row)
        # Pieces arrive in their run's order, which sorting then only confirms.
        pieces = [sorted(((row[:3], row[9], row) for row in run), key=lambda r: r[:2]) for run in runs.values()]
        merged = [row for _, _, row in merge_runs(pieces)]
        for at in range(0, len(merged), 10_000):
            yield pd.DataFrame(merged[at:at + 10_000], columns=names).astype({"refers_to": "Int64"})

    return (captures.repartitionByRange(*_ORDER).mapInPandas(merge, _COLUMNS)
            .withColumn("position", F.monotonically_increasing_id()))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive a folder's pages, read the archives back and index every capture."""
    out = run_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{out}/archives")
    runs = stored(read_captures(spark, f"{out}/archives"), f"{out}/runs")
    return capture_index(runs).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                      "url_key", "captured_at", "archive", "offset", "position")
