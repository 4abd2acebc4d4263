"""Archives give back every page, and merged runs are in order."""

import hashlib
import random

from tillroll.llm.warc import capture_index, merge_runs, read_captures, write_archives


def test_merged_runs_are_sorted():
    rnd = random.Random(1)
    for k in range(9):
        runs = [sorted((rnd.randint(0, 30),) for _ in range(rnd.randint(0, 12))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_pages_come_back_from_archives(spark, tmp_path):
    # Made-up pages; some payloads repeat and one holds the bytes that end a record.
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    pages = [(5, "http://www.b.org/x?q=1", long), (3, "http://b.org/x", long), (9, None, long), (4, "https://a.org", None),
             (6, "http://a.org/", "short"), (7, "::bad[", "short"), (8, "http://c.org/é", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(df, f"{tmp_path}/a")
    rows = capture_index(read_captures(spark, f"{tmp_path}/a")).orderBy("position").collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == {
        i: (len(body := (html or "").encode()), hashlib.sha256(body).hexdigest(),
            "revisit" if html == long and i > 3 else "response", 3 if html == long and i > 3 else None)
        for i, _, html in pages}
    order = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert order == sorted(order) and len(order) == len(pages)
    write_archives(df.limit(0), f"{tmp_path}/b")
    assert capture_index(read_captures(spark, f"{tmp_path}/b")).count() == 0
