"""Landed files count whatever their age."""

import os

from tillroll import schemas
from tillroll.streaming.lines import invoice_line_stream


def test_a_file_much_older_than_one_already_read_is_read(spark, data_dir, tmp_path):
    landing, out = tmp_path / "landing", f"{tmp_path}/out"
    lines = spark.read.schema(schemas.RAW_LINES).parquet(f"{data_dir}/sf0.001/invoice_lines.parquet").limit(5).coalesce(1)

    def run():
        (invoice_line_stream(spark, str(landing)).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start().awaitTermination())
        return spark.read.parquet(out).count()

    lines.write.parquet(str(landing))
    assert run() == 5
    before = set(landing.glob("part-*"))
    lines.write.mode("append").parquet(str(landing))
    month = 30 * 86400
    for path in set(landing.glob("part-*")) - before:
        os.utime(path, (path.stat().st_mtime - month,) * 2)
    assert run() == 10
