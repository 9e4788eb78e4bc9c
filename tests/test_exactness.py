"""Texts at the edge of what counts as a release, a date or a delivery."""

import os
import subprocess
import sys
import time
import zipfile
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import compraflow
from compraflow.functions.dates import parse_local_timestamp
from compraflow.schema import FEED_DDL
from compraflow.sources.lines import read_feed_files, scan_release_lines
from compraflow.sources.packages import parse_packages
from compraflow.streaming.feed import ingest_feed, read_ingested_awards

TRAILING = ["]", "] x", "} x", " x", '{"ocid":"b"}', ",", ',{"a":1}']


def test_text_after_a_release_makes_its_line_invalid(spark):
    bodies = ['{"ocid":"a"}' + t for t in TRAILING] + ["{'ocid':'a'}", '{"ocid":"a"} ', '{"ocid":"a","ocid":"b"}', '{"ocid":"c","other":{"x":1,"x":2}}']
    feed = spark.createDataFrame([("f", i + 1, datetime(2024, 1, 1), b) for i, b in enumerate(bodies)], FEED_DDL)
    found = {r.release_pos: r.ocid for r in scan_release_lines(feed).collect()}
    n = len(TRAILING) + 1
    assert found == {n: "a", n + 1: "b", n + 2: "c"}


def test_text_after_a_package_and_repeated_keys(spark):
    good = '{"releases":[{"ocid":"a","x":1,"x":2},{"ocid":"b","ocid":"c"}]}'
    bodies = [good, *[good + t for t in TRAILING], good.replace('"', "'")]
    rows = parse_packages(spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "uri string, body string")).collect()
    assert sorted((r.release_pos, r.ocid) for r in rows if r.kind is None) == [(0, "a"), (1, "c")]
    assert {r.source for r in rows if r.kind == "package"} == {str(i) for i in range(1, len(bodies))}


@pytest.mark.parametrize("text", ["2024-05-01\n", "2024-05-01T10:00:00Z\n", "2024-05-01T10:00\n"])
def test_a_date_ends_where_its_text_ends(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_local_timestamp(F.col("t")).alias("v")).first().v is None


def test_blank_lines_at_the_end_of_a_feed_file_are_kept(spark, scratch):
    Path(scratch, "f.jsonl").write_text('{"ocid":"a"}\n\n\n')
    assert sorted((r.line_no, r.body) for r in read_feed_files(spark, scratch).collect()) == [(1, '{"ocid":"a"}'), (2, ""), (3, "")]


def test_split_deliveries_and_old_files_are_ingested_whole(spark, scratch):
    now = time.time()
    first, again = datetime(2024, 1, 1), datetime(2024, 2, 1)
    files = [[("f", 1, first), ("f", 2, first)], [("f", 3, first)], [("f", 1, again)], [("g", 1, again)]]
    for i, rows in enumerate(files):
        rows = [(name, line, arrived, f'{{"ocid":"{name}{line}"}}') for name, line, arrived in rows]
        folder = f"{scratch}/landing/part={i}"
        spark.createDataFrame(rows, FEED_DDL).coalesce(1).write.parquet(folder)
        age = 0 if i < 3 else 30 * 86400
        for name in os.listdir(folder):
            os.utime(f"{folder}/{name}", (now + i - age, now + i - age))
    ingest_feed(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/state", max_files_per_trigger=1).awaitTermination()
    found = sorted((r.source, r.release_pos) for r in read_ingested_awards(spark, f"{scratch}/out").collect())
    assert found == [("f", 0), ("f", 1), ("f", 2), ("g", 0)]


def test_jobs_import_from_a_zip(scratch):
    package = Path(compraflow.__file__).parent
    archive = f"{scratch}/compraflow.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for file in package.rglob("*"):
            if file.suffix in (".py", ".sql"):
                z.write(file, file.relative_to(package.parent))
    code = f"import sys; sys.path.insert(0, {archive!r}); import compraflow.jobs as j; assert '.zip' in j.__file__"
    subprocess.run([sys.executable, "-c", code], check=True, cwd=scratch, env={**os.environ, "PYTHONPATH": ""})
