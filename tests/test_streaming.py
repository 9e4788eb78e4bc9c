"""Feed ingestion: each file once from its earliest delivery, quarantine, restarts without loss or repeats.

Feed lines here are made up for the tests.
"""

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from compraflow.operators import flatten
from compraflow.schema import FEED_DDL
from compraflow.sources import lines
from compraflow.streaming import batches, feed
from tests.compare import row_multiset
from tests.golden import GOLDEN_RELEASES

START = datetime(2024, 6, 1, 12, 0, 0)


def _delivery(name, arrived_offset_hours, bodies):
    arrived = START + timedelta(hours=arrived_offset_hours)
    return [(f"file:///feed/{name}", i + 1, arrived, body) for i, body in enumerate(bodies)]


def _deliveries():
    body = [json.dumps(r, ensure_ascii=False) for r in GOLDEN_RELEASES]
    return [
        _delivery("a.jsonl", 0, body[:3] + ['{"tender": "oops"}']),
        _delivery("b.jsonl", 1, body[3:5] + [body[3]]),
        _delivery("a.jsonl", 2, body[:3] + ['{"tender": "oops"}']),  # delivered again later: ignored
        _delivery("c.jsonl", 3, body[5:] + ["{truncated"]),
    ]


def _land(spark, landing, delivery, index):
    """Write one delivery as one Parquet file whose modification time is its arrival."""
    target = f"{landing}/delivery={index:04d}"
    spark.createDataFrame(delivery, FEED_DDL).coalesce(1).write.parquet(target)
    stamp = delivery[0][2].timestamp()
    for name in os.listdir(target):
        os.utime(os.path.join(target, name), (stamp, stamp))


def _expected(spark, deliveries):
    rows = [row for d in deliveries for row in d]
    table = spark.createDataFrame(rows, FEED_DDL)
    first = table.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    kept = table.join(first, ["file_name", "arrived_at"], "left_semi")
    releases = lines.scan_release_lines(kept)
    return (
        flatten.flatten_all_releases(releases),
        flatten.flatten_items(releases),
        lines.quarantine_release_lines(kept),
    )


def _run(spark, root, per_trigger=1):
    query = feed.ingest_feed(spark, f"{root}/landing/*", f"{root}/out", f"{root}/checkpoint", per_trigger)
    query.awaitTermination()


def test_ingestion_equals_batch(spark, scratch):
    deliveries = _deliveries()
    for i, delivery in enumerate(deliveries):
        _land(spark, f"{scratch}/landing", delivery, i)
    _run(spark, scratch)
    awards, items, quarantine = _expected(spark, deliveries)
    got_awards = feed.read_ingested_awards(spark, f"{scratch}/out")
    assert row_multiset(got_awards.collect()) == row_multiset(awards.collect())
    assert row_multiset(feed.read_ingested_items(spark, f"{scratch}/out").collect()) == row_multiset(items.collect())
    got_quarantine = feed.read_quarantined_lines(spark, f"{scratch}/out").collect()
    assert row_multiset(got_quarantine) == row_multiset(quarantine.collect())
    assert sorted(r.body for r in got_quarantine) == ['{"tender": "oops"}', "{truncated"]
    # the release without awards is kept as a zero-amount row each time its line occurs (twice in b.jsonl)
    assert got_awards.where("award_pos IS NULL").count() == 2


def test_restart_neither_loses_nor_repeats(spark, scratch):
    deliveries = _deliveries()
    _land(spark, f"{scratch}/landing", deliveries[0], 0)
    _run(spark, scratch)
    for i, delivery in enumerate(deliveries[1:], start=1):
        _land(spark, f"{scratch}/landing", delivery, i)
        _run(spark, scratch)
    awards, items, _ = _expected(spark, deliveries)
    assert row_multiset(feed.read_ingested_awards(spark, f"{scratch}/out").collect()) == row_multiset(awards.collect())
    assert row_multiset(feed.read_ingested_items(spark, f"{scratch}/out").collect()) == row_multiset(items.collect())


def test_rerun_of_a_batch_replaces_its_output(spark, scratch):
    deliveries = _deliveries()
    outputs = feed.FeedOutputs(f"{scratch}/out")
    first = spark.createDataFrame(deliveries[0], FEED_DDL)
    feed.process_feed_batch(first, 0, outputs)
    feed.process_feed_batch(first, 0, outputs)  # the same batch again, as after a failure
    second = spark.createDataFrame(deliveries[2], FEED_DDL)
    feed.process_feed_batch(second, 1, outputs)  # a later delivery of the same file
    awards, _, _ = _expected(spark, deliveries[:1])
    got = feed.read_ingested_awards(spark, outputs.root)
    assert row_multiset(got.collect()) == row_multiset(awards.collect())


def test_delivered_line_files_are_ingested_as_they_are(spark, scratch):
    body = [json.dumps(r, ensure_ascii=False) for r in GOLDEN_RELEASES]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for index, part in enumerate((body[:4], body[4:] + ["{truncated"])):
        path = f"{landing}/feed-{index}.jsonl"
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("\n".join(part) + "\n")
        stamp = (START + timedelta(hours=index)).timestamp()
        os.utime(path, (stamp, stamp))
    query = feed.ingest_feed(spark, landing, f"{scratch}/out", f"{scratch}/checkpoint", 1, file_format="jsonl")
    query.awaitTermination()
    releases = lines.scan_release_lines(lines.read_feed_files(spark, landing))
    expected = flatten.flatten_all_releases(releases)
    got = feed.read_ingested_awards(spark, f"{scratch}/out")
    assert row_multiset(got.collect()) == row_multiset(expected.collect())
    assert [r.line_no for r in feed.read_quarantined_lines(spark, f"{scratch}/out").collect()] == [4]


def test_uncommitted_attempt_is_ignored(spark, scratch):
    deliveries = _deliveries()
    outputs = feed.FeedOutputs(f"{scratch}/out")
    first = spark.createDataFrame(deliveries[0], FEED_DDL)
    # an attempt that failed after writing award rows but before its commit record
    releases = lines.scan_release_lines(first)
    batches.write_attempt(flatten.flatten_all_releases(releases), outputs.awards, 0, "failed-attempt", "year")
    assert feed.read_ingested_awards(spark, outputs.root).count() == 0
    feed.process_feed_batch(first, 0, outputs)
    awards, _, _ = _expected(spark, deliveries[:1])
    assert row_multiset(feed.read_ingested_awards(spark, outputs.root).collect()) == row_multiset(awards.collect())


def test_line_numbers_across_splits_of_a_file(spark, scratch):
    texts = ["" if i % 7 == 0 else f"línea {i} " + "x" * (i % 90) for i in range(5000)] + ["", ""]
    for name, end in (("unix", "\n"), ("dos", "\r\n")):
        with open(f"{scratch}/{name}.jsonl", "w", encoding="utf-8", newline="") as handle:
            handle.write(end.join(texts) + end)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = lines.read_feed_files(spark, scratch)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10
        got = rows.selectExpr("file_name", "line_no", "body").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name in ("unix", "dos"):
        of_file = {r.line_no: r.body for r in got if r.file_name.endswith(f"{name}.jsonl")}
        assert of_file == dict(enumerate(texts, 1))


def test_deliveries_of_earlier_epochs_are_known(spark, scratch, monkeypatch):
    monkeypatch.setattr(feed, "EPOCH_BATCHES", 2)
    outputs = feed.FeedOutputs(f"{scratch}/out")
    deliveries = [_delivery(f"{n}.jsonl", hour, ['{"ocid": "o", "awards": [{"id": "a"}]}']) for hour, n in enumerate("abcabcd")]
    for batch_id, delivery in enumerate(deliveries):
        feed.process_feed_batch(spark.createDataFrame(delivery, FEED_DDL), batch_id, outputs)
    assert sorted(r.source[-7:] for r in feed.read_ingested_awards(spark, outputs.root).collect()) == [f"{n}.jsonl" for n in "abcd"]
    assert len(os.listdir(f"{scratch}/out/_gathered")) == 3
