"""Package and feed-line readers: what is accepted, what is quarantined, and exact values.

All bodies here are made up for the tests, including the deliberately broken ones.
"""

import json
import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from compraflow.operators import flatten
from compraflow.schema import FEED_DDL
from compraflow.sources import lines, packages
from tests.golden import GOLDEN_RELEASES, package_frame

VALID = json.dumps({"ocid": "o-1", "buyer": {"name": "Health"}, "tender": {"id": "1-1-LPU24"}})
BROKEN_LINES = {
    "truncated": VALID[:-5],
    "text after the object": VALID + " trailing",
    "a second object": VALID + '{"id": "x"}',
    "blank": "",
    "white space": "   ",
    "an array": "[]",
    "null": "null",
    "a number": "42",
    "a text": '"release"',
    "a text tender": '{"tender": "oops"}',
    "a text buyer": '{"buyer": "Health"}',
    "an object for awards": '{"awards": {"0": {"id": "a"}}}',
    "a number for an award": '{"awards": [1]}',
}
GOOD_LINES = {
    "plain": VALID,
    "byte-order mark": "\ufeff" + VALID,
    "null tender": '{"tender": null, "buyer": {"name": "Works"}}',
    "trailing white space": VALID + "  \n",
    "escaped text": '{"buyer": {"name": "Direcci\\u00f3n"}}',
}


def _feed(spark, bodies):
    rows = [("file:///feed/a.jsonl", i + 1, datetime(2024, 1, 1), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, arrived_at TIMESTAMP, body STRING")


def test_lines_split_exactly(spark):
    bodies = list(GOOD_LINES.values()) + list(BROKEN_LINES.values())
    feed = _feed(spark, bodies)
    accepted = lines.scan_release_lines(feed).collect()
    rejected = lines.quarantine_release_lines(feed).collect()
    assert sorted(r.release_pos for r in accepted) == list(range(len(GOOD_LINES)))
    assert sorted(r.line_no for r in rejected) == list(range(len(GOOD_LINES) + 1, len(bodies) + 1))
    assert sorted(r.body for r in rejected) == sorted(BROKEN_LINES.values())


def test_line_values(spark):
    feed = _feed(spark, list(GOOD_LINES.values()))
    rows = {r.release_pos: r for r in lines.scan_release_lines(feed).collect()}
    assert rows[0].source == "file:///feed/a.jsonl"
    assert rows[1].buyer.name == "Health"
    assert rows[2].tender is None
    assert rows[4].buyer.name == "Dirección"


def test_numbers_keep_every_digit(spark):
    body = json.dumps({"awards": [{"value": {"amount": 1}}]}).replace("1}", "12345678901234567.89}")
    body2 = '{"awards": [{"value": {"amount": 2.5E6}}, {"value": {"amount": 1e400}}, {"value": {"amount": " 7 "}}]}'
    releases = lines.scan_release_lines(_feed(spark, [body, body2]))
    amounts = {
        (r.release_pos, r.award_pos): r.amount for r in flatten.normalize_amounts(releases).collect()
    }
    assert amounts == {
        (0, 0): Decimal("12345678901234567.8900"),
        (1, 0): Decimal("2500000.0000"),
        (1, 1): Decimal("0"),
        (1, 2): Decimal("7"),
    }


def _packages(spark, docs):
    return spark.createDataFrame(list(docs.items()), "uri STRING, body STRING")


def test_package_rejections(spark):
    good = json.dumps({"releases": [{"tender": {"id": "a"}}, "oops", None, [], 42, {"tender": "oops"}, {"tender": None}]})
    docs = {
        "p/good.json": good,
        "p/bom.json": "\ufeff" + json.dumps({"releases": [{"id": "r"}]}),
        "p/truncated.json": good[:40],
        "p/second.json": json.dumps({"releases": []}) + json.dumps({"releases": []}),
        "p/empty.json": json.dumps({"releases": []}),
        "p/null.json": json.dumps({"releases": None}),
        "p/missing.json": json.dumps({"records": [{"id": "x"}]}),
        "p/object.json": json.dumps({"releases": {"id": "x"}}),
    }
    frame = _packages(spark, docs)
    rejected = sorted((r.source, r.release_pos, r.kind) for r in packages.reject_malformed_packages(frame).collect())
    assert rejected == [
        ("p/good.json", 1, "release"),
        ("p/good.json", 2, "release"),
        ("p/good.json", 3, "release"),
        ("p/good.json", 4, "release"),
        ("p/good.json", 5, "release"),
        ("p/object.json", None, "package"),
        ("p/second.json", None, "package"),
        ("p/truncated.json", None, "package"),
    ]
    accepted = sorted((r.source, r.release_pos) for r in packages.scan_packages(frame).collect())
    assert accepted == [("p/bom.json", 0), ("p/good.json", 0), ("p/good.json", 6)]


def test_golden_package_round_trip(spark):
    releases = packages.scan_packages(package_frame(spark))
    assert releases.count() == len(GOLDEN_RELEASES)
    assert packages.reject_malformed_packages(package_frame(spark)).count() == 0


def test_empty_package_gives_empty_tables(spark):
    releases = packages.scan_packages(package_frame(spark, releases=[]))
    awards = flatten.flatten_awards(releases)
    assert awards.count() == 0
    assert "amount_m" in awards.columns and len(awards.columns) == 17


def test_duplicated_release_counts_twice(spark):
    doubled = packages.scan_packages(package_frame(spark, releases=GOLDEN_RELEASES[:1] * 2))
    awards = flatten.flatten_awards(doubled)
    assert awards.count() == 6
    assert awards.agg(F.sum("amount_m")).first()[0] == Decimal("12")


def test_package_files_are_read_whole(spark, scratch):
    good = json.dumps({"releases": GOLDEN_RELEASES}, ensure_ascii=False, indent=2)
    with open(f"{scratch}/good.json", "w", encoding="utf-8") as handle:
        handle.write(good)
    with open(f"{scratch}/broken.json", "w", encoding="utf-8") as handle:
        handle.write(good[: len(good) // 2])
    frame = packages.read_package_files(spark, f"{scratch}/*.json")
    assert sorted(os.path.basename(r.uri) for r in frame.collect()) == ["broken.json", "good.json"]
    assert packages.scan_packages(frame).count() == len(GOLDEN_RELEASES)
    rejected = packages.reject_malformed_packages(frame).collect()
    assert [(os.path.basename(r.source), r.kind) for r in rejected] == [("broken.json", "package")]


def test_feed_files_are_numbered_by_line(spark, scratch):
    body = [json.dumps(r, ensure_ascii=False) for r in GOLDEN_RELEASES[:3]] + ['{"tender": "oops"}']
    with open(f"{scratch}/feed.jsonl", "w", encoding="utf-8") as handle:
        handle.write("\n".join(body) + "\n")
    feed = lines.read_feed_files(spark, f"{scratch}/feed.jsonl")
    rows = sorted((r.line_no, r.body) for r in feed.collect())
    assert rows == list(enumerate(body, start=1))
    assert [r.release_pos for r in lines.scan_release_lines(feed).orderBy("release_pos").collect()] == [0, 1, 2]
    assert [r.line_no for r in lines.quarantine_release_lines(feed).collect()] == [4]


def test_last_of_repeated_keys_counts_in_lines_as_in_packages(spark):
    # Bodies made up for the test.
    good = '{"ocid":"a","tender":"oops","tender":{"id":"t"}}'
    bad = '{"ocid":"a","tender":{"id":"t"},"tender":"oops"}'
    feed = spark.createDataFrame([("f", i + 1, None, body) for i, body in enumerate([good, bad])], FEED_DDL)
    assert [(r.release_pos, r.tender.id) for r in lines.scan_release_lines(feed).collect()] == [(0, "t")]
    assert [r.line_no for r in lines.quarantine_release_lines(feed).collect()] == [2]
    package = spark.createDataFrame([("p", f'{{"releases":[{good},{bad}]}}')], "uri string, body string")
    assert [(r.release_pos, r.tender.id) for r in packages.scan_packages(package).collect()] == [(0, "t")]
