"""The award table kept current by a stream: late arrival, other batch cuts and restarts give the same rows.

Releases are made up for the test.
"""

import random

import pytest

from compraflow import jobs
from compraflow.operators import flatten
from compraflow.schema import RELEASES_DDL
from compraflow.streaming import current_awards
from tests.compare import row_multiset

DATES = ["2024-01-05T10:00:00-03:00", "2024-03-01", "2023-12-31T23:30:00Z", None, "no date", "2024-03-01T00:00:00"]


def _release(source, pos, ocid, date, amount):
    awards = None if amount is None else [("a1", date, "active", (str(amount), "ARS"), [("Uno",), ("Dos",)])] * (amount % 3)
    return (source, pos, ocid, f"{source}-{pos}", date, ["award"], ("b", "Ministerio"), ("10-1-LPU24", "Compra", None, None, None), awards, [])


def _releases(seed):
    rng = random.Random(seed)
    rows = [
        _release(f"s{rng.randrange(4)}", pos, rng.choice(["p1", "p1", "p2", "p3", "p4", "", None]), rng.choice(DATES), rng.choice([None, 3, 4, 5, 7, 8]))
        for pos in range(60)
    ]
    return rows + rows[:10]


def _current(rows):
    """The newest release with awards of each process, chosen one by one."""
    newest = {}
    for row in rows:
        source, pos, ocid, date, awards = row[0], row[1], row[2], row[4], row[8]
        if not awards:
            continue
        day = "" if date in (None, "no date") else date[:10]
        time = date[11:19] or "00:00:00" if day else ""
        key, order = ocid or (source, pos), (day, time, source, pos)
        if key not in newest or order > newest[key][0]:
            newest[key] = (order, row)
    return [row for _, row in newest.values()]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, RELEASES_DDL).coalesce(1).write.mode("append").parquet(folder)


def _sync(spark, scratch, per_trigger):
    current_awards.sync_award_table(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/progress", per_trigger).awaitTermination()


@pytest.mark.parametrize("seed, files, per_trigger", [(1, 6, 1), (2, 4, 3)])
def test_any_arrival_gives_the_newest_releases(spark, scratch, seed, files, per_trigger):
    rows = _releases(seed)
    expected = row_multiset(flatten.flatten_awards(spark.createDataFrame(_current(rows), RELEASES_DDL)).collect())
    random.Random(seed + 9).shuffle(rows)
    parts = [rows[k::files] for k in range(files)]
    for part in parts[: files // 2]:
        _land(spark, part, f"{scratch}/landing")
    _sync(spark, scratch, per_trigger)
    for part in parts[files // 2 :]:
        _land(spark, part, f"{scratch}/landing")
    _sync(spark, scratch, per_trigger)  # goes on where the first run stopped
    table = current_awards.read_current_awards(spark, f"{scratch}/table")
    assert row_multiset(table.collect()) == expected


def test_batch_written_twice_counts_once(spark, scratch):
    rows = _releases(3)
    touched = current_awards.newest_releases(spark.createDataFrame(rows, RELEASES_DDL))
    for _ in range(2):
        current_awards._append_touched(touched, 0, scratch)
    # An attempt that failed before its commit record.
    current_awards.write_attempt(flatten.flatten_awards(touched), f"{scratch}/awards", 1, "failed")
    expected = flatten.flatten_awards(spark.createDataFrame(_current(rows), RELEASES_DDL))
    assert row_multiset(current_awards.read_current_awards(spark, scratch).collect()) == row_multiset(expected.collect())


def test_job_takes_the_whole_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = jobs.sync_award_table(spark, folder).select("source", "release_pos").distinct().count()
    updates = spark.read.parquet(f"{folder}/release_updates.parquet").where("size(awards) > 0")
    expected = updates.selectExpr("coalesce(nullif(ocid, ''), concat(source, '#', release_pos))").distinct().count()
    assert got == expected
