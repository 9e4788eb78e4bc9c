"""Table loads and snapshot publication: round trips, layout, failure handling."""

import os

import pytest
from pyspark.sql import functions as F

from compraflow import jobs
from compraflow.operators import flatten
from compraflow.plans import tables
from compraflow.sources.packages import scan_packages
from tests.compare import row_multiset
from tests.golden import GOLDEN_RELEASES, package_frame
from tests.plans import plan_text


def test_award_table_round_trip(spark, scratch):
    frame = package_frame(spark)
    written = tables.load_award_table(frame, f"{scratch}/build")
    expected = flatten.flatten_awards(scan_packages(frame))
    assert written.columns == expected.columns
    assert row_multiset(written.collect()) == row_multiset(expected.collect())
    years = sorted(name for name in os.listdir(f"{scratch}/build/awards") if name.startswith("year="))
    assert years == ["year=2023", "year=2024", "year=__HIVE_DEFAULT_PARTITION__"]


def test_item_table_round_trip(spark, scratch):
    frame = package_frame(spark)
    written = tables.load_item_table(frame, f"{scratch}/build")
    expected = flatten.flatten_items(scan_packages(frame))
    assert row_multiset(written.collect()) == row_multiset(expected.collect())


def test_quarantine_is_kept_beside_the_tables(spark, scratch):
    frame = package_frame(spark, releases=GOLDEN_RELEASES[:2] + ["oops"])
    tables.load_award_table(frame, f"{scratch}/build")
    quarantine = tables.read_quarantine(spark, tables.TablePaths(f"{scratch}/build")).collect()
    assert [(r.release_pos, r.kind) for r in quarantine] == [(2, "release")]


def test_empty_input_gives_empty_tables_with_schema(spark, scratch):
    frame = package_frame(spark, releases=[])
    awards = tables.load_award_table(frame, f"{scratch}/awards")
    items = tables.load_item_table(frame, f"{scratch}/items")
    assert awards.count() == 0 and items.count() == 0
    assert len(awards.columns) == 17 and len(items.columns) == 9


def test_year_filter_prunes_partitions(spark, scratch):
    tables.load_award_table(package_frame(spark), f"{scratch}/build")
    awards = tables.read_award_table(spark, f"{scratch}/build/awards")
    plan = plan_text(awards.where(F.col("year") == 2024))
    assert "PartitionFilters: [isnotnull(year" in plan


def test_refresh_publishes_both_tables(spark, scratch):
    root = f"{scratch}/published"
    assert tables.current_snapshot(spark, root) is None
    counts = {r.table_name: r.row_count for r in tables.refresh_snapshot(package_frame(spark), root).collect()}
    assert counts == {"awards": 8, "items": 6}
    awards, items = tables.published_tables(spark, root)
    assert (awards.count(), items.count()) == (8, 6)


def test_refresh_twice_publishes_identical_tables(spark, scratch):
    root = f"{scratch}/published"
    tables.refresh_snapshot(package_frame(spark), root)
    first = [row_multiset(t.collect()) for t in tables.published_tables(spark, root)]
    tables.refresh_snapshot(package_frame(spark), root)
    second = [row_multiset(t.collect()) for t in tables.published_tables(spark, root)]
    assert first == second


def test_failed_refresh_keeps_previous_pair(spark, scratch):
    root = f"{scratch}/published"
    tables.refresh_snapshot(package_frame(spark), root)
    before = tables.current_snapshot(spark, root)
    broken = package_frame(spark, releases=GOLDEN_RELEASES[:1]).withColumn(
        "body", F.raise_error(F.lit("storage went away"))
    )
    with pytest.raises(Exception):
        tables.refresh_snapshot(broken, root)
    assert tables.current_snapshot(spark, root) == before
    awards, _ = tables.published_tables(spark, root)
    assert awards.count() == 8


def test_jobs_read_the_published_tables(spark, data_dir, scratch):
    packages = jobs.read_packages(spark, f"{data_dir}/sf0.001")
    for _ in range(2):
        tables.refresh_snapshot(packages, scratch)
    year = jobs.awards_in_year(spark, scratch)
    assert "PartitionFilters: [isnotnull(year" in year._jdf.queryExecution().toString()
    expected = flatten.flatten_awards(scan_packages(packages)).where(f"year = {jobs.YEAR}")
    assert year.count() == expected.count() > 0
