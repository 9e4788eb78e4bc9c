"""Properties that hold on any input, checked on the provided tables."""

import os

import pytest
from pyspark.sql import functions as F

from compraflow import jobs
from compraflow.operators import filters, flatten, items, search, spend
from compraflow.sources import lines
from tests.compare import row_multiset
from tests.plans import plan_text


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def releases(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/releases.parquet")


def test_one_row_per_supplier_or_one_per_award(releases):
    awards = flatten.flatten_awards(releases)
    expected = releases.select(
        F.aggregate(
            F.coalesce("awards", F.array()),
            F.lit(0).cast("long"),
            lambda acc, a: acc + F.greatest(F.lit(1), F.coalesce(F.size(a["suppliers"]), F.lit(0))).cast("long"),
        ).alias("n")
    ).agg(F.sum("n")).first()[0]
    assert awards.count() == (expected or 0)


def test_monthly_totals_add_up_to_method_totals(releases):
    awards = flatten.flatten_awards(releases)
    for year in (2019, 2024):
        by_month = spend.monthly_spend(awards, year).agg(F.sum("total_m")).first()[0]
        by_method = spend.spend_by_method(awards, year).agg(F.sum("total_m")).first()[0]
        assert by_month == by_method


def test_releases_without_awards_add_nothing(releases):
    with_empty = flatten.flatten_all_releases(releases).agg(F.sum("amount_m")).first()[0]
    plain = flatten.flatten_awards(releases).agg(F.sum("amount_m")).first()[0]
    assert with_empty == plain


def test_repartitioning_changes_nothing(releases):
    one = flatten.flatten_items(releases.coalesce(1)).collect()
    many = flatten.flatten_items(releases.repartition(13)).collect()
    assert row_multiset(one) == row_multiset(many)


def test_breakdown_rows_belong_to_the_leading_items(releases):
    item_rows = flatten.flatten_items(releases)
    leading = {(r.item_code, r.item_description) for r in items.top_items(item_rows, 2024, "amount").collect()}
    breakdown = items.top_items_breakdown(item_rows, 2024, "amount").collect()
    assert {(r.item_code, r.item_description) for r in breakdown} <= leading
    assert all(r.buyer is not None for r in breakdown)


def test_spend_with_all_methods_extends_spend(releases):
    awards = flatten.flatten_awards(releases)
    some = {r.method: r.total_m for r in spend.spend_by_method(awards, 2024).collect()}
    every = {r.method: r.total_m for r in spend.spend_by_method(awards, 2024, include_empty=True).collect()}
    assert all(every[m] == t for m, t in some.items())
    assert all(t == 0 for m, t in every.items() if m not in some)


def test_feed_is_split_exactly(spark, tables_dir):
    feed = spark.read.parquet(f"{tables_dir}/release_feed.parquet")
    accepted = lines.scan_release_lines(feed).count()
    rejected = lines.quarantine_release_lines(feed).count()
    assert accepted + rejected == feed.count()


def test_sort_positions_are_contiguous(spark, tables_dir):
    listing = search.process_listing(flatten.flatten_awards(jobs.read_releases(spark, tables_dir)), 2024)
    positions = sorted(r.position for r in search.sort_processes(listing).collect())
    assert positions == list(range(1, listing.count() + 1))


def test_bad_sort_arguments_are_rejected():
    with pytest.raises(ValueError):
        search.listing_order([("no_such_column", "asc")])
    with pytest.raises(ValueError):
        search.listing_order([("date", "up")])


def test_last_n_years_ignores_non_positive_n(releases):
    awards = flatten.flatten_awards(releases)
    assert filters.last_n_years(awards, 0).count() == awards.count()
    assert filters.last_n_years(awards, -2).count() == awards.count()


def test_flattening_stays_narrow_and_in_the_jvm(releases):
    plan = plan_text(flatten.flatten_awards(releases))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    items_plan = plan_text(flatten.flatten_items(releases))
    assert "Exchange" not in items_plan and "Python" not in items_plan


def test_aggregates_combine_before_the_shuffle(releases):
    plan = plan_text(spend.spend_by_method(flatten.flatten_awards(releases), 2024))
    assert "partial_sum" in plan
    assert "ReadSchema" in plan and "items" not in plan.split("ReadSchema:")[1].split("\n")[0]
