"""The pages of all years against the page of each single year; a failed build keeps the old tables."""

import pytest
from pyspark.sql import functions as F

from compraflow import jobs
from compraflow.operators import spend
from compraflow.plans import dashboard, tables, views
from compraflow.schema import ITEM_COLUMNS, ITEMS_DDL
from tests.compare import row_multiset
from tests.golden import package_frame


def _without_year(page, year, columns):
    return row_multiset(page.where(F.col("year") == year).select(*columns).collect())


def test_every_year_equals_its_own_pages(spark, data_dir, scratch):
    tables.refresh_snapshot(jobs.read_packages(spark, f"{data_dir}/odd"), scratch)
    awards, items = tables.published_tables(spark, scratch)
    dashboard.dashboard_pages(awards, items).write.parquet(f"{scratch}/page")
    page = spark.read.parquet(f"{scratch}/page")
    years = [r.year for r in spend.available_years(awards).orderBy("year").collect()]
    assert {r.year for r in page.select("year").distinct().collect()} == {None, *years}
    for year in (years[0], years[-1]):
        overview = views.yearly_overview(awards, year)
        of_year = row_multiset(overview.where("section <> 'top_buyers_all_time'").collect())
        item_page = views.item_ranking_view(items, year)
        item_sections = [r.section for r in item_page.select("section").distinct().collect()]
        mine = page.where(F.col("section").isin(item_sections))
        rest = page.where(~F.col("section").isin(item_sections))
        assert _without_year(rest, year, overview.columns) == of_year
        assert _without_year(mine, year, item_page.columns) == row_multiset(item_page.collect())
    once = page.where("year is null")
    top = spend.top_buyers(awards, None, 20).select("rank", "buyer", "total_m")
    assert row_multiset(once.where("section = 'top_buyers_all_time'").select("position", "label", "total_m").collect()) == row_multiset(top.collect())
    coverage = spend.date_coverage(awards).first()
    assert [r.event_ts.date() for r in once.where("section = 'date_coverage'").orderBy("position").collect()] == list(coverage)
    assert [(int(r.value), r.flag) for r in once.where("section = 'available_years'").orderBy("position").collect()] == [(y, y == years[-1]) for y in years]
    key = ["year", "section", "position", "item_code", "item_description", "buyer"]
    assert page.select(*key).distinct().count() == page.count()


def test_year_without_items_has_its_flags(spark):
    years = spark.createDataFrame([(1990,)], "year int")
    items = spark.createDataFrame([("s", 1, 0, 2024, "c", "d", "b", None, None)], ITEMS_DDL)
    rows = dashboard.item_page_of_every_year(items.select(*ITEM_COLUMNS), years).collect()
    assert {(r.year, r.section, r.flag) for r in rows} == {(1990, "no_items", True), (1990, "top_sum_zero", True)}


def test_failed_build_keeps_the_published_pages(spark, scratch):
    releases = [{"date": "2024-02-01", "buyer": {"name": "A"}, "awards": [{"id": "a", "value": {"amount": 5000000}}]}]
    before = row_multiset(dashboard.refresh_dashboard(package_frame(spark, releases=releases), scratch).collect())
    broken = package_frame(spark, releases=releases).withColumn("body", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        dashboard.refresh_dashboard(broken, scratch)
    assert row_multiset(dashboard.dashboard_pages(*tables.published_tables(spark, scratch)).collect()) == before
