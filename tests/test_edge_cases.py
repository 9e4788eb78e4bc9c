"""Small made-up packages, each built to exercise one rule."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from compraflow.operators import flatten, items, spend
from compraflow.plans import views
from compraflow.sources.packages import scan_packages
from tests.golden import golden_releases, package_frame


def _release(i, **fields):
    base = {"buyer": {"name": f"Buyer {i % 3}"}, "date": "2024-02-01T10:00:00-03:00"}
    base.update(fields)
    return base


def test_descriptions_equal_up_to_character_80_merge(spark):
    prefix = "x" * 80
    releases = scan_packages(package_frame(spark, releases=[
        _release(0, tender={"items": [{"id": "A", "description": prefix + " first", "quantity": 1},
                                      {"id": "A", "description": prefix + " second", "quantity": 2}]}),
    ]))
    totals = items.item_totals(flatten.flatten_items(releases), 2024, "quantity").collect()
    assert [(r.item_code, len(r.item_description), r.total) for r in totals] == [("A", 80, Decimal("3"))]


def test_white_space_description_is_kept_and_accents_are_not_folded(spark):
    releases = scan_packages(package_frame(spark, releases=[
        _release(0, tender={"title": "Contratación  Directa", "items": [{"id": "A", "description": "   "}]}),
    ]))
    assert flatten.flatten_items(releases).first().item_description == "   "
    awards = flatten.flatten_awards(scan_packages(package_frame(spark, releases=[
        _release(0, tender={"title": "CONTRATACIÓN DIRECTA de obra"}, awards=[{"id": "a"}]),
        _release(1, tender={"title": "Contratación  Directa"}, awards=[{"id": "a"}]),
        _release(2, tender={"title": "Licitación", "submissionMethodDetails": "Pública"}, awards=[{"id": "a"}]),
    ])))
    assert [r.method for r in awards.orderBy("release_pos").collect()] == ["CDI", "Otro", "LPU"]


def test_ties_across_the_cut_are_broken_by_name(spark):
    releases = scan_packages(package_frame(spark, releases=[
        _release(i, buyer={"name": name}, awards=[{"id": "a", "value": {"amount": 1000000}}])
        for i, name in enumerate(["delta", "alpha", "Zulu", "charlie", "bravo"])
    ]))
    top = spend.top_buyers(flatten.flatten_awards(releases), 2024, 3).collect()
    assert [(r.rank, r.buyer) for r in top] == [(1, "Zulu"), (2, "alpha"), (3, "bravo")]


def test_breakdown_lists_every_buyer_of_more_than_twenty_items(spark):
    releases = scan_packages(package_frame(spark, releases=[
        _release(i, buyer={"name": f"Buyer {i % 2}"},
                 tender={"items": [{"id": f"I{n:02d}", "description": f"Item {n}", "quantity": n} for n in range(25)]},
                 awards=[{"id": "a", "value": {"amount": 1000000 * (i + 1)}}])
        for i in range(4)
    ]))
    item_rows = flatten.flatten_items(releases)
    breakdown = items.top_items_breakdown(item_rows, 2024, "quantity", 20).collect()
    assert len({(r.item_code, r.item_description) for r in breakdown}) == 20
    assert len(breakdown) == 40
    assert {r.item_rank for r in breakdown} == set(range(1, 21))


def test_mixed_offsets_keep_local_time(spark):
    dates = ["2023-12-31T22:30:00-03:00", "2023-12-31T23:59:59Z", "2024-01-01T00:00:00+05:00",
             "2024-01-01", "2024-01-01 08:15", "2024-02-29T10:00:00.123456-03:00", "2023-02-29", "31/12/2023"]
    releases = scan_packages(package_frame(spark, releases=[
        {"date": d, "awards": [{"id": "a"}]} for d in dates
    ]))
    got = [r.event_ts for r in flatten.flatten_awards(releases).orderBy("release_pos").collect()]
    assert got == [
        datetime(2023, 12, 31, 22, 30), datetime(2023, 12, 31, 23, 59, 59), datetime(2024, 1, 1, 0, 0),
        datetime(2024, 1, 1), datetime(2024, 1, 1, 8, 15), datetime(2024, 2, 29, 10, 0, 0, 123456), None, None,
    ]


def test_nineteen_digit_amounts_stay_exact(spark):
    amounts = ["1234567890123456789", "9999999999999999999.9", "1e20", "-12345678901234567.5", "1.234.567,00"]
    releases = scan_packages(package_frame(spark, releases=[
        {"date": "2024-01-01", "awards": [{"id": str(i), "value": {"amount": a}} for i, a in enumerate(amounts)]}
    ]))
    rows = flatten.flatten_awards(releases).orderBy("award_pos").collect()
    assert [r.amount for r in rows] == [
        Decimal("1234567890123456789"), Decimal("9999999999999999999.9"), Decimal("0"),
        Decimal("-12345678901234567.5"), Decimal("0"),
    ]
    assert rows[0].amount_m == Decimal("1234567890123.456789")


def test_overview_sections_agree_with_their_operators(spark):
    awards = flatten.flatten_awards(golden_releases(spark))
    page = views.yearly_overview(awards, 2024)
    methods = {r.label: r.total_m for r in page.where("section = 'method_totals'").collect()}
    assert methods == {r.method: r.total_m for r in spend.spend_by_method(awards, 2024).collect()}
    assert page.where("section = 'top_awards'").count() == spend.top_awards(awards, 2024).count()
    assert {r.section for r in page.select("section").distinct().collect()} == {
        "method_totals", "monthly_spend", "method_share", "top_buyers_year", "top_buyers_all_time", "top_awards"
    }


def test_item_page_flags(spark):
    item_rows = flatten.flatten_items(golden_releases(spark))
    page = views.item_ranking_view(item_rows, 2024)
    flags = {r.section: r.flag for r in page.where(F.col("flag").isNotNull()).collect()}
    assert flags == {"no_items": False, "top_sum_zero": False}
    empty = views.item_ranking_view(item_rows, 1990)
    flags = {r.section: r.flag for r in empty.where(F.col("flag").isNotNull()).collect()}
    assert flags == {"no_items": True, "top_sum_zero": True}


def test_prototype_page_agrees_with_its_operators(spark, data_dir):
    import os

    from compraflow import jobs
    from compraflow.operators import prototype
    from tests.compare import row_multiset

    tables_dir = os.path.join(data_dir, "odd")
    page = jobs.prototype_view(spark, tables_dir)
    rows = jobs.supplied_of(spark, tables_dir)

    def section(name, *cols):
        return row_multiset(page.where(F.col("section") == name).select(*cols).collect())

    chosen = (None, jobs.CHOSEN_BUYERS, (), jobs.CHOSEN_STATUSES)
    monthly = prototype.filtered_monthly_spend(rows, *chosen).select("month", "total")
    top = prototype.filtered_top_buyers(rows, *chosen).select("rank", "buyer", "total")
    statuses = prototype.facet_statuses(rows).select("position", "award_status")
    assert section("monthly_spend", "position", "value") == row_multiset(monthly.collect())
    assert section("top_buyers", "position", "label", "value") == row_multiset(top.collect())
    assert section("status_choices", "position", "label") == row_multiset(statuses.collect())
    assert page.where("section = 'amount_high'").first().value == prototype.amount_bounds(rows).first().high


def test_page_sections_agree_with_their_operators_on_dirty_tables(spark, data_dir):
    import os

    from compraflow import jobs
    from tests.compare import row_multiset

    tables_dir = os.path.join(data_dir, "odd")
    awards = jobs.awards_of(spark, tables_dir)
    page = views.yearly_overview(awards, 2024)

    def section(frame, name, *cols):
        return row_multiset(frame.where(F.col("section") == name).select(*cols).collect())

    assert section(page, "monthly_spend", "position", "total_m") == row_multiset(
        spend.monthly_spend(awards, 2024).collect()
    )
    assert section(page, "method_share", "label", "total_m", "share") == row_multiset(
        spend.method_share(awards, 2024).collect()
    )
    assert section(page, "top_buyers_all_time", "position", "label", "total_m") == row_multiset(
        spend.top_buyers(awards, None, 20).collect()
    )
    item_rows = jobs.items_of(spark, tables_dir)
    item_page = views.item_ranking_view(item_rows, 2024)
    assert section(item_page, "breakdown", "position", "item_code", "item_description", "buyer", "value") == (
        row_multiset(items.top_items_breakdown(item_rows, 2024, "amount").collect())
    )
