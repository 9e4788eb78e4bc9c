"""The golden package through every operator, with values worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compraflow.operators import filters, flatten, items, reports, search, spend
from tests.golden import golden_releases


@pytest.fixture(scope="module")
def releases(spark):
    return golden_releases(spark).cache()


@pytest.fixture(scope="module")
def awards(releases):
    return flatten.flatten_awards(releases).cache()


@pytest.fixture(scope="module")
def item_rows(releases):
    return flatten.flatten_items(releases).cache()


def D(x):
    return Decimal(str(x))


def test_award_rows(awards):
    got = sorted(
        (r.release_pos, r.award_pos, r.supplier_pos, r.year, r.tender_id, r.method, r.buyer, r.supplier,
         r.amount_m, r.purchase_order)
        for r in awards.collect()
    )
    assert got == [
        (0, 0, 0, 2024, "10-1-LPU24", "LPU", "Health", "Acme", D("2.5"), "PO-1"),
        (0, 0, 1, 2024, "10-1-LPU24", "LPU", "Health", "Beta", D("2.5"), "PO-1"),
        (0, 1, 0, 2024, "10-1-LPU24", "LPU", "Health", "Acme", D("1"), "PO-1"),
        (1, 0, 0, 2023, "20-7-CDI23", "CDI", "Works", "Gamma", D("3.5"), "PO-3"),
        (2, 0, None, 2024, None, "LPU", None, None, D("0.5"), None),
        (4, 0, 0, 2024, "40-1-AM24", "AM", "Works", "Delta", D("0"), "PO-5"),
        (5, 0, 0, None, "x", "Otro", "Health", "Acme", D("1"), None),
        (6, 0, 0, None, "y", "CDI", "Health", "Beta", D("-0.25"), None),
    ]


def test_award_schema(awards):
    assert [f"{f.name}:{f.dataType.simpleString()}" for f in awards.schema.fields] == [
        "source:string", "release_pos:bigint", "award_pos:int", "supplier_pos:int",
        "event_ts:timestamp_ntz", "year:int", "tender_id:string", "title:string", "buyer:string",
        "supplier:string", "amount:decimal(24,4)", "amount_m:decimal(31,10)", "currency:string",
        "contract_description:string", "submission_details:string", "purchase_order:string", "method:string",
    ]


def test_local_time_is_kept(awards):
    row = awards.where("release_pos = 1").first()
    assert str(row.event_ts) == "2023-12-31 22:30:00"
    assert row.contract_description == "Orden del Proceso Nº 20-7-CDI23"


def test_item_rows(item_rows):
    got = sorted(
        (r.release_pos, r.year, r.item_code, r.item_description, r.buyer, r.amount_m, r.quantity)
        for r in item_rows.collect()
    )
    assert got == [
        (0, 2024, "C1", "Paper", "Health", D("3.5"), D("10")),
        (0, 2024, "i2", "Toner", "Health", D("3.5"), D("2.5")),
        (1, 2023, "C1", "Paper", "Works", D("3.5"), D("0")),
        (2, 2024, "C1", "Paper", None, D("0.5"), D("4")),
        (3, 2024, "C2", "Paper", "Works", D("0"), D("7")),
        (6, None, "C3", "Ink", "Health", D("-0.25"), D("0")),
    ]


def test_row_counts(releases):
    assert flatten.flatten_all_releases(releases).count() == 9
    assert flatten.flatten_supplied_awards(releases).count() == 7
    extra = flatten.flatten_all_releases(releases).where("award_pos IS NULL").collect()
    assert [(r.release_pos, r.amount, r.method, r.year) for r in extra] == [(3, D("0"), "CDI", 2024)]


def test_last_n_years(awards, item_rows):
    assert filters.last_n_years(awards, 1).count() == 5
    assert filters.last_n_years(awards, 0).count() == 8


def _pairs(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_spend_by_method(awards):
    assert _pairs(spend.spend_by_method(awards, 2024), "method", "total_m") == {"LPU": D("6.5"), "AM": D("0")}
    everything = _pairs(spend.spend_by_method(awards, 2024, include_empty=True), "method", "total_m")
    assert everything == {"LPU": D("6.5"), "AM": D("0"), "CDI": D("0"), "Otro": D("0")}


def test_latest_year(awards):
    rows = spend.latest_year_method_spend(awards).collect()
    assert sorted((r.year, r.method, r.total_m) for r in rows) == [(2024, "AM", D("0")), (2024, "LPU", D("6.5"))]


def test_monthly_and_share(awards):
    assert _pairs(spend.monthly_spend(awards, 2024), "month", "total_m") == {3: D("6.5"), 7: D("0")}
    share = spend.method_share(awards, 2024).collect()
    assert [(r.method, r.total_m, r.share) for r in share] == [("LPU", D("6.5"), 1.0)]


def test_coverage_and_years(awards):
    row = spend.date_coverage(awards).first()
    assert (row.first_date, row.last_date) == (date(2023, 12, 31), date(2024, 7, 1))
    years = sorted((r.year, r.is_default) for r in spend.available_years(awards).collect())
    assert years == [(2023, False), (2024, True)]
    assert spend.dataset_summary(awards).first().award_rows == 8


def test_top_buyers(awards):
    year = spend.top_buyers(awards, 2024, 10).collect()
    assert [(r.rank, r.buyer, r.total_m) for r in year] == [(1, "Health", D("6")), (2, "Works", D("0"))]
    ever = spend.top_buyers(awards, None, 20).collect()
    assert [(r.rank, r.buyer, r.total_m) for r in ever] == [(1, "Health", D("6.75")), (2, "Works", D("3.5"))]


def test_item_rankings(item_rows):
    by_amount = items.top_items(item_rows, 2024, "amount").collect()
    assert [(r.item_code, r.total) for r in by_amount] == [("C1", D("4")), ("i2", D("3.5")), ("C2", D("0"))]
    by_quantity = items.top_items(item_rows, 2024, "quantity").collect()
    assert [(r.item_code, r.total) for r in by_quantity] == [("C1", D("14")), ("C2", D("7")), ("i2", D("2.5"))]
    merged = items.item_description_totals(item_rows, 2024, "quantity").collect()
    assert sorted((r.item_description, r.total) for r in merged) == [("Paper", D("17")), ("Toner", D("2.5"))]


def test_listing_rounding(awards):
    rows = search.process_listing(awards, 2024, buyer="Health").collect()
    assert sorted(r.amount_m_rounded for r in rows) == [D("1"), D("2"), D("2")]
    rounded = awards.select(F.bround("amount_m", 0).alias("r"), "amount_m").collect()
    pairs = {(r.amount_m, r.r) for r in rounded}
    assert (D("2.5"), D("2")) in pairs and (D("3.5"), D("4")) in pairs and (D("0.5"), D("0")) in pairs


def test_method_report(awards):
    rows = reports.method_totals_report(awards, 2024).collect()
    assert sorted((r.method, r.label, r.total_text) for r in rows) == [
        ("AM", "AM", "0M"), ("LPU", "Licitación Pública (LPU)", "6M")
    ]
