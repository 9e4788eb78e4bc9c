"""Flattening of nested releases into award rows and item rows.

Everything here is a narrow transformation: each release row is expanded on its
own with posexplode and higher-order array functions, so flattening never
shuffles and scales with the number of input partitions.

Semantics worth knowing when summing the results:

* every supplier row of an award repeats the award's full amount, so an award
  shared by two suppliers counts twice in supplier-level sums;
* every item row carries its whole release's award total, so item amounts do not
  add up to spend;
* currencies and award statuses are mixed; filter on them when that matters;
* releases are never de-duplicated: a release read twice counts twice.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from compraflow.functions.dates import parse_local_timestamp, release_date_text
from compraflow.functions.numbers import AMOUNT_TYPE, decimal_or_zero, parse_decimal, to_millions
from compraflow.functions.text import (
    is_blank,
    method_code,
    method_text,
    procurement_method,
    recovered_id,
    recovered_process_id,
    recovery_description,
)
from compraflow.schema import AWARD_COLUMNS, ITEM_COLUMNS, RELEASE_KEY, SUPPLIED_AWARD_COLUMNS

RELEASE_TOTAL_TYPE = "decimal(35,10)"
ITEM_DESCRIPTION_LENGTH = 80


# Read as package data, which also works from a zip file on a cluster.
_SQL_DIR = resources.files(__package__)

# Independent restatements of the flattenings in DuckDB SQL over a table `releases`,
# kept in the .sql files beside this module and used to test the Spark code row for row.
RELEASE_HEADER_SQL = (_SQL_DIR / "release_header.sql").read_text(encoding="utf-8")


def _reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").replace("{release_header}", RELEASE_HEADER_SQL)


AWARD_ROWS_SQL = _reference_sql("award_rows")
ITEM_ROWS_SQL = _reference_sql("item_rows")
SUPPLIED_AWARD_ROWS_SQL = _reference_sql("supplied_award_rows")


def _with_calendar(releases: DataFrame, *columns) -> DataFrame:
    """Release rows with event_ts and year, the date text parsed once per row."""
    staged = releases.select("*", release_date_text().alias("_date_text"))
    dated = staged.select("*", parse_local_timestamp(F.col("_date_text")).alias("event_ts"))
    return dated.select(*columns, "event_ts", F.year("event_ts").alias("year"))


def resolve_release_date(releases: DataFrame) -> DataFrame:
    """One row per release: the date text chosen for the whole release."""
    return releases.select(*RELEASE_KEY, release_date_text().alias("date_text"))


def derive_calendar(releases: DataFrame) -> DataFrame:
    """One row per release: local event timestamp, year and month of its date text."""
    dated = _with_calendar(releases, *RELEASE_KEY)
    return dated.select(*RELEASE_KEY, "event_ts", "year", F.month("event_ts").alias("month"))


def recover_tender_id(releases: DataFrame) -> DataFrame:
    """One row per release: its process id, recovered from the first contract if missing."""
    tender_id, description = recovered_process_id(F.col("tender.id"), F.col("contracts"))
    return releases.select(
        *RELEASE_KEY, tender_id.alias("tender_id"), description.alias("contract_description")
    )


def award_amount(award: Column) -> Column:
    """An award's amount as DECIMAL(24,4); 0 when missing or invalid."""
    return decimal_or_zero(award.getField("value").getField("amount"))


def release_total_millions(awards: Column) -> Column:
    """Sum of a release's award amounts in millions, each award once; 0 without awards."""
    zero = F.lit(0).cast(RELEASE_TOTAL_TYPE)
    total = F.aggregate(
        awards, zero, lambda acc, award: (acc + to_millions(award_amount(award))).cast(RELEASE_TOTAL_TYPE)
    )
    return F.coalesce(total, zero)


def release_award_total(releases: DataFrame) -> DataFrame:
    """One row per release: total_m, the sum of its award amounts in millions."""
    return releases.select(*RELEASE_KEY, release_total_millions(F.col("awards")).alias("total_m"))


def normalize_amounts(releases: DataFrame) -> DataFrame:
    """One row per award element: exact amount, amount in millions and currency."""
    exploded = releases.select(*RELEASE_KEY, F.posexplode("awards").alias("award_pos", "award"))
    amount = award_amount(F.col("award"))
    return exploded.select(
        *RELEASE_KEY,
        "award_pos",
        amount.alias("amount"),
        to_millions(amount).alias("amount_m"),
        F.col("award.value.currency").alias("currency"),
    )


def normalize_quantities(releases: DataFrame) -> DataFrame:
    """One row per tender item element: its quantity as an exact decimal, 0 if invalid."""
    exploded = releases.select(*RELEASE_KEY, F.posexplode("tender.items").alias("item_pos", "item"))
    return exploded.select(
        *RELEASE_KEY, "item_pos", decimal_or_zero(F.col("item.quantity")).alias("quantity")
    )


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once a row however often the array functions in use refer to it."""
    return F.get(F.transform(F.array(value), use), 0)


def link_key(award_id: Column) -> Column:
    """An award id in a form that equals another one's exactly if the ids are equal or both missing."""
    return F.coalesce(F.concat(F.lit("="), award_id), F.lit(""))


def purchase_orders(awards: Column, contracts: Column) -> Column:
    """For each award, the purchase order of each of its suppliers.

    A supplier's order is the id of the first contract of the first award that names the
    supplier and has a contract; an award without an id belongs to the contracts without one.
    Contracts and suppliers are looked up by position in lists of keys made once a release.
    """
    known = F.filter(contracts, lambda c: c.isNotNull())
    linked = F.struct(F.transform(known, lambda c: link_key(c["awardID"])).alias("keys"), F.transform(known, lambda c: c["id"]).alias("ids"))

    def entries(linked: Column) -> Column:
        placed = F.transform(awards, lambda a: F.struct(a["suppliers"].alias("suppliers"), F.array_position(linked["keys"], link_key(a["id"])).cast("int").alias("at")))
        placed = F.filter(placed, lambda p: p["suppliers"].isNotNull() & (p["at"] > 0))
        return F.flatten(F.transform(placed, lambda p: F.transform(p["suppliers"], lambda s: F.struct(s["name"].alias("name"), F.get(linked["ids"], p["at"] - 1).alias("id")))))

    def found(entries: Column) -> Column:
        order = lambda name: F.when(~is_blank(name), F.get(entries["id"], F.array_position(entries["name"], name).cast("int") - 1))
        return F.transform(awards, lambda a: F.transform(a["suppliers"], lambda s: order(s["name"])))

    return bound(bound(linked, entries), lambda e: bound(F.struct(e["name"].alias("name"), e["id"].alias("id")), found))


def _release_header(releases: DataFrame) -> DataFrame:
    """Release-level columns shared by every award row of the release.

    Built in stages that refer to earlier results by name, so each costly
    expression (date parsing, id recovery) is evaluated once per release rather
    than once per use.
    """
    staged = releases.select(
        *RELEASE_KEY,
        release_date_text().alias("_date_text"),
        F.col("tender.id").alias("_tender_id"),
        F.col("tender.title").alias("title"),
        F.col("buyer.name").alias("buyer"),
        F.col("tender.submissionMethodDetails").alias("submission_details"),
        "awards",
        "contracts",
    )
    described = staged.select(
        *RELEASE_KEY,
        parse_local_timestamp(F.col("_date_text")).alias("event_ts"),
        "_tender_id",
        "title",
        "buyer",
        recovery_description(F.col("_tender_id"), F.col("contracts")).alias("contract_description"),
        "submission_details",
        "awards",
        purchase_orders(F.col("awards"), F.col("contracts")).alias("_orders"),
    )
    resolved = described.select(
        "*", recovered_id(F.col("_tender_id"), F.col("contract_description")).alias("tender_id")
    ).drop("_tender_id")
    classified = resolved.select(
        "*",
        method_code(F.col("tender_id")).alias("_method_code"),
        method_text(F.col("title"), F.col("submission_details"), F.col("contract_description")).alias("_method_text"),
    )
    method = procurement_method(F.col("_method_code"), F.col("_method_text"))
    return classified.select(
        *RELEASE_KEY,
        "event_ts",
        F.year("event_ts").alias("year"),
        "tender_id",
        "title",
        "buyer",
        "contract_description",
        "submission_details",
        method.alias("method"),
        F.arrays_zip(F.col("awards").alias("award"), F.col("_orders").alias("orders")).alias("awards"),
    )


def flatten_awards(releases: DataFrame, keep_releases_without_awards: bool = False) -> DataFrame:
    """The award table: one row per award and supplier of every release row.

    An award without suppliers gives one row with a null supplier. A release
    without awards gives no row, unless keep_releases_without_awards is set, in
    which case it gives one row with null award and supplier fields and amount 0.
    """
    header = _release_header(releases)
    explode_awards = F.posexplode_outer if keep_releases_without_awards else F.posexplode
    per_award = header.select(
        *[c for c in header.columns if c != "awards"],
        explode_awards("awards").alias("award_pos", "_entry"),
    )
    priced = per_award.select(
        *[c for c in per_award.columns if c != "_entry"],
        F.col("_entry.award").alias("award"),
        F.col("_entry.orders").alias("_orders"),
        award_amount(F.col("_entry.award")).alias("_amount"),
        F.col("_entry.award.value.currency").alias("_currency"),
    )
    per_supplier = priced.select(
        *[c for c in priced.columns if c != "award"],
        F.posexplode_outer("award.suppliers").alias("supplier_pos", "_supplier"),
    )
    amount = F.col("_amount")
    supplier = F.col("_supplier.name")
    return per_supplier.select(
        *RELEASE_KEY,
        "award_pos",
        "supplier_pos",
        "event_ts",
        "year",
        "tender_id",
        "title",
        "buyer",
        supplier.alias("supplier"),
        amount.alias("amount"),
        to_millions(amount).alias("amount_m"),
        F.col("_currency").alias("currency"),
        "contract_description",
        "submission_details",
        F.get("_orders", "supplier_pos").alias("purchase_order"),
        "method",
    ).select(*AWARD_COLUMNS)


def flatten_all_releases(releases: DataFrame) -> DataFrame:
    """As flatten_awards, plus one zero-amount row for each release without awards."""
    return flatten_awards(releases, keep_releases_without_awards=True)


def classify_method(releases: DataFrame) -> DataFrame:
    """The procurement method of each award row."""
    return flatten_awards(releases).select(*RELEASE_KEY, "award_pos", "supplier_pos", "method")


def link_purchase_orders(releases: DataFrame) -> DataFrame:
    """The purchase order of each award row, found by supplier name within the release."""
    return flatten_awards(releases).select(
        *RELEASE_KEY, "award_pos", "supplier_pos", "supplier", "purchase_order"
    )


def flatten_supplied_awards(releases: DataFrame) -> DataFrame:
    """Award rows of the filter prototype: one per supplier entry, with award status.

    Awards with no suppliers and releases without awards give no rows. The process
    id is taken as written (no recovery) and an invalid amount stays null.
    """
    dated = _with_calendar(
        releases,
        *RELEASE_KEY,
        F.col("tender.id").alias("tender_id"),
        F.col("tender.title").alias("title"),
        F.col("buyer.name").alias("buyer"),
        "awards",
    )
    per_award = dated.select(
        *RELEASE_KEY,
        "event_ts",
        "year",
        "tender_id",
        "title",
        "buyer",
        F.posexplode("awards").alias("award_pos", "award"),
    )
    per_supplier = per_award.select(
        "*", F.posexplode("award.suppliers").alias("supplier_pos", "_supplier")
    )
    return per_supplier.select(
        *RELEASE_KEY,
        "award_pos",
        "supplier_pos",
        "event_ts",
        "year",
        "tender_id",
        "title",
        "buyer",
        F.col("_supplier.name").alias("supplier"),
        parse_decimal(F.col("award.value.amount"), AMOUNT_TYPE).alias("amount"),
        F.col("award.value.currency").alias("currency"),
        F.col("award.status").alias("award_status"),
    ).select(*SUPPLIED_AWARD_COLUMNS)


def _item_key_columns(item: Column) -> tuple[Column, Column]:
    classification = item.getField("classification").getField("id")
    code = F.when(~is_blank(classification), classification).otherwise(item.getField("id"))
    description = item.getField("description")
    return code, description


def _keep_item(code: Column, description: Column) -> Column:
    return ~is_blank(code) & ~is_blank(description)


def item_is_kept(item: Column) -> Column:
    """Whether a tender item has the code and the description that the item table needs."""
    return _keep_item(*_item_key_columns(item))


def clean_item_keys(releases: DataFrame) -> DataFrame:
    """Code and short description of every tender item; items lacking either are dropped.

    The code is classification.id, else the item's id. The description is cut to
    its first 80 characters without trimming, so descriptions that differ only
    after character 80 become equal.
    """
    exploded = releases.select(*RELEASE_KEY, F.posexplode("tender.items").alias("item_pos", "item"))
    code, description = _item_key_columns(F.col("item"))
    return exploded.where(_keep_item(code, description)).select(
        *RELEASE_KEY,
        "item_pos",
        code.alias("item_code"),
        F.substring(description, 1, ITEM_DESCRIPTION_LENGTH).alias("item_description"),
    )


def flatten_items(releases: DataFrame) -> DataFrame:
    """The item table: one row per kept tender item, with release year, buyer and total.

    A release whose chosen date text is present but unparseable contributes no
    items; one without any date text keeps its items with a null year. Every
    item carries its release's whole award total in millions.
    """
    staged = releases.select(
        *RELEASE_KEY,
        release_date_text().alias("_date_text"),
        F.col("buyer.name").alias("buyer"),
        F.col("tender.items").alias("_items"),
        "awards",
    )
    dated = staged.select("*", parse_local_timestamp(F.col("_date_text")).alias("_event_ts"))
    header = dated.where(F.col("_date_text").isNull() | F.col("_event_ts").isNotNull()).select(
        *RELEASE_KEY,
        F.year("_event_ts").alias("year"),
        "buyer",
        "_items",
        release_total_millions(F.col("awards")).alias("_total_m"),
    )
    exploded = header.select(
        *RELEASE_KEY, "year", "buyer", "_total_m", F.posexplode("_items").alias("item_pos", "item")
    )
    code, description = _item_key_columns(F.col("item"))
    return exploded.where(_keep_item(code, description)).select(
        *RELEASE_KEY,
        "item_pos",
        "year",
        code.alias("item_code"),
        F.substring(description, 1, ITEM_DESCRIPTION_LENGTH).alias("item_description"),
        "buyer",
        F.col("_total_m").alias("amount_m"),
        decimal_or_zero(F.col("item.quantity")).alias("quantity"),
    ).select(*ITEM_COLUMNS)
