"""What a load would silently zero, drop, leave undated or fail to link, per package file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from compraflow.functions.dates import parse_local_timestamp, release_date_text
from compraflow.functions.numbers import AMOUNT_TYPE, parse_decimal
from compraflow.functions.text import is_blank, recovered_process_id
from compraflow.operators.flatten import bound, item_is_kept, link_key
from compraflow.schema import RELEASE_KEY

COUNTS = ["no_date", "bad_date", "no_process_id", "no_buyer", "awards", "bad_amounts", "lost_items", "orphan_contracts"]


def _elements(array: Column) -> Column:
    return F.coalesce(F.when(array.isNotNull(), F.size(array)), F.lit(0))


def audit_releases(releases: DataFrame) -> DataFrame:
    """One row per source: releases, repeated_rows and the COUNTS of its releases, each position once.

    Every release is measured inside its row, child arrays included, so only its few counts are
    shuffled. lost_items are tender items without a code or a description, and all items of a release
    whose date text is no date. orphan_contracts belong to no award of their release; a contract
    without an award id belongs to an award without an id.
    """
    tender_id, _ = recovered_process_id(F.col("tender.id"), F.col("contracts"))
    dated = releases.select("*", release_date_text().alias("_date"), tender_id.alias("_process"))
    bad_date = F.col("_date").isNotNull() & parse_local_timestamp(F.col("_date")).isNull()
    amount = lambda award: parse_decimal(award["value"]["amount"], AMOUNT_TYPE)
    items = F.col("tender.items")
    lost = F.when(bad_date, _elements(items)).otherwise(_elements(F.filter(items, lambda i: ~item_is_kept(i))))
    award_keys = F.coalesce(F.transform("awards", lambda a: link_key(a["id"])), F.array().cast("array<string>"))
    orphans = bound(award_keys, lambda keys: F.filter("contracts", lambda c: ~F.array_contains(keys, link_key(c["awardID"]))))
    measures = {
        "no_date": F.col("_date").isNull(),
        "bad_date": bad_date,
        "no_process_id": is_blank(F.col("_process")),
        "no_buyer": is_blank(F.col("buyer.name")),
        "awards": _elements(F.col("awards")),
        "bad_amounts": _elements(F.filter("awards", lambda a: amount(a).isNull())),
        "lost_items": lost,
        "orphan_contracts": _elements(orphans),
    }
    measured = dated.select(*RELEASE_KEY, F.struct(*[measures[name].cast("long").alias(name) for name in COUNTS]).alias("counts"))
    once = measured.groupBy(*RELEASE_KEY).agg(F.max("counts").alias("counts"), (F.count("*") - 1).alias("repeated"))
    return once.groupBy("source").agg(
        F.count("*").alias("releases"), F.sum("repeated").alias("repeated_rows"), *[F.sum(f"counts.{name}").alias(name) for name in COUNTS]
    )
