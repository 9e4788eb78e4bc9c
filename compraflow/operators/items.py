"""Item rankings over the item table: totals, top items, per-buyer breakdowns.

Item amounts carry their whole release's award total (see
compraflow.operators.flatten), so they rank items by the size of the processes
they appear in rather than by what was paid for them. Quantities are summed
whatever their units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compraflow.operators.filters import filter_year
from compraflow.operators.ranking import top_k, top_per_year
from compraflow.operators.reuse import computed_once

# Measure name -> (item column, type of its sums).
MEASURES = {
    "amount": ("amount_m", "decimal(38,10)"),
    "quantity": ("quantity", "decimal(34,4)"),
}
ITEM_KEY = ["item_code", "item_description"]


def _measure(measure: str) -> tuple[str, str]:
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {sorted(MEASURES)}, got {measure!r}")
    return MEASURES[measure]


def item_totals(items: DataFrame, year: int, measure: str = "amount", by_buyer: bool = False) -> DataFrame:
    """Sum of a measure per (item_code, item_description), or per item and buyer.

    The per-item view counts rows with a null buyer; the per-buyer view leaves
    them out. Codes sharing a description stay separate groups.
    """
    column, total_type = _measure(measure)
    rows = filter_year(items, year)
    keys = list(ITEM_KEY)
    if by_buyer:
        rows = rows.where(F.col("buyer").isNotNull())
        keys.append("buyer")
    return rows.groupBy(*keys).agg(F.sum(column).cast(total_type).alias("total"))


def _item_order(by_buyer: bool):
    order = [F.desc("total"), F.asc("item_code"), F.asc("item_description")]
    if by_buyer:
        order.append(F.asc("buyer"))
    return order


def top_items(
    items: DataFrame, year: int, measure: str = "amount", by_buyer: bool = False, k: int = 20
) -> DataFrame:
    """The k items (or item and buyer pairs) with the largest total, ranked 1 to k."""
    totals = item_totals(items, year, measure, by_buyer)
    return top_k(totals, _item_order(by_buyer), k)


def leading_items(rows: DataFrame, measure: str, k: int) -> DataFrame:
    """The k items with the largest total of each year in rows: year, item_code, item_description, total, item_rank.

    Null buyers count. At most k rows a year remain, so the result is computed once and may be broadcast.
    """
    column, total_type = _measure(measure)
    totals = rows.groupBy("year", *ITEM_KEY).agg(F.sum(column).cast(total_type).alias("total"))
    return computed_once(top_per_year(totals, _item_order(False), k, "item_rank"))


def leading_item_buyers(rows: DataFrame, measure: str, k: int) -> DataFrame:
    """The k item and buyer pairs with the largest total of each year in rows, ranked 1 to k in rank."""
    column, total_type = _measure(measure)
    named = rows.where(F.col("buyer").isNotNull())
    totals = named.groupBy("year", *ITEM_KEY, "buyer").agg(F.sum(column).cast(total_type).alias("total"))
    return top_per_year(totals, _item_order(True), k)


def breakdown_of(rows: DataFrame, leading: DataFrame, measure: str) -> DataFrame:
    """Per-buyer totals of the leading items, each with its year and item_rank.

    Only rows of leading items are grouped by buyer; the others go no further than the join.
    """
    column, total_type = _measure(measure)
    keys = ["year", *ITEM_KEY]
    matching = rows.where(F.col("buyer").isNotNull()).join(F.broadcast(leading.select(*keys, "item_rank")), keys)
    return matching.groupBy(*keys, "item_rank", "buyer").agg(F.sum(column).cast(total_type).alias("value"))


def description_totals_of(breakdown: DataFrame, leading: DataFrame, measure: str) -> DataFrame:
    """The breakdown summed by description alone: one row for each year and leading description."""
    _, total_type = _measure(measure)
    keys = ["year", "item_description"]
    ranks = leading.groupBy(*keys).agg(F.min("item_rank").alias("item_rank"))
    sums = breakdown.groupBy(*keys).agg(F.sum("value").alias("_sum"))
    total = F.coalesce("_sum", F.lit(0)).cast(total_type).alias("total")
    return ranks.join(sums, keys, "left").select("year", F.col("item_rank").cast("int").alias("item_rank"), "item_description", total)


def top_items_breakdown(items: DataFrame, year: int, measure: str = "amount", k: int = 20) -> DataFrame:
    """Per-buyer totals for every buyer of the year's k leading items.

    The leading items are ranked with null buyers counted; the breakdown lists
    each non-null buyer of those items, so it can exceed k rows.
    """
    rows = filter_year(items, year)
    breakdown = breakdown_of(rows, leading_items(rows, measure, k), measure)
    return breakdown.select("item_rank", *ITEM_KEY, "buyer", "value")


def item_description_totals(items: DataFrame, year: int, measure: str = "amount", k: int = 20) -> DataFrame:
    """The breakdown of the k leading items summed by description alone.

    Leading codes that share a description merge into one row, ranked by the best
    of their ranks; a description whose items have no buyer rows gets exactly 0.
    """
    rows = filter_year(items, year)
    leading = leading_items(rows, measure, k)
    return description_totals_of(breakdown_of(rows, leading, measure), leading, measure).drop("year")


def item_measure_check(
    items: DataFrame, year: int, measure: str = "amount", by_buyer: bool = True, k: int = 20
) -> DataFrame:
    """Two warning flags of the item page for one year.

    no_items: the year has no item rows. top_sum_zero: the k leading totals add up
    to exactly 0, which includes having no groups at all.
    """
    top = top_items(items, year, measure, by_buyer, k).agg((F.coalesce(F.sum("total"), F.lit(0)) == 0).alias("top_sum_zero"))
    found = filter_year(items, year).agg((F.count("*") == 0).alias("no_items"))
    # One row each.
    return found.crossJoin(top).select("no_items", "top_sum_zero")
