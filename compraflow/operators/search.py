"""Process search: filter choices, the listing of matching award rows, sorting and paging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from compraflow.operators.filters import filter_processes
from compraflow.operators.ranking import number_rows, page

LISTING_COLUMNS = [
    "source",
    "release_pos",
    "award_pos",
    "supplier_pos",
    "event_ts",
    "date",
    "tender_id",
    "title",
    "buyer",
    "supplier",
    "purchase_order",
    "amount_m_rounded",
]
ROW_KEY = ["source", "release_pos", "award_pos", "supplier_pos"]
# Listing columns a user may sort by, and the column each one sorts on: the date
# sorts by the full timestamp, the amount by its rounded value.
SORT_KEYS = {name: name for name in LISTING_COLUMNS}
SORT_KEYS["date"] = "event_ts"
DEFAULT_SORT = (("amount_m_rounded", "desc"), ("date", "asc"))
FACETS = ("buyer", "supplier", "method")


def process_listing(
    awards: DataFrame,
    year: int | None,
    buyer: str | None = None,
    supplier: str | None = None,
    method: str | None = None,
) -> DataFrame:
    """Award rows matching the search filters, projected for display.

    date is event_ts as yyyy-MM-dd; amount_m_rounded is amount_m rounded half to
    even to a whole number. The row key and event_ts are kept for sorting.
    """
    matches = filter_processes(awards, year, buyer, supplier, method)
    return matches.select(
        *ROW_KEY,
        "event_ts",
        F.date_format("event_ts", "yyyy-MM-dd").alias("date"),
        "tender_id",
        "title",
        "buyer",
        "supplier",
        "purchase_order",
        F.bround("amount_m", 0).alias("amount_m_rounded"),
    )


def listing_order(sort_by: Sequence[tuple[str, str]] = DEFAULT_SORT) -> list[Column]:
    """Sort keys for a listing: the user's columns, then the row key as a tie-break.

    Each user key is (column, 'asc' or 'desc'); nulls go last either way. Unknown
    columns or directions raise ValueError instead of being ignored.
    """
    order = []
    for column, direction in sort_by:
        if column not in SORT_KEYS:
            raise ValueError(f"cannot sort by {column!r}; choose from {sorted(SORT_KEYS)}")
        if direction not in ("asc", "desc"):
            raise ValueError(f"sort direction must be 'asc' or 'desc', got {direction!r}")
        key = F.col(SORT_KEYS[column])
        order.append(key.asc_nulls_last() if direction == "asc" else key.desc_nulls_last())
    return order + [F.col(c).asc_nulls_first() for c in ROW_KEY]


def sort_processes(listing: DataFrame, sort_by: Sequence[tuple[str, str]] = DEFAULT_SORT) -> DataFrame:
    """Every listing row with its 1-based position in the requested order.

    The numbering is distributed (see compraflow.operators.ranking.number_rows),
    so a listing of any size is sorted without gathering it in one task.
    """
    return number_rows(listing.select(*LISTING_COLUMNS), listing_order(sort_by), "position")


def page_processes(
    listing: DataFrame,
    page_number: int,
    size: int = 20,
    sort_by: Sequence[tuple[str, str]] = DEFAULT_SORT,
) -> DataFrame:
    """One page of the sorted listing: positions page*size+1 to (page+1)*size.

    Only the first (page+1)*size rows of each partition are kept before the
    merge, so a page costs a bounded top-k, not a full sort.
    """
    if page_number < 0 or size <= 0:
        raise ValueError("page must be at least 0 and size at least 1")
    return page(listing.select(*LISTING_COLUMNS), listing_order(sort_by), page_number * size, size)


def facet_values(awards: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """The filter choices: distinct non-null values of each facet column, numbered.

    position numbers each facet's values from 1 in ascending code-point order.
    Names are exact, so case and white-space variants are separate values.
    """
    pairs = awards.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets])
        ).alias("_pair")
    ).select("_pair.facet", "_pair.value")
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    numbered = number_rows(distinct, [F.asc("facet"), F.asc("value")], "_global")
    first = numbered.groupBy("facet").agg(F.min("_global").alias("_start"))
    # One row per facet: a handful of rows, broadcast.
    return numbered.join(F.broadcast(first), "facet").select(
        "facet", "value", (F.col("_global") - F.col("_start") + 1).cast("int").alias("position")
    )


def first_seen_order(rows: DataFrame, column: str, order: Sequence[str] = ROW_KEY) -> DataFrame:
    """Distinct non-null values of a column, numbered in the order they first appear.

    A value's first appearance is its smallest row key. The numbering is distributed,
    as the values are free text and there may be any number of them.
    """
    firsts = (
        rows.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_seen"))
    )
    numbered = number_rows(firsts, [F.asc("_seen"), F.asc(column)], "position")
    return numbered.select(column, F.col("position").cast("int").alias("position"))
