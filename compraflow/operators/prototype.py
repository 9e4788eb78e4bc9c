"""The filter prototype: list and amount filters over supplier award rows, and its charts.

Rows come from flatten_supplied_awards: unscaled amounts, null when invalid, and
the award status as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compraflow.operators.filters import filter_multi_select
from compraflow.operators.ranking import top_k
from compraflow.operators.search import first_seen_order

SUM_TYPE = "decimal(34,4)"


def amount_bounds(rows: DataFrame) -> DataFrame:
    """Default amount range: low 0 and high the largest non-null amount (null if none)."""
    return rows.agg(
        F.lit(0).cast("decimal(24,4)").alias("low"),
        F.max("amount").cast("decimal(24,4)").alias("high"),
    )


def facet_statuses(rows: DataFrame) -> DataFrame:
    """Distinct award statuses (exact text) in the order they first appear."""
    return first_seen_order(rows, "award_status")


def _chosen_rows(
    rows: DataFrame,
    year: int | None,
    buyers: Sequence[str],
    suppliers: Sequence[str],
    statuses: Sequence[str],
) -> DataFrame:
    """Rows kept by the list filters, then by the default amount range.

    The default range runs from 0 to the largest amount of all rows. No amount
    exceeds the largest one, so the range keeps exactly the rows whose amount is
    present and not negative; that needs no second pass to find the maximum.
    """
    chosen = filter_multi_select(rows, year, buyers, suppliers, statuses)
    return chosen.where(F.col("amount") >= 0)


def filtered_monthly_spend(
    rows: DataFrame,
    year: int | None = None,
    buyers: Sequence[str] = (),
    suppliers: Sequence[str] = (),
    statuses: Sequence[str] = (),
) -> DataFrame:
    """Unscaled amount per month number of the chosen rows.

    Without a year, the same month of different years merges into one row.
    """
    chosen = _chosen_rows(rows, year, buyers, suppliers, statuses)
    return (
        chosen.where(F.col("event_ts").isNotNull())
        .groupBy(F.month("event_ts").alias("month"))
        .agg(F.sum("amount").cast(SUM_TYPE).alias("total"))
    )


def filtered_top_buyers(
    rows: DataFrame,
    year: int | None = None,
    buyers: Sequence[str] = (),
    suppliers: Sequence[str] = (),
    statuses: Sequence[str] = (),
    k: int = 10,
) -> DataFrame:
    """The k buyers with the largest unscaled amount among the chosen rows; undated rows count."""
    chosen = _chosen_rows(rows, year, buyers, suppliers, statuses)
    totals = (
        chosen.where(F.col("buyer").isNotNull())
        .groupBy("buyer")
        .agg(F.sum("amount").cast(SUM_TYPE).alias("total"))
    )
    return top_k(totals, [F.desc("total"), F.asc("buyer")], k)
