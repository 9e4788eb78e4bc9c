"""Row filters over the award and item tables.

All of them are plain predicates, so on a table written partitioned by year the
year condition prunes partitions and the rest is pushed to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_year(df: DataFrame, year: int) -> DataFrame:
    """Rows of one year, for either table; rows with a null year never match."""
    return df.where(F.col("year") == F.lit(year))


def last_n_years(awards: DataFrame, n: int) -> DataFrame:
    """Award rows of the latest n years present, counted from the data, not from today.

    With M the largest year, keeps year >= M - n + 1 and drops null years. When
    n <= 0 or no row has a year, every row is returned unchanged.
    """
    if n <= 0:
        return awards
    latest = awards.select(F.max("year")).scalar()
    return awards.where(latest.isNull() | (F.col("year") >= latest - F.lit(n - 1)))


def _is_set(choice: str | None) -> bool:
    return choice is not None and choice != ""


def filter_processes(
    awards: DataFrame,
    year: int | None,
    buyer: str | None = None,
    supplier: str | None = None,
    method: str | None = None,
) -> DataFrame:
    """Award rows of one year matching exact buyer, supplier and method choices.

    The year is required: without one there are no rows. A choice that is None or
    empty does not filter. Comparison is exact, case and white space included.
    """
    if year is None:
        return awards.where(F.lit(False))
    result = filter_year(awards, year)
    for column, choice in (("buyer", buyer), ("supplier", supplier), ("method", method)):
        if _is_set(choice):
            result = result.where(F.col(column) == F.lit(choice))
    return result


def filter_multi_select(
    rows: DataFrame,
    year: int | None = None,
    buyers: Sequence[str] = (),
    suppliers: Sequence[str] = (),
    statuses: Sequence[str] = (),
) -> DataFrame:
    """Rows whose buyer, supplier and award status are in the chosen lists.

    An empty list, or an unset year, does not filter. Matches are exact and a
    null value never matches a list.
    """
    result = rows if year is None else filter_year(rows, year)
    for column, chosen in (("buyer", buyers), ("supplier", suppliers), ("award_status", statuses)):
        if chosen:
            result = result.where(F.col(column).isin(list(chosen)))
    return result


def filter_amount_range(rows: DataFrame, low, high) -> DataFrame:
    """Rows whose unscaled amount lies within [low, high]; null amounts are dropped.

    low and high may be numbers or Columns (for example a scalar subquery).
    """

    def bound(value):
        if isinstance(value, (int, float, str, Decimal)):
            return F.lit(Decimal(str(value))).cast("decimal(24,4)")
        return value

    return rows.where(F.col("amount").between(bound(low), bound(high)))
