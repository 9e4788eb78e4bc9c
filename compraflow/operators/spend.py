"""Spending aggregates over the award table.

Each aggregate is one scan with map-side partial aggregation; only one small
row per group and task crosses the shuffle, so a buyer or method that holds a
large share of the rows does not skew the work. Results are small (methods,
months, buyers); rankings keep a per-partition top-k and merge it (TakeOrderedAndProject).

Every supplier row counts its award's full amount, currencies and statuses are
mixed, and repeated releases count each time; see compraflow.operators.flatten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from compraflow.operators.filters import filter_year
from compraflow.operators.ranking import top_k

TOTAL_TYPE = "decimal(38,10)"


def _zero():
    return F.lit(0).cast(TOTAL_TYPE)


def spend_by_method(awards: DataFrame, year: int, include_empty: bool = False) -> DataFrame:
    """Sum of amount_m per procurement method for one year.

    By default only methods with rows in the year appear. With include_empty,
    every method found in any year appears, with exactly 0 where the year has
    none; this stays a single aggregation with a conditional sum.
    """
    if not include_empty:
        return (
            filter_year(awards, year)
            .groupBy("method")
            .agg(F.sum("amount_m").cast(TOTAL_TYPE).alias("total_m"))
        )
    in_year = F.col("year") == F.lit(year)
    return (
        awards.where(F.col("method").isNotNull())
        .groupBy("method")
        .agg(F.coalesce(F.sum(F.when(in_year, F.col("amount_m"))), _zero()).cast(TOTAL_TYPE).alias("total_m"))
    )


def latest_year_method_spend(awards: DataFrame) -> DataFrame:
    """Sum of amount_m per method in the latest year present.

    One pass: the data are grouped by (year, method), and of that small result
    only the groups of the largest year are kept. No dated row, no result.
    """
    per_year = (
        awards.where(F.col("year").isNotNull())
        .groupBy("year", "method")
        .agg(F.sum("amount_m").cast(TOTAL_TYPE).alias("total_m"))
    )
    latest = F.max("year").over(Window.partitionBy(F.lit(0)))
    return (
        per_year.select("*", latest.alias("_latest"))
        .where(F.col("year") == F.col("_latest"))
        .select("year", "method", "total_m")
    )


def monthly_spend(awards: DataFrame, year: int) -> DataFrame:
    """Sum of amount_m per calendar month (local time) of one year; empty months absent."""
    return (
        filter_year(awards, year)
        .groupBy(F.month("event_ts").alias("month"))
        .agg(F.sum("amount_m").cast(TOTAL_TYPE).alias("total_m"))
    )


def method_share(awards: DataFrame, year: int) -> DataFrame:
    """Each method's share of the year's positive method totals.

    Methods with a total of 0 or less are left out, as a pie chart leaves them out.
    The window runs over the handful of method totals, not over award rows.
    """
    positive = spend_by_method(awards, year).where(F.col("total_m") > 0)
    grand = F.sum(F.col("total_m").cast("double")).over(Window.partitionBy(F.lit(0)))
    return positive.select("method", "total_m", (F.col("total_m").cast("double") / grand).alias("share"))


def date_coverage(awards: DataFrame) -> DataFrame:
    """Earliest and latest calendar dates among dated award rows; no row if none is dated."""
    return (
        awards.agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"))
        .where(F.col("_first").isNotNull())
        .select(F.to_date("_first").alias("first_date"), F.to_date("_last").alias("last_date"))
    )


def available_years(awards: DataFrame) -> DataFrame:
    """Distinct non-null years; is_default marks the latest. Item pages use these too."""
    years = awards.where(F.col("year").isNotNull()).select("year").distinct()
    latest = F.max("year").over(Window.partitionBy(F.lit(0)))
    return years.select("year", (F.col("year") == latest).alias("is_default"))


def dataset_summary(awards: DataFrame) -> DataFrame:
    """The number of award rows, repeats included."""
    return awards.agg(F.count(F.lit(1)).cast("long").alias("award_rows"))


def top_buyers(
    awards: DataFrame,
    year: int | None = None,
    k: int = 10,
    include_all_buyers: bool = False,
) -> DataFrame:
    """The k buyers with the largest sum of amount_m, ranked 1 to k.

    With a year, only that year's rows count; without one, every row counts,
    undated ones included. With include_all_buyers, every buyer of any year is a
    candidate, with exactly 0 when it has no rows in the year. Ties are broken by
    buyer name in code-point order; names are compared exactly.
    """
    named = awards.where(F.col("buyer").isNotNull())
    if year is not None and include_all_buyers:
        in_year = F.col("year") == F.lit(year)
        total = F.coalesce(F.sum(F.when(in_year, F.col("amount_m"))), _zero())
    else:
        if year is not None:
            named = filter_year(named, year)
        total = F.sum("amount_m")
    totals = named.groupBy("buyer").agg(total.cast(TOTAL_TYPE).alias("total_m"))
    return top_k(totals, [F.desc("total_m"), F.asc("buyer")], k)


def top_awards(awards: DataFrame, year: int, k: int = 30) -> DataFrame:
    """The k largest award rows of a year by amount, with unrounded amount_m.

    Ties are broken by the row key, so a shared award appears once per supplier
    row and a repeated release can fill several ranks with equal rows.
    """
    order = [
        F.desc("amount"),
        F.asc_nulls_first("source"),
        F.asc_nulls_first("release_pos"),
        F.asc_nulls_first("award_pos"),
        F.asc_nulls_first("supplier_pos"),
    ]
    ranked = top_k(filter_year(awards, year), order, k)
    return ranked.select("rank", "event_ts", "tender_id", "title", "buyer", "supplier", "amount_m")


def spend_cube(awards: DataFrame) -> DataFrame:
    """Sum of amount_m per (year, month, method, buyer), with named = rows with a buyer.

    A small table (years x months x methods x buyers) from which the overview
    sections are derived with conditional sums, so one scan of the award rows
    serves all of them when the cube is computed once.
    """
    return awards.groupBy("year", F.month("event_ts").alias("month"), "method", "buyer").agg(
        F.sum("amount_m").cast(TOTAL_TYPE).alias("total_m"),
        F.count("buyer").alias("named"),
    )


def _in_year(year: int):
    return F.sum(F.when(F.col("year") == F.lit(year), F.col("total_m"))).cast(TOTAL_TYPE)


def cube_method_totals(cube: DataFrame, year: int) -> DataFrame:
    """spend_by_method from a spend cube."""
    return cube.groupBy("method").agg(_in_year(year).alias("total_m")).where(F.col("total_m").isNotNull())


def cube_monthly(cube: DataFrame, year: int) -> DataFrame:
    """monthly_spend from a spend cube."""
    return cube.groupBy("month").agg(_in_year(year).alias("total_m")).where(F.col("total_m").isNotNull())


def cube_method_share(cube: DataFrame, year: int) -> DataFrame:
    """method_share from a spend cube."""
    positive = cube_method_totals(cube, year).where(F.col("total_m") > 0)
    grand = F.sum(F.col("total_m").cast("double")).over(Window.partitionBy(F.lit(0)))
    return positive.select("method", "total_m", (F.col("total_m").cast("double") / grand).alias("share"))


def cube_top_buyers(cube: DataFrame, year: int | None, k: int) -> DataFrame:
    """top_buyers from a spend cube: one year, or every row when year is None."""
    total = _in_year(year) if year is not None else F.sum("total_m").cast(TOTAL_TYPE)
    totals = (
        cube.groupBy("buyer")
        .agg(total.alias("total_m"), F.sum("named").alias("_named"))
        .where(F.col("total_m").isNotNull() & (F.col("_named") > 0))
        .select("buyer", "total_m")
    )
    return top_k(totals, [F.desc("total_m"), F.asc("buyer")], k)
