"""Ordering helpers: bounded top-k and distributed row numbering.

Top-k results are bounded by k, so they are computed with a per-partition top-k
and a final merge (TakeOrderedAndProject) and ranked on the k rows that remain.

Numbering every row of an unbounded result in a global order cannot use a
window without partitioning, which would pull all rows into one task. Instead
rows are range-partitioned and sorted, each partition counts its rows, and the
running sum of those counts (one row per partition) gives each partition's
offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compraflow.operators.reuse import computed_once


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of df in the given order, numbered 1 to k in rank_col."""
    if k < 0:
        raise ValueError(f"k must be at least 0, got {k}")
    limited = df.orderBy(*order).limit(k)
    return limited.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), "*")


def top_per_year(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each year in the given order, numbered 1 to k in rank_col.

    Every task drops what is not among its own first k of a year before the rows are
    brought together, so a year that holds most of the rows costs k rows a task.
    """
    number = F.row_number().over(Window.partitionBy("year").orderBy(*order))
    return df.select("*", number.cast("int").alias(rank_col)).where(F.col(rank_col) <= k)


def page(df: DataFrame, order: Sequence[Column], offset: int, size: int, position_col: str = "position") -> DataFrame:
    """Rows offset+1 to offset+size of df in the given order, with their 1-based position."""
    if offset < 0 or size < 0:
        raise ValueError("offset and size must not be negative")
    window = Window.orderBy(*order)
    sliced = df.orderBy(*order).offset(offset).limit(size)
    return sliced.select((F.row_number().over(window) + F.lit(offset)).cast("long").alias(position_col), "*")


def number_rows(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Every row of df with its 1-based position in the given order.

    The order should be total (end with a unique key) for positions to be
    reproducible; rows that tie completely receive consecutive positions in an
    unspecified order. The sorted, tagged rows are materialized once
    (compraflow.operators.reuse.computed_once) so that the counts and the rows
    agree even if a task is recomputed.
    """
    # The last sort key tells apart rows that tie completely (copies of one row),
    # so the range partitioner can split even a group of copies that holds a
    # large share of the rows instead of sending all of it to one task.
    spread_ties = df.select("*", F.monotonically_increasing_id().alias("_tie"))
    tagged = spread_ties.orderBy(*order, "_tie").select(
        *df.columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    tagged = computed_once(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)).cast("long")
    return numbered.select(position.alias(position_col), *df.columns)
