"""Grouping helpers that keep a hot key from landing in one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compraflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as links (a, b) of longs.

    Returns (node, component) for every node that has a link to another one;
    component is the smallest node reachable. Each round lets every node point its
    larger neighbours, then its smaller ones, at the smallest node it sees, until
    the links stop changing; the number of rounds grows with the logarithm of the
    longest path. Links to itself and repeated links change nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = stored(links.distinct(), "links"), None
    while (now := _fingerprint(links)) != state:
        state = now
        both = links.union(links.select("b", "a"))
        smallest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "smallest")
        outward = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outward = stored(outward.where("a <> b").distinct(), "outward")
        smallest = stored(outward.groupBy("a").agg(F.min("b").alias("least")), "smallest")
        inward = outward.join(smallest, "a")
        inward = inward.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest)
        links = stored(inward.where("a <> b").distinct(), "links")
    # Every node now points at its component's smallest node, which points at nothing.
    roots = links.select("b", "b").distinct().toDF("node", "component")
    return links.toDF("node", "component").union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    # The sum of 64-bit hashes is taken as a decimal, so it cannot overflow.
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 joined by the pairs (a, b): each node's smallest reachable node."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        np.minimum.at(after, label[a], least)
        np.minimum.at(after, label[b], least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def paired_blocks(left: DataFrame, right: DataFrame, key: str, row_id: str, block_rows: int) -> DataFrame:
    """Bring each key's left and right rows together in blocks of about block_rows a side.

    left and right have the same columns. The result holds every left row once for
    each right block of its key and the reverse, with left_block, right_block and
    is_right, so that grouping by (key, left_block, right_block) meets each pair of
    a left and a right row exactly once, in groups of bounded size however many
    rows a key has. Keys found on one side only are dropped.
    """
    blocks = lambda side, name: side.groupBy(key).agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))
    sizes = stored(blocks(left, "n_left").join(blocks(right, "n_right"), key), "block_sizes")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64(row_id), F.col(n)).cast("int")
    left = left.join(sizes, key).select(*left.columns, own("n_left").alias("left_block"), every("n_right").alias("right_block"), F.lit(False).alias("is_right"))
    right = right.join(sizes, key).select(*right.columns, every("n_left").alias("left_block"), own("n_right").alias("right_block"), F.lit(True).alias("is_right"))
    return left.unionByName(right)


def block_pairs(rows: DataFrame, key: str, row_id: str, block_rows: int, counted: DataFrame | None = None) -> DataFrame:
    """Bring each key's rows together in pairs of blocks of about block_rows.

    Adds block, first_block and second_block, so that grouping by (key, first_block,
    second_block) meets each two rows of a key exactly once, in groups of bounded size
    however many rows a key has; the rows of one block meet where both blocks are the
    same. A key with one block, the usual case, sends each row once. counted may give the
    rows' keys more cheaply than rows. The keys must be few enough to broadcast.
    """
    sizes = (rows if counted is None else counted).groupBy(key).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("n_blocks"))
    rows = rows.join(F.broadcast(sizes), key).withColumn("block", F.pmod(F.xxhash64(row_id), F.col("n_blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    return rows.withColumns({"first_block": F.least("block", "other"), "second_block": F.greatest("block", "other")}).drop("n_blocks", "other")


def running_start(df: DataFrame, keys: Sequence[str], part: Column, order: Sequence[str], amount: str, name: str) -> DataFrame:
    """Add the sum of amount over the rows of the same keys that come earlier.

    Rows are ordered by part, then by order. Only the rows of one part are sorted
    together; the sums of whole parts, of which there are few, are added up first.
    """
    df = df.withColumn("_part", part)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys, "_part").agg(F.sum(amount).alias("_sum"))
    starts = sums.select(*keys, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return df.join(starts, [*keys, "_part"]).withColumn(name, F.col("_start") + F.col("_inside")).drop("_part", "_start", "_inside")
