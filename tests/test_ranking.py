"""Ordering helpers: distributed numbering, pages and top-k against plain windows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from compraflow.operators.ranking import number_rows, page, top_k


def _numbers(spark, n=1000, partitions=7):
    # made-up values with many ties in `v` and a unique tie-break `i`
    return spark.range(n).repartition(partitions).select(
        F.col("id").alias("i"), (F.col("id") % 13).alias("v")
    )


def test_number_rows_matches_a_window(spark):
    df = _numbers(spark)
    order = [F.desc("v"), F.asc("i")]
    got = {(r.i, r.position) for r in number_rows(df, order).collect()}
    expected = {(r.i, r.p) for r in df.select("i", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == expected


def test_number_rows_of_nothing(spark):
    assert number_rows(_numbers(spark).where("i < 0"), [F.asc("i")]).count() == 0


def test_page_is_a_slice_of_the_numbering(spark):
    df = _numbers(spark)
    order = [F.asc("v"), F.desc("i")]
    numbered = {r.position: r.i for r in number_rows(df, order).collect()}
    sliced = {r.position: r.i for r in page(df, order, 40, 20).collect()}
    assert sliced == {p: numbered[p] for p in range(41, 61)}
    assert page(df, order, 990, 20).count() == 10


def test_top_k_breaks_ties_by_the_given_order(spark):
    df = _numbers(spark, 100)
    ranked = top_k(df, [F.desc("v"), F.asc("i")], 5).collect()
    assert [(r.rank, r.v, r.i) for r in ranked] == [(1, 12, 12), (2, 12, 25), (3, 12, 38), (4, 12, 51), (5, 12, 64)]


def test_number_rows_splits_a_large_group_of_copies(spark):
    # made-up rows: most of them are copies of one row
    copies = spark.range(5000).select(F.lit(7).alias("v"))
    others = spark.range(100).select((F.col("id") + 100).alias("v"))
    # keep small partitions apart, as they would be at scale
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(copies.unionByName(others), [F.asc("v")])
        sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
        positions = sorted(r.position for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(sizes) < 5000
    assert positions == list(range(1, 5101))


def test_numbering_without_a_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    df = _numbers(spark, 200)
    got = sorted((r.position, r.i) for r in number_rows(df, [F.asc("i")]).collect())
    assert got == [(i + 1, i) for i in range(200)]
