"""Reading input tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Spread an input only when it would keep fewer than this share of the cores busy.
NARROW_SHARE = 4


def spread(df: DataFrame, min_partitions: int | None = None, splits: int | None = None) -> DataFrame:
    """Spread rows over min_partitions tasks when the input offers far fewer splits.

    Parquet splits at row-group boundaries, so a table written as a few large row
    groups is read by a few tasks however many cores there are. The per-release
    work downstream (JSON parsing, regular expressions, array functions) is CPU
    bound, so an input with at most a quarter as many splits as the cluster's
    default parallelism is spread round-robin over it first. Inputs with more
    splits, as a large table on a cluster has, are left alone and cost no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if splits is None:
        splits = df.rdd.getNumPartitions()
    if splits * NARROW_SHARE > target:
        return df
    return df.repartition(target)


# Split counts of tables already read in a session. They only decide whether to
# spread a table, never what it contains, so a stale count costs speed at most.
_SPLITS: dict[tuple[str, str], int] = {}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table, spread over the cluster when it has too few splits."""
    table = spark.read.parquet(path)
    key = (spark.sparkContext.applicationId, path)
    if key not in _SPLITS:
        _SPLITS[key] = table.rdd.getNumPartitions()
    return spread(table, splits=_SPLITS[key])
