"""Tables that a stream appends to batch by batch, safe to write again after a failure.

Every attempt at batch N writes under partitions batch_id=N and attempt=<a new id>, and a
commit record last. Readers take one committed attempt of each batch, so a batch that is
run again neither loses nor repeats rows, and what a failed attempt left is never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ATTEMPT_DDL = "batch_id BIGINT, attempt STRING"


def write_attempt(df: DataFrame, path: str, batch_id: int, attempt: str, *partitions: str) -> None:
    """Append df to the table at path as one attempt at a batch."""
    if partitions:
        # Otherwise every task would write a file for each value that it holds.
        df = df.hint("rebalance", *partitions)
    df = df.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("attempt", F.lit(attempt))
    df.write.mode("append").partitionBy("batch_id", "attempt", *partitions).parquet(path)


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The table at path, or no rows before anything has been written there."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def one_attempt(commits: DataFrame) -> DataFrame:
    """(batch_id, attempt): one committed attempt of each batch; all of them hold equal rows."""
    return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def committed_rows(spark: SparkSession, path: str, ddl: str, commits: DataFrame) -> DataFrame:
    """The rows of the committed attempts, with batch_id and attempt."""
    rows = read_or_empty(spark, path, f"{ddl}, {ATTEMPT_DDL}")
    return rows.join(one_attempt(commits), ["batch_id", "attempt"], "left_semi")
