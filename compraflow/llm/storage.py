"""Tables that a job writes between its steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the session's checkpoint folder, which all executors share.

    Only a session without spark.checkpoint.dir (a local one) gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{context.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once and read it back: its lineage is cut, and lost executors cost no recomputation.

    A table read back has no known partitioning, so a join shuffles both of its
    sides and adaptive execution can split a key that holds a large share of the rows.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
