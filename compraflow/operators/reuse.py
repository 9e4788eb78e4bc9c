"""Computing a shared intermediate once."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def computed_once(intermediate: DataFrame) -> DataFrame:
    """Compute an intermediate now that several branches of a result, or several writes, read.

    Spark reuses an intermediate between branches only when their plans are
    identical, and column pruning usually makes them differ; each branch would
    then scan and flatten the input again. The intermediate is checkpointed to
    spark.checkpoint.dir, which every executor reaches, so losing executors costs no
    recomputation. Only a session without that setting (a local one) gets a temporary folder.
    """
    context = intermediate.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return intermediate.checkpoint(eager=True)
