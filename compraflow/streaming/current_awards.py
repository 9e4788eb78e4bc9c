"""The award table kept current while update files arrive.

Each process counts once, with the award rows of its newest release. The stream keeps
the newest release of every process as keyed state, so a batch costs as much as the
processes that it touches, and a release that arrives late and is older changes nothing.
With many processes, keep the state in RocksDB (compraflow.session does).

A batch appends the newest releases of the processes that it touched and their award rows;
a process's current rows are those of its last batch. See compraflow.streaming.batches
for what happens when a batch is run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from compraflow.functions.dates import parse_local_timestamp
from compraflow.operators.flatten import flatten_awards
from compraflow.schema import AWARD_COLUMNS, AWARDS_DDL, RELEASE_BODY_FIELDS, RELEASES_DDL
from compraflow.streaming.batches import ATTEMPT_DDL, committed_rows, read_or_empty, write_attempt
from compraflow.streaming.feed import MAX_FILE_AGE

TOUCHED_DDL = f"process STRUCT<ocid: STRING, source: STRING, release_pos: BIGINT>, {RELEASES_DDL}"


def newest_releases(releases: DataFrame) -> DataFrame:
    """process and the newest release with awards of each; on a stream, of the processes that a batch touches.

    Newest is the latest own date (none or an unreadable one comes first), then the greatest source in
    code-point order, then the greatest position. A release without an ocid is a process of its own.
    """
    nameless = F.coalesce(F.col("ocid") == "", F.lit(True))
    process = F.struct(
        F.when(~nameless, F.col("ocid")).alias("ocid"),
        F.when(nameless, F.col("source")).alias("source"),
        F.when(nameless, F.col("release_pos")).alias("release_pos"),
    )
    order = F.struct(parse_local_timestamp(F.col("date")).alias("ts"), "source", "release_pos")
    fields = ["source", "release_pos", *RELEASE_BODY_FIELDS]
    newest = releases.where("size(awards) > 0").groupBy(process.alias("process"))
    newest = newest.agg(F.max_by(F.struct(*fields), order).alias("newest"))
    return newest.select("process", *[F.col(f"newest.{name}").alias(name) for name in fields])


def _append_touched(touched: DataFrame, batch_id: int, root: str) -> None:
    spark, attempt = touched.sparkSession, uuid.uuid4().hex
    # Written once and read again, so the keyed state is passed only once.
    write_attempt(touched, f"{root}/releases", batch_id, attempt)
    written = read_or_empty(spark, f"{root}/releases/batch_id={batch_id}/attempt={attempt}", TOUCHED_DDL)
    write_attempt(flatten_awards(written), f"{root}/awards", batch_id, attempt)
    write_attempt(spark.range(1), f"{root}/_commits", batch_id, attempt)


def sync_award_table(
    spark: SparkSession,
    updates: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the award table under output_dir current with the release files (RELEASES_DDL, Parquet) at updates.

    With available_now the query takes what has landed and stops; otherwise it keeps running. Order of
    arrival, the cut into batches and restarts never change what read_current_awards returns in the end.
    """
    reader = spark.readStream.schema(RELEASES_DDL).option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", MAX_FILE_AGE)
    writer = newest_releases(reader.parquet(updates)).writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda touched, batch_id: _append_touched(touched, batch_id, output_dir))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_current_awards(spark: SparkSession, output_dir: str) -> DataFrame:
    """The award rows of every process's newest release so far."""
    commits = read_or_empty(spark, f"{output_dir}/_commits", f"id BIGINT, {ATTEMPT_DDL}")
    touched = committed_rows(spark, f"{output_dir}/releases", TOUCHED_DDL, commits)
    last = touched.groupBy("process").agg(F.max_by(F.struct("batch_id", "source", "release_pos"), "batch_id").alias("last"))
    rows = committed_rows(spark, f"{output_dir}/awards", AWARDS_DDL, commits)
    return rows.join(last.select("last.*"), ["batch_id", "source", "release_pos"], "left_semi").select(*AWARD_COLUMNS)
