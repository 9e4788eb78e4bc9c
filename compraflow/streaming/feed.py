"""Incremental ingestion of release feeds with Structured Streaming.

Feed files land in a directory; the stream picks new ones up in arrival order. Each micro-batch:

1. keeps, per file_name, only the rows of its first delivery: the earliest in the
   batch or, if an earlier batch has ingested some of the file, the delivery it took
   (the rows of one delivery may reach the stream in several files and batches,
   while a file delivered again later is ingested once);
2. parses each kept line once (compraflow.sources.lines);
3. appends award rows (releases without awards included), item rows and the
   quarantine of invalid lines, and records the deliveries it ingested.

See compraflow.streaming.batches for what happens when a batch is run again; the delivery
records, written last, are its commit records. They are kept in epochs of EPOCH_BATCHES
batches. The first batch of an epoch gathers all earlier deliveries in one table, by buckets
of file names, so a batch reads the buckets of its own files and the records of one epoch,
however long the stream has run. Progress itself lives in the checkpoint.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from compraflow.operators.flatten import flatten_all_releases, flatten_items
from compraflow.operators.reuse import computed_once
from compraflow.schema import (
    AWARD_COLUMNS,
    AWARDS_DDL,
    FEED_COLUMNS,
    FEED_DDL,
    ITEM_COLUMNS,
    ITEMS_DDL,
    RELEASE_BODY_FIELDS,
)
from compraflow.sources.lines import LINE_END, feed_rows, parse_release_lines, text_lines
from compraflow.streaming.batches import ATTEMPT_DDL, committed_rows, read_or_empty, write_attempt

DELIVERIES_DDL = "file_name STRING, arrived_at TIMESTAMP"
EPOCH_BATCHES = 50
BUCKETS = 64
# Files this much older than the newest one are still read; Spark's default is a week.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FeedOutputs:
    """Where an ingestion writes: one table per output, all under root."""

    root: str

    @property
    def awards(self) -> str:
        return f"{self.root}/awards"

    @property
    def items(self) -> str:
        return f"{self.root}/items"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/_deliveries"

    def epoch(self, batch_id: int) -> str:
        """Where the delivery records of a batch's epoch lie."""
        return f"{self.deliveries}/epoch={batch_id // EPOCH_BATCHES}"

    def gathered(self, epoch: int) -> str:
        """Where the deliveries of all epochs before one are gathered."""
        return f"{self.root}/_gathered/epoch={epoch}"


def _committed(spark: SparkSession, outputs: FeedOutputs, path: str, ddl: str) -> DataFrame:
    commits = read_or_empty(spark, outputs.deliveries, f"{DELIVERIES_DDL}, epoch INT, {ATTEMPT_DDL}")
    return committed_rows(spark, path, ddl, commits)


def _epoch_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The committed deliveries of one epoch, with their batch_id."""
    records = read_or_empty(spark, path, f"{DELIVERIES_DDL}, {ATTEMPT_DDL}")
    return committed_rows(spark, path, DELIVERIES_DDL, records).select("file_name", "arrived_at", "batch_id")


def _bucket():
    return F.pmod(F.xxhash64("file_name"), F.lit(BUCKETS)).cast("int")


def _gathered_deliveries(spark: SparkSession, outputs: FeedOutputs, epoch: int) -> DataFrame:
    """file_name, arrived_at and bucket of every delivery taken before an epoch, gathered by the first batch that asks."""
    ddl = f"{DELIVERIES_DDL}, bucket INT"
    if epoch == 0:
        return spark.createDataFrame([], ddl)
    path = outputs.gathered(epoch)
    # Written after the table, so a table that a failed batch left unfinished is never read.
    done = read_or_empty(spark, f"{path}/_done", "attempt STRING").agg(F.min("attempt")).first()[0]
    if done is None:
        done = uuid.uuid4().hex
        last = _epoch_deliveries(spark, outputs.epoch(epoch * EPOCH_BATCHES - 1)).select("file_name", "arrived_at", _bucket().alias("bucket"))
        every = _gathered_deliveries(spark, outputs, epoch - 1).unionByName(last)
        every.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/{done}")
        spark.range(1).select(F.lit(done).alias("attempt")).write.mode("append").parquet(f"{path}/_done")
    return read_or_empty(spark, f"{path}/{done}", ddl)


def earlier_deliveries(spark: SparkSession, outputs: FeedOutputs, batch_id: int, file_names: DataFrame) -> DataFrame:
    """(file_name, arrived_at) of the deliveries that batches before batch_id took of the named files."""
    buckets = [r.bucket for r in file_names.select(_bucket().alias("bucket")).distinct().collect()]
    old = _gathered_deliveries(spark, outputs, batch_id // EPOCH_BATCHES).where(F.col("bucket").isin(buckets)).drop("bucket")
    recent = _epoch_deliveries(spark, outputs.epoch(batch_id)).where(F.col("batch_id") < batch_id).drop("batch_id")
    return old.unionByName(recent)


def accepted_deliveries(batch: DataFrame, ingested: DataFrame) -> DataFrame:
    """(file_name, arrived_at) of the delivery to take of each file name in the batch.

    It is the delivery that an earlier batch took, else the earliest in the batch.

    A partial aggregate per file name, so a file holding a large share of the
    batch's rows costs no more than any other.
    """
    earliest = batch.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    taken = ingested.groupBy("file_name").agg(F.min("arrived_at").alias("_taken"))
    joined = earliest.join(taken, "file_name", "left")
    return joined.select("file_name", F.coalesce("_taken", "arrived_at").alias("arrived_at"))


def process_feed_batch(batch: DataFrame, batch_id: int, outputs: FeedOutputs) -> None:
    """Ingest one micro-batch of feed rows; safe to run again for the same batch_id."""
    spark = batch.sparkSession
    attempt = uuid.uuid4().hex
    rows = batch.select(*FEED_COLUMNS)
    # One row per file in the batch.
    names = computed_once(rows.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")))
    new = computed_once(accepted_deliveries(names, earlier_deliveries(spark, outputs, batch_id, names)))
    kept = rows.join(new, ["file_name", "arrived_at"], "left_semi")
    parsed = computed_once(parse_release_lines(kept))
    releases = parsed.where(F.col("_valid")).select("source", "release_pos", *RELEASE_BODY_FIELDS)
    write_attempt(flatten_all_releases(releases), outputs.awards, batch_id, attempt, "year")
    write_attempt(flatten_items(releases), outputs.items, batch_id, attempt, "year")
    write_attempt(parsed.where(~F.col("_valid")).select(*FEED_COLUMNS), outputs.quarantine, batch_id, attempt)
    # Written last: the attempt's commit record.
    write_attempt(new, outputs.epoch(batch_id), batch_id, attempt)


def feed_stream(spark: SparkSession, landing_dir: str, file_format: str, max_files_per_trigger: int) -> DataFrame:
    """A stream of files landing under landing_dir, oldest file first: feed rows, or lines that feed_rows has yet to number.

    file_format "jsonl" reads delivered feed files as they are (one release per
    line; the file's path and modification time are its name and arrival);
    "parquet" reads files that already hold feed rows.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", MAX_FILE_AGE)
    if file_format == "parquet":
        return reader.schema(FEED_DDL).parquet(landing_dir)
    if file_format == "jsonl":
        return text_lines(reader.option("lineSep", LINE_END).text(landing_dir))
    raise ValueError(f"file_format must be 'jsonl' or 'parquet', got {file_format!r}")


def ingest_feed(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start ingesting feed files landed under landing_dir.

    Files are taken oldest first, at most max_files_per_trigger per micro-batch.
    With available_now the query processes what has landed and stops; otherwise
    it keeps running and picks up files as they arrive. Returns the query.
    """
    outputs = FeedOutputs(output_dir)
    rows_of = feed_rows if file_format == "jsonl" else lambda batch: batch
    stream = feed_stream(spark, landing_dir, file_format, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_feed_batch(rows_of(df), batch_id, outputs))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested_awards(spark: SparkSession, output_dir: str) -> DataFrame:
    """All award rows of committed batches so far."""
    outputs = FeedOutputs(output_dir)
    return _committed(spark, outputs, outputs.awards, AWARDS_DDL).select(*AWARD_COLUMNS)


def read_ingested_items(spark: SparkSession, output_dir: str) -> DataFrame:
    """All item rows of committed batches so far."""
    outputs = FeedOutputs(output_dir)
    return _committed(spark, outputs, outputs.items, ITEMS_DDL).select(*ITEM_COLUMNS)


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """All feed lines of committed batches set aside as invalid so far."""
    outputs = FeedOutputs(output_dir)
    return _committed(spark, outputs, outputs.quarantine, FEED_DDL).select(*FEED_COLUMNS)
