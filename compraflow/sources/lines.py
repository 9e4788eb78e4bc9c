"""Release feeds: files with one JSON release per line.

Lines split freely across tasks, which makes this the form to use for large
deliveries. A feed row is (file_name, line_no, arrived_at, body); its release is
keyed by source = file_name and release_pos = line_no - 1. Invalid lines are
kept whole, with their origin, in a quarantine; the two outputs split the feed
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from compraflow.schema import FEED_COLUMNS, RELEASE_BODY_FIELDS
from compraflow.sources.release_json import release_columns, with_parsed_release

LINE_END = "\n"


def text_lines(lines: DataFrame) -> DataFrame:
    """The text and origin of lines read by Spark's text source (line separator LINE_END)."""
    return lines.select(
        F.regexp_replace("value", r"\r\z", "").alias("body"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def feed_rows(lines: DataFrame) -> DataFrame:
    """Feed rows from text_lines, each with its line number in its file, blank lines counted.

    Several tasks may read one file, each a split of it. A first pass counts the lines of
    every split; a line's number is its place in its split after all lines of the splits before.
    """
    numbered = lines.select("*", F.monotonically_increasing_id().alias("_line"))
    # One row per split.
    splits = numbered.groupBy("file_name", "_split").agg(F.count("*").alias("_n"), F.min("_line").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "_split", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    rows = numbered.join(starts, ["file_name", "_split"])
    return rows.select("file_name", (F.col("_line") + F.col("_start")).alias("line_no"), "arrived_at", "body")


def read_feed_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Delivered feed files (one JSON release per line) as feed rows; large files are read by several tasks."""
    return feed_rows(text_lines(spark.read.option("lineSep", LINE_END).text(paths)))


def parse_release_lines(feed: DataFrame) -> DataFrame:
    """Feed rows with _valid and the release fields, parsed once."""
    checked = with_parsed_release(feed, F.col("body"))
    return checked.select(
        *FEED_COLUMNS,
        "_valid",
        F.col("file_name").alias("source"),
        (F.col("line_no") - 1).cast("long").alias("release_pos"),
        *release_columns(F.col("_release")),
    )


def scan_release_lines(feed: DataFrame) -> DataFrame:
    """The valid releases of a feed, keyed by source and release_pos."""
    parsed = parse_release_lines(feed)
    return parsed.where(F.col("_valid")).select("source", "release_pos", *RELEASE_BODY_FIELDS)


def quarantine_release_lines(feed: DataFrame) -> DataFrame:
    """Feed rows whose body is not a valid release, copied unchanged."""
    parsed = parse_release_lines(feed)
    return parsed.where(~F.col("_valid")).select(*FEED_COLUMNS)
