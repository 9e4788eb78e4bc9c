"""Building and publishing the award and item tables from release packages.

Layout of one build under its directory:

    releases/kind=__HIVE_DEFAULT_PARTITION__/   accepted releases
    releases/kind=package/, kind=release/       the quarantine
    awards/year=.../                            the award table
    items/year=.../                             the item table

The packages are parsed once: accepted releases and rejections are written
together as one staged dataset partitioned by `kind`, and both tables are built
from the accepted partition. Undated rows land in the null-year partition.

refresh_snapshot publishes a build atomically: each build goes to a new
directory, and only after both tables are written is a commit record added
under _commits/. Readers take the latest commit, so they see the whole old
pair or the whole new pair; a failed build leaves no commit and the previous
pair stays current.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from compraflow.operators.flatten import flatten_awards, flatten_items
from compraflow.schema import AWARD_COLUMNS, AWARDS_DDL, ITEM_COLUMNS, ITEMS_DDL, RELEASE_BODY_DDL
from compraflow.sources.packages import parse_packages

STAGED_DDL = f"source STRING, release_pos BIGINT, {RELEASE_BODY_DDL}, kind STRING"
COMMIT_DDL = "snapshot_id STRING, path STRING, awards_rows BIGINT, items_rows BIGINT"


@dataclass(frozen=True)
class TablePaths:
    """Locations of one build's staged releases and tables under its root."""

    root: str

    @property
    def releases(self) -> str:
        return f"{self.root}/releases"

    @property
    def awards(self) -> str:
        return f"{self.root}/awards"

    @property
    def items(self) -> str:
        return f"{self.root}/items"


def _write_counted(df: DataFrame, path: str, partition_by: str, name: str) -> int:
    """Write df as Parquet partitioned by one column and return its row count.

    The count comes from an observation on the write itself, not a second pass.
    """
    observation = Observation(name)
    # Without it every task would write a file for each value it holds; small values are merged, large ones split.
    df = df.hint("rebalance", partition_by)
    (
        df.observe(observation, F.count(F.lit(1)).alias("rows"))
        .write.mode("errorifexists")
        .partitionBy(partition_by)
        .parquet(path)
    )
    return int(observation.get["rows"])


def stage_releases(packages: DataFrame, paths: TablePaths) -> int:
    """Parse the packages once and write accepted releases and rejections together."""
    parsed = parse_packages(packages)
    return _write_counted(parsed, paths.releases, "kind", "staged_releases")


def read_staged_releases(spark: SparkSession, paths: TablePaths) -> DataFrame:
    """The accepted releases of a build, as staged by stage_releases."""
    staged = spark.read.schema(STAGED_DDL).parquet(paths.releases)
    return staged.where(F.col("kind").isNull()).drop("kind")


def read_quarantine(spark: SparkSession, paths: TablePaths) -> DataFrame:
    """The rejected packages and releases of a build."""
    staged = spark.read.schema(STAGED_DDL).parquet(paths.releases)
    return staged.where(F.col("kind").isNotNull()).select("source", "release_pos", "kind")


def read_award_table(spark: SparkSession, path: str) -> DataFrame:
    """An award table written by these jobs, columns in table order."""
    return spark.read.schema(AWARDS_DDL).parquet(path).select(*AWARD_COLUMNS)


def read_item_table(spark: SparkSession, path: str) -> DataFrame:
    """An item table written by these jobs, columns in table order."""
    return spark.read.schema(ITEMS_DDL).parquet(path).select(*ITEM_COLUMNS)


def build_award_table(spark: SparkSession, paths: TablePaths) -> int:
    """Flatten a build's staged releases into its award table; returns the rows written."""
    releases = read_staged_releases(spark, paths)
    return _write_counted(flatten_awards(releases), paths.awards, "year", "awards")


def build_item_table(spark: SparkSession, paths: TablePaths) -> int:
    """Flatten a build's staged releases into its item table; returns the rows written."""
    releases = read_staged_releases(spark, paths)
    return _write_counted(flatten_items(releases), paths.items, "year", "items")


def load_award_table(packages: DataFrame, out_dir: str) -> DataFrame:
    """Build the award table from packages under out_dir and return it as written.

    out_dir must not hold a previous build: nothing is overwritten.

    Rejected packages and releases are kept in the staged quarantine
    (read_quarantine) and never stop the load. Input without releases gives an
    empty table with the full schema.
    """
    spark = packages.sparkSession
    paths = TablePaths(out_dir)
    stage_releases(packages, paths)
    build_award_table(spark, paths)
    return read_award_table(spark, paths.awards)


def load_item_table(packages: DataFrame, out_dir: str) -> DataFrame:
    """Build the item table from packages under out_dir and return it as written."""
    spark = packages.sparkSession
    paths = TablePaths(out_dir)
    stage_releases(packages, paths)
    build_item_table(spark, paths)
    return read_item_table(spark, paths.items)


def _commits_dir(root: str) -> str:
    return f"{root}/_commits"


def refresh_snapshot(packages: DataFrame, root: str) -> DataFrame:
    """Rebuild both tables from the packages and publish them together.

    Returns one row per table: table_name and the number of rows published. If
    any step fails the exception propagates and no commit is written, so the
    previously published pair stays current.
    """
    spark = packages.sparkSession
    snapshot_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    paths = TablePaths(f"{root}/snapshots/{snapshot_id}")
    stage_releases(packages, paths)
    awards_rows = build_award_table(spark, paths)
    items_rows = build_item_table(spark, paths)
    commit = spark.createDataFrame([(snapshot_id, paths.root, awards_rows, items_rows)], COMMIT_DDL)
    commit.coalesce(1).write.mode("error").json(f"{_commits_dir(root)}/{snapshot_id}")
    return spark.createDataFrame(
        [("awards", awards_rows), ("items", items_rows)], "table_name STRING, row_count BIGINT"
    )


def current_snapshot(spark: SparkSession, root: str) -> TablePaths | None:
    """The latest published build under root, or None before the first refresh."""
    try:
        commits = spark.read.schema(COMMIT_DDL).json(f"{_commits_dir(root)}/*")
    except AnalysisException:
        return None
    latest = commits.orderBy(F.desc("snapshot_id")).select("path").limit(1).collect()
    return TablePaths(latest[0]["path"]) if latest else None


def published_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The award and item tables of the current snapshot."""
    paths = current_snapshot(spark, root)
    if paths is None:
        raise FileNotFoundError(f"no snapshot has been published under {root}")
    return read_award_table(spark, paths.awards), read_item_table(spark, paths.items)

