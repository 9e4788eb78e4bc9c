"""Release packages: JSON documents holding a releases array.

A package document is read as one text (one row per file); its releases array
is read with each element kept as VARIANT, so a bad element costs only itself.
Every element is then checked as a release on its own
(compraflow.sources.release_json).

Each package is parsed once: valid releases and rejections come out of the same
pass as one DataFrame with a `kind` column (null for accepted releases), which
callers split or write in one go.

A single package is one task: a package file must fit in an executor's memory.
Very large feeds should be delivered one release per line instead
(compraflow.sources.lines), which splits freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compraflow.schema import RELEASE_BODY_FIELDS
from compraflow.sources.release_json import (
    JSON_OPTIONS,
    release_columns,
    single_json_object,
    strip_byte_order_mark,
    with_parsed_release,
)

PACKAGE_DDL = "releases ARRAY<VARIANT>, _corrupt STRING"
REJECTED_PACKAGE = "package"
REJECTED_RELEASE = "release"


def read_package_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Package files as documents: one row per file with its uri and whole text."""
    files = spark.read.text(paths, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("uri"), F.col("value").alias("body"))


def parse_packages(packages: DataFrame) -> DataFrame:
    """Every release element and every rejection of the packages, in one pass.

    Columns: source, release_pos, kind, then the release fields. kind is null for
    a valid release, 'package' for an unreadable package (or one whose releases
    value is neither an array nor null; release_pos is then null) and 'release'
    for an array element that is not a valid release. Packages with an empty,
    null or missing releases array contribute nothing.
    """
    body = strip_byte_order_mark(F.col("body"))
    parsed = packages.select(
        F.col("uri").alias("source"),
        F.from_json(body, PACKAGE_DDL, JSON_OPTIONS).alias(
            "_package"
        ),
        single_json_object(body).alias("_single"),
    )
    readable = F.coalesce(
        F.col("_single") & F.col("_package").isNotNull() & F.col("_package._corrupt").isNull(), F.lit(False)
    )
    flagged = parsed.select("source", readable.alias("_readable"), F.col("_package.releases").alias("_releases"))
    elements = flagged.select(
        "source",
        "_readable",
        F.posexplode_outer(F.when(F.col("_readable"), F.col("_releases"))).alias("_pos", "_element"),
    ).where(F.col("_pos").isNotNull() | ~F.col("_readable"))
    checked = with_parsed_release(elements, F.to_json(F.col("_element")), well_formed=True)
    kind = (
        F.when(~F.col("_readable"), F.lit(REJECTED_PACKAGE))
        .when(~F.col("_valid"), F.lit(REJECTED_RELEASE))
    )
    accepted = F.col("_readable") & F.col("_valid")
    return checked.select(
        "source",
        F.col("_pos").cast("long").alias("release_pos"),
        kind.alias("kind"),
        *[F.when(accepted, c).alias(name) for c, name in zip(release_columns(F.col("_release")), RELEASE_BODY_FIELDS)],
    )


def scan_packages(packages: DataFrame) -> DataFrame:
    """The valid releases of the packages: source is the package uri, release_pos the array index."""
    return parse_packages(packages).where(F.col("kind").isNull()).drop("kind")


def reject_malformed_packages(packages: DataFrame) -> DataFrame:
    """Unreadable packages (kind 'package') and invalid array elements (kind 'release')."""
    return parse_packages(packages).where(F.col("kind").isNotNull()).select("source", "release_pos", "kind")
