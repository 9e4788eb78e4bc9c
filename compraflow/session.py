"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts (invalid input is handled with try_cast),
# adaptive execution, and a UTC session zone (dates are kept as TIMESTAMP_NTZ and
# never shifted, whatever the zone).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The state of streams lies on disk and is written as changes, however many keys there are.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Checkpoints go once nothing reads them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "compraflow", **conf: str) -> SparkSession:
    """Get or create a session with the settings the jobs expect.

    On a cluster leave master unset and let spark-submit decide. Extra settings are
    passed as keyword arguments with dots replaced by underscores, e.g.
    spark_sql_shuffle_partitions="8".
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()
