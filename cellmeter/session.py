"""Spark session configuration. Master, memory and parallelism are left to the cluster."""

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Window state grows with the number of active devices, so it must be kept off-heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE use a shuffled hash join for small build-side partitions to avoid sorting messages.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **ROCKSDB_STATE_SETTINGS,
}

# By default, even a small cached DataFrame keeps all shuffle partitions, costing one task each.
_COALESCE_CACHED = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def get_or_create_session(app_name: str) -> SparkSession:
    """Get or create the session, applying the recommended value for each unset setting."""
    builder = SparkSession.builder.appName(app_name)
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        # Commands launched without spark-submit should not expose the Spark web UI.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    for key, value in filter_unset_settings(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings in ``values`` that are not explicitly set on the session."""
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when statistics are missing."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """How much of its files a scan gives to one task: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jconf.filesMaxPartitionBytes()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for work started inside the block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    with settings(rows.sparkSession, _COALESCE_CACHED):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
