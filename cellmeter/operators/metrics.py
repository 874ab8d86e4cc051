"""Byte totals per time window, as metric rows: timestamp, id, value and type.

Windows are half-open and aligned to the epoch; ``timestamp`` is the window start. Messages
without a timestamp are excluded, null keys form their own group, and ``value`` is null only
if ``bytes`` is null for every message in the group.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import hour_start
from cellmeter.operators.skew import skew_aware_join
from cellmeter.operators.users import count_registrations
from cellmeter.schemas import (
    ANTENNA_TOTAL,
    APP_TOTAL,
    DEVICE_TOTAL,
    MAIL_TOTAL,
    METRIC_KEY,
)

# Metric type -> grouping column.
NETWORK_METRICS = {ANTENNA_TOTAL: "antenna_id", APP_TOTAL: "app"}
SPEED_METRICS = {**NETWORK_METRICS, DEVICE_TOTAL: "id"}
MAIL_METRIC = {MAIL_TOTAL: "email"}
BATCH_METRICS = {**NETWORK_METRICS, **MAIL_METRIC}


def aggregate_window_totals(
    messages: DataFrame, metrics: Mapping[str, str], window_duration: str
) -> DataFrame:
    """Compute several windowed metrics in one aggregation over a batch or a watermarked stream.

    A stream therefore needs only one topic read and one state store for all its metrics. Partial
    aggregation before the shuffle keeps a hot antenna, app or device from overloading a task.
    """
    windowed = messages.withColumn("window", F.window("timestamp", window_duration))
    totals = _totals(windowed, "window", metrics)
    return totals.select(
        F.col("window.start").alias("timestamp"), "id", "value", "type"
    )


def aggregate_hourly_device_usage(
    messages: DataFrame, *group_columns: str
) -> DataFrame:
    """Sum bytes by device, hour and ``group_columns``.

    Used to pre-aggregate before joining with user metadata, so each device contributes only a few
    rows per hour regardless of its message volume.
    """
    return (
        messages.filter(all_not_null("id", "timestamp"))
        .groupBy("id", hour_start().alias("timestamp"), *group_columns)
        .agg(F.sum("bytes").alias("bytes"))
    )


def scale_by_registration_count(usage: DataFrame) -> DataFrame:
    """Multiply ``bytes`` by the device's registration count, ``copies``, and drop that column."""
    return usage.withColumn("bytes", F.col("bytes") * F.col("copies")).drop("copies")


def hourly_totals(
    messages: DataFrame, users: DataFrame, metrics: Mapping[str, str] = BATCH_METRICS
) -> DataFrame:
    """Compute hourly totals for registered devices. All metrics sum to the same total per hour.

    Equivalent to aggregating enriched messages. All metrics share one scan of the messages and one
    join, and the enriched rows are never materialized.
    """
    user_columns = [name for name in metrics.values() if name in MAIL_METRIC.values()]
    message_columns = [name for name in metrics.values() if name not in user_columns]
    usage = messages.filter(all_not_null("id", "timestamp")).select(
        "id", hour_start().alias("timestamp"), *message_columns, "bytes"
    )
    devices = count_registrations(users, *user_columns)
    registered_usage = skew_aware_join(
        usage, devices, "id", summable=["bytes"], partial_sums=True
    )
    return _totals(scale_by_registration_count(registered_usage), "timestamp", metrics)


def add_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Union two sets of metric rows and sum their values by metric key."""
    return (
        stored.unionByName(added)
        .groupBy(*METRIC_KEY)
        .agg(F.sum("value").alias("value"))
    )


def merge_totals_by_key(key_columns: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Union the tables and sum each non-key column per key, replacing null sums with 0."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in unioned.drop(*key_columns).columns
    ]
    return unioned.groupBy(*key_columns).agg(*sums)


def _totals(
    usage: DataFrame, period_column: str, metrics: Mapping[str, str]
) -> DataFrame:
    columns = list(metrics.values())
    metric_type = F.map_from_arrays(F.lit(columns), F.lit(list(metrics)))[
        F.col("column")
    ]
    return (
        usage.unpivot([period_column, "bytes"], columns, "column", "id")
        .groupBy(period_column, "column", "id")
        .agg(F.sum("bytes").alias("value"))
        .select(period_column, "id", "value", metric_type.alias("type"))
    )
