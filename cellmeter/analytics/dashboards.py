"""Queries for the serving layer dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import hour_start, utc_date
from cellmeter.operators.metrics import (
    NETWORK_METRICS,
    hourly_totals,
    aggregate_window_totals,
)
from cellmeter.operators.quota import counted_breaches, counted_quotas, repeat
from cellmeter.schemas import APP_TOTAL, QUOTA_BREACH

# Maps each cube dimension to the grouping ID bit that is set when it is rolled up.
_DIMENSIONS = {"day": 4, "antenna_id": 2, "app": 1}


def compute_app_totals(metrics: DataFrame) -> DataFrame:
    """Sum bytes per app over all stored hours."""
    return (
        metrics.filter(F.col("type") == APP_TOTAL)
        .groupBy(F.col("id").alias("app"))
        .agg(F.sum("value").alias("total_bytes"))
    )


def get_top_breaches(metrics: DataFrame, users: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top breaches by ``overage``, breaking ties by email, hour and quota."""
    sort_order = [F.desc("overage"), "email", "timestamp", "quota"]
    # Only an email's `top_n` smallest quotas can appear in the result, so prune the rest.
    quota_rank = F.row_number().over(Window.partitionBy("email").orderBy("quota"))
    quotas = (
        counted_quotas(users)
        .withColumn("rank", quota_rank)
        .filter(F.col("rank") <= top_n)
    )
    top_breaches = (
        counted_breaches(metrics, quotas)
        .withColumn("overage", F.col("usage") - F.col("quota"))
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("copies", F.least("copies", F.lit(top_n)))
    )
    return (
        repeat(top_breaches)
        .select(*QUOTA_BREACH.names, "overage")
        .orderBy(*sort_order)
        .limit(top_n)
    )


def build_merged_view(
    archived_messages: DataFrame, recent_messages: DataFrame, users: DataFrame
) -> DataFrame:
    """Merge batch and speed totals into one hourly series per antenna and app, tagged by ``layer``.

    An hour with any archived message uses the batch layer's totals, which count registered
    devices only. Every other hour uses the totals of all ``recent_messages``.
    """
    archived_hours = archived_messages.select(
        hour_start().alias("timestamp")
    ).distinct()
    speed = aggregate_window_totals(recent_messages, NETWORK_METRICS, "1 hour")
    speed = speed.join(archived_hours, "timestamp", "left_anti").withColumn(
        "layer", F.lit("speed")
    )
    batch = hourly_totals(archived_messages, users, NETWORK_METRICS).withColumn(
        "layer", F.lit("batch")
    )
    return batch.unionByName(speed)


def build_usage_cube(messages: DataFrame) -> DataFrame:
    """Build a cube of messages, bytes and exact distinct devices by day, antenna and app.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions (day 4, antenna 2, app 1).
    It distinguishes a subtotal from a null key in the data.
    """
    per_device = (
        messages.filter(all_not_null("timestamp"))
        .groupBy(utc_date().alias("day"), "antenna_id", "app", "id")
        .agg(F.count("*").alias("messages"), F.sum("bytes").alias("bytes"))
        # Null ids do not count as devices, so salt them to avoid a skewed partition.
        .withColumn("piece", F.when(F.col("id").isNull(), F.hash(*_DIMENSIONS)))
    )
    # Count each device only on its first row in each group. These counts are additive, so the ids
    # can be dropped before the cube expands each row into eight grouping sets.
    first_flags = {
        f"devices_{level}": is_first
        for level, is_first in enumerate(_first_occurrence_flags())
    }
    base_aggregates = (
        per_device.withColumns(first_flags)
        .groupBy(*_DIMENSIONS)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("bytes"),
            *(F.count_if(name).alias(name) for name in first_flags),
        )
    )
    device_count = F.get(F.array(*first_flags), F.col("level")).alias("devices")
    return (
        base_aggregates.cube(*_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *(F.sum(name).alias(name) for name in ("messages", "bytes", *first_flags)),
        )
        .select("level", *_DIMENSIONS, "messages", "bytes", device_count)
    )


def _first_occurrence_flags() -> list[Column]:
    """Return one flag per cube level that marks each device's first row in its group.

    Every subset of the three dimensions is a prefix of some rotation, so three sorts are enough.
    """
    # At the finest level a device has only one row per group.
    dimensions = list(_DIMENSIONS)
    flags_by_level = {0: all_not_null("id")}
    for rotation in range(len(dimensions)):
        sort_order = dimensions[rotation:] + dimensions[:rotation]
        device_window = Window.partitionBy("id", "piece").orderBy(*sort_order)
        is_first = F.row_number().over(device_window) == 1
        for prefix_length, dimension in enumerate(sort_order):
            level = sum(
                _DIMENSIONS[rolled_up] for rolled_up in sort_order[prefix_length:]
            )
            flags_by_level[level] = all_not_null("id") & is_first
            is_first = is_first | ~F.col(dimension).eqNullSafe(
                F.lag(dimension).over(device_window)
            )
    return [flags_by_level[level] for level in sorted(flags_by_level)]
