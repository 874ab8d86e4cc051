"""Point-in-time quotas, reconstructed from the user metadata and its change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import DAY, HOUR, time_bucket
from cellmeter.operators.metrics import aggregate_hourly_device_usage
from cellmeter.operators.ordered import as_of_join, with_running_aggregate
from cellmeter.operators.users import DELETE, get_min_quotas
from cellmeter.sources.scratch import checkpoint


def build_quota_timeline(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each device's quota effective from each ``timestamp``, or null if it has none.

    The initial row has a null timestamp and the device's minimum quota in ``users``. Changes with
    the same timestamp are deduplicated by keeping the highest change_id.
    """
    quota = F.when(F.col("op") != DELETE, F.col("quota"))
    quota_updates = (
        changes.filter(all_not_null("id"))
        .groupBy("id", F.col("changed_at").alias("timestamp"))
        .agg(F.max_by(quota, "change_id").alias("quota"))
    )
    return quota_updates.unionByName(
        get_min_quotas(users, "id"), allowMissingColumns=True
    )


def build_quota_periods(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each device's SCD Type 2 quota history, with periods [``valid_from``, ``valid_to``).

    Consecutive versions with the same quota are merged. A null bound is open-ended, and periods
    without a quota are omitted.
    """
    timeline = _with_previous_quota(build_quota_timeline(users, changes))
    quota_changed = ~F.col("quota").eqNullSafe(F.col("previous.quota"))
    transitions = checkpoint(timeline.filter(quota_changed).drop("previous"))
    # Each transition closes the previous period, and a device's last one starts its open period.
    closed_periods = _with_previous_quota(transitions).select(
        "id", "previous", F.col("timestamp").alias("valid_to")
    )
    open_periods = transitions.groupBy("id").agg(
        F.max(F.struct("timestamp", "quota")).alias("previous")
    )
    return (
        closed_periods.unionByName(open_periods, allowMissingColumns=True)
        .select(
            "id",
            F.col("previous.timestamp").alias("valid_from"),
            "valid_to",
            "previous.quota",
        )
        .filter(all_not_null("quota"))
    )


def _with_previous_quota(timeline: DataFrame) -> DataFrame:
    return with_running_aggregate(
        timeline,
        "previous",
        F.max,
        F.struct("timestamp", "quota"),
        by=["id"],
        chunk=time_bucket("timestamp", HOUR),
        order=["timestamp"],
        inclusive=False,
    )


def find_breaches_as_of(
    messages: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Find hours in which a device exceeded the quota in effect at the start of the hour."""
    usage = aggregate_hourly_device_usage(messages).withColumnRenamed("bytes", "usage")
    return (
        as_of_join(usage, build_quota_timeline(users, changes), "id", DAY, salted=False)
        .select("id", "timestamp", "usage", "version.quota")
        .filter(F.col("usage") > F.col("quota"))
    )
