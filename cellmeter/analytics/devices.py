"""Device reports: usage peaks, traffic concentration, retention and linked accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.predicates import has_traffic, all_not_null
from cellmeter.functions.times import HOUR, MINUTE, add_seconds, time_bucket, utc_date
from cellmeter.operators.graph import connected_components
from cellmeter.operators.ordered import magnitude_bucket, with_running_aggregate
from cellmeter.operators.skew import skew_aware_join
from cellmeter.operators.users import get_min_quotas
from cellmeter.sources.scratch import checkpoint, materialize


def compute_rolling_hour_peaks(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each device's peak rolling 60-minute usage and peak clock-hour usage.

    ``hidden_breach`` flags devices that exceed the quota in a rolling window but in no clock hour.
    """
    traffic = messages.filter(has_traffic("id", "timestamp")).select(
        "id", "timestamp", "bytes", time_bucket("timestamp", HOUR).alias("hour")
    )
    hourly_usage = _aggregate_device_hours(traffic)
    candidate_hours = hourly_usage.filter("near_peak").select("id", "hour")
    candidate_traffic = skew_aware_join(
        traffic,
        candidate_hours,
        ["id", "hour"],
        "left_semi",
        keys_from=hourly_usage,
        counted_in="messages",
    )
    peaks = (
        _compute_rolling_sums(candidate_traffic)
        .groupBy("id")
        .agg(
            F.max("rolling").alias("peak_bytes"),
            F.min_by("at", F.struct(-F.col("rolling"), "at")).alias("peak_at"),
        )
        .join(
            hourly_usage.groupBy("id").agg(F.max("bytes").alias("clock_peak_bytes")),
            "id",
        )
    )
    is_hidden_breach = (F.col("peak_bytes") > F.col("quota")) & (
        F.col("clock_peak_bytes") <= F.col("quota")
    )
    with_quota = peaks.join(get_min_quotas(users, "id"), "id", "left")
    return with_quota.withColumn("hidden_breach", is_hidden_breach.eqNullSafe(True))


def _aggregate_device_hours(traffic: DataFrame) -> DataFrame:
    """Aggregate traffic per device and hour, flagging rolling peak candidates as ``near_peak``.

    Any 60-minute window lies within two adjacent clock hours, and the rolling peak is at least the
    clock-hour peak. An hour can be pruned if its sum with each neighbour is below that bound.
    """
    device_window = Window.partitionBy("id")
    sum_with_previous = F.sum("bytes").over(
        device_window.orderBy("hour").rangeBetween(-1, 0)
    )
    sum_with_next = F.sum("bytes").over(
        device_window.orderBy("hour").rangeBetween(0, 1)
    )
    is_near_peak = F.greatest(sum_with_previous, sum_with_next) >= F.max("bytes").over(
        device_window
    )
    return materialize(
        traffic.groupBy("id", "hour")
        .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("messages"))
        .withColumn("near_peak", is_near_peak)
    )


def _compute_rolling_sums(traffic: DataFrame) -> DataFrame:
    """Compute each device's trailing 60-minute bytes (``rolling``) at each message time (``at``).

    Bytes are added at their timestamp and subtracted an hour later. The running sum is chunked by
    minute to bound the sort in each task.
    """
    per_timestamp = materialize(
        traffic.groupBy("id", "timestamp").agg(F.sum("bytes").alias("bytes"))
    )
    bytes_used = F.col("bytes")
    deltas = F.stack(
        F.lit(2),
        F.col("timestamp"),
        bytes_used,
        add_seconds("timestamp", HOUR),
        -bytes_used,
    )
    return with_running_aggregate(
        per_timestamp.select("id", deltas.alias("at", "change")),
        "rolling",
        F.sum,
        F.col("change"),
        by=["id"],
        chunk=time_bucket("at", MINUTE),
        order=["at", "change"],
    ).filter(F.col("change") > 0)


def compute_traffic_concentration(messages: DataFrame) -> DataFrame:
    """Compute traffic and cumulative share per device percentile, ranked by descending usage."""
    # Devices with equal totals are interchangeable, so each total represents a range of ranks.
    totals = checkpoint(
        messages.filter(has_traffic("id"))
        .groupBy("id")
        .agg(F.sum("bytes").alias("total"))
        .groupBy("total")
        .agg(F.count("*").alias("tied"))
    )
    (total_devices,) = totals.select(F.coalesce(F.sum("tied"), F.lit(1))).first()
    ranked = with_running_aggregate(
        totals,
        "last_rank",
        F.sum,
        F.col("tied"),
        by=[],
        chunk=-magnitude_bucket(F.col("total")),
        order=[F.desc("total")],
    )

    def get_percentile(rank: Column) -> Column:
        return F.ceil(rank * 100 / total_devices)

    def get_last_rank(percentile: Column) -> Column:
        return F.floor(percentile * total_devices / 100)

    last_rank = F.col("last_rank")
    percentile = F.col("percentile")
    rank_offset = last_rank - F.col("tied")
    device_count = F.least(last_rank, get_last_rank(percentile)) - F.greatest(
        rank_offset, get_last_rank(percentile - 1)
    )
    percentile_range = F.sequence(
        get_percentile(rank_offset + 1), get_percentile(last_rank)
    )
    percentile_totals = (
        ranked.withColumn("percentile", F.explode(percentile_range))
        .withColumn("devices", device_count)
        .filter(F.col("devices") > 0)
        .groupBy(percentile.cast("int").alias("percentile"))
        .agg(
            F.sum("devices").alias("devices"),
            F.sum(F.col("devices") * F.col("total")).alias("bytes"),
            F.min("total").alias("least_bytes"),
        )
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("percentile"))
    total_bytes = F.sum("bytes").over(Window.partitionBy())
    return percentile_totals.withColumn(
        "cumulative_share", cumulative_bytes / total_bytes
    )


def compute_retention_cohorts(messages: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of devices first seen on the same day."""
    active_days = (
        messages.filter(all_not_null("id", "timestamp"))
        .select("id", utc_date().alias("day"))
        .distinct()
    )
    cohort_window = Window.partitionBy("cohort_day")
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("id"))
        )
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_since"))
        .agg(F.count("*").alias("active_devices"))
        .withColumn("cohort_devices", F.max("active_devices").over(cohort_window))
        .withColumn("retention", F.col("active_devices") / F.col("cohort_devices"))
    )


def resolve_linked_accounts(
    users: DataFrame, changes: DataFrame, messages: DataFrame
) -> DataFrame:
    """Assign devices to accounts, linking them transitively by current or historical emails.

    The account id is its smallest device id. Each row includes the account's device count, email
    count and total bytes.
    """
    device_emails = users.select("id", "email").union(changes.select("id", "email"))
    device_emails = device_emails.filter(all_not_null("id")).distinct()
    # Linking an email's devices to one anchor device gives the same components as pairwise edges.
    anchors = (
        device_emails.filter(all_not_null("email"))
        .groupBy("email")
        .agg(F.min("id").alias("anchor"))
    )
    edges = skew_aware_join(device_emails, anchors, "email").select("id", "anchor")
    components = connected_components(edges.toDF("a", "b")).toDF("id", "account_id")

    email_counts = anchors.groupBy(F.col("anchor").alias("id")).agg(
        F.count("*").alias("emails")
    )
    usage = messages.groupBy("id").agg(F.sum("bytes").alias("bytes"))
    members = materialize(
        device_emails.select("id")
        .distinct()
        .join(components, "id", "left")
        .join(email_counts, "id", "left")
        .join(usage, "id", "left")
        .withColumn("account_id", F.coalesce("account_id", "id"))
    )
    accounts = members.groupBy("account_id").agg(
        F.count("*").alias("devices"),
        F.zeroifnull(F.sum("emails")).alias("emails"),
        F.zeroifnull(F.sum("bytes")).alias("account_bytes"),
    )
    enriched = skew_aware_join(
        members.select("id", "account_id"), accounts, "account_id"
    )
    return enriched.select("id", *accounts.columns)
