"""Antenna load, concurrency and outage reports for capacity planning and operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.predicates import has_traffic, all_not_null
from cellmeter.functions.times import (
    HOUR,
    MINUTE,
    hour_of_day,
    hour_start,
    add_seconds,
    time_bucket,
    time_bucket_start,
    utc_date,
)
from cellmeter.operators.skew import skew_aware_join
from cellmeter.sources.scratch import materialize

_LOAD_WINDOW_SECONDS = 5 * MINUTE
# The 95th percentile of a day's 288 windows is the 274th smallest, so 14 windows rank above it.
_WINDOWS_ABOVE_P95 = 14


def compute_hourly_load(messages: DataFrame) -> DataFrame:
    """Sum positive byte counts per antenna and hour."""
    return (
        messages.filter(has_traffic("antenna_id", "timestamp"))
        .groupBy("antenna_id", hour_start().alias("timestamp"))
        .agg(F.sum("bytes").alias("bytes"))
    )


def get_top_devices(messages: DataFrame, users: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top devices by bytes per antenna and day, with traffic share and contact email."""
    usage = (
        messages.filter(has_traffic("timestamp", "antenna_id", "id"))
        .groupBy(utc_date().alias("day"), "antenna_id", "id")
        .agg(F.sum("bytes").alias("bytes"))
    )
    # Compute only the rank over this window so Spark can push the top-N limit below the shuffle.
    rank_window = Window.partitionBy("day", "antenna_id").orderBy(F.desc("bytes"), "id")
    top_devices = usage.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )
    totals = usage.groupBy("day", "antenna_id").agg(F.sum("bytes").alias("total"))
    shares = materialize(
        top_devices.join(totals, ["day", "antenna_id"]).withColumn(
            "share", F.expr("bytes / total")
        )
    )
    # A roaming device can rank in the top N on every antenna, which skews the join key.
    contacts = users.groupBy("id").agg(F.min("email").alias("email"))
    return skew_aware_join(shares, contacts, "id", "left").select(
        "day", "antenna_id", "rank", "id", "email", "bytes", "share"
    )


def compute_daily_load(messages: DataFrame) -> DataFrame:
    """Compute the busy hour and the peak and p95 five-minute loads per antenna and day."""
    window_start = time_bucket_start(
        time_bucket("timestamp", _LOAD_WINDOW_SECONDS), _LOAD_WINDOW_SECONDS
    )
    window_loads = (
        messages.filter(has_traffic("timestamp", "antenna_id"))
        .groupBy("antenna_id", window_start.alias("timestamp"))
        .agg(F.sum("bytes").alias("bytes"))
    )
    # There are at most 288 windows per antenna and day. Both aggregations share one shuffle.
    hourly_loads = (
        window_loads.withColumns({"day": utc_date(), "hour": hour_of_day()})
        .repartition("antenna_id", "day")
        .groupBy("antenna_id", "day", "hour")
        .agg(F.sum("bytes").alias("bytes"), F.collect_list("bytes").alias("loads"))
    )
    sorted_loads = F.sort_array(F.flatten(F.collect_list("loads")), asc=False)
    return hourly_loads.groupBy("antenna_id", "day").agg(
        F.sum("bytes").alias("bytes"),
        F.min_by("hour", F.struct(-F.col("bytes"), "hour")).alias("busy_hour"),
        F.max("bytes").alias("busy_hour_bytes"),
        F.get(sorted_loads, 0).alias("peak_window_bytes"),
        F.zeroifnull(F.get(sorted_loads, _WINDOWS_ABOVE_P95)).alias("p95_window_bytes"),
    )


def compute_peak_concurrency(
    messages: DataFrame, attached_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute each antenna's peak concurrent device count and when it was first reached.

    A message attaches its device for ``attached_seconds``. Within a period of that same length, a
    device is therefore attached until its last message from the previous period expires, and again
    from its first message in this period to the end. This lets the sweep-line count run
    independently for each period.
    """
    valid_messages = messages.filter(all_not_null("id", "antenna_id", "timestamp"))
    period = time_bucket("timestamp", attached_seconds)
    time = F.col("timestamp")
    null = F.lit(None)
    bounds = F.stack(
        F.lit(2),
        period,
        time,
        null,
        period + 1,
        null,
        add_seconds(time, attached_seconds),
    )
    attachments = (
        valid_messages.select(
            "antenna_id", "id", bounds.alias("period", "arrives", "leaves")
        )
        .groupBy("antenna_id", "id", "period")
        .agg(F.min("arrives").alias("arrives"), F.max("leaves").alias("leaves"))
    )

    def make_event(event_time: Column, delta: int) -> Column:
        return F.struct(event_time.alias("at"), F.lit(delta).alias("change"))

    attach_time = F.col("arrives")
    detach_time = F.col("leaves")
    is_interrupted = ~(attach_time <= detach_time).eqNullSafe(True)
    events = F.array(
        make_event(
            F.when(
                detach_time.isNotNull(),
                time_bucket_start(F.col("period"), attached_seconds),
            ),
            1,
        ),
        make_event(F.when(is_interrupted, detach_time), -1),
        make_event(F.when(is_interrupted, attach_time), 1),
    )
    # Pre-aggregate deltas per timestamp so the window stays small even with many devices.
    sweep_window = Window.partitionBy("antenna_id", "period").orderBy("at")
    peaks = (
        attachments.select("antenna_id", "period", F.inline(events))
        .filter(all_not_null("at"))
        .groupBy("antenna_id", "period", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("attached", F.sum("change").over(sweep_window))
        .groupBy("antenna_id")
        .agg(
            F.max("attached").alias("peak_devices"),
            F.min_by("at", F.struct(-F.col("attached"), "at")).alias("peak_at"),
        )
    )
    device_counts = valid_messages.groupBy("antenna_id").agg(
        F.count_distinct("id").alias("devices")
    )
    return peaks.join(device_counts, "antenna_id")


def compute_outage_impact(messages: DataFrame) -> DataFrame:
    """Find antenna activity gaps longer than two hours and count the affected devices.

    Counts the devices active in the hour before each gap, and how many of them used another
    antenna during it. Such moves distinguish an outage from a period of low demand.
    """
    # A gap spans clock hours, so the first and last timestamps of each hour are sufficient.
    hourly_activity = materialize(
        messages.filter(all_not_null("antenna_id", "timestamp"))
        .groupBy("antenna_id", "id", time_bucket("timestamp", HOUR).alias("hour"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    gap_keys = ["antenna_id", "silent_from", "silent_to"]
    next_activity = F.lead("first").over(
        Window.partitionBy("antenna_id").orderBy("hour")
    )
    gaps = materialize(
        hourly_activity.groupBy("antenna_id", "hour")
        .agg(F.min("first").alias("first"), F.max("last").alias("silent_from"))
        .withColumn("silent_to", next_activity)
        .filter(F.col("silent_to") > add_seconds("silent_from", 2 * HOUR))
        .select(*gap_keys, "hour")
    )
    gap_start = F.col("silent_from")
    gap_end = F.col("silent_to")
    active_during_gap = F.exists("ahead", lambda ts: (ts > gap_start) & (ts < gap_end))
    recent_devices = (
        gaps.withColumn("hour", F.explode(F.array(F.col("hour") - 1, "hour")))
        .join(hourly_activity, ["antenna_id", "hour"])
        .filter(F.col("last") > add_seconds("silent_from", -HOUR))
        .join(_get_lookahead_activity_bounds(hourly_activity), ["id", "hour"])
        .groupBy(*gap_keys, "id")
        .agg(F.bool_or(active_during_gap).alias("moved"))
    )
    return (
        recent_devices.unionByName(gaps.select(*gap_keys), allowMissingColumns=True)
        .groupBy(*gap_keys)
        .agg(
            F.count("id").alias("recent_devices"),
            F.count_if("moved").alias("moved_devices"),
        )
    )


def _get_lookahead_activity_bounds(hourly_activity: DataFrame) -> DataFrame:
    """Collect four lookahead timestamps per device and active hour.

    These are the last timestamp of this hour, the first and last of the next active hour, and the
    first of the one after that. If the device is active during a gap that starts in this clock
    hour or the next, at least one of them falls inside the gap.
    """
    device_window = Window.partitionBy("id").orderBy("hour")
    lookahead_bounds = F.array(
        "last",
        F.lead("first").over(device_window),
        F.lead("last").over(device_window),
        F.lead("first", 2).over(device_window),
    )
    return (
        hourly_activity.groupBy("id", "hour")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("id", "hour", lookahead_bounds.alias("ahead"))
    )


def detect_traffic_surges(
    messages: DataFrame, mad_threshold: int = 25, min_samples: int = 7
) -> DataFrame:
    """Find hours in which an antenna's load is far above its median for that hour of day.

    Distance is measured in median absolute deviations (MAD), which are robust to outliers.
    """
    # Each window partition holds at most one row per day.
    baseline_window = Window.partitionBy("antenna_id", "hour")
    deviation = F.col("bytes") - F.col("median_bytes")
    return (
        compute_hourly_load(messages)
        .withColumn("hour", hour_of_day())
        .withColumn("peers", F.count("*").over(baseline_window))
        .withColumn("median_bytes", F.median("bytes").over(baseline_window))
        .withColumn("mad_bytes", F.median(F.abs(deviation)).over(baseline_window))
        .filter((F.col("peers") >= min_samples) & (F.col("mad_bytes") > 0))
        .filter(deviation > mad_threshold * F.col("mad_bytes"))
        .drop("hour", "peers")
    )
