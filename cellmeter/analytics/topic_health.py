"""Data quality reports for the topic: schema drift, offset gaps, delivery lag and late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.functions.payload import extract_json_field_types, strip_json_values
from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    hour_start,
    time_bucket,
)
from cellmeter.operators.ordered import with_running_aggregate
from cellmeter.operators.parsing import parse_messages
from cellmeter.sources.scratch import checkpoint, materialize

# Offsets are checked in blocks of size 2^_BLOCK_BITS.
_BLOCK_BITS = 10


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report the record count and first and last arrival per top-level field and JSON type."""
    # Payloads differ mostly in their values, so strip those and parse each distinct template once.
    template = strip_json_values(F.col("value").cast("string")).alias("skeleton")
    template_stats = records.groupBy(template).agg(
        F.count("*").alias("records"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    # For duplicate keys, keep the last occurrence.
    reversed_fields = F.reverse(F.col("entries.field")).alias("backwards")
    is_last = F.array_position("backwards", F.col("field")) == F.size(
        "backwards"
    ) - F.col("pos")
    return (
        template_stats.withColumn(
            "entries", extract_json_field_types(F.col("skeleton"))
        )
        .select("*", reversed_fields, F.posexplode("entries"))
        .select("*", "col.*")
        .filter(is_last)
        .groupBy("field", "kind")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .withColumn("in_schema", F.col("field").isin(schemas.MESSAGE.names))
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges per log partition, with the adjacent records' arrival times."""
    with_previous = with_running_aggregate(
        _find_contiguous_offset_ranges(records),
        "previous",
        F.max,
        F.struct("last_offset", "last_arrival"),
        by=["log_partition"],
        chunk=F.shiftright("first_offset", 2 * _BLOCK_BITS),
        order=["first_offset"],
        inclusive=False,
    )
    prev_offset = F.col("previous.last_offset")
    next_offset = F.col("first_offset")
    return with_previous.filter(next_offset - prev_offset > 1).select(
        "log_partition",
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing"),
        F.col("previous.last_arrival").alias("arrived_before"),
        F.col("first_arrival").alias("arrived_after"),
    )


def _find_contiguous_offset_ranges(records: DataFrame) -> DataFrame:
    """Collapse records into contiguous offset ranges to minimise the shuffle.

    A block without gaps becomes a single range. Blocks with gaps yield one range per record.
    """
    block_keys = ["log_partition", "block"]
    with_block = records.withColumn("block", F.shiftright("log_offset", _BLOCK_BITS))
    blocks = checkpoint(
        with_block.groupBy(*block_keys).agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.min_by("arrived_at", "log_offset").alias("first_arrival"),
            F.max_by("arrived_at", "log_offset").alias("last_arrival"),
            (F.max("log_offset") - F.min("log_offset") >= F.count("*")).alias("broken"),
        )
    )
    blocks_with_gaps = materialize(blocks.filter("broken").select(*block_keys))
    record_ranges = with_block.join(blocks_with_gaps, block_keys, "left_semi").select(
        *block_keys, "log_offset", "log_offset", "arrived_at", "arrived_at"
    )
    return checkpoint(
        blocks.filter(~F.col("broken")).drop("broken").union(record_ranges)
    )


def compute_delivery_lags(records: DataFrame, delay_seconds: int = 15) -> DataFrame:
    """Count early and late messages per antenna to detect clock skew or a faulty link.

    An ``early`` message has an event time after its arrival time. A ``late`` message may miss its
    window in the speed layer, and an ``hours_late`` message may also miss its hourly batch run.
    """
    lag = (F.unix_micros("arrived_at") - F.unix_micros("timestamp")) / MICROS_PER_SECOND
    return (
        parse_messages(records, keep=["arrived_at"])
        .filter(all_not_null("antenna_id", "timestamp"))
        .groupBy("antenna_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(lag < 0).alias("early"),
            F.count_if(lag > delay_seconds).alias("late"),
            F.count_if(lag > HOUR).alias("hours_late"),
            F.min(lag).alias("least_lag_seconds"),
            F.max(lag).alias("greatest_lag_seconds"),
        )
    )


def estimate_watermark_losses(
    records: DataFrame,
    delays: Sequence[int] = (15, MINUTE, 5 * MINUTE, HOUR, DAY),
    window_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Estimate the speed layer's worst-case data loss for each watermark delay, in seconds.

    A message is dropped if an earlier arrival has already advanced the watermark past its window.
    """
    arrivals = checkpoint(
        parse_messages(records, keep=["arrived_at"])
        .filter(all_not_null("timestamp"))
        .groupBy("arrived_at", time_bucket("timestamp", window_seconds).alias("window"))
        .agg(
            F.max(F.unix_seconds("timestamp")).alias("newest"),
            F.count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
        )
    )
    # Break arrival-time ties by window so that simultaneous rows cannot close each other's windows.
    with_max_event_time = with_running_aggregate(
        arrivals,
        "seen",
        F.max,
        F.col("newest"),
        by=[],
        chunk=time_bucket("arrived_at", MINUTE),
        order=["arrived_at", "window"],
    )
    lateness = F.col("seen") - (F.col("window") + 1) * window_seconds
    delay_bucket = F.greatest(
        F.lit(-1), *(F.when(lateness >= delay, delay) for delay in delays)
    )
    totals = with_max_event_time.groupBy("window", delay_bucket.alias("outlasted")).agg(
        F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes")
    )

    def sum_losses(delay: int) -> Column:
        def when_dropped(column: str) -> Column:
            return F.when(F.col("outlasted") >= delay, F.col(column))

        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum("messages")).alias("messages"),
            F.zeroifnull(F.sum(when_dropped("messages"))).alias("lost_messages"),
            F.zeroifnull(F.sum(when_dropped("bytes"))).alias("lost_bytes"),
            F.count_distinct(when_dropped("window")).alias("windows_hit"),
        )

    return totals.agg(F.array(*map(sum_losses, delays)).alias("report")).select(
        F.inline("report")
    )


def aggregate_antenna_hours(messages: DataFrame) -> DataFrame:
    """Count messages and sum bytes per hour and antenna."""
    return messages.groupBy(hour_start().alias("timestamp"), "antenna_id").agg(
        F.count("*").alias("messages"), F.sum("bytes").alias("bytes")
    )
