"""Event-time views of the message stream.

Each view emits a row once, when the watermark passes the end of its window, then evicts its state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.predicates import has_traffic, all_not_null
from cellmeter.operators.parsing import parse_messages
from cellmeter.schemas import MESSAGE
from cellmeter.sources.partitioned import create_empty_df
from cellmeter.sources.tables import ParquetTable
from cellmeter.streaming.event_time import EventTime
from cellmeter.streaming.runner import DELAY, WINDOW, start_append_stream


class Monitor:
    """Appends the output of one of the views below to a table, with exactly-once semantics."""

    def __init__(
        self, spark: SparkSession, base_dir: str, view: Callable[[DataFrame], DataFrame]
    ):
        self._view = view
        self._table = ParquetTable(
            spark, f"{base_dir}/rows", view(create_empty_df(spark, MESSAGE)).schema
        )
        self._checkpoint = f"{base_dir}/checkpoint"

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        output_df = self._view(parse_messages(records))
        return start_append_stream(output_df, self._table, self._checkpoint, every)

    def read(self) -> DataFrame:
        return self._table.read()


def sliding_antenna_load(
    messages: DataFrame,
    length: str = "15 minutes",
    slide: str = WINDOW,
    delay: str = DELAY,
) -> DataFrame:
    """Compute message, byte and exact distinct device counts per antenna and sliding window.

    Pre-aggregating by device distributes a busy antenna's state across all tasks, whereas
    collecting its devices into a set would produce a single ever-growing row.
    """
    event_time = EventTime(slide)
    per_device = (
        event_time.watermarked(messages, delay)
        .groupBy(F.window("timestamp", length, slide), "antenna_id", "id")
        .agg(F.count("*").alias("messages"), F.sum("bytes").alias("bytes"))
    )
    per_antenna = per_device.groupBy("window", "antenna_id").agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("bytes"),
        F.count("id").alias("devices"),
    )
    bounds = (
        event_time.restored(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return per_antenna.select(*bounds, "antenna_id", "messages", "bytes", "devices")


def antenna_hogs(
    messages: DataFrame, percent: int = 80, window: str = WINDOW, delay: str = DELAY
) -> DataFrame:
    """Find devices that account for at least ``percent`` of a shared antenna's bytes per window."""
    event_time = EventTime(window)
    per_device = (
        event_time.watermarked(
            messages.filter(has_traffic("id", "antenna_id", "timestamp")), delay
        )
        .groupBy(F.window("timestamp", window), "antenna_id", "id")
        .agg(F.sum("bytes").alias("bytes"))
    )
    per_antenna = per_device.groupBy("window", "antenna_id").agg(
        F.max_by("id", "bytes").alias("id"),
        F.max("bytes").alias("device_bytes"),
        F.sum("bytes").alias("antenna_bytes"),
        F.count("*").alias("devices"),
    )
    device_bytes, antenna_bytes = (
        F.col(name).cast("decimal(20)") for name in ("device_bytes", "antenna_bytes")
    )
    is_dominant = device_bytes * 100 >= antenna_bytes * percent
    return (
        per_antenna.filter((F.col("devices") >= 2) & is_dominant)
        .select(event_time.restored("window.start").alias("timestamp"), "*")
        .drop("window")
    )


def device_sessions(
    messages: DataFrame, gap: str = "10 minutes", delay: str = DELAY
) -> DataFrame:
    """Sessionize each device's messages, ending a session when inactivity exceeds ``gap``."""
    event_time = EventTime(gap)
    return (
        event_time.watermarked(messages.filter(all_not_null("id", "timestamp")), delay)
        .groupBy("id", F.session_window("timestamp", gap))
        .agg(
            event_time.restored(F.min("timestamp")).alias("session_start"),
            event_time.restored(F.max("timestamp")).alias("session_end"),
            F.count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
            # These sets grow with a session's distinct antennas and apps, not its message count.
            F.size(F.collect_set("antenna_id")).cast("bigint").alias("antennas"),
            F.size(F.collect_set("app")).cast("bigint").alias("apps"),
        )
        .drop("session_window")
    )
