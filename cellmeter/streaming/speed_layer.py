"""The speed layer: short-window byte totals, and the archive that the batch layer reads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.times import add_seconds
from cellmeter.operators.metrics import SPEED_METRICS, aggregate_window_totals
from cellmeter.operators.parsing import parse_messages
from cellmeter.schemas import MESSAGE, TIME, schema
from cellmeter.sources.archive import Archive, with_hour_partition
from cellmeter.sources.tables import Table
from cellmeter.streaming.event_time import EventTime
from cellmeter.streaming.runner import DELAY, WINDOW, start_append_stream, await_queries

QUARANTINED_MESSAGE = schema(MESSAGE, arrived_at=TIME)


@dataclass(frozen=True)
class WindowConfig:
    """Window and watermark settings for the totals.

    A window closes once a message is timestamped ``delay`` past its end, so one message from a
    clock running a day ahead would cause a day of traffic to be dropped as late. Messages dated
    more than ``max_ahead_seconds`` (if set) after their arrival are left to the batch layer.
    """

    length: str = WINDOW
    delay: str = DELAY
    max_ahead_seconds: int | None = None

    def is_too_far_ahead(self) -> Column:
        if self.max_ahead_seconds is None:
            return F.lit(False)
        return F.col("timestamp") > add_seconds("arrived_at", self.max_ahead_seconds)


def run(
    records: DataFrame,
    metrics_table: Table,
    archive: Archive | None,
    checkpoint_root: str,
    window_config: WindowConfig = WindowConfig(),
    every: str | None = None,
    quarantine: Table | None = None,
) -> None:
    """Run the totals, archive and quarantine streams concurrently. On failure, stop all and raise.

    ``records`` may be the union of several topics. Messages timestamped too far in the future to
    count in the totals are written to ``quarantine`` with their arrival time.
    """
    queries = [
        start_totals_stream(
            records, metrics_table, f"{checkpoint_root}/totals", window_config, every
        )
    ]
    try:
        if archive:
            queries.append(
                start_archive_stream(
                    records, archive, f"{checkpoint_root}/archive", every
                )
            )
        if quarantine:
            future_messages = parse_messages(records, keep=["arrived_at"]).filter(
                window_config.is_too_far_ahead()
            )
            queries.append(
                start_append_stream(
                    future_messages, quarantine, f"{checkpoint_root}/quarantine", every
                )
            )
        await_queries(*queries)
    finally:
        for query in queries:
            query.stop()


def start_totals_stream(
    records: DataFrame,
    metrics_table: Table,
    checkpoint_dir: str,
    window_config: WindowConfig = WindowConfig(),
    every: str | None = None,
) -> StreamingQuery:
    """Append each window's totals per antenna, device and app once the window has closed.

    Messages that arrive after their window closes are dropped here, but are still archived and
    therefore counted in the hourly totals.
    """
    messages = parse_messages(records, keep=["arrived_at"]).filter(
        ~window_config.is_too_far_ahead()
    )
    event_time = EventTime(window_config.length)
    totals = aggregate_window_totals(
        event_time.watermarked(messages, window_config.delay),
        SPEED_METRICS,
        window_config.length,
    )
    output_df = totals.withColumn("timestamp", event_time.restored("timestamp"))
    return start_append_stream(output_df, metrics_table, checkpoint_dir, every)


def start_archive_stream(
    records: DataFrame, archive: Archive, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Archive one message per record exactly once, including late and malformed records.

    Spark's built-in file sink would tie the archive to a commit log that every reader has to load
    in full, and that hides any compaction, correction or deletion. Each micro-batch is instead
    appended idempotently to a plain Parquet directory.
    """
    return start_append_stream(
        with_hour_partition(parse_messages(records)), archive, checkpoint_dir, every
    )
