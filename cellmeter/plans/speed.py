"""Speed layer jobs: parse the raw topic, aggregate short windows and archive the messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellmeter import schemas
from cellmeter.functions.times import utc_datetime
from cellmeter.operators.metrics import SPEED_METRICS, aggregate_window_totals
from cellmeter.operators.parsing import parse_messages
from cellmeter.plans.shared_sql import ARCHIVED_CTE, PARSED_CTE, build_speed_totals_sql
from cellmeter.sources import topic
from cellmeter.sources.archive import Archive
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.scratch import create_scratch_dir
from cellmeter.sources.tables import ParquetTable
from cellmeter.streaming import speed_layer
from cellmeter.streaming.runner import WINDOW, await_queries

_MINUTE_TOTALS = (
    f"WITH {ARCHIVED_CTE} SELECT * FROM ({build_speed_totals_sql('archived', 1)})"
)


def parse_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic record into a typed message, keeping its partition and offset."""
    return parse_messages(
        Dataset(spark, data_dir).records(), keep=schemas.LOG_POSITION.names
    )


PARSE_DEVICE_MESSAGES_SQL = f"""
WITH {PARSED_CTE}
SELECT log_partition, log_offset, bytes, "timestamp", app, id, antenna_id FROM parsed"""


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into five-minute totals and the archive; return the finalized windows."""
    work_dir = create_scratch_dir(spark, "speed-layer")
    totals_table = ParquetTable(spark, f"{work_dir}/bytes", schemas.METRIC)
    records = Dataset(spark, data_dir).record_stream()
    speed_layer.run(
        records,
        totals_table,
        Archive(spark, f"{work_dir}/archive"),
        f"{work_dir}/checkpoints",
    )
    return totals_table.read()


SPEED_LAYER_JOB_SQL = f"""
WITH {PARSED_CTE}
SELECT * FROM ({build_speed_totals_sql("parsed", 5)})
WHERE "timestamp" + INTERVAL 315 SECOND <= (SELECT max("timestamp") FROM parsed)"""


def speed_layer_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = utc_datetime(2025, 1, 6, 18)
) -> DataFrame:
    """Stream one-minute totals across a restart and return the finalized windows.

    Open windows are restored from the checkpoint. Late messages for finalized windows are dropped.
    """
    work_dir = create_scratch_dir(spark, "speed-restart")
    totals_table = ParquetTable(spark, f"{work_dir}/bytes", schemas.METRIC)
    batches = topic.split(Dataset(spark, data_dir).records(), [stop_at])
    window_config = speed_layer.WindowConfig("1 minute")
    for records in topic.replay(batches, f"{work_dir}/inbox"):
        await_queries(
            speed_layer.start_totals_stream(
                records, totals_table, f"{work_dir}/checkpoint", window_config
            )
        )
    return totals_table.read()


SPEED_LAYER_RESTART_SQL = f"""
WITH {PARSED_CTE},
counted AS (
    SELECT * FROM parsed
    WHERE arrived_at < TIMESTAMP '2025-01-06 18:00:00' OR coalesce(
        date_trunc('minute', "timestamp") + INTERVAL 75 SECOND > (
            SELECT max("timestamp") FROM parsed WHERE arrived_at < TIMESTAMP '2025-01-06 18:00:00'
        ), true)
)
SELECT * FROM ({build_speed_totals_sql("counted", 1)})
WHERE "timestamp" + INTERVAL 75 SECOND <= (SELECT max("timestamp") FROM parsed)"""


def speed_layer_future_clock(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = utc_datetime(2025, 1, 6, 18),
    max_ahead_seconds: int = 300,
) -> DataFrame:
    """Stream both topics into five-minute totals, quarantining messages too far in the future.

    The job is stopped once and restarted. Returns the finalized windows.
    """
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_dir(spark, "future-clock")
    totals_table = ParquetTable(spark, f"{work_dir}/bytes", schemas.METRIC)
    quarantine_table = ParquetTable(
        spark, f"{work_dir}/quarantine", speed_layer.QUARANTINED_MESSAGE
    )
    window_config = speed_layer.WindowConfig(max_ahead_seconds=max_ahead_seconds)
    topic_replays = (
        topic.replay(topic.split(data.records(name), [stop_at]), f"{work_dir}/{name}")
        for name in ("usage_topic", "drift_topic")
    )
    for usage_records, drift_records in zip(*topic_replays):
        records = usage_records.union(drift_records)
        speed_layer.run(
            records,
            totals_table,
            None,
            f"{work_dir}/checkpoints",
            window_config,
            quarantine=quarantine_table,
        )
    return totals_table.read()


SPEED_LAYER_FUTURE_CLOCK_SQL = f"""
WITH both_topics AS (
    SELECT * FROM usage_topic
    UNION ALL BY NAME SELECT * REPLACE (-1 - log_partition AS log_partition) FROM drift_topic
),
{PARSED_CTE.replace("usage_topic", "both_topics")},
kept AS (
    SELECT *, arrived_at < TIMESTAMP '2025-01-06 18:00:00' AS came_first
    FROM parsed WHERE "timestamp" <= arrived_at + INTERVAL 300 SECOND
),
counted AS (
    SELECT * FROM kept WHERE came_first OR coalesce(
        time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 315 SECOND
        > (SELECT max("timestamp") FROM kept WHERE came_first), true)
)
SELECT * FROM ({build_speed_totals_sql("counted", 5)})
WHERE "timestamp" + INTERVAL 315 SECOND <= (SELECT max("timestamp") FROM kept)"""


def stream_archive_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = utc_datetime(2025, 1, 7)
) -> DataFrame:
    """Archive the topic across a restart and return the archive, one row per record."""
    work_dir = create_scratch_dir(spark, "archive-restart")
    archive = Archive(spark, f"{work_dir}/archive")
    batches = topic.split(Dataset(spark, data_dir).records(), [stop_at])
    for records in topic.replay(batches, f"{work_dir}/inbox"):
        await_queries(
            speed_layer.start_archive_stream(records, archive, f"{work_dir}/checkpoint")
        )
    return archive.read()


STREAM_ARCHIVE_RESTART_SQL = f"""
WITH {PARSED_CTE}
SELECT bytes, "timestamp", app, id, antenna_id,
       year("timestamp")::INT AS year, month("timestamp")::INT AS month,
       day("timestamp")::INT AS day, hour("timestamp")::INT AS hour
FROM parsed"""


def rebuilt_speed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the five-minute totals from the archive, including late messages."""
    return aggregate_window_totals(
        Dataset(spark, data_dir).messages(), SPEED_METRICS, WINDOW
    )


REBUILT_SPEED_TOTALS_SQL = (
    f"WITH {ARCHIVED_CTE} {build_speed_totals_sql('archived', 5)}"
)


def minute_antenna_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the archived bytes per antenna and minute, for investigating traffic spikes."""
    return _aggregate_minute_totals(Dataset(spark, data_dir), schemas.ANTENNA_TOTAL)


MINUTE_ANTENNA_BYTES_SQL = f"{_MINUTE_TOTALS} WHERE type = 'antenna_bytes_total'"


def minute_device_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the archived bytes per device and minute, including unregistered devices."""
    return _aggregate_minute_totals(Dataset(spark, data_dir), schemas.DEVICE_TOTAL)


MINUTE_DEVICE_BYTES_SQL = f"{_MINUTE_TOTALS} WHERE type = 'id_bytes_total'"


def minute_app_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the archived bytes per app and minute."""
    return _aggregate_minute_totals(Dataset(spark, data_dir), schemas.APP_TOTAL)


MINUTE_APP_BYTES_SQL = f"{_MINUTE_TOTALS} WHERE type = 'app_bytes_total'"


def _aggregate_minute_totals(data: Dataset, metric: str) -> DataFrame:
    return aggregate_window_totals(
        data.messages(), {metric: SPEED_METRICS[metric]}, "1 minute"
    )
