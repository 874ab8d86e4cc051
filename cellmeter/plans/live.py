"""Plans that replay the recorded topic through the streaming jobs outside the speed layer.

Jobs that update stored rows consume the topic in several batches and restart from their
checkpoint for each. The others consume it as a single backlog, so they see no late data.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.plans.shared_sql import CHANGES_CTE, PARSED_CTE, build_batch_totals_sql
from cellmeter.sources import topic
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.scratch import create_scratch_dir
from cellmeter.streaming import monitors
from cellmeter.streaming.dedup import Deduplication
from cellmeter.streaming.last_seen import LastSeen
from cellmeter.streaming.live_enrichment import LiveEnrichment
from cellmeter.streaming.live_totals import LiveTotals
from cellmeter.streaming.quarantine import Quarantine
from cellmeter.streaming.quota_alerts import QuotaAlerts
from cellmeter.streaming.runner import await_queries
from cellmeter.streaming.silence import SilenceAlerts

DELIVERIES = 2


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid messages, quarantine invalid records and return the rejects with their reason."""
    job = Quarantine(spark, create_scratch_dir(spark, "quarantine"))
    await_queries(job.start(Dataset(spark, data_dir).record_stream()))
    payload_length = F.length("value").alias("payload_length")
    return job.rejected.read().select(
        *schemas.LOG_POSITION.names, "arrived_at", payload_length, "reason"
    )


MESSAGE_QUARANTINE_SQL = f"""
WITH {PARSED_CTE}
SELECT log_partition, log_offset, parsed.arrived_at, octet_length(value)::INT AS payload_length,
       CASE WHEN "timestamp" IS NULL AND bytes IS NULL AND coalesce(id, antenna_id, app) IS NULL
                THEN 'no_fields'
            WHEN "timestamp" IS NULL THEN 'no_timestamp' WHEN id IS NULL THEN 'no_id'
            WHEN antenna_id IS NULL THEN 'no_antenna_id' WHEN app IS NULL THEN 'no_app'
            WHEN bytes IS NULL THEN 'no_bytes' WHEN bytes < 0 THEN 'negative_bytes' END AS reason
FROM parsed JOIN usage_topic USING (log_partition, log_offset) WHERE reason IS NOT NULL"""


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that resent messages are not billed twice."""
    job = Deduplication(spark, create_scratch_dir(spark, "dedup"))
    for records in _replay_as_stream(Dataset(spark, data_dir).records()):
        await_queries(job.start(records))
    return job.read()


STREAM_DEDUP_MESSAGES_SQL = f"""
WITH {PARSED_CTE}
SELECT DISTINCT bytes, "timestamp", app, id, antenna_id FROM parsed WHERE "timestamp" IS NOT NULL"""


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly totals from the stream, so that late messages update existing rows."""
    dataset = Dataset(spark, data_dir)
    job = LiveTotals(spark, create_scratch_dir(spark, "live-totals"))
    for records in _replay_as_stream(dataset.records()):
        await_queries(job.start(records, dataset.users()))
    return job.read()


STREAM_HOURLY_UPSERT_SQL = f"WITH {PARSED_CTE} {build_batch_totals_sql('parsed')}"


def stream_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per customer and hour, on the first message that takes usage over quota."""
    dataset = Dataset(spark, data_dir)
    job = QuotaAlerts(spark, create_scratch_dir(spark, "quota-alerts"))
    for records in _replay_as_stream(dataset.records()):
        await_queries(job.start(records, dataset.users()))
    return job.read()


STREAM_QUOTA_ALERTS_SQL = f"""
WITH {PARSED_CTE},
steps AS (
    SELECT email, date_trunc('hour', "timestamp") AS hour, arrived_at, log_partition, log_offset,
           sum(bytes) AS bytes
    FROM parsed JOIN user_metadata USING (id)
    WHERE "timestamp" IS NOT NULL AND bytes IS NOT NULL GROUP BY ALL
),
sums AS (
    SELECT *, sum(bytes) OVER arrival AS usage, row_number() OVER arrival AS step
    FROM steps JOIN (SELECT email, min(quota) AS quota FROM user_metadata GROUP BY 1) USING (email)
    WINDOW arrival AS (PARTITION BY email, hour ORDER BY arrived_at, log_partition, log_offset)
)
SELECT email, hour AS "timestamp", quota, usage::BIGINT AS usage, arrived_at AS alerted_at
FROM sums WHERE usage > quota QUALIFY step = min(step) OVER (PARTITION BY email, hour)"""


def stream_enrich_changing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich messages with the email and quota as of event time, using the user change stream."""
    dataset = Dataset(spark, data_dir)
    job = LiveEnrichment(spark, create_scratch_dir(spark, "live-enrichment"))
    change_feed = _replay_as_stream(dataset.user_changes(), "changed_at")
    for records, changes in zip(_replay_as_stream(dataset.records()), change_feed):
        await_queries(job.start(records, dataset.users(), changes))
    return job.read()


STREAM_ENRICH_CHANGING_USERS_SQL = f"""
WITH {PARSED_CTE}, {CHANGES_CTE},
matched AS (
    SELECT log_partition, log_offset, m.id, "timestamp", bytes, op, email, quota
    FROM parsed AS m LEFT JOIN changes AS c ON c.id = m.id AND changed_at <= "timestamp"
    WHERE m.id IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY log_partition, log_offset ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * EXCLUDE (op) FROM matched WHERE op <> 'delete'
UNION ALL
SELECT log_partition, log_offset, id, "timestamp", bytes, u.email, u.quota
FROM matched JOIN user_metadata AS u USING (id) WHERE op IS NULL"""


def stream_device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each device's latest activity and cumulative usage."""
    job = LastSeen(spark, create_scratch_dir(spark, "last-seen"))
    for records in _replay_as_stream(Dataset(spark, data_dir).records()):
        await_queries(job.start(records))
    return job.read()


STREAM_DEVICE_LAST_SEEN_SQL = f"""
WITH {PARSED_CTE}
SELECT id, "timestamp" AS last_seen, antenna_id, app, count(*) OVER (PARTITION BY id) AS messages,
       sum(bytes) OVER (PARTITION BY id)::BIGINT AS bytes
FROM parsed WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY "timestamp" DESC, arrived_at DESC, log_partition DESC, log_offset DESC) = 1"""


def stream_antenna_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an antenna has not reported for over an hour, and record when it resumes."""
    job = SilenceAlerts(spark, create_scratch_dir(spark, "silence"))
    for records in _replay_as_stream(Dataset(spark, data_dir).records()):
        await_queries(job.start(records))
    return job.read()


STREAM_ANTENNA_SILENCE_SQL = f"""
WITH {PARSED_CTE}
SELECT antenna_id, arrived_at AS last_report,
       lead(arrived_at) OVER (PARTITION BY antenna_id ORDER BY arrived_at) AS resumed_at
FROM parsed WHERE antenna_id IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM parsed))
        > last_report + INTERVAL 1 HOUR"""


def stream_sliding_antenna_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bytes and device counts per antenna in 15-minute windows sliding every five minutes."""
    return _run_monitor(Dataset(spark, data_dir), monitors.sliding_antenna_load)


STREAM_SLIDING_ANTENNA_LOAD_SQL = f"""
WITH {PARSED_CTE},
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") - to_minutes(back) AS window_start
    FROM parsed, (VALUES (0), (5), (10)) AS offsets(back)
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, antenna_id,
       count(*) AS messages, sum(bytes)::BIGINT AS bytes, count(DISTINCT id) AS devices
FROM windowed WHERE window_start + INTERVAL 915 SECOND <= (SELECT max("timestamp") FROM parsed)
GROUP BY ALL"""


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the message stream by device and store the closed sessions."""
    return _run_monitor(Dataset(spark, data_dir), monitors.device_sessions)


STREAM_DEVICE_SESSIONS_SQL = f"""
WITH {PARSED_CTE},
kept AS (
    SELECT *, "timestamp" > INTERVAL 600 SECOND + lag("timestamp") OVER (
        PARTITION BY id ORDER BY "timestamp") AS starts
    FROM parsed WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY "timestamp") AS number
    FROM kept
)
SELECT id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS messages, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT antenna_id) AS antennas, count(DISTINCT app) AS apps
FROM numbered GROUP BY id, number
HAVING session_end + INTERVAL 615 SECOND <= (SELECT max("timestamp") FROM kept)"""


def stream_antenna_hogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag devices with at least 80% of a shared antenna's traffic in a five-minute window."""
    return _run_monitor(Dataset(spark, data_dir), monitors.antenna_hogs)


STREAM_ANTENNA_HOGS_SQL = f"""
WITH {PARSED_CTE},
kept AS (
    SELECT * FROM parsed
    WHERE id IS NOT NULL AND antenna_id IS NOT NULL AND "timestamp" IS NOT NULL AND bytes > 0
),
shares AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS "timestamp", antenna_id, id,
           sum(bytes)::BIGINT AS device_bytes
    FROM kept GROUP BY ALL
)
SELECT *, sum(device_bytes) OVER antenna::BIGINT AS antenna_bytes, count(*) OVER antenna AS devices
FROM shares WHERE "timestamp" + INTERVAL 315 SECOND <= (SELECT max("timestamp") FROM kept)
WINDOW antenna AS (PARTITION BY "timestamp", antenna_id)
QUALIFY devices >= 2 AND 5 * device_bytes >= 4 * antenna_bytes"""


def _replay_as_stream(rows: DataFrame, time: str = "arrived_at") -> Iterator[DataFrame]:
    batches = topic.split(
        rows, topic.compute_time_boundaries(rows, DELIVERIES, time), time
    )
    return topic.replay(batches, create_scratch_dir(rows.sparkSession, "inbox"))


def _run_monitor(data: Dataset, view: Callable[[DataFrame], DataFrame]) -> DataFrame:
    job = monitors.Monitor(
        data.spark, create_scratch_dir(data.spark, view.__name__), view
    )
    await_queries(job.start(data.record_stream()))
    return job.read()
