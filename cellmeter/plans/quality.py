"""Data quality plans for the topic, user metadata and stored totals."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.analytics import audits, topic_health
from cellmeter.operators.parsing import recover_misspelt_times
from cellmeter.plans.shared_sql import (
    ARCHIVED_CTE,
    PARSED_CTE,
    PAYLOAD_FIELDS_CTE,
    STORED_CTE,
)
from cellmeter.sources.archive import Archive, with_hour_partition
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.scratch import create_scratch_dir


def misspelt_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive messages with a misspelt timestamp key; sum the missed usage per antenna and hour."""
    recovery_archive = Archive(
        spark, f"{create_scratch_dir(spark, 'recovery')}/recovered"
    )
    recovery_archive.replace(
        with_hour_partition(recover_misspelt_times(Dataset(spark, data_dir).records()))
    )
    return topic_health.aggregate_antenna_hours(recovery_archive.read())


MISSPELT_TIME_RECOVERY_SQL = f"""
WITH {PARSED_CTE}
SELECT date_trunc('hour', misspelt_time) AS "timestamp", antenna_id, count(*) AS messages,
       sum(bytes)::BIGINT AS bytes
FROM parsed WHERE parsed."timestamp" IS NULL AND misspelt_time IS NOT NULL GROUP BY ALL"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed payload fields and value types, with their first and last arrival."""
    return topic_health.detect_schema_drift(Dataset(spark, data_dir).records())


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {PAYLOAD_FIELDS_CTE}
SELECT field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS kind,
       count(*) AS records,
       min(arrived_at) AT TIME ZONE 'UTC' AS first_arrival,
       max(arrived_at) AT TIME ZONE 'UTC' AS last_arrival,
       field IN ('bytes', 'timestamp', 'app', 'id', 'antenna_id') AS in_schema
FROM fields JOIN usage_topic USING (log_partition, log_offset) GROUP BY ALL"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges per topic partition, with the surrounding arrival times."""
    return topic_health.find_offset_gaps(Dataset(spark, data_dir).arrivals())


TOPIC_OFFSET_GAPS_SQL = """
SELECT log_partition, lag(log_offset) OVER log + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - lag(log_offset) OVER log - 1 AS missing,
       lag(arrived_at) OVER log AT TIME ZONE 'UTC' AS arrived_before,
       arrived_at AT TIME ZONE 'UTC' AS arrived_after
FROM usage_topic WINDOW log AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY missing > 0"""


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much late data the five-minute totals could drop at several watermark delays."""
    return topic_health.estimate_watermark_losses(Dataset(spark, data_dir).records())


WATERMARK_LOSS_REPORT_SQL = f"""
WITH {PARSED_CTE},
timed AS (
    SELECT bytes, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
           max("timestamp") OVER (
               ORDER BY arrived_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
    FROM parsed WHERE "timestamp" IS NOT NULL
),
judged AS (
    SELECT *, seen >= window_start + to_seconds(300 + delay_seconds) AS lost
    FROM (VALUES (15), (60), (300), (3600), (86400)) AS delays(delay_seconds)
    LEFT JOIN timed ON true
)
SELECT delay_seconds, count(window_start) AS messages, count(*) FILTER (lost) AS lost_messages,
       coalesce(sum(bytes) FILTER (lost), 0)::BIGINT AS lost_bytes,
       count(DISTINCT window_start) FILTER (lost) AS windows_hit
FROM judged GROUP BY ALL"""


def antenna_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag per antenna, with counts of late and future-dated messages."""
    return topic_health.compute_delivery_lags(Dataset(spark, data_dir).records())


ANTENNA_DELIVERY_LAG_SQL = f"""
WITH {PARSED_CTE},
lags AS (
    SELECT antenna_id, (epoch_us(arrived_at) - epoch_us("timestamp")) / 1e6 AS seconds
    FROM parsed WHERE antenna_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT antenna_id, count(*) AS messages, count(*) FILTER (seconds < 0) AS early,
       count(*) FILTER (seconds > 15) AS late, count(*) FILTER (seconds > 3600) AS hours_late,
       min(seconds) AS least_lag_seconds, max(seconds) AS greatest_lag_seconds
FROM lags GROUP BY antenna_id"""


def user_metadata_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user metadata issues that distort totals or the quota check."""
    return audits.find_metadata_issues(Dataset(spark, data_dir).users())


USER_METADATA_AUDIT_SQL = """
WITH found AS (
    SELECT id AS subject, count(*) AS row_count, [
        CASE WHEN count(*) >= 2 THEN 'repeated_id' END,
        CASE WHEN count(email) < count(*) THEN 'missing_email' END,
        CASE WHEN count(*) FILTER (quota > 0) < count(*) THEN 'unusable_quota' END] AS issues
    FROM user_metadata WHERE id IS NOT NULL GROUP BY id
    UNION ALL
    SELECT email, count(*), [
        CASE WHEN count(DISTINCT id) >= 2 THEN 'shared_email' END,
        CASE WHEN count(DISTINCT quota) >= 2 THEN 'quota_conflict' END,
        CASE WHEN count(id) < count(*) THEN 'missing_id' END]
    FROM user_metadata WHERE email IS NOT NULL GROUP BY email
)
SELECT issue, subject, row_count FROM found, unnest(issues) AS listed(issue)
WHERE issue IS NOT NULL"""


def unknown_device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unregistered devices that send traffic."""
    dataset = Dataset(spark, data_dir)
    return audits.find_unregistered_devices(dataset.messages(), dataset.users())


UNKNOWN_DEVICE_USAGE_SQL = f"""
WITH {ARCHIVED_CTE},
letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big, lower(big) AS small),
strangers AS (
    SELECT id, count(*) AS messages, sum(bytes)::BIGINT AS bytes,
           min("timestamp") AS first_seen, max("timestamp") AS last_seen
    FROM archived ANTI JOIN user_metadata USING (id) GROUP BY id
)
SELECT *, EXISTS (
    SELECT 1 FROM user_metadata AS u, letters
    WHERE translate(trim(u.id, ' '), big, small) = translate(trim(strangers.id, ' '), big, small)
) AS near_match
FROM strangers"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile speed and batch layer totals per antenna and hour, with differences by cause."""
    dataset = Dataset(spark, data_dir)
    return audits.layer_differences(dataset.messages(), dataset.users())


LAYER_RECONCILIATION_SQL = f"""
WITH {ARCHIVED_CTE},
counted AS (
    SELECT *, (SELECT count(*) FROM user_metadata AS u WHERE u.id = archived.id) AS n
    FROM archived WHERE "timestamp" IS NOT NULL AND bytes IS NOT NULL
)
SELECT date_trunc('hour', "timestamp") AS "timestamp", antenna_id,
       sum(bytes)::BIGINT AS speed_bytes, sum(bytes * n)::BIGINT AS batch_bytes,
       coalesce(sum(bytes) FILTER (n = 0), 0)::BIGINT AS unregistered_bytes,
       coalesce(sum(bytes * (n - 1)) FILTER (n > 1), 0)::BIGINT AS multiplied_bytes
FROM counted GROUP BY ALL"""


def hourly_cross_foot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored antenna, app and email totals match for every hour."""
    return audits.reconcile_hourly_metrics(Dataset(spark, data_dir).hourly_metrics())


HOURLY_CROSS_FOOT_SQL = f"""
WITH {STORED_CTE},
hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min("timestamp")), max("timestamp"), INTERVAL 1 HOUR)) AS hour
    FROM stored
),
footed AS (
    SELECT hour AS "timestamp",
           sum(value) FILTER (type = 'antenna_bytes_total')::BIGINT AS antenna_total,
           sum(value) FILTER (type = 'app_bytes_total')::BIGINT AS app_total,
           sum(value) FILTER (type = 'mail_bytes_total')::BIGINT AS mail_total,
           count(type) AS row_count
    FROM hours LEFT JOIN stored ON hour = date_trunc('hour', stored."timestamp") GROUP BY hour
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
               WHEN antenna_total IS NULL OR app_total IS NULL OR mail_total IS NULL
                   THEN 'incomplete'
               WHEN antenna_total = app_total AND app_total = mail_total THEN 'balanced'
               ELSE 'unbalanced' END AS status
FROM footed"""
