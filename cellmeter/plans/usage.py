"""Network usage reports by device and app."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.analytics import apps, devices, sketches
from cellmeter.plans.shared_sql import ARCHIVED_CTE
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.scratch import create_scratch_dir
from cellmeter.sources.tables import overwrite_table


def rolling_hour_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's rolling 60-minute peak and flag quota breaches that hourly totals miss."""
    data = Dataset(spark, data_dir)
    return devices.compute_rolling_hour_peaks(data.messages(), data.users())


ROLLING_HOUR_PEAK_SQL = f"""
WITH {ARCHIVED_CTE},
sums AS (
    SELECT id, "timestamp",
           sum(bytes) OVER (PARTITION BY id ORDER BY epoch_us("timestamp")
                            RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS rolling,
           sum(bytes) OVER (PARTITION BY id, date_trunc('hour', "timestamp")) AS clock
    FROM archived WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND bytes > 0
),
peaks AS (
    SELECT id, max(rolling)::BIGINT AS peak_bytes,
           first("timestamp" ORDER BY rolling DESC, "timestamp") AS peak_at,
           max(clock)::BIGINT AS clock_peak_bytes
    FROM sums GROUP BY id
)
SELECT *, coalesce(peak_bytes > quota AND clock_peak_bytes <= quota, false) AS hidden_breach
FROM peaks LEFT JOIN (SELECT id, min(quota) AS quota FROM user_metadata GROUP BY id) USING (id)"""


def usage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative traffic share by device percentile, highest usage first."""
    return devices.compute_traffic_concentration(Dataset(spark, data_dir).messages())


USAGE_CONCENTRATION_SQL = """
WITH totals AS (
    SELECT id, sum(bytes) AS total FROM usage_archive WHERE id IS NOT NULL AND bytes > 0 GROUP BY id
),
ranked AS (
    SELECT total, (100 * row_number() OVER (ORDER BY total DESC, id) - 1) // count(*) OVER () + 1
                  AS percentile
    FROM totals
)
SELECT percentile::INT AS percentile, count(*) AS devices, sum(total)::BIGINT AS bytes,
       min(total)::BIGINT AS least_bytes,
       sum(sum(total)) OVER (ORDER BY percentile) / sum(sum(total)) OVER () AS cumulative_share
FROM ranked GROUP BY percentile"""


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for device cohorts grouped by first-seen date."""
    return devices.compute_retention_cohorts(Dataset(spark, data_dir).messages())


DEVICE_RETENTION_COHORTS_SQL = f"""
WITH {ARCHIVED_CTE},
active AS (
    SELECT DISTINCT id, "timestamp"::DATE AS day FROM archived
    WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
),
cohorts AS (
    SELECT id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_devices
    FROM active GROUP BY id
)
SELECT cohort_day, (day - cohort_day)::INT AS days_since, count(*) AS active_devices,
       cohort_devices, count(*) / cohort_devices AS retention
FROM active JOIN cohorts USING (id) GROUP BY cohort_day, day, cohort_devices"""


def app_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's daily traffic share, rank and day-over-day growth."""
    return apps.compute_share_trend(Dataset(spark, data_dir).messages())


APP_SHARE_TREND_SQL = f"""
WITH {ARCHIVED_CTE},
daily AS (
    SELECT "timestamp"::DATE AS day, app, sum(bytes)::BIGINT AS bytes
    FROM archived WHERE "timestamp" IS NOT NULL AND bytes > 0 GROUP BY ALL
)
SELECT today.*, today.bytes / sum(today.bytes) OVER (PARTITION BY today.day) AS share,
       rank() OVER (PARTITION BY today.day ORDER BY today.bytes DESC)::INT AS rank,
       today.bytes / yesterday.bytes AS growth
FROM daily AS today LEFT JOIN daily AS yesterday
     ON yesterday.day = today.day - 1 AND yesterday.app IS NOT DISTINCT FROM today.app"""


def frequent_app_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of apps used on the same device, as candidates for data bundles."""
    return apps.find_frequent_app_sets(Dataset(spark, data_dir).messages())


FREQUENT_APP_BUNDLES_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY id) AS device, app
    FROM usage_archive WHERE id IS NOT NULL AND app IS NOT NULL
),
singles AS (
    SELECT app, list(device) AS owners, (SELECT max(device) FROM uses) AS fleet
    FROM uses GROUP BY app
),
bundles(apps, owners, fleet) AS (
    SELECT [app], owners, fleet FROM singles
    UNION ALL
    SELECT list_append(apps, app), list_intersect(b.owners, s.owners) AS shared, s.fleet
    FROM bundles AS b JOIN singles AS s ON app > apps[-1]
    WHERE len(shared) >= 5 AND 50 * len(shared) >= s.fleet
)
SELECT apps, len(apps)::INT AS size, len(owners) AS devices, len(owners) / fleet AS support
FROM bundles WHERE len(apps) >= 2"""


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per app and day, then estimate daily and weekly active devices from them."""
    device_sketches = sketches.build_device_sketches(
        Dataset(spark, data_dir).messages()
    )
    stored_sketches = overwrite_table(
        f"{create_scratch_dir(spark, 'summaries')}/app_devices", device_sketches
    )
    return sketches.estimate_active_devices(stored_sketches)


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of bytes per message for each app."""
    return sketches.estimate_message_size_quantiles(Dataset(spark, data_dir).messages())


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter devices by message count, using bounded memory."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).messages())
