"""Plans for customer usage statements, quota analysis and account linking."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.analytics import billing, devices
from cellmeter.analytics.quota_history import find_breaches_as_of, build_quota_periods
from cellmeter.plans.shared_sql import ARCHIVED_CTE, CHANGES_CTE
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.scratch import create_scratch_dir
from cellmeter.sources.tables import overwrite_table

_CUSTOMER_HOURS = f"""{ARCHIVED_CTE},
pairs AS (
    SELECT email, date_trunc('hour', "timestamp") AS hour, id, app, bytes
    FROM archived JOIN user_metadata USING (id)
    WHERE email IS NOT NULL AND "timestamp" IS NOT NULL AND bytes IS NOT NULL
),
quotas AS (SELECT email, min(quota) AS quota FROM user_metadata GROUP BY email),
hours AS (
    SELECT email, hour, sum(bytes)::BIGINT AS usage, quota
    FROM pairs JOIN quotas USING (email) GROUP BY ALL
)"""


def monthly_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's monthly statement of usage, peak hour and overage."""
    dataset = Dataset(spark, data_dir)
    return billing.build_monthly_statements(dataset.messages(), dataset.users())


MONTHLY_USAGE_STATEMENT_SQL = f"""
WITH {_CUSTOMER_HOURS}
SELECT email, date_trunc('month', hour)::DATE AS month, quota, sum(usage)::BIGINT AS total_bytes,
       count(*) AS active_hours, max(usage) AS peak_usage,
       first(hour ORDER BY usage DESC, hour) AS peak_hour,
       count(*) FILTER (usage > quota) AS breach_hours,
       coalesce(sum(usage - quota) FILTER (usage > quota), 0)::BIGINT AS excess_bytes
FROM hours GROUP BY ALL"""


def quota_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who exceed their quota in consecutive hours."""
    dataset = Dataset(spark, data_dir)
    return billing.find_breach_streaks(dataset.messages(), dataset.users())


QUOTA_BREACH_STREAKS_SQL = f"""
WITH {_CUSTOMER_HOURS},
marked AS (
    SELECT *, lag(hour) OVER (PARTITION BY email ORDER BY hour)
              IS DISTINCT FROM hour - INTERVAL 1 HOUR AS starts
    FROM hours WHERE usage > quota
),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY email ORDER BY hour) AS run FROM marked)
SELECT email, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
       sum(usage - quota)::BIGINT AS excess_bytes
FROM runs GROUP BY email, run HAVING count(*) >= 2"""


def quota_breach_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top app and device by usage for each quota breach."""
    dataset = Dataset(spark, data_dir)
    return billing.find_breach_causes(dataset.messages(), dataset.users())


QUOTA_BREACH_CAUSES_SQL = f"""
WITH {_CUSTOMER_HOURS},
apps AS (
    SELECT email, hour, app AS top_app, sum(bytes)::BIGINT AS top_app_bytes
    FROM pairs GROUP BY email, hour, app
    QUALIFY row_number() OVER (
        PARTITION BY email, hour ORDER BY top_app_bytes DESC, app NULLS LAST) = 1
),
devices AS (
    SELECT email, hour, id AS top_device, sum(bytes)::BIGINT AS top_device_bytes
    FROM pairs GROUP BY email, hour, id
    QUALIFY row_number() OVER (PARTITION BY email, hour ORDER BY top_device_bytes DESC, id) = 1
)
SELECT email, hour AS "timestamp", usage, quota, top_app, top_app_bytes, top_device,
       top_device_bytes
FROM hours JOIN apps USING (email, hour) JOIN devices USING (email, hour) WHERE usage > quota"""


def unfounded_quota_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false-positive breaches caused by duplicate messages or registrations."""
    dataset = Dataset(spark, data_dir)
    return billing.find_false_positive_breaches(dataset.messages(), dataset.users())


UNFOUNDED_QUOTA_BREACHES_SQL = f"""
WITH {_CUSTOMER_HOURS},
fair AS (
    SELECT email, date_trunc('hour', "timestamp") AS hour, sum(bytes)::BIGINT AS fair_usage
    FROM (SELECT DISTINCT email, bytes, "timestamp", app, id, antenna_id
          FROM archived JOIN user_metadata USING (id))
    GROUP BY ALL
)
SELECT email, hour AS "timestamp", usage, quota, fair_usage
FROM hours JOIN fair USING (email, hour) WHERE usage > quota AND fair_usage <= quota"""


def quota_tier_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the smallest existing quota tier that covers each customer's p95 hourly usage."""
    dataset = Dataset(spark, data_dir)
    return billing.recommend_quota_tiers(dataset.messages(), dataset.users())


QUOTA_TIER_ADVICE_SQL = f"""
WITH {_CUSTOMER_HOURS},
needs AS (
    SELECT email, count(*) AS active_hours,
           list(usage ORDER BY usage)[(95 * count(*) + 99) // 100] AS p95_usage, quota
    FROM hours GROUP BY email, quota
)
SELECT *, (
    SELECT min(u.quota) FROM user_metadata AS u WHERE u.quota > 0 AND u.quota >= p95_usage
) AS advised_quota
FROM needs"""


def quota_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 table of device quotas and their validity periods."""
    dataset = Dataset(spark, data_dir)
    periods = build_quota_periods(dataset.users(), dataset.user_changes())
    return overwrite_table(
        f"{create_scratch_dir(spark, 'history')}/quota_history", periods
    )


QUOTA_HISTORY_SQL = f"""
WITH {CHANGES_CTE},
settings AS (
    SELECT id, NULL AS valid_from, min(quota) AS quota
    FROM user_metadata WHERE id IS NOT NULL GROUP BY id
    UNION ALL
    SELECT id, changed_at, CASE WHEN op <> 'delete' THEN quota END FROM changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY id, changed_at)
),
turns AS (
    SELECT * FROM settings
    QUALIFY quota IS DISTINCT FROM lag(quota) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to, quota
FROM turns QUALIFY quota IS NOT NULL"""


def quota_breaches_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a device exceeded the quota in effect at the time."""
    dataset = Dataset(spark, data_dir)
    return find_breaches_as_of(
        dataset.messages(), dataset.users(), dataset.user_changes()
    )


QUOTA_BREACHES_AS_OF_SQL = f"""
WITH {ARCHIVED_CTE},
periods AS ({QUOTA_HISTORY_SQL}),
hours AS (
    SELECT id, date_trunc('hour', "timestamp") AS hour_start, sum(bytes)::BIGINT AS usage
    FROM archived WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT id, hour_start AS "timestamp", usage, quota FROM hours JOIN periods USING (id)
WHERE usage > quota AND coalesce(valid_from <= hour_start, true)
  AND coalesce(hour_start < valid_to, true)"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link devices into accounts by shared current or past emails, and sum usage per account."""
    dataset = Dataset(spark, data_dir)
    return devices.resolve_linked_accounts(
        dataset.users(), dataset.user_changes(), dataset.messages()
    )


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE uses AS (
    SELECT id, email FROM user_metadata WHERE id IS NOT NULL
    UNION SELECT id, email FROM user_changes WHERE id IS NOT NULL
),
reach(id, other) AS (
    SELECT id, id FROM uses
    UNION
    SELECT reach.id, far.id
    FROM reach JOIN uses AS near ON near.id = other JOIN uses AS far ON far.email = near.email
),
members AS (SELECT id, min(other) AS account_id, count(*) AS devices FROM reach GROUP BY id),
addresses AS (
    SELECT account_id, count(DISTINCT email) AS emails
    FROM members JOIN uses USING (id) GROUP BY ALL
),
traffic AS (
    SELECT account_id, coalesce(sum(bytes), 0)::BIGINT AS account_bytes
    FROM members LEFT JOIN usage_archive USING (id) GROUP BY ALL
)
SELECT id, account_id, devices, emails, account_bytes
FROM members JOIN addresses USING (account_id) JOIN traffic USING (account_id)"""
