"""Common table expressions (CTEs) and query builders shared by the plans' SQL queries."""

# A payload is parseable if some prefix that ends in a closing brace is a valid JSON object.
PAYLOAD_FIELDS_CTE = r"""
pieces AS (
    SELECT log_partition, log_offset, string_split(try(decode(value)), '}') AS parts
    FROM usage_topic
),
objects AS (
    SELECT log_partition, log_offset, list_filter(
        list_transform(range(1, len(parts)), lambda n: array_to_string(parts[1:n], '}') || '}'),
        lambda prefix: regexp_matches(prefix, '^\s*\{') AND json_valid(prefix)
    )[1] AS payload
    FROM pieces
),
fields AS (
    SELECT log_partition, log_offset, entry.key AS field, entry.type AS kind,
           entry.value ->> '$' AS text
    FROM objects, json_each(payload) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY log_partition, log_offset, entry.key)
)"""

PARSED_CTE = rf"""{PAYLOAD_FIELDS_CTE},
typed AS (
    SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS whole,
           CASE WHEN whole BETWEEN -62135596800 AND 253402300799
                    THEN make_timestamptz(whole * 1000000)
                WHEN kind = 'VARCHAR' AND regexp_matches(text, '^\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d')
                    THEN CASE WHEN regexp_matches(text[12:], '[Z+-]')
                              THEN try_cast(text AS TIMESTAMPTZ)
                              ELSE try_cast(text AS TIMESTAMP) AT TIME ZONE 'UTC' END
           END AS instant
    FROM fields
),
parsed AS (
    SELECT log_partition, log_offset, arrived_at AT TIME ZONE 'UTC' AS arrived_at,
           max(whole) FILTER (field = 'bytes') AS bytes,
           max(instant) FILTER (field = 'timestamp') AT TIME ZONE 'UTC' AS "timestamp",
           max(text) FILTER (field = 'app') AS app,
           max(text) FILTER (field = 'id') AS id,
           max(text) FILTER (field = 'antenna_id') AS antenna_id,
           max(instant) FILTER (field = 'timestmap') AT TIME ZONE 'UTC' AS misspelt_time
    FROM usage_topic LEFT JOIN typed USING (log_partition, log_offset)
    GROUP BY ALL
)"""

# Convert input timestamps to naive UTC so that results do not depend on the session time zone.
ARCHIVED_CTE = """
archived AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp") FROM usage_archive)"""
STORED_CTE = """
stored AS (SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp") FROM bytes_hourly)"""
CHANGES_CTE = """
changes AS (
    SELECT DISTINCT * REPLACE (changed_at AT TIME ZONE 'UTC' AS changed_at)
    FROM user_changes WHERE id IS NOT NULL
)"""

LATEST_CHANGES_CTE = f"""{CHANGES_CTE},
latest AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)"""


def build_speed_totals_sql(messages_table: str, window_minutes: int) -> str:
    """Build the query for the speed layer's three metrics per window of ``messages_table``."""
    return f"""
    SELECT time_bucket(INTERVAL {window_minutes} MINUTE, m."timestamp") AS "timestamp",
           CASE type WHEN 'antenna_bytes_total' THEN antenna_id
                     WHEN 'app_bytes_total' THEN app ELSE m.id END AS id,
           sum(bytes)::BIGINT AS value, type
    FROM {messages_table} AS m,
         (VALUES ('antenna_bytes_total'), ('app_bytes_total'), ('id_bytes_total')) AS types(type)
    WHERE m."timestamp" IS NOT NULL
    GROUP BY ALL"""


def build_batch_totals_sql(messages_table: str) -> str:
    """Build the query for the batch layer's three hourly metrics over ``messages_table``."""
    return f"""
    SELECT date_trunc('hour', m."timestamp") AS "timestamp",
           CASE type WHEN 'antenna_bytes_total' THEN antenna_id
                     WHEN 'app_bytes_total' THEN app ELSE email END AS id,
           sum(bytes)::BIGINT AS value, type
    FROM {messages_table} AS m JOIN user_metadata AS u ON m.id = u.id,
         (VALUES ('antenna_bytes_total'), ('app_bytes_total'), ('mail_bytes_total')) AS types(type)
    WHERE m."timestamp" IS NOT NULL
    GROUP BY ALL"""


def build_quota_breaches_sql(metrics_table: str) -> str:
    """Build the query that finds quota breaches in ``metrics_table``."""
    return f"""
    SELECT email, value AS usage, quota, "timestamp"
    FROM {metrics_table} AS m JOIN user_metadata ON m.id = email AND value > quota
    WHERE type = 'mail_bytes_total'"""
