"""Data maintenance plans. Each runs on a scratch copy of the data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.jobs import compaction, erasure, nightly, provision, repair, retention
from cellmeter.jobs.user_merge import UserStore
from cellmeter.operators.parsing import parse_messages
from cellmeter.operators.users import get_deleted_devices
from cellmeter.plans.shared_sql import (
    ARCHIVED_CTE,
    LATEST_CHANGES_CTE,
    PARSED_CTE,
    STORED_CTE,
    build_batch_totals_sql,
    build_quota_breaches_sql,
)
from cellmeter.sources import topic
from cellmeter.sources.archive import Archive, with_hour_partition
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.scratch import create_scratch_dir
from cellmeter.sources.serving import ServingTables
from cellmeter.sources.tables import ParquetTable


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each hour in two halves, compact the files and return per-partition statistics."""
    messages = Dataset(spark, data_dir).messages()
    archive = Archive(spark, f"{create_scratch_dir(spark, 'compaction')}/archive")
    is_first_half_hour = F.zeroifnull(F.minute("timestamp")) < 30
    archive.import_once(messages.filter(is_first_half_hour), "first-half")
    archive.import_once(messages.filter(~is_first_half_hour), "second-half")
    compaction.run(archive)
    return compaction.compute_partition_stats(archive)


# Assumes that every hourly partition fits in a single file.
ARCHIVE_COMPACTION_SQL = """
SELECT year, month, day, hour, count(*) AS messages, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT id) AS devices, 1 AS files
FROM usage_archive GROUP BY year, month, day, hour"""


def archive_retention(
    spark: SparkSession, data_dir: str, keep_from: date = date(2024, 12, 30)
) -> DataFrame:
    """Roll up expired messages into daily totals and return usage by day, device and tier.

    The retention job runs twice to exercise idempotency.
    """
    archive = Dataset(spark, data_dir).archive_copy(refile=True)
    rollup_store = retention.RollupStore(spark, create_scratch_dir(spark, "retention"))
    retention.run(archive, rollup_store, keep_from)
    retention.run(archive, rollup_store, keep_from)
    return retention.compute_usage_by_tier(archive, rollup_store)


ARCHIVE_RETENTION_SQL = f"""
WITH {ARCHIVED_CTE}
SELECT "timestamp"::DATE AS day, id,
       CASE WHEN "timestamp" < TIMESTAMP '2024-12-30' THEN 'summary' ELSE 'raw' END AS tier,
       count(*) AS messages, sum(bytes)::BIGINT AS bytes
FROM archived GROUP BY ALL"""


def closed_device_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the messages of deleted devices and return statistics per hourly partition."""
    dataset = Dataset(spark, data_dir)
    return erasure.run(
        dataset.archive_copy(), get_deleted_devices(dataset.user_changes())
    )


CLOSED_DEVICE_ERASURE_SQL = f"""
WITH {LATEST_CHANGES_CTE}
SELECT year, month, day, hour, count(*) AS rows_before, count(op) AS rows_erased,
       count(*) - count(op) AS rows_after,
       coalesce(sum(bytes) FILTER (op IS NULL), 0)::BIGINT AS bytes_after
FROM usage_archive AS m LEFT JOIN latest ON m.id = latest.id AND op = 'delete'
GROUP BY ALL"""


def nightly_lake_maintenance(
    spark: SparkSession, data_dir: str, keep_from: date = date(2025, 1, 5)
) -> DataFrame:
    """Run the nightly job before and after archiving the topic; reconcile all stores by day."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "nightly")
    lake = nightly.Lake(
        Archive(spark, f"{scratch_dir}/archive"),
        ServingTables.at(spark, scratch_dir),
        Archive(spark, f"{scratch_dir}/historical"),
        retention.RollupStore(spark, f"{scratch_dir}/history"),
    )
    provision.run(lake.tables, dataset.users())
    lake.archive.import_once(with_hour_partition(dataset.messages()), "import")
    nightly.run(lake, dataset.user_changes(), keep_from)
    lake.archive.append_once(
        with_hour_partition(parse_messages(dataset.records())), "topic"
    )
    nightly.run(lake, dataset.user_changes(), keep_from)
    return nightly.reconcile_stores(lake)


NIGHTLY_LAKE_MAINTENANCE_SQL = f"""
WITH {ARCHIVED_CTE}, {PARSED_CTE}, {LATEST_CHANGES_CTE},
unerased AS (
    SELECT * FROM (SELECT * FROM archived UNION ALL BY NAME SELECT * FROM parsed) AS m
    ANTI JOIN latest ON m.id = latest.id AND op = 'delete' WHERE "timestamp" IS NOT NULL
),
totals AS ({build_batch_totals_sql("unerased")}),
days AS (SELECT "timestamp"::DATE AS day, count(*) AS messages FROM unerased GROUP BY 1),
sums AS (
    SELECT "timestamp"::DATE AS day, sum(value)::BIGINT AS bytes
    FROM totals WHERE type = 'app_bytes_total' GROUP BY 1
),
over_quota AS (
    SELECT "timestamp"::DATE AS day, count(*) AS n FROM ({build_quota_breaches_sql("totals")}) GROUP BY 1
)
SELECT day, if(day < DATE '2025-01-05', 0, messages) AS raw_messages,
       messages - raw_messages AS expired_messages, messages AS historical_messages,
       coalesce(bytes, 0) AS antenna_total, antenna_total AS app_total, antenna_total AS mail_total,
       coalesce(n, 0) AS breaches
FROM days LEFT JOIN sums USING (day) LEFT JOIN over_quota USING (day)"""


def stored_metrics_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the hourly table by hour, key and metric, storing conflicts separately."""
    scratch_dir = create_scratch_dir(spark, "repair")
    repaired_table = ParquetTable(spark, f"{scratch_dir}/bytes_hourly", schemas.METRIC)
    conflicts_table = ParquetTable(spark, f"{scratch_dir}/conflicts", schemas.METRIC)
    return repair.run(
        Dataset(spark, data_dir).hourly_metrics(), repaired_table, conflicts_table
    )


STORED_METRICS_DEDUP_SQL = f"""
WITH {STORED_CTE}
SELECT "timestamp", id, max(value) AS value, type, count(*) AS copies,
       count(DISTINCT value) AS versions
FROM stored GROUP BY ALL"""


def user_metadata_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Merge the change feed into the user table, newest batch first, and return the users."""
    dataset = Dataset(spark, data_dir)
    store = UserStore(spark, f"{create_scratch_dir(spark, 'user-merge')}/users")
    store.seed(dataset.users())
    changes = dataset.user_changes()
    batches = topic.split(
        changes,
        topic.compute_time_boundaries(changes, deliveries, "changed_at"),
        "changed_at",
    )
    for batch_id, batch in enumerate(reversed(batches)):
        store.apply(batch, f"feed-{batch_id}")
    return store.read()


USER_METADATA_UPSERT_SQL = f"""
WITH {LATEST_CHANGES_CTE}
SELECT id, name, email, quota FROM user_metadata ANTI JOIN latest USING (id)
UNION ALL
SELECT id, name, email, quota FROM latest WHERE op <> 'delete'"""
