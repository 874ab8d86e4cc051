"""Plans for the batch layer and the end-to-end pipeline from the topic to the serving tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.functions.times import in_hours, parse_hour, utc_datetime
from cellmeter.jobs import (
    backfill,
    catch_up,
    correction,
    hourly,
    provision,
    quota_report,
    takeover,
)
from cellmeter.operators.enrich import enrich
from cellmeter.operators.metrics import MAIL_METRIC, hourly_totals
from cellmeter.plans.shared_sql import (
    ARCHIVED_CTE,
    PARSED_CTE,
    STORED_CTE,
    build_batch_totals_sql,
    build_quota_breaches_sql,
    build_speed_totals_sql,
)
from cellmeter.sources import topic
from cellmeter.sources.archive import Archive
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.scratch import create_scratch_dir
from cellmeter.sources.serving import ServingTables
from cellmeter.sources.tables import ParquetTable
from cellmeter.streaming import speed_layer
from cellmeter.streaming.runner import await_queries


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich archived messages from registered devices with the user's name, email and quota."""
    data = Dataset(spark, data_dir)
    return enrich(data.messages(), data.users())


ENRICH_MESSAGES_SQL = f"""
WITH {ARCHIVED_CTE}
SELECT bytes, "timestamp", app, antenna_id, year, month, day, hour, id, name, email, quota
FROM archived JOIN user_metadata USING (id)"""


def hourly_antenna_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes from registered devices per antenna and hour, without writing the result."""
    data = Dataset(spark, data_dir)
    metric = {schemas.ANTENNA_TOTAL: "antenna_id"}
    return hourly_totals(data.messages(), data.users(), metric)


HOURLY_ANTENNA_BYTES_SQL = f"""
WITH {ARCHIVED_CTE} SELECT * FROM ({build_batch_totals_sql("archived")}) WHERE type = 'antenna_bytes_total'"""


def hourly_app_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes from registered devices per app and hour, without writing the result."""
    data = Dataset(spark, data_dir)
    return hourly_totals(data.messages(), data.users(), {schemas.APP_TOTAL: "app"})


HOURLY_APP_BYTES_SQL = f"""
WITH {ARCHIVED_CTE} SELECT * FROM ({build_batch_totals_sql("archived")}) WHERE type = 'app_bytes_total'"""


def hourly_mail_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes from registered devices per email and hour, without writing the result."""
    data = Dataset(spark, data_dir)
    return hourly_totals(data.messages(), data.users(), MAIL_METRIC)


HOURLY_MAIL_BYTES_SQL = f"""
WITH {ARCHIVED_CTE} SELECT * FROM ({build_batch_totals_sql("archived")}) WHERE type = 'mail_bytes_total'"""


def users_over_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly totals per email for the whole archive and return all quota breaches."""
    data = Dataset(spark, data_dir)
    tables = ServingTables.at(spark, create_scratch_dir(spark, "quota-report"))
    quota_report.run(
        data.messages(), data.users(), tables.bytes_hourly, tables.user_quota_limit
    )
    return tables.user_quota_limit.read()


USERS_OVER_QUOTA_SQL = f"""
WITH {ARCHIVED_CTE}, totals AS ({build_batch_totals_sql("archived")}) {build_quota_breaches_sql("totals")}"""


def hourly_batch_job(
    spark: SparkSession, data_dir: str, moment: str = "2024-12-31T19:10:00Z"
) -> DataFrame:
    """Run the batch job for one hour on top of the existing totals.

    Returns the newly added totals and all breaches in the table, the latter with type quota_breach.
    """
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_dir(spark, "hourly-job")
    tables = ServingTables.at(spark, work_dir)
    tables.user_metadata.append_once(data.users(), "seed")
    imported_totals = data.hourly_metrics()
    hours = [parse_hour(moment)]
    tables.bytes_hourly.append_once(imported_totals, "import")

    existing_totals = imported_totals.filter(in_hours(hours))
    hourly.run(
        hours,
        data.archive(),
        tables,
        Archive(spark, f"{work_dir}/historical"),
        carried=existing_totals,
    )

    new_totals = tables.bytes_hourly.read_hours(hours).exceptAll(existing_totals)
    breaches = _breaches_to_metrics(tables.user_quota_limit.read(), "quota_breach")
    return new_totals.unionByName(breaches, allowMissingColumns=True)


HOURLY_BATCH_JOB_SQL = f"""
WITH {ARCHIVED_CTE}, {STORED_CTE},
chosen AS (SELECT * FROM archived WHERE year = 2024 AND month = 12 AND day = 31 AND hour = 19),
added AS ({build_batch_totals_sql("chosen")}),
whole AS (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM added)
SELECT *, NULL::BIGINT AS quota FROM added
UNION ALL
SELECT "timestamp", email, usage, 'quota_breach', quota FROM ({build_quota_breaches_sql("whole")})"""


def historical_copy(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[str] = (
        "2024-12-31T23:00:00Z",
        "2025-01-01T00:30:00Z",
        "2025-01-01T01:10:00+02:00",
    ),
) -> DataFrame:
    """Copy hourly partitions to a historical archive, one run per timestamp, and read it back."""
    archive = Dataset(spark, data_dir).archive()
    historical = Archive(
        spark, f"{create_scratch_dir(spark, 'historical-copy')}/historical"
    )
    for moment in moments:
        hourly.copy_hours([moment], archive, historical)
    return historical.read()


HISTORICAL_COPY_SQL = f"""
WITH {ARCHIVED_CTE}
SELECT * FROM archived
WHERE year = 2024 AND month = 12 AND day = 31 AND hour = 23
   OR year = 2025 AND month = 1 AND day = 1 AND hour = 0"""


def hourly_backfill_job(
    spark: SparkSession, data_dir: str, stop_at: datetime = utc_datetime(2024, 12, 30)
) -> DataFrame:
    """Backfill and return all hourly totals, stopping at ``stop_at`` and then resuming."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_dir(spark, "backfill")
    archive = data.archive()
    totals = ParquetTable(spark, f"{work_dir}/bytes_hourly", schemas.METRIC)
    progress = ParquetTable(
        spark, f"{work_dir}/progress", backfill.COMPLETED_HOUR_SCHEMA
    )
    backfill.run(archive, data.users(), totals, progress, end=stop_at)
    backfill.run(archive, data.users(), totals, progress)
    return totals.read()


HOURLY_BACKFILL_JOB_SQL = f"WITH {ARCHIVED_CTE} {build_batch_totals_sql('archived')}"


def late_data_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's hourly totals, apply the topic as late data, and return the changes."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_dir(spark, "correction")
    archive = data.archive_copy(refile=True)
    totals = ParquetTable(spark, f"{work_dir}/bytes_hourly", schemas.METRIC)
    totals.replace_hours(hourly_totals(data.messages(), data.users()), archive.hours())
    return correction.run(data.records(), "topic", archive, data.users(), totals)


LATE_DATA_CORRECTION_SQL = f"""
WITH {ARCHIVED_CTE}, {PARSED_CTE},
together AS (SELECT * FROM archived UNION ALL BY NAME SELECT * FROM parsed),
earlier AS ({build_batch_totals_sql("archived")}),
later AS ({build_batch_totals_sql("together")})
SELECT later.*, earlier.value AS old_value,
       CASE WHEN earlier.type IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM later LEFT JOIN earlier ON later."timestamp" = earlier."timestamp"
     AND later.type = earlier.type AND later.id IS NOT DISTINCT FROM earlier.id
WHERE earlier.type IS NULL OR later.value IS DISTINCT FROM earlier.value"""


def late_hours_catch_up(
    spark: SparkSession, data_dir: str, stop_at: datetime = utc_datetime(2025, 1, 7)
) -> DataFrame:
    """Archive the topic in two runs, each followed by the batch job for all stale hours.

    Returns the hours processed by the second run: new hours and those with late-arriving messages.
    """
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_dir(spark, "catch-up")
    archive = Archive(spark, f"{work_dir}/archive")
    historical = Archive(spark, f"{work_dir}/historical")
    tables = ServingTables.at(spark, work_dir)
    tables.user_metadata.append_once(data.users(), "seed")
    for records in topic.replay(
        topic.split(data.records(), [stop_at]), f"{work_dir}/inbox"
    ):
        await_queries(
            speed_layer.start_archive_stream(records, archive, f"{work_dir}/checkpoint")
        )
        stale_hours = catch_up.run(archive, tables, historical)
    return stale_hours


LATE_HOURS_CATCH_UP_SQL = f"""
WITH {PARSED_CTE}
SELECT date_trunc('hour', "timestamp") AS "timestamp", count(*) AS messages,
       count(*) FILTER (arrived_at < TIMESTAMP '2025-01-07') AS processed_before
FROM parsed WHERE "timestamp" IS NOT NULL GROUP BY ALL HAVING messages > processed_before"""


def lambda_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision the tables, stream the topic, process all archived hours and return the results."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_dir(spark, "end-to-end")
    tables = ServingTables.at(spark, work_dir)
    archive = Archive(spark, f"{work_dir}/archive")

    provision.run(tables, data.users())
    speed_layer.run(
        data.record_stream(), tables.bytes, archive, f"{work_dir}/checkpoints"
    )
    hourly.run(
        archive.hours(), archive, tables, Archive(spark, f"{work_dir}/historical")
    )
    speed_totals = _with_table_label("bytes", tables.bytes.read())
    return speed_totals.unionByName(
        _read_batch_results(tables), allowMissingColumns=True
    )


LAMBDA_END_TO_END_SQL = f"""
WITH {PARSED_CTE}, totals AS ({build_batch_totals_sql("parsed")})
SELECT 'bytes' AS result_table, *, NULL::BIGINT AS quota FROM ({build_speed_totals_sql("parsed", 5)})
WHERE "timestamp" + INTERVAL 315 SECOND <= (SELECT max("timestamp") FROM parsed)
UNION ALL
SELECT 'bytes_hourly', *, NULL FROM totals
UNION ALL
SELECT 'user_quota_limit', "timestamp", email, usage, NULL, quota FROM ({build_quota_breaches_sql("totals")})"""


def serving_history_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing totals, run the batch job, and return the totals and quota breaches."""
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_dir(spark, "takeover")
    tables = ServingTables.at(spark, work_dir)
    historical = Archive(spark, f"{work_dir}/historical")
    takeover.run(
        data.hourly_metrics(), data.users(), data.archive(), tables, historical
    )
    return _read_batch_results(tables)


SERVING_HISTORY_TAKEOVER_SQL = f"""
WITH {ARCHIVED_CTE}, {STORED_CTE},
totals AS (
    {build_batch_totals_sql("archived")}
    UNION ALL BY NAME
    SELECT * FROM stored ANTI JOIN archived
        ON date_trunc('hour', stored."timestamp") = date_trunc('hour', archived."timestamp")
)
SELECT 'bytes_hourly' AS result_table, *, NULL::BIGINT AS quota FROM totals
UNION ALL
SELECT 'user_quota_limit', "timestamp", email, usage, NULL, quota FROM ({build_quota_breaches_sql("totals")})"""


def _read_batch_results(tables: ServingTables) -> DataFrame:
    totals = _with_table_label("bytes_hourly", tables.bytes_hourly.read())
    breaches = _with_table_label(
        "user_quota_limit", _breaches_to_metrics(tables.user_quota_limit.read(), None)
    )
    return totals.unionByName(breaches, allowMissingColumns=True)


def _with_table_label(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(name).alias("result_table"), "*")


def _breaches_to_metrics(breaches: DataFrame, metric_type: str | None) -> DataFrame:
    """Convert quota breaches to the metric schema, keeping the ``quota`` column."""
    renamed = breaches.withColumnsRenamed({"email": "id", "usage": "value"})
    return renamed.withColumn("type", F.lit(metric_type).cast("string"))
