"""Migrate the users, hourly history and archive of an existing deployment."""

from itertools import batched

from pyspark.sql import DataFrame

from cellmeter.functions.times import collect_distinct_hours
from cellmeter.jobs import export, hourly, provision
from cellmeter.sources.archive import Archive, EventTimeArchive
from cellmeter.sources.serving import ServingTables


def run(
    history: DataFrame,
    users: DataFrame,
    archive: Archive,
    tables: ServingTables,
    historical_archive: Archive,
    hours_per_step: int = 744,
) -> None:
    """Import the history, backfill every archived hour, and check all quotas.

    Imported totals are overwritten for any hour that has messages, regardless of which partitions
    store those messages. The job is idempotent: a rerun leaves all tables unchanged.
    """
    provision.run(tables, users)
    export.run([("history", history)], tables)
    event_time_archive = EventTimeArchive(archive)
    for hours in batched(collect_distinct_hours(archive.read()), hours_per_step):
        hourly.run(
            hours, event_time_archive, tables, historical_archive, check_history=False
        )
    hourly.check_quotas(tables, tables.user_metadata.read())
