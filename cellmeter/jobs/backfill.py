"""Resumable backfill of hourly totals from the archive."""

import logging
from datetime import datetime
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.functions.times import collect_distinct_hours
from cellmeter.operators.metrics import hourly_totals
from cellmeter.sources.archive import Archive, EventTimeArchive
from cellmeter.sources.tables import Table

COMPLETED_HOUR_SCHEMA = schemas.schema(timestamp=schemas.TIME)

log = logging.getLogger(__name__)


def run(
    archive: Archive,
    users: DataFrame,
    totals: Table,
    progress: Table,
    start: datetime | None = None,
    end: datetime | None = None,
    redo: bool = False,
    hours_per_step: int = 240,
) -> list[datetime]:
    """Backfill totals for the archived hours in ``[start, end)`` and return the hours processed.

    Hours are processed in batches to keep the cluster busy, and an interruption loses at most
    one batch. Completed hours are recorded in ``progress`` and skipped on later runs unless
    ``redo`` is set. Reprocessing an hour overwrites its rows.

    Messages are aggregated by event time, regardless of the partition they are stored in. Totals
    for expired hours are left unchanged.
    """
    archive = EventTimeArchive(archive)
    completed = set() if redo else set(collect_distinct_hours(progress.read()))
    pending = [
        hour
        for hour in archive.unexpired(archive.hours(start, end))
        if hour not in completed
    ]
    for hours in batched(pending, hours_per_step):
        totals.replace_hours(hourly_totals(archive.read_hours(hours), users), hours)
        hours_df = archive.spark.range(1).select(
            F.explode(F.lit(list(hours))).alias("timestamp")
        )
        progress.append_once(hours_df, uuid4().hex)
        log.info("Rebuilt the totals from %s to %s", hours[0], hours[-1])
    return pending
