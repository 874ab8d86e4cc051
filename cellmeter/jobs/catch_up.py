"""Find and process hours that the batch layer missed or that changed after processing.

The stream writes late messages to their event-time partition, which may already have been
processed. Each run writes the historical copy last, so an hour is up to date if its row count and
checksum match between that copy and the archive. No separate run state is needed.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.times import collect_distinct_hours
from cellmeter.jobs import hourly
from cellmeter.schemas import MESSAGE
from cellmeter.sources.archive import PARTITION_COLUMNS, Archive
from cellmeter.sources.scratch import checkpoint
from cellmeter.sources.serving import ServingTables


def run(
    archive: Archive,
    tables: ServingTables,
    historical: Archive,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Run the batch job for the stale hours in ``[start, end)``.

    Returns each stale hour with its current (``messages``) and previous (``processed_before``) row
    counts. Late messages for expired hours are added to the existing results, but those hours are
    not returned.
    """
    archived_hours = archive.hours(start, end)
    hours = archive.unexpired(archived_hours)
    if expired_hours := sorted(set(archived_hours) - set(hours)):
        hourly.add_late_messages(expired_hours, archive, tables, historical)

    archive_checksums = _compute_partition_checksums(
        archive.read_hours(hours), "messages", "checksum"
    )
    historical_checksums = _compute_partition_checksums(
        historical.read_hours(hours), "processed_before", "copied"
    )
    hour_start = F.make_timestamp(*PARTITION_COLUMNS, F.lit(0), F.lit(0), F.lit("UTC"))
    stale_partitions = checkpoint(
        archive_checksums.join(historical_checksums, PARTITION_COLUMNS, "full")
        .fillna(0)
        .filter("messages <> processed_before OR checksum <> copied")
        .withColumn("timestamp", hour_start)
    )
    hourly.run(
        collect_distinct_hours(stale_partitions),
        archive,
        tables,
        historical,
        check_history=False,
    )
    historical.drop(historical.partitions_of(stale_partitions.filter("messages = 0")))
    return stale_partitions.select("timestamp", "messages", "processed_before")


def _compute_partition_checksums(
    messages: DataFrame, *output_columns: str
) -> DataFrame:
    """Compute each partition's row count and checksum, independent of row order and file layout."""
    checksum = F.sum(F.xxhash64(*MESSAGE.names).cast("decimal(28)"))
    partition_stats = messages.groupBy(*PARTITION_COLUMNS).agg(F.count("*"), checksum)
    return partition_stats.toDF(*PARTITION_COLUMNS, *output_columns)
