"""Roll up expired messages into daily totals per device and delete them from the archive."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.functions.times import utc_date
from cellmeter.operators.skew import skew_aware_join
from cellmeter.sources.archive import Archive
from cellmeter.sources.partitioned import Partition
from cellmeter.sources.tables import ParquetTable

DEVICE_DAY_SCHEMA = schemas.schema(
    day=schemas.DATE, id=schemas.TEXT, messages=schemas.LONG, bytes=schemas.LONG
)
_SUM_COLUMNS = ("messages", "bytes")


class RollupStore:
    """Daily rollups of expired messages, with a manifest of their source files.

    Files are claimed (recorded in the manifest) before aggregation, and each claim is aggregated
    exactly once. A run can safely stop anywhere, and the next run adds late data for expired days.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._totals = ParquetTable(spark, f"{path}/totals", DEVICE_DAY_SCHEMA)
        self._claims = ParquetTable(
            spark, f"{path}/files", schemas.schema(file=schemas.TEXT)
        )

    def read(self) -> DataFrame:
        return _aggregate_device_days(self._totals.read())

    def claim(self, archive_df: DataFrame) -> None:
        """Record the source files that are not yet in the manifest."""
        files = _with_relative_file_path(archive_df).select("file").distinct()
        unclaimed_files = files.join(self._claimed(), "file", "left_anti")
        if not unclaimed_files.isEmpty():
            self._claims.append_once(
                unclaimed_files, f"claim-{len(self._claims.appended())}"
            )

    def absorb(self, archive_df: DataFrame) -> None:
        """Aggregate the messages of each pending claim and append them to the rollups."""
        for claim_id in set(self._claims.appended()) - set(self._totals.appended()):
            claimed_files = self._claims.read_deliveries([claim_id]).select("file")
            usage = skew_aware_join(
                _get_usage_by_file(archive_df),
                claimed_files,
                "file",
                "left_semi",
                _SUM_COLUMNS,
            )
            self._totals.append_once(_aggregate_device_days(usage), claim_id)

    def unclaimed(self, archive_df: DataFrame) -> DataFrame:
        """Return the messages from files that are not in the manifest."""
        return skew_aware_join(
            _with_relative_file_path(archive_df), self._claimed(), "file", "left_anti"
        )

    def not_absorbed(self, archive_df: DataFrame) -> DataFrame:
        """Return daily totals for the files that are not in the manifest."""
        usage = _get_usage_by_file(archive_df)
        return _aggregate_device_days(
            skew_aware_join(usage, self._claimed(), "file", "left_anti", _SUM_COLUMNS)
        )

    def _claimed(self) -> DataFrame:
        return self._claims.read_deliveries(self._claims.appended()).select("file")


def run(archive: Archive, rollup_store: RollupStore, cutoff_date: date) -> None:
    """Roll up the UTC days before ``cutoff_date``, then delete them from the archive.

    Later days and messages with a null timestamp are neither read nor modified. The archive records
    the cutoff so that no job recomputes an expired hour from late-arriving messages alone.
    """
    resume_expiry(archive, rollup_store)
    if expired_partitions := _list_expired_partitions(archive, cutoff_date):
        rollup_store.claim(archive.read(expired_partitions))
        archive.begin_expiry(cutoff_date)
        resume_expiry(archive, rollup_store)


def resume_expiry(archive: Archive, rollup_store: RollupStore) -> None:
    """Complete any in-progress expiry. Messages that arrived after it started stay archived."""
    archive.recover()
    if not archive.is_expiring():
        return
    if expired_partitions := _list_expired_partitions(archive, archive.horizon()):
        expired_messages = archive.read(expired_partitions)
        rollup_store.absorb(expired_messages)
        late_messages = rollup_store.unclaimed(expired_messages)
        if late_messages.isEmpty():
            archive.drop(expired_partitions)
        else:
            hour_partitions = archive.partitions_of(expired_messages)
            archive.rewrite(
                f"expiry-{uuid4().hex}", lambda: late_messages, covering=hour_partitions
            )
    archive.end_expiry()


def compute_usage_by_tier(archive: Archive, rollup_store: RollupStore) -> DataFrame:
    """Return daily totals per device from both stores, with ``tier`` set to summary or raw."""
    usage = rollup_store.read().withColumn("tier", F.lit("summary"))
    if archive.partitions(depth=1):
        raw_usage = rollup_store.not_absorbed(archive.read())
        usage = usage.unionByName(raw_usage.withColumn("tier", F.lit("raw")))
    return usage.select("day", "id", "tier", "messages", "bytes")


def _aggregate_device_days(usage: DataFrame) -> DataFrame:
    return usage.groupBy("day", "id").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _list_expired_partitions(archive: Archive, cutoff_date: date) -> list[Partition]:
    # The horizon must never move back, or already counted late messages would outlive their journal.
    effective_cutoff = max(cutoff_date, archive.horizon())
    return [
        day
        for day in archive.partitions(depth=3)
        if None not in day and date(*day) < effective_cutoff
    ]


def _get_usage_by_file(archive_df: DataFrame) -> DataFrame:
    message_count = F.lit(1).alias("messages")
    return _with_relative_file_path(archive_df).select(
        "file", utc_date().alias("day"), "id", message_count, "bytes"
    )


def _with_relative_file_path(archive_df: DataFrame) -> DataFrame:
    """Add ``file``, the source path relative to the archive root, so the archive can be moved."""
    return archive_df.withColumn(
        "file", F.substring_index("_metadata.file_path", "/", -5)
    )
