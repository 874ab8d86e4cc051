"""Compact the small files that frequent appends leave in each hourly archive partition."""

import logging
from collections.abc import Sequence
from itertools import batched
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cellmeter.sources.archive import PARTITION_COLUMNS, Archive
from cellmeter.sources.partitioned import Partition
from cellmeter.sources.scratch import checkpoint

TARGET_FILE_BYTES = 128 * 2**20

log = logging.getLogger(__name__)


def run(
    archive: Archive, file_bytes: int = TARGET_FILE_BYTES, days_per_step: int = 31
) -> None:
    """Compact each partition to at most ``ceil(size / file_bytes)`` files, preserving all rows.

    Partitions already within this limit are not read. Row counts are validated before old files
    are replaced, and an interrupted replacement is completed by the next run.
    """
    archive.recover()
    for days in batched(archive.partitions(depth=3), days_per_step):
        pending = days
        while pending:
            pending = _compact_fragmented_partitions(archive, pending, file_bytes)


def compute_partition_stats(archive: Archive) -> DataFrame:
    """Count messages, bytes, distinct devices and data files per hourly partition."""
    file_counts = (
        archive.data_files()
        .groupBy(_folder())
        .agg(F.count("*").cast("int").alias("files"))
    )
    return (
        archive.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
            F.count_distinct("id").alias("devices"),
        )
        .select("*", _folder())
        .join(file_counts, "folder")
        .drop("folder")
    )


def _compact_fragmented_partitions(
    archive: Archive, partitions: Sequence[Partition], file_bytes: int
) -> list[Partition]:
    """Rewrite partitions with too many files and return those that still have more than one.

    Merged files compress better, so the returned partitions may need another pass.
    """
    fragmented = checkpoint(
        archive.data_files(partitions)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("files"), (F.sum("length") / file_bytes).alias("filled")
        )
        .filter(F.col("files") > F.ceil("filled"))
        .withColumn("wanted", F.greatest(F.floor("filled"), F.lit(1)))
    )
    hours = archive.partitions_of(fragmented)
    if not hours:
        return []

    def validate_row_counts(staged_df: DataFrame) -> None:
        # The partitions' files are listed again, so this also detects concurrent appends.
        if _collect_partition_row_counts(staged_df) != _collect_partition_row_counts(
            archive.read(hours)
        ):
            raise RuntimeError(f"Row counts differ; {archive.path} is left as it was")

    def repartition_by_file(staged_df: DataFrame) -> DataFrame:
        # Safe to broadcast: at most 25 rows per day in the batch.
        target_file_counts = F.broadcast(fragmented.select(_folder(), "wanted"))
        file_index = F.pmod(
            F.hash(F.spark_partition_id(), *staged_df.columns), F.col("wanted")
        )
        return (
            staged_df.select("*", _folder())
            .join(target_file_counts, "folder")
            .withColumn("file", file_index)
            .repartition(*PARTITION_COLUMNS, "file")
            .select(*staged_df.columns)
        )

    archive.rewrite(
        f"compaction-{uuid4().hex}",
        lambda: archive.read(hours),
        validate_row_counts,
        repartition_by_file,
    )
    log.info("%s: compacted %d hours", archive.path, len(hours))
    return archive.partitions_of(fragmented.filter(F.col("wanted") > 1))


def _collect_partition_row_counts(df: DataFrame) -> set[Row]:
    return set(df.groupBy(*PARTITION_COLUMNS).count().collect())


def _folder() -> Column:
    """Build a null-safe join key from the partition columns: structs treat null fields as equal."""
    return F.struct(*PARTITION_COLUMNS).alias("folder")
