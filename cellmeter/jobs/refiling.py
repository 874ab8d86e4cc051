"""Move archived messages with wrong or incomplete partition values to their event-time partition."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.metrics import merge_totals_by_key
from cellmeter.sources.archive import (
    PARTITION_COLUMNS,
    Archive,
    is_in_wrong_partition,
    with_hour_partition,
)
from cellmeter.sources.scratch import checkpoint


def run(archive: Archive) -> DataFrame:
    """Rewrite the source and target partitions in a single commit, then verify the archive.

    Returns rows_before, moved_out, moved_in, rows_after and bytes_after for every partition that is
    non-empty before or after the rewrite. The last two are read back from the archive.
    """
    archive.recover()
    partition_key = F.struct(*PARTITION_COLUMNS)
    messages = with_hour_partition(archive.read().withColumn("origin", partition_key))
    source_target_counts = checkpoint(
        messages.groupBy("origin", partition_key.alias("target")).count()
    )
    move_counts = source_target_counts.filter(F.col("origin") != F.col("target"))
    affected_partitions = archive.partitions_of(
        move_counts.select("origin.*").union(move_counts.select("target.*"))
    )

    def validate_row_count(staged_df: DataFrame) -> None:
        if staged_df.count() != archive.read(affected_partitions).count():
            raise RuntimeError(f"Row counts differ; {archive.path} is left as it was")

    if affected_partitions:
        corrected_df = with_hour_partition(archive.read(affected_partitions))
        archive.rewrite(
            f"refiling-{uuid4().hex}",
            lambda: corrected_df,
            validate_row_count,
            covering=affected_partitions,
        )

    stats_after = checkpoint(
        archive.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("rows_after"),
            F.sum("bytes").alias("bytes_after"),
            F.bool_or(is_in_wrong_partition()).alias("misfiled"),
        )
    )
    if not stats_after.filter("misfiled").isEmpty():
        raise RuntimeError(f"Misfiled messages remain in {archive.path}")
    return merge_totals_by_key(
        PARTITION_COLUMNS,
        source_target_counts.select("origin.*", F.col("count").alias("rows_before")),
        move_counts.select("origin.*", F.col("count").alias("moved_out")),
        move_counts.select("target.*", F.col("count").alias("moved_in")),
        stats_after.drop("misfiled"),
    )
