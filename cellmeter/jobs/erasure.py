"""Erase the archived messages of the given devices, e.g. those whose registration was deleted."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.metrics import merge_totals_by_key
from cellmeter.operators.skew import skew_aware_join
from cellmeter.sources.archive import PARTITION_COLUMNS, Archive
from cellmeter.sources.partitioned import as_they_lie
from cellmeter.sources.scratch import checkpoint, materialize


def run(archive: Archive, devices: DataFrame) -> DataFrame:
    """Rewrite the affected partitions without the ids in ``devices``, then verify the erasure.

    Returns rows_before, rows_erased, rows_after and bytes_after for every hourly partition. The
    last two are read back from the archive.
    """
    archive.recover()
    ids_to_erase = materialize(
        devices.select("id").distinct().withColumn("doomed", F.lit(True))
    )
    counts_before = _compute_erasure_counts(archive.read(), ids_to_erase)
    affected_partitions = archive.partitions_of(
        counts_before.filter(F.col("doomed_rows") > 0)
    )
    if affected_partitions:
        archive.rewrite(
            f"erasure-{uuid4().hex}",
            lambda: skew_aware_join(
                archive.read(affected_partitions), ids_to_erase, "id", "left_anti"
            ),
            arrange=as_they_lie,
            covering=affected_partitions,
        )

    # Only the rewritten partitions need to be rescanned.
    counts_after = _compute_erasure_counts(
        archive.read(affected_partitions), ids_to_erase
    ).union(counts_before.filter(F.col("doomed_rows") == 0))
    if not counts_after.filter(F.col("doomed_rows") > 0).isEmpty():
        raise RuntimeError(f"Messages to erase remain in {archive.path}")
    report_before = counts_before.select(
        *PARTITION_COLUMNS,
        F.col("rows").alias("rows_before"),
        F.col("doomed_rows").alias("rows_erased"),
    )
    report_after = counts_after.select(
        *PARTITION_COLUMNS,
        F.col("rows").alias("rows_after"),
        F.col("bytes").alias("bytes_after"),
    )
    return merge_totals_by_key(PARTITION_COLUMNS, report_before, report_after)


def _compute_erasure_counts(
    archive_df: DataFrame, ids_to_erase: DataFrame
) -> DataFrame:
    messages = archive_df.select(
        *PARTITION_COLUMNS, "id", "bytes", F.lit(1).alias("rows")
    )
    return checkpoint(
        skew_aware_join(
            messages,
            ids_to_erase,
            "id",
            "left",
            summable=["rows", "bytes"],
            partial_sums=True,
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(F.col("doomed"), F.col("rows")).otherwise(0)).alias(
                "doomed_rows"
            ),
            F.sum("bytes").alias("bytes"),
        )
    )
