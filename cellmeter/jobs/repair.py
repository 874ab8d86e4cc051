"""Deduplicate an hourly table to which the same hours were appended more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.skew import skew_aware_join
from cellmeter.schemas import METRIC, METRIC_KEY
from cellmeter.sources.scratch import materialize
from cellmeter.sources.tables import Table


def run(metrics: DataFrame, target_table: Table, conflicts_table: Table) -> DataFrame:
    """Write one row per hour, key and metric; return them with ``copies`` and ``versions`` counts.

    Write order is unknown, so the maximum value is kept, and all rows of a key with conflicting
    values are appended to ``conflicts_table`` for manual review. ``metrics`` may be read from
    ``target_table`` itself. The job is idempotent: a rerun leaves both tables unchanged.
    """
    deduplicated = materialize(
        metrics.groupBy(*METRIC_KEY).agg(
            F.max("value").alias("value"),
            F.count("*").alias("copies"),
            F.count_distinct("value").alias("versions"),
        )
    )
    conflicts = deduplicated.filter(F.col("versions") > 1)
    # Derive the batch id from a content hash so the same conflicts are never appended twice.
    (fingerprint,) = conflicts.select(
        F.hex(F.bit_xor(F.xxhash64(*deduplicated.columns)))
    ).first()
    if fingerprint is not None:
        join_key = F.to_json(F.struct(F.unix_micros("timestamp"), "id", "type")).alias(
            "key"
        )
        conflicting_keys = materialize(conflicts.select(join_key))
        conflicting_rows = skew_aware_join(
            metrics.select("*", join_key), conflicting_keys, "key", "left_semi"
        )
        conflicts_table.append_once(conflicting_rows, f"conflicts-{fingerprint}")
    target_table.replace_all(deduplicated)
    return deduplicated.select(*METRIC.names, "copies", "versions")
