"""Publish k-anonymous usage aggregates for external partners."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import DAY, HOUR, time_bucket, time_bucket_start
from cellmeter.operators.skew import skew_aware_join
from cellmeter.sources.scratch import materialize
from cellmeter.sources.tables import overwrite_table

# (time bucket in seconds, retained dimensions) for each level, from finest to coarsest.
_GENERALIZATION_LEVELS = (
    (HOUR, ("antenna_id", "app")),
    (DAY, ("antenna_id", "app")),
    (DAY, ("antenna_id",)),
    (DAY, ()),
)


def run(messages: DataFrame, output_dir: str, min_devices: int = 5) -> DataFrame:
    """Overwrite the ``release`` table under ``output_dir`` and return it.

    Each level publishes groups with at least ``min_devices`` devices and rolls the rest up to the
    next. Messages left after the last level are suppressed and counted in the ``withheld`` table.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("messages", "bytes")]
    remaining = messages.filter(all_not_null("id", "timestamp")).withColumn(
        "messages", F.lit(1)
    )
    level_dfs = []
    for level, (bucket_seconds, dimensions) in enumerate(_GENERALIZATION_LEVELS):
        device_totals = materialize(
            remaining.groupBy(_build_group_key(bucket_seconds, dimensions), "id").agg(
                *sum_exprs
            )
        )
        groups = device_totals.groupBy("group").agg(
            F.count("*").alias("devices"), *sum_exprs
        )
        released = materialize(groups.filter(F.col("devices") >= min_devices))
        level_dfs.append(
            released.select(F.lit(level).alias("level"), "group.*", "*").drop("group")
        )
        unreleased = skew_aware_join(
            device_totals, released.select("group"), "group", "left_anti"
        )
        remaining = unreleased.select("group.*", "id", "messages", "bytes")

    release_df = reduce(DataFrame.union, level_dfs)
    if not release_df.filter(F.col("devices") < min_devices).isEmpty():
        raise RuntimeError(
            f"A group has fewer than {min_devices} devices; nothing is published"
        )
    overwrite_table(
        f"{output_dir}/withheld",
        remaining.select(F.zeroifnull(F.sum("messages")).alias("messages")),
    )
    return overwrite_table(f"{output_dir}/release", release_df)


def _build_group_key(bucket_seconds: int, dimensions: tuple[str, ...]) -> Column:
    bucket_start = time_bucket_start(
        time_bucket("timestamp", bucket_seconds), bucket_seconds
    ).alias("timestamp")
    dimension_cols = (
        F.when(F.lit(name in dimensions), F.col(name)).alias(name)
        for name in ("antenna_id", "app")
    )
    return F.struct(bucket_start, *dimension_cols).alias("group")
