"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import utc_date
from cellmeter.session import settings
from cellmeter.sources.scratch import checkpoint

# 2^14 registers: about 16 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# By default, a task falls back to sort-based aggregation after 128 groups. These sketches
# are small enough to keep many more in memory.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def build_device_sketches(messages: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of device IDs per app and day."""
    # Hash first so that empty IDs are counted; the sketch ignores empty strings.
    device_sketch = F.hll_sketch_agg(F.xxhash64("id"), _HLL_BITS)
    return _checkpoint_sketches(
        messages.filter(all_not_null("id", "timestamp"))
        .groupBy("app", utc_date().alias("day"))
        .agg(device_sketch.alias("devices"))
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active devices per app from daily sketches."""
    is_window_end = F.col("day") == F.col("until")
    return (
        sketches.withColumn("until", F.explode(F.sequence("day", F.date_add("day", 6))))
        .groupBy("app", "until")
        .agg(
            F.max(F.when(is_window_end, F.hll_sketch_estimate("devices"))).alias(
                "daily_devices"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("weekly_devices"),
        )
        .filter(all_not_null("daily_devices"))
        .withColumnRenamed("until", "day")
    )


def estimate_message_size_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 message size in bytes per app, with the exact min and max."""
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = F.percentile_approx(
        "bytes", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return _checkpoint_sketches(
        messages.filter(all_not_null("bytes"))
        .groupBy("app")
        .agg(
            F.count("*").alias("messages"),
            F.min("bytes").alias("min_bytes"),
            F.max("bytes").alias("max_bytes"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the devices that send at least ``min_share`` of a day's messages.

    False positives are possible, but never below half of ``min_share``.
    """
    # The frequent-items sketch's error is at most 3.5 / max_tracked of the day's messages, here
    # under a quarter of `min_share`. A threshold midway between the two bounds satisfies both.
    max_tracked = int(16 / min_share)
    k = int(2 / min_share)
    top_devices = F.call_function(
        "approx_top_k", F.col("id"), F.lit(k), F.lit(max_tracked)
    )
    return (
        messages.filter(all_not_null("id", "timestamp"))
        .groupBy(utc_date().alias("day"))
        .agg(top_devices.alias("frequent"), F.count("*").alias("day_messages"))
        .select("day", F.inline("frequent").alias("id", "messages"), "day_messages")
        .filter(F.col("messages") >= 0.75 * min_share * F.col("day_messages"))
    )


def _checkpoint_sketches(sketches: DataFrame) -> DataFrame:
    with settings(sketches.sparkSession, _SKETCH_AGGREGATION_CONF):
        return checkpoint(sketches)
