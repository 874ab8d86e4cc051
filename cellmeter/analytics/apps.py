"""App traffic share and co-usage reports."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.predicates import has_traffic, all_not_null
from cellmeter.functions.times import utc_date
from cellmeter.operators.ordered import magnitude_bucket, with_running_aggregate
from cellmeter.operators.skew import skew_aware_join
from cellmeter.sources.scratch import checkpoint, materialize


def compute_share_trend(messages: DataFrame) -> DataFrame:
    """Compute each app's daily traffic share, rank and day-over-day growth ratio.

    App labels are free-form, so a day may have too many distinct values to sort in one task.
    """
    previous_day_window = (
        Window.partitionBy("app").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    daily_usage = materialize(
        messages.filter(has_traffic("timestamp"))
        .groupBy(utc_date().alias("day"), "app")
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn("growth", F.col("bytes") / F.sum("bytes").over(previous_day_window))
    )
    ranked = skew_aware_join(
        daily_usage, _compute_share_and_rank(daily_usage), ["day", "bytes"]
    )
    return ranked.select("day", "app", "bytes", "share", "rank", "growth")


def _compute_share_and_rank(daily_usage: DataFrame) -> DataFrame:
    """Compute the ``share`` and ``rank`` of each distinct ``bytes`` value within its ``day``."""
    ranked = with_running_aggregate(
        daily_usage.groupBy("day", "bytes").agg(F.count("*").alias("tied")),
        "last_rank",
        F.sum,
        F.col("tied"),
        by=["day"],
        chunk=-magnitude_bucket(F.col("bytes")),
        order=[F.desc("bytes")],
    )
    totals = daily_usage.groupBy("day").agg(F.sum("bytes").alias("total"))
    return skew_aware_join(ranked, totals, "day", keys_from=daily_usage).select(
        "day",
        "bytes",
        (F.col("bytes") / F.col("total")).alias("share"),
        (F.col("last_rank") - F.col("tied") + 1).cast("int").alias("rank"),
    )


def find_frequent_app_sets(
    messages: DataFrame, min_support_pct: int = 2, min_devices: int = 5
) -> DataFrame:
    """Find sets of two or more apps used by at least ``min_support_pct`` percent of devices."""
    device_apps = checkpoint(
        messages.filter(all_not_null("id", "app")).select("id", "app").distinct()
    )
    total_devices = device_apps.select("id").distinct().count()
    min_count = max(min_devices, -(-total_devices * min_support_pct // 100))

    # Infrequent apps cannot be in a frequent itemset. Pruning them also bounds the basket size.
    frequent_apps = materialize(
        device_apps.groupBy("app")
        .count()
        .filter(F.col("count") >= min_count)
        .select("app")
    )
    frequent_usage = skew_aware_join(device_apps, frequent_apps, "app", "left_semi")
    baskets = checkpoint(
        frequent_usage.groupBy("id").agg(F.collect_list("app").alias("items"))
    )
    # FPGrowth uses ceil(minSupport * count), so subtracting 0.5 yields exactly min_count.
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    num_partitions = messages.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(F.size("items") >= 2).select(
        F.sort_array("items").alias("apps"),
        F.size("items").alias("size"),
        F.col("freq").alias("devices"),
        (F.col("freq") / total_devices).alias("support"),
    )
