"""Day-ahead forecast of each antenna's hourly load."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.analytics.antennas import compute_hourly_load
from cellmeter.functions.times import (
    DAY,
    HOUR,
    hour_of_day,
    time_bucket,
    time_bucket_start,
)
from cellmeter.sources.scratch import checkpoint


def forecast_load(
    messages: DataFrame, day: datetime, memory_days: int = 28
) -> DataFrame:
    """Return ``forecast_bytes`` and ``actual_bytes`` for the 24 hours from ``day``, a UTC midnight.

    The model is fitted only on messages before ``day``. Log load is the sum of the antenna's level,
    the network's daily seasonality and the antenna's deviation from that seasonality. The last term
    is shrunk according to how far the between-antenna variance exceeds day-to-day noise.

    All earlier days contribute, with a weight that decays to 0.5 at an age of ``memory_days``.
    """
    loads = checkpoint(compute_hourly_load(messages))
    profiles = checkpoint(
        _build_daily_profiles(loads.filter(F.col("timestamp") < day), day, memory_days)
    )
    seasonal_effect = F.col("mean") - F.col("level")
    sampling_variance = F.avg(F.col("variance") / F.col("days"))
    hourly_stats = profiles.groupBy("hour").agg(
        F.avg(seasonal_effect).alias("rhythm"),
        F.greatest(F.var_pop(seasonal_effect) - sampling_variance, F.lit(1e-9)).alias(
            "signal"
        ),
        F.avg("variance").alias("noise"),
    )
    shrinkage_factor = F.col("signal") / (
        F.col("signal") + F.col("noise") / F.col("days")
    )
    log_forecast = (
        F.col("level")
        + F.col("rhythm")
        + shrinkage_factor * (seasonal_effect - F.col("rhythm"))
    )
    return (
        profiles.join(F.broadcast(hourly_stats), "hour")
        .withColumn(
            "timestamp",
            time_bucket_start(time_bucket(F.lit(day), HOUR) + F.col("hour"), HOUR),
        )
        .join(loads, ["antenna_id", "timestamp"], "left")
        .select(
            "antenna_id",
            "timestamp",
            F.zeroifnull("bytes").alias("actual_bytes"),
            F.round(F.expm1(F.greatest(log_forecast, F.lit(0.0))), 3).alias(
                "forecast_bytes"
            ),
        )
    )


def _build_daily_profiles(
    history: DataFrame, day: datetime, memory_days: int
) -> DataFrame:
    """Compute the weighted mean and variance of the log load per antenna and hour of day.

    From an antenna's first day onward, its missing hours are zero-filled on every day for which the
    network has any data. ``days`` is the effective sample size of the weighted days.
    """
    with_age = history.withColumn(
        "age", time_bucket(F.lit(day), DAY) - time_bucket("timestamp", DAY)
    )
    weight = 1 / (1 + (F.col("age") / memory_days) ** 2)
    log_load = F.log1p("bytes")
    # This unpartitioned window only processes one row per day.
    age_window = Window.orderBy("age")
    cumulative_weights = (
        with_age.select("age")
        .distinct()
        .withColumn("total", F.sum(weight).over(age_window))
    )
    cumulative_weights = cumulative_weights.withColumn(
        "days", F.col("total") ** 2 / F.sum(weight**2).over(age_window)
    )
    antennas = (
        with_age.groupBy("antenna_id")
        .agg(F.max("age").alias("age"))
        .join(cumulative_weights, "age")
    )
    weighted_sums = with_age.groupBy("antenna_id", hour_of_day().alias("hour")).agg(
        F.sum(weight * log_load).alias("sum"),
        F.sum(weight * log_load * log_load).alias("squares"),
    )
    mean = F.col("sum") / F.col("total")
    sum_sq_dev = F.greatest(
        F.col("squares") / F.col("total") - mean**2, F.lit(0.0)
    ) * F.col("days")
    return (
        antennas.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(weighted_sums, ["antenna_id", "hour"], "left")
        .fillna(0, ["sum", "squares"])
        .withColumns(
            {
                "mean": mean,
                "variance": sum_sq_dev / F.greatest(F.col("days") - 1, F.lit(1)),
            }
        )
        .withColumn("level", F.avg("mean").over(Window.partitionBy("antenna_id")))
    )
