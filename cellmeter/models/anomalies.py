"""Daily anomaly scores per device, used to flag possible abuse or malfunction."""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.analytics.mobility import detect_handovers
from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import hour_of_day, utc_date
from cellmeter.sources.scratch import checkpoint

# Maps each daily device measure to its behaviour category.
MEASURES = {
    "messages": "volume",
    "bytes": "volume",
    "faulty_messages": "volume",
    "active_hours": "timing",
    "busiest_hour_messages": "timing",
    "night_messages": "timing",
    "apps": "apps",
    "antennas": "movement",
    "handovers": "movement",
}

_NIGHT_HOURS = (1, 4)
# Added to every variance so that a near-constant measure cannot dominate the score.
_VARIANCE_FLOOR = 0.05
_TRIM_FRACTION = 0.025


class _MultivariateGaussian(NamedTuple):
    """Mean and covariance of the log-transformed measures."""

    mean: np.ndarray
    covariance: np.ndarray

    def distance(self, deviations_col: str) -> Column:
        """Return the Mahalanobis distance for an array of deviations, scaled so about 1 is typical."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        whitened_exprs = [
            " + ".join(
                f"{coef:.17e} * {deviations_col}[{i}]" for i, coef in enumerate(row)
            )
            for row in whitening
        ]
        return F.sqrt(
            F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))
            / len(whitened_exprs)
        )


def compute_anomaly_scores(messages: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Return one row per device and UTC day with its measures and anomaly scores.

    ``fleet_score`` is the distance from the fleet-wide mean, which detects consistent outliers.
    ``own_score`` is the distance from the mean of the device's other inlier days, if it has any,
    which detects changes in behaviour. ``score`` is the greater of the two, ``is_anomaly`` is true
    if it exceeds ``threshold``, and ``reason`` is the category of the measure with the largest
    absolute z-score.
    """
    log_measures = F.array(*(F.log1p(name) for name in MEASURES))
    device_days = checkpoint(
        aggregate_daily_device_measures(messages).withColumn("logs", log_measures)
    )
    # Refit after trimming the most extreme days, which would otherwise inflate the covariance.
    initial_scores = _with_fleet_score(device_days, _fit_gaussian(device_days))
    (trim_threshold,) = initial_scores.select(
        F.percentile_approx("fleet_score", 1 - _TRIM_FRACTION)
    ).first()
    model = _fit_gaussian(
        initial_scores.filter(F.col("fleet_score") <= F.lit(trim_threshold))
    )
    is_inlier = F.col("fleet_score") <= threshold

    deviations = F.when(F.col("own_score") > F.col("fleet_score"), F.col("changes"))
    z_scores = F.zip_with(
        deviations.otherwise(F.col("offsets")),
        F.lit(np.sqrt(np.diag(model.covariance)).tolist()),
        lambda deviation, stddev: F.abs(deviation) / stddev,
    )
    max_position = F.array_position(z_scores, F.array_max(z_scores)).cast("int")
    return (
        _with_fleet_score(device_days, model)
        .withColumn("changes", _deviation_from_baseline(is_inlier))
        .withColumn("own_score", model.distance("changes"))
        .withColumn("score", F.greatest("fleet_score", "own_score"))
        .select(
            "id",
            "day",
            "score",
            (F.col("score") > threshold).alias("is_anomaly"),
            F.element_at(F.lit(list(MEASURES.values())), max_position).alias("reason"),
            "fleet_score",
            "own_score",
            *MEASURES,
        )
    )


def aggregate_daily_device_measures(messages: DataFrame) -> DataFrame:
    """Aggregate :data:`MEASURES` per device and day. Messages without positive bytes are faulty."""
    valid_messages = messages.filter(all_not_null("id", "timestamp")).withColumn(
        "day", utc_date()
    )
    bytes_sent = F.greatest("bytes", F.lit(0))

    def value_in_hours(column: str, first_hour: int = 0, last_hour: int = 23) -> Column:
        return F.when(
            F.col("hour").between(first_hour, last_hour), F.col(column)
        ).otherwise(0)

    # Grouping sets aggregate each day by hour, by app and by antenna in a single scan. Each row has
    # nulls for the other two dimensions.
    dimensions = ["hour", "app", "antenna_id"]
    daily_usage = (
        valid_messages.withColumn("hour", hour_of_day())
        .groupingSets(
            [["id", "day", dim] for dim in dimensions], "id", "day", *dimensions
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum(bytes_sent).alias("bytes"),
            F.count_if(bytes_sent == 0).alias("faulty"),
        )
        .groupBy("id", "day")
        .agg(
            F.sum(value_in_hours("messages")).alias("messages"),
            F.sum(value_in_hours("bytes")).alias("bytes"),
            F.sum(value_in_hours("faulty")).alias("faulty_messages"),
            F.count("hour").alias("active_hours"),
            F.max(value_in_hours("messages")).alias("busiest_hour_messages"),
            F.sum(value_in_hours("messages", *_NIGHT_HOURS)).alias("night_messages"),
            F.count("app").alias("apps"),
            F.count("antenna_id").alias("antennas"),
        )
    )
    grouped_handovers = detect_handovers(messages).groupBy(
        "id", utc_date().alias("day")
    )
    handover_counts = grouped_handovers.agg(F.count("*").alias("handovers"))
    return daily_usage.join(handover_counts, ["id", "day"], "left").fillna(
        0, ["handovers"]
    )


def _deviation_from_baseline(is_inlier: Column) -> Column:
    """Return each log measure's deviation from the device's leave-one-out mean over inlier days.

    Outlier days are excluded from the baseline, as they would make the other days look anomalous.
    """

    def leave_one_out_sum(value: Column) -> Column:
        inlier_value = F.when(is_inlier, value).otherwise(0.0)
        return F.sum(inlier_value).over(Window.partitionBy("id")) - inlier_value

    n_baseline_days = leave_one_out_sum(F.lit(1.0))
    log_measures = [F.col("logs")[i] for i in range(len(MEASURES))]
    return F.array(
        *(
            value - F.try_divide(leave_one_out_sum(value), n_baseline_days)
            for value in log_measures
        )
    )


def _fit_gaussian(device_days: DataFrame) -> _MultivariateGaussian:
    n_measures = len(MEASURES)
    pairs = list(combinations_with_replacement(range(n_measures), 2))
    moments = device_days.selectExpr(
        *(f"avg(logs[{i}])" for i in range(n_measures)),
        *(f"avg(logs[{i}] * logs[{j}])" for i, j in pairs),
    ).first()
    values = np.array([moment or 0.0 for moment in moments])
    mean = values[:n_measures]
    second_moments = np.zeros((n_measures, n_measures))
    for (i, j), mean_product in zip(pairs, values[n_measures:]):
        second_moments[i, j] = second_moments[j, i] = mean_product
    return _MultivariateGaussian(
        mean,
        second_moments - np.outer(mean, mean) + _VARIANCE_FLOOR * np.eye(n_measures),
    )


def _with_fleet_score(
    device_days: DataFrame, model: _MultivariateGaussian
) -> DataFrame:
    deviations = F.zip_with(
        "logs", F.lit(model.mean.tolist()), lambda value, mean: value - mean
    )
    return device_days.withColumn("offsets", deviations).withColumn(
        "fleet_score", model.distance("offsets")
    )
