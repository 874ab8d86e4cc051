"""Quota breach risk per customer and churn risk per device.

Both models train on historical snapshots whose labels were already known at the cut-off. To avoid
leakage, messages from the cut-off onward are used only for the reported outcome.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.analytics.billing import aggregate_customer_hourly_usage
from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import HOUR, time_bucket
from cellmeter.operators.metrics import aggregate_hourly_device_usage
from cellmeter.sources.scratch import checkpoint


@dataclass(frozen=True)
class TrainingConfig:
    """Time windows used to build the training set.

    A snapshot is taken for each of the last ``labelled_days`` whose outcome is known, so there are
    at most that many labelled rows per customer or device. Features cover the ``look_back_days``
    (at most 62) before each snapshot.
    """

    labelled_days: int
    look_back_days: int = 7

    def __post_init__(self):
        if self.labelled_days < 1 or not 1 <= self.look_back_days <= 62:
            raise ValueError(
                "labelled_days must be positive, and look_back_days 1 to 62"
            )


def breach_risk(
    messages: DataFrame,
    users: DataFrame,
    day: datetime,
    training: TrainingConfig = TrainingConfig(3),
) -> DataFrame:
    """Predict each known customer's ``risk`` of exceeding the hourly quota on ``day``, a UTC midnight.

    ``breached`` is the observed outcome, based on any messages available for that day so far.
    """
    hourly_usage = aggregate_customer_hourly_usage(messages, users).filter(
        all_not_null("quota")
    )
    usage = F.col("usage")
    quota = F.col("quota")
    look_back_days = training.look_back_days
    log_utilization = F.log(F.greatest(usage, F.lit(1)) / F.greatest(quota, F.lit(1)))
    avg_log_utilization = F.avg(
        F.when(
            _in_lookback_window(look_back_days), F.least(log_utilization, F.lit(3.0))
        )
    )
    features = {
        "hours_near_quota": _log_active_hours(look_back_days, usage > quota / 4),
        "hours_over_quota": _log_active_hours(look_back_days, usage > quota),
        "days_over_quota": _count_matching_days(look_back_days, usage > quota),
        "usual_fill": F.greatest(avg_log_utilization, F.lit(-8.0)),
        "recent_hours": _log_active_hours(2),
        "silence": _log_hours_since_active(look_back_days),
    }
    outcome = F.bool_or(_in_outcome_window(1) & (usage > quota))
    snapshot_offsets = range(1, 1 + training.labelled_days)
    scored = _fit_and_predict(
        _build_examples(
            hourly_usage, ["email", "quota"], day, snapshot_offsets, features, outcome
        ),
        features,
    )
    return scored.select("email", "quota", "risk", F.col("outcome").alias("breached"))


def predict_churn_risk(
    messages: DataFrame,
    cut_off: datetime,
    inactive_days: int = 4,
    training: TrainingConfig = TrainingConfig(2),
) -> DataFrame:
    """Predict the churn ``risk`` of each device active in the look-back window before ``cut_off``.

    ``cut_off`` is a UTC midnight. ``churned`` is true if the device has no messages in the
    ``inactive_days`` starting at ``cut_off``.
    """
    look_back_days = training.look_back_days
    features = {
        "silence": _log_hours_since_active(look_back_days),
        "active_days": _count_matching_days(look_back_days),
        "hours_of_last_day": _log_active_hours(1),
        "hours_of_three_days": _log_active_hours(3),
        "hours_of_look_back": _log_active_hours(look_back_days),
    }
    outcome = ~F.bool_or(_in_outcome_window(inactive_days))
    snapshot_offsets = range(inactive_days, inactive_days + training.labelled_days)
    examples = _build_examples(
        aggregate_hourly_device_usage(messages),
        ["id"],
        cut_off,
        snapshot_offsets,
        features,
        outcome,
    )
    scored = _fit_and_predict(examples.filter(F.col("active_days") > 0), features)
    return scored.select("id", "active_days", "risk", F.col("outcome").alias("churned"))


def _build_examples(
    hourly_usage: DataFrame,
    entity_keys: Sequence[str],
    cut_off: datetime,
    snapshot_offsets: Sequence[int],
    features: Mapping[str, Column],
    outcome: Column,
) -> DataFrame:
    """Compute each entity's features and outcome at the cut-off and ``snapshot_offsets`` days earlier.

    Both are aggregates over the entity's active hours, where ``age`` is 1 for the last hour before
    the snapshot and 0 or less from the snapshot onward.
    """
    age = (
        time_bucket(F.lit(cut_off), HOUR)
        - 24 * F.col("days_back")
        - time_bucket("timestamp", HOUR)
    )
    feature_cols = [feature.alias(name) for name, feature in features.items()]
    return (
        hourly_usage.withColumn("days_back", F.explode(F.lit([0, *snapshot_offsets])))
        .withColumn("age", age)
        .groupBy(*entity_keys, "days_back")
        .agg(
            *feature_cols,
            outcome.alias("outcome"),
            F.bool_or(F.col("age") > 0).alias("known")
        )
        .filter("known")
    )


def _fit_and_predict(examples: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Fit a logistic regression on the historical snapshots and add ``risk`` to the current one.

    If the training set has fewer than two classes, no model is fitted and the ranking falls back to
    the first feature, which must be non-negative.
    """
    feature_vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in features))
    )
    examples = checkpoint(examples).withColumn("features", feature_vector)
    training_set = examples.filter("days_back > 0").withColumn(
        "label", F.col("outcome").cast("double")
    )
    scoring_set = examples.filter("days_back = 0")
    if training_set.select("outcome").distinct().count() < 2:
        fallback_feature = F.col(next(iter(features)))
        return scoring_set.withColumn("risk", fallback_feature / (1 + fallback_feature))
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(training_set)
    return model.transform(scoring_set).withColumn(
        "risk", F.round(vector_to_array("probability")[1], 6)
    )


def _in_lookback_window(days: int) -> Column:
    return F.col("age").between(1, 24 * days)


def _in_outcome_window(days: int) -> Column:
    return F.col("age").between(1 - 24 * days, 0)


def _log_active_hours(days: int, condition: Column | bool = True) -> Column:
    return F.log1p(F.count_if(_in_lookback_window(days) & condition))


def _count_matching_days(
    look_back_days: int, condition: Column | bool = True
) -> Column:
    """Count the distinct days in the look-back window that match ``condition``, using a bitmask."""
    day_bit = F.pow(2, F.floor((F.col("age") - 1) / 24)).cast("bigint")
    return F.bit_count(
        F.bit_or(
            F.when(_in_lookback_window(look_back_days) & condition, day_bit).otherwise(
                0
            )
        )
    )


def _log_hours_since_active(look_back_days: int) -> Column:
    hours_since_active = F.min(F.when(F.col("age") > 0, F.col("age")))
    return F.log(F.least(hours_since_active, F.lit(24 * look_back_days)))
