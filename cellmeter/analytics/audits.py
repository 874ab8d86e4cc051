"""Data quality and reconciliation checks that explain discrepancies in usage totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import HOUR, hour_start, time_bucket, time_bucket_start
from cellmeter.operators.skew import skew_aware_join
from cellmeter.operators.users import count_registrations
from cellmeter.schemas import ANTENNA_TOTAL, APP_TOTAL, MAIL_TOTAL
from cellmeter.sources.scratch import checkpoint

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_metadata_issues(users: DataFrame) -> DataFrame:
    """Find ids and emails whose rows inflate usage, duplicate breaches or bypass quota checks."""
    device_checks = {
        "repeated_id": F.count("*") > 1,
        "missing_email": F.bool_or(F.col("email").isNull()),
        "unusable_quota": F.bool_or(F.coalesce("quota", F.lit(0)) <= 0),
    }
    email_checks = {
        "shared_email": F.min("id") != F.max("id"),
        "quota_conflict": F.min("quota") != F.max("quota"),
        "missing_id": F.bool_or(F.col("id").isNull()),
    }
    return _find_column_issues(users, "id", device_checks).unionByName(
        _find_column_issues(users, "email", email_checks)
    )


def _find_column_issues(
    users: DataFrame, key_column: str, checks: Mapping[str, Column]
) -> DataFrame:
    issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    return (
        users.filter(all_not_null(key_column))
        .groupBy(F.col(key_column).alias("subject"))
        .agg(issues.alias("issues"), F.count("*").alias("row_count"))
        .select(F.explode("issues").alias("issue"), "subject", "row_count")
    )


def find_unregistered_devices(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize the usage of unregistered ids, which are excluded from all hourly totals.

    ``near_match`` flags ids that match a registered id after trimming and ASCII lowercasing.
    """
    normalized_id = F.translate(F.trim("id"), _UPPER_CASE, _UPPER_CASE.lower())
    # Union and aggregate instead of joining, since a join could broadcast the entire users table.
    message_rows = messages.select(
        "id", "bytes", "timestamp", F.lit(False).alias("registered")
    )
    registered_ids = users.filter(all_not_null("id")).select(
        "id", F.lit(True).alias("registered")
    )
    return (
        message_rows.unionByName(registered_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count_if(~F.col("registered")).alias("messages"),
            F.sum("bytes").alias("bytes"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.bool_or("registered").alias("registered"),
        )
        .withColumn(
            "near_match",
            F.count_if("registered").over(Window.partitionBy(normalized_id)) > 0,
        )
        .filter(~F.col("registered"))
        .drop("registered")
    )


def layer_differences(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Break down the difference between speed and batch layer totals per antenna and hour.

    The speed layer counts every message once. The batch layer excludes ``unregistered_bytes``
    and adds ``multiplied_bytes`` for devices that are registered more than once.
    """
    usage = messages.filter(all_not_null("timestamp", "bytes")).select(
        "id", hour_start().alias("timestamp"), "antenna_id", "bytes"
    )
    bytes_used = F.col("bytes")
    copies = F.coalesce("copies", F.lit(0))
    registrations = count_registrations(users)
    return (
        skew_aware_join(
            usage, registrations, "id", "left", summable=["bytes"], partial_sums=True
        )
        .groupBy("timestamp", "antenna_id")
        .agg(
            F.sum(bytes_used).alias("speed_bytes"),
            F.sum(bytes_used * copies).alias("batch_bytes"),
            F.sum(F.when(copies == 0, bytes_used).otherwise(0)).alias(
                "unregistered_bytes"
            ),
            F.sum(bytes_used * F.greatest(copies - 1, F.lit(0))).alias(
                "multiplied_bytes"
            ),
        )
    )


def reconcile_hourly_metrics(metrics: DataFrame) -> DataFrame:
    """Check that the antenna, app and email totals match for every hour in the stored range.

    ``status`` is missing (no rows), incomplete (a metric has no value), unbalanced or balanced.
    """
    total_columns = {
        "antenna_total": ANTENNA_TOTAL,
        "app_total": APP_TOTAL,
        "mail_total": MAIL_TOTAL,
    }
    sum_exprs = [
        F.sum(F.when(F.col("type") == metric, F.col("value"))).alias(name)
        for name, metric in total_columns.items()
    ]
    by_hour = metrics.groupBy(time_bucket("timestamp", HOUR).alias("hour"))
    stored_totals = checkpoint(by_hour.agg(*sum_exprs, F.count("*").alias("row_count")))
    start, end = stored_totals.select(F.min("hour"), F.max("hour") + 1).first()
    hour_spine = metrics.sparkSession.range(start or 0, end or 0).toDF("hour")
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(~all_not_null(*total_columns), "incomplete")
        .when(F.least(*total_columns) != F.greatest(*total_columns), "unbalanced")
        .otherwise("balanced")
    )
    timestamp = time_bucket_start(F.col("hour"), HOUR).alias("timestamp")
    return (
        hour_spine.join(stored_totals, "hour", "left")
        .fillna({"row_count": 0})
        .select(timestamp, *total_columns, "row_count", status.alias("status"))
    )
