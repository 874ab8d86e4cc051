"""Usage and quota reports per customer.

Customers are identified by email. As in the batch layer, a message counts once per registration
row of its device. A customer's quota is the minimum across their rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import HOUR, hour_start, time_bucket, utc_date
from cellmeter.operators.metrics import (
    scale_by_registration_count,
    aggregate_hourly_device_usage,
)
from cellmeter.operators.ordered import magnitude_bucket, with_running_aggregate
from cellmeter.operators.users import count_registrations, get_min_quotas
from cellmeter.schemas import MESSAGE
from cellmeter.sources.scratch import checkpoint, materialize


def aggregate_customer_hourly_usage(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``usage`` and ``quota`` per email and active hour.

    The result has at most one row per customer and hour, so per-customer windows stay small.
    """
    grouped_usage = _attribute_usage_to_customers(messages, users).groupBy(
        "email", "timestamp"
    )
    return grouped_usage.agg(F.sum("bytes").alias("usage")).join(
        get_min_quotas(users, "email"), "email"
    )


def _attribute_usage_to_customers(
    messages: DataFrame, users: DataFrame, *dimensions: str
) -> DataFrame:
    usage = aggregate_hourly_device_usage(
        messages.filter(all_not_null("bytes")), *dimensions
    )
    registrations = count_registrations(users.filter(all_not_null("email")), "email")
    return scale_by_registration_count(usage.join(registrations, "id"))


def _is_breach() -> Column:
    return F.col("usage") > F.col("quota")


def build_monthly_statements(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize total usage, peak hour and quota breaches per customer and UTC month."""
    peak_sort_key = F.struct(-F.col("usage"), "timestamp")
    excess = F.when(_is_breach(), F.col("usage") - F.col("quota")).otherwise(0)
    return (
        aggregate_customer_hourly_usage(messages, users)
        .groupBy("email", F.trunc(utc_date(), "month").alias("month"), "quota")
        .agg(
            F.sum("usage").alias("total_bytes"),
            F.count("*").alias("active_hours"),
            F.max("usage").alias("peak_usage"),
            F.min_by("timestamp", peak_sort_key).alias("peak_hour"),
            F.count_if(_is_breach()).alias("breach_hours"),
            F.sum(excess).alias("excess_bytes"),
        )
    )


def find_breach_streaks(
    messages: DataFrame, users: DataFrame, min_hours: int = 2
) -> DataFrame:
    """Find runs of consecutive clock hours in which a customer exceeded their quota."""
    row_number = F.row_number().over(Window.partitionBy("email").orderBy("timestamp"))
    return (
        aggregate_customer_hourly_usage(messages, users)
        .filter(_is_breach())
        # Gaps and islands: the hour minus the row number is constant within a run.
        .withColumn("run", time_bucket("timestamp", HOUR) - row_number)
        .groupBy("email", "run")
        .agg(
            F.min("timestamp").alias("first_hour"),
            F.max("timestamp").alias("last_hour"),
            F.count("*").alias("hours"),
            F.sum(F.col("usage") - F.col("quota")).alias("excess_bytes"),
        )
        .filter(F.col("hours") >= min_hours)
        .drop("run")
    )


def find_breach_causes(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return each breach with its top app and device by bytes, breaking ties by ascending name."""
    breaches = materialize(
        aggregate_customer_hourly_usage(messages, users).filter(_is_breach())
    )
    # Breaches are rare, so filter out all other customer hours before ranking.
    breach_usage = _attribute_usage_to_customers(messages, users, "app").join(
        breaches, ["email", "timestamp"]
    )
    consumers = F.stack(
        F.lit(2), F.lit("app"), F.col("app"), F.lit("device"), F.col("id")
    )
    consumer_totals = (
        breach_usage.select(*breaches.columns, "bytes", consumers.alias("kind", "name"))
        .groupBy(*breaches.columns, "kind", "name")
        .agg(F.sum("bytes").alias("bytes"))
    )

    def build_top_consumer_aggs(kind: str) -> list[Column]:
        is_kind = F.col("kind") == kind
        sort_key = F.struct(-F.col("bytes"), F.col("name").isNull(), "name")
        return [
            F.min_by("name", F.when(is_kind, sort_key)).alias(f"top_{kind}"),
            F.max(F.when(is_kind, F.col("bytes"))).alias(f"top_{kind}_bytes"),
        ]

    return consumer_totals.groupBy(*breaches.columns).agg(
        *build_top_consumer_aggs("app"), *build_top_consumer_aggs("device")
    )


def find_false_positive_breaches(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Find breaches caused only by duplicate messages or duplicate registrations.

    ``fair_usage`` counts each distinct message once per customer, and is within the quota.
    """
    valid_messages = messages.filter(all_not_null("id", "timestamp", "bytes"))
    # Duplicates share a device and hour, so one shuffle yields both billed and deduplicated sums.
    per_device = (
        valid_messages.select(*MESSAGE.names, hour_start().alias("hour"))
        .repartition("id", "hour")
        .groupBy(*MESSAGE.names, "hour")
        .agg(F.sum("bytes").alias("billed"))
        .groupBy("id", "hour")
        .agg(F.sum("billed").alias("billed"), F.sum("bytes").alias("fair"))
    )
    registrations = count_registrations(users.filter(all_not_null("email")), "email")
    return (
        per_device.join(
            registrations.join(get_min_quotas(users, "email"), "email"), "id"
        )
        .groupBy("email", "hour", "quota")
        .agg(
            F.sum(F.col("billed") * F.col("copies")).alias("usage"),
            F.sum("fair").alias("fair_usage"),
        )
        .filter(_is_breach() & (F.col("fair_usage") <= F.col("quota")))
        .select(
            "email", F.col("hour").alias("timestamp"), "usage", "quota", "fair_usage"
        )
    )


def recommend_quota_tiers(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Recommend the smallest existing quota that covers 95% of each customer's active hours."""
    customer_window = Window.partitionBy("email")
    customer_p95 = checkpoint(
        aggregate_customer_hourly_usage(messages, users)
        .withColumn("position", F.row_number().over(customer_window.orderBy("usage")))
        .withColumn("active_hours", F.count("*").over(customer_window))
        .filter(F.col("position") == F.ceil(F.col("active_hours") * 95 / 100))
        .select("email", "active_hours", F.col("usage").alias("p95_usage"), "quota")
    )
    # The number of tiers is unbounded, so union them with the p95 values and take a running
    # minimum in descending order instead of broadcasting them to every row.
    tiers = users.filter(F.col("quota") > 0).select(
        F.col("quota").alias("p95_usage"), F.col("quota").alias("tier")
    )
    usage_levels = (
        customer_p95.select("p95_usage")
        .unionByName(tiers, allowMissingColumns=True)
        .groupBy("p95_usage")
        .agg(F.max("tier").alias("tier"))
    )
    recommendations = with_running_aggregate(
        usage_levels,
        "advised_quota",
        F.min,
        F.col("tier"),
        by=[],
        chunk=-magnitude_bucket(F.col("p95_usage")),
        order=[F.desc("p95_usage")],
    )
    return customer_p95.join(recommendations, "p95_usage").select(
        *customer_p95.columns, "advised_quota"
    )
