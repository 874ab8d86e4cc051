"""Views of the user metadata and its change feed.

The metadata has no primary key: a device can have multiple registrations, and an email can have
multiple devices and quotas. These views deduplicate it to one row per join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null

DELETE = "delete"


def count_registrations(users: DataFrame, *group_columns: str) -> DataFrame:
    """Count registrations by device and ``group_columns``, returning the count as ``copies``."""
    return (
        users.filter(all_not_null("id"))
        .groupBy("id", *group_columns)
        .agg(F.count("*").alias("copies"))
    )


def get_min_quotas(users: DataFrame, key: str) -> DataFrame:
    """Return the minimum quota per ``id`` or ``email``, or null if it has no quota."""
    return (
        users.filter(all_not_null(key)).groupBy(key).agg(F.min("quota").alias("quota"))
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each device by ``changed_at``, then ``change_id``."""
    order_columns = ["changed_at", "change_id"]
    value_columns = [
        name for name in changes.columns if name not in ("id", *order_columns)
    ]
    return (
        changes.filter(all_not_null("id"))
        .groupBy("id")
        .agg(F.max(F.struct(*order_columns, *value_columns)).alias("latest"))
        .select("id", "latest.*")
    )


def get_deleted_devices(changes: DataFrame) -> DataFrame:
    """Return the ids of devices whose latest change is a delete."""
    return get_latest_changes(changes).filter(F.col("op") == DELETE).select("id")
