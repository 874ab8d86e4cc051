"""Nightly pipeline that runs erasure, catch-up and retention in the order correctness requires."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import utc_date
from cellmeter.jobs import catch_up, erasure, retention
from cellmeter.operators.metrics import merge_totals_by_key
from cellmeter.operators.users import get_deleted_devices
from cellmeter.schemas import ANTENNA_TOTAL, APP_TOTAL, MAIL_TOTAL
from cellmeter.sources.archive import Archive
from cellmeter.sources.serving import ServingTables

_TOTALS = {
    "antenna_total": ANTENNA_TOTAL,
    "app_total": APP_TOTAL,
    "mail_total": MAIL_TOTAL,
}


@dataclass(frozen=True)
class Lake:
    archive: Archive
    tables: ServingTables
    historical: Archive
    history: retention.RollupStore


def run(lake: Lake, changes: DataFrame, cutoff_date: date) -> None:
    """Erase deleted devices, process new and late messages, and expire days before the cutoff.

    The pipeline is idempotent and can be restarted in a new process after a failure at any point.
    """
    # Expiry tracks files by name, so a pending expiry must finish before erasure rewrites them.
    retention.resume_expiry(lake.archive, lake.history)
    erasure.run(lake.archive, get_deleted_devices(changes))
    catch_up.run(lake.archive, lake.tables, lake.historical)
    retention.run(lake.archive, lake.history, cutoff_date)


def reconcile_stores(lake: Lake) -> DataFrame:
    """Return each store's counts and totals per UTC day for reconciliation.

    Raw and expired counts should sum to the historical count, and the three totals should match.
    """
    day = utc_date().alias("day")

    def to_unit_counts(df: DataFrame, name: str) -> DataFrame:
        return df.filter(all_not_null("timestamp")).select(day, F.lit(1).alias(name))

    total_cols = (
        F.when(F.col("type") == metric, F.col("value")).alias(name)
        for name, metric in _TOTALS.items()
    )
    return merge_totals_by_key(
        ["day"],
        to_unit_counts(lake.archive.read(), "raw_messages"),
        lake.history.read().select("day", F.col("messages").alias("expired_messages")),
        to_unit_counts(lake.historical.read(), "historical_messages"),
        lake.tables.bytes_hourly.read().select(day, *total_cols),
        to_unit_counts(lake.tables.user_quota_limit.read(), "breaches"),
    )
