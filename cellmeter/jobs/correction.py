"""Correct stored hourly totals when late messages arrive for hours already processed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.functions.predicates import null_safe_join_condition
from cellmeter.functions.times import collect_distinct_hours
from cellmeter.operators.metrics import hourly_totals
from cellmeter.operators.parsing import parse_messages
from cellmeter.session import cached
from cellmeter.sources.archive import Archive, with_hour_partition
from cellmeter.sources.scratch import materialize
from cellmeter.sources.tables import Table


def run(
    records: DataFrame, batch_id: str, archive: Archive, users: DataFrame, totals: Table
) -> DataFrame:
    """Archive a batch of topic records and recompute only the affected hours.

    Returns the metric rows that changed. Replaying the same batch is idempotent.
    """
    with cached(parse_messages(records)) as messages:
        archive.append_once(with_hour_partition(messages), batch_id)
        hours = collect_distinct_hours(messages)
    return recompute_hourly_totals(hours, archive, users, totals)


def recompute_hourly_totals(
    hours: Sequence[datetime], archive: Archive, users: DataFrame, totals: Table
) -> DataFrame:
    """Recompute the given hours from the archive and overwrite their stored totals.

    Returns the changed metric rows with ``old_value`` and ``action`` (inserted or updated).
    Expired hours lack the raw data to be recomputed; the catch-up job updates them incrementally.
    """
    hours = archive.unexpired(hours)
    new_totals = hourly_totals(archive.read_hours(hours), users)
    # Materialize the diff first because the old rows are about to be overwritten.
    diff = materialize(_diff_metrics(new_totals, totals.read_hours(hours)))
    totals.replace_hours(diff.select(*schemas.METRIC.names), hours)
    return diff.filter(F.col("action").isNotNull())


def _diff_metrics(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    action = F.when(old_df["type"].isNull(), "inserted").when(
        ~new_df["value"].eqNullSafe(old_df["value"]), "updated"
    )
    return new_df.join(
        old_df, null_safe_join_condition(new_df, old_df, *schemas.METRIC_KEY), "left"
    ).select(new_df["*"], old_df["value"].alias("old_value"), action.alias("action"))
