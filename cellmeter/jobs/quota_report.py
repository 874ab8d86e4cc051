"""Full refresh of quota breaches over the entire history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.metrics import MAIL_METRIC, hourly_totals
from cellmeter.operators.quota import quota_breaches
from cellmeter.schemas import MAIL_TOTAL
from cellmeter.sources.scratch import materialize
from cellmeter.sources.tables import Table


def run(messages: DataFrame, users: DataFrame, totals: Table, breaches: Table) -> None:
    """Overwrite all hourly totals per email, then all breaches. Other metrics are preserved."""
    totals.recover()
    email_totals = hourly_totals(messages, users, MAIL_METRIC)
    other_metrics = totals.read().filter(~F.col("type").eqNullSafe(MAIL_TOTAL))
    totals.replace_all(
        email_totals
        if other_metrics.isEmpty()
        else email_totals.unionByName(materialize(other_metrics))
    )
    breaches.replace_all(quota_breaches(totals.read(), users))
