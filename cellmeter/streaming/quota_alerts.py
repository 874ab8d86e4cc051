"""Alert once, on the exact message that takes a customer over the hourly quota.

Running sums are stored in a table partitioned by hour, so late messages are counted without
unbounded growth of Spark's state. Micro-batches must be processed in arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import HOUR, hour_start, time_bucket
from cellmeter.operators.metrics import scale_by_registration_count
from cellmeter.operators.ordered import with_running_aggregate
from cellmeter.operators.parsing import parse_messages
from cellmeter.operators.skew import skew_aware_join
from cellmeter.operators.users import count_registrations, get_min_quotas
from cellmeter.schemas import ARRIVAL, LONG, TEXT, TIME, schema
from cellmeter.session import cached
from cellmeter.sources.tables import ParquetTable, overwrite_table
from cellmeter.sources.upsert import UpsertTable
from cellmeter.streaming.runner import start_foreach_batch

_QUOTA_CROSSING = schema(quota=LONG, usage=LONG, alerted_at=TIME)
_CUSTOMER_HOUR = schema(email=TEXT, timestamp=TIME)
_RUNNING_SUM = schema(
    _CUSTOMER_HOUR, bytes=LONG, alert=schema(_QUOTA_CROSSING, raised_in=TEXT)
)
ALERT = schema(_CUSTOMER_HOUR, _QUOTA_CROSSING)


class QuotaAlerts:
    """Appends at most one alert per email and hour.

    Each email uses its minimum quota. Negative bytes reduce the sum but never retract an alert.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._sums = UpsertTable(
            spark, f"{base_dir}/sums", _RUNNING_SUM, time_bucket("timestamp", HOUR)
        )
        self._alerts = ParquetTable(spark, f"{base_dir}/alerts", ALERT)
        self._customers = f"{base_dir}/customers"
        self._checkpoint = f"{base_dir}/checkpoint"

    def start(
        self, records: DataFrame, users: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start checking the stream against a snapshot of the current user quotas."""
        quotas = get_min_quotas(users, "email").filter(all_not_null("quota"))
        customers = overwrite_table(
            self._customers, count_registrations(users, "email").join(quotas, "email")
        )

        def process_batch(batch_df: DataFrame, delivery: str) -> None:
            with cached(_parse_usage(batch_df)) as usage:
                charges = scale_by_registration_count(
                    skew_aware_join(usage, customers, "id")
                ).drop("id")
                updated_hours = self._sums.upsert(
                    charges, delivery, partial(_update_running_sums, delivery)
                )
            new_alerts = self._sums.read(updated_hours).filter(
                F.col("alert.raised_in") == delivery
            )
            self._alerts.append_once(
                new_alerts.select(*_CUSTOMER_HOUR.names, "alert.*"), delivery
            )

        return start_foreach_batch(records, process_batch, self._checkpoint, every)

    def read(self) -> DataFrame:
        return self._alerts.read()


def _parse_usage(records: DataFrame) -> DataFrame:
    return (
        parse_messages(records, keep=ARRIVAL.names)
        .filter(all_not_null("id", "timestamp", "bytes"))
        .select("id", hour_start().alias("timestamp"), "bytes", *ARRIVAL.names)
    )


def _update_running_sums(
    delivery: str, stored: DataFrame, charges: DataFrame
) -> DataFrame:
    # Stored sums sort first (null arrival time) and cannot trigger an alert (null quota).
    running_usage = with_running_aggregate(
        stored.unionByName(charges, allowMissingColumns=True),
        "usage",
        F.sum,
        F.col("bytes"),
        by=_CUSTOMER_HOUR.names,
        chunk=time_bucket("arrived_at", 1),
        order=ARRIVAL.names,
    )
    alert = F.struct(
        "quota",
        "usage",
        F.col("arrived_at").alias("alerted_at"),
        F.lit(delivery).alias("raised_in"),
    )
    first_alert = F.min_by(
        alert, F.when(F.col("usage") > F.col("quota"), F.struct(*ARRIVAL.names))
    )
    return running_usage.groupBy(*_CUSTOMER_HOUR.names).agg(
        F.sum("bytes").alias("bytes"),
        F.coalesce(F.max("alert"), first_alert).alias("alert"),
    )
