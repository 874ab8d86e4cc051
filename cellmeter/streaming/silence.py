"""Alert when an antenna stops reporting, and close the alert when it resumes.

Gaps are measured by record arrival time, which is unaffected by device clock errors.
Micro-batches must be processed in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import DAY, HOUR, MICROS_PER_SECOND, time_bucket
from cellmeter.operators.parsing import parse_messages
from cellmeter.schemas import TEXT, TIME, schema
from cellmeter.session import cached
from cellmeter.sources.upsert import UpsertTable
from cellmeter.streaming.runner import start_foreach_batch

_LAST_REPORT = schema(antenna_id=TEXT, last_report=TIME)
ALERT = schema(_LAST_REPORT, resumed_at=TIME)


class SilenceAlerts:
    """Stores one alert per reporting gap over the threshold; ``resumed_at`` is null while open."""

    def __init__(
        self, spark: SparkSession, base_dir: str, threshold_seconds: int = HOUR
    ):
        # Nearly every antenna reports in every batch, so partitioning would not reduce writes.
        self._reports = UpsertTable(
            spark, f"{base_dir}/reports", _LAST_REPORT, F.lit(0)
        )
        self._alerts = UpsertTable(
            spark, f"{base_dir}/alerts", ALERT, time_bucket("last_report", DAY)
        )
        self._checkpoint = f"{base_dir}/checkpoint"
        self._limit = threshold_seconds

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(records, self._watch, self._checkpoint, every)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _watch(self, batch_df: DataFrame, delivery_id: str) -> None:
        with cached(_aggregate_activity_periods(batch_df, self._limit)) as periods:
            (max_arrival_micros,) = periods.select(
                F.unix_micros(F.max("last_report"))
            ).first()
            valid_periods = periods.filter(all_not_null("antenna_id"))
            timeline = valid_periods.unionByName(
                self._reports.read(), allowMissingColumns=True
            )
            # Upsert alerts first: they depend on the last reports from before this batch.
            self._alerts.upsert(
                _detect_silences(timeline, max_arrival_micros, self._limit),
                delivery_id,
                _close_alerts,
            )
            self._reports.upsert(
                valid_periods.select(*_LAST_REPORT.names),
                delivery_id,
                _merge_last_reports,
            )


def _aggregate_activity_periods(
    records: DataFrame, threshold_seconds: int
) -> DataFrame:
    """Return the first and last report per antenna in time buckets too short to hide a silence."""
    return (
        parse_messages(records, keep=["arrived_at"])
        .groupBy(
            "antenna_id", time_bucket("arrived_at", threshold_seconds).alias("period")
        )
        .agg(
            F.min("arrived_at").alias("first_report"),
            F.max("arrived_at").alias("last_report"),
        )
    )


def _detect_silences(
    timeline: DataFrame, max_arrival_micros: int | None, threshold_seconds: int
) -> DataFrame:
    antenna_window = Window.partitionBy("antenna_id").orderBy("last_report")
    gap_end_micros = F.coalesce(F.unix_micros("resumed_at"), F.lit(max_arrival_micros))
    return (
        timeline.withColumn("resumed_at", F.lead("first_report").over(antenna_window))
        .filter(
            gap_end_micros - F.unix_micros("last_report")
            > threshold_seconds * MICROS_PER_SECOND
        )
        .select(*ALERT.names)
    )


def _close_alerts(stored: DataFrame, found: DataFrame) -> DataFrame:
    grouped_alerts = stored.unionByName(found).groupBy(*_LAST_REPORT.names)
    return grouped_alerts.agg(F.min("resumed_at").alias("resumed_at"))


def _merge_last_reports(stored: DataFrame, heard: DataFrame) -> DataFrame:
    grouped_reports = stored.unionByName(heard).groupBy("antenna_id")
    return grouped_reports.agg(F.max("last_report").alias("last_report"))
