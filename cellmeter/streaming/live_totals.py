"""Hourly totals, updated after every micro-batch.

The sums are kept in the table rather than Spark's state store, so no watermark is needed and late
messages are always counted. A batch rewrites only the hours for which it has messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.times import HOUR, time_bucket
from cellmeter.operators.metrics import add_totals, hourly_totals
from cellmeter.operators.parsing import parse_messages
from cellmeter.schemas import METRIC
from cellmeter.sources.upsert import UpsertTable
from cellmeter.streaming.runner import start_foreach_batch


class LiveTotals:
    """Adds each batch to the totals per antenna, app and email for registered devices."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._totals = UpsertTable(
            spark, f"{base_dir}/totals", METRIC, time_bucket("timestamp", HOUR)
        )
        self._checkpoint = f"{base_dir}/checkpoint"

    def start(
        self, records: DataFrame, users: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, delivery: str) -> None:
            self._totals.upsert(
                hourly_totals(parse_messages(batch_df), users), delivery, add_totals
            )

        return start_foreach_batch(records, upsert_batch, self._checkpoint, every)

    def read(self) -> DataFrame:
        return self._totals.read()
