"""Validate messages and quarantine invalid records for manual review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.operators.parsing import parse_messages
from cellmeter.schemas import LOG_POSITION, MESSAGE, RECORD, TEXT, schema
from cellmeter.session import cached
from cellmeter.sources.tables import ParquetTable
from cellmeter.streaming.runner import start_foreach_batch

# In priority order: the first missing field is reported.
_REQUIRED_FIELDS = ("timestamp", "id", "antenna_id", "app", "bytes")


class Quarantine:
    """Routes each record to exactly one table. Rejected records include the payload and a reason."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.valid = ParquetTable(
            spark, f"{base_dir}/valid", schema(LOG_POSITION, MESSAGE)
        )
        self.rejected = ParquetTable(
            spark, f"{base_dir}/rejected", schema(RECORD, reason=TEXT)
        )
        self._checkpoint = f"{base_dir}/checkpoint"

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(records, self._route, self._checkpoint, every)

    def _route(self, batch_df: DataFrame, delivery: str) -> None:
        is_valid = F.col("reason").isNull()
        classified_df = (
            parse_messages(batch_df, keep=RECORD.names)
            .withColumn("reason", rejection_reason())
            .withColumn("value", F.when(~is_valid, F.col("value")))
        )
        with cached(classified_df):
            self.valid.append_once(classified_df.filter(is_valid), delivery)
            self.rejected.append_once(classified_df.filter(~is_valid), delivery)


def rejection_reason() -> Column:
    """Return the first validation error (missing fields or negative bytes), or null if valid."""
    null_checks = {name: F.col(name).isNull() for name in _REQUIRED_FIELDS}
    reason = F.when(F.least(*null_checks.values()), "no_fields")
    for name, is_missing in null_checks.items():
        reason = reason.when(is_missing, f"no_{name}")
    return reason.when(F.col("bytes") < 0, "negative_bytes")
