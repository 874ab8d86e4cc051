"""Deduplicate messages, no matter how late a duplicate arrives.

Deduplicating in Spark's state store would either evict messages behind the watermark or grow
without bound. Batches are checked against the output dataset instead: duplicates share a
timestamp, so a batch is compared only with the stored files that overlap its time range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.predicates import all_not_null, null_safe_join_condition
from cellmeter.functions.times import HOUR, time_bucket
from cellmeter.operators.parsing import parse_messages
from cellmeter.schemas import LONG, MESSAGE, schema
from cellmeter.session import cached
from cellmeter.sources.partitioned import PartitionedDataset
from cellmeter.streaming.runner import start_foreach_batch


class Deduplication:
    """Appends each distinct timestamped message once, using null-safe field comparison."""

    def __init__(self, spark: SparkSession, base_dir: str):
        # Parquet stores min/max statistics for numeric columns, but not for every timestamp type.
        storage_schema = schema(MESSAGE, micros=LONG, epoch_hour=LONG)
        self._clean = PartitionedDataset(
            spark, f"{base_dir}/clean", storage_schema, ["epoch_hour"]
        )
        self._checkpoint = f"{base_dir}/checkpoint"

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            records, self._append_unseen, self._checkpoint, every
        )

    def read(self) -> DataFrame:
        return self._clean.read().select(*MESSAGE.names)

    def _append_unseen(self, batch_df: DataFrame, delivery: str) -> None:
        distinct_df = (
            parse_messages(batch_df).filter(all_not_null("timestamp")).distinct()
        )
        self._clean.recover()
        time_cols = {
            "micros": F.unix_micros("timestamp"),
            "epoch_hour": time_bucket("timestamp", HOUR),
        }
        with cached(distinct_df.withColumns(time_cols)) as incoming_df:
            existing_df = self._stored_around(incoming_df)
            is_duplicate = null_safe_join_condition(
                incoming_df, existing_df, *MESSAGE.names
            )
            self._clean.append_once(
                incoming_df.join(existing_df, is_duplicate, "left_anti"), delivery
            )

    def _stored_around(self, incoming_df: DataFrame) -> DataFrame:
        """Read the stored messages within the incoming batch's time range for each hour."""
        time_ranges = (
            incoming_df.groupBy("epoch_hour")
            .agg(F.min("micros"), F.max("micros"))
            .collect()
        )
        range_filter = " OR ".join(
            f"micros BETWEEN {start} AND {end}" for _, start, end in time_ranges
        )
        return self._clean.read([(hour,) for hour, *_ in time_ranges]).filter(
            range_filter or "false"
        )
