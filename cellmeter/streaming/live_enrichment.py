"""Enrich messages with the email and quota valid at their event time, as user records change.

A stream-stream join would have to drop late changes. Instead, both streams are persisted and the
enriched table is derived from the two logs: when a change arrives after the messages it applies
to, the job recomputes the partitions, by hour and device bucket, that contain those messages.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import HOUR, time_bucket
from cellmeter.operators.ordered import as_of_join
from cellmeter.operators.parsing import parse_messages
from cellmeter.operators.skew import skew_aware_join
from cellmeter.operators.users import DELETE
from cellmeter.schemas import LOG_POSITION, LONG, TEXT, TIME, USER_CHANGE, schema
from cellmeter.session import cached
from cellmeter.sources.partitioned import Partition, PartitionedDataset
from cellmeter.sources.tables import ParquetTable
from cellmeter.streaming.runner import start_foreach_batch

_MESSAGE = schema(LOG_POSITION, id=TEXT, timestamp=TIME, bytes=LONG)
ENRICHED_MESSAGE = schema(_MESSAGE, email=TEXT, quota=LONG)
_SLICE = schema(epoch_hour=LONG, bucket=LONG)
_BUCKETS_PER_HOUR = 4


class LiveEnrichment:
    """Maintains a table of enriched messages, excluding devices deleted or unknown at event time."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._enriched, self._messages = (
            PartitionedDataset(
                spark, f"{base_dir}/{name}", schema(data_schema, _SLICE), _SLICE.names
            )
            for name, data_schema in (
                ("enriched", ENRICHED_MESSAGE),
                ("messages", _MESSAGE),
            )
        )
        self._changes = ParquetTable(spark, f"{base_dir}/changes", USER_CHANGE)
        self._checkpoint = f"{base_dir}/checkpoint"

    def start(
        self,
        records: DataFrame,
        users: DataFrame,
        changes: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Consume both streams with one checkpoint. ``users`` is the snapshot before any change."""
        messages = parse_messages(records, keep=LOG_POSITION.names).select(
            *_MESSAGE.names
        )
        combined_df = messages.unionByName(changes, allowMissingColumns=True).filter(
            all_not_null("id")
        )
        return start_foreach_batch(
            combined_df, partial(self._absorb, users), self._checkpoint, every
        )

    def read(self) -> DataFrame:
        return self._enriched.read().drop(*_SLICE.names)

    def _absorb(self, users: DataFrame, batch_df: DataFrame, delivery: str) -> None:
        bucket = F.pmod(F.xxhash64("id"), F.lit(_BUCKETS_PER_HOUR))
        with cached(batch_df):
            changes = batch_df.filter(all_not_null("change_id"))
            messages = batch_df.filter(all_not_null("timestamp")).select(
                *_MESSAGE.names,
                time_bucket("timestamp", HOUR).alias("epoch_hour"),
                bucket.alias("bucket"),
            )
            self._changes.append_once(changes, delivery)
            stale_partitions = self._outdated_by(changes)
            self._messages.append_once(messages, delivery)
            self._enriched.append_once(self._enrich(messages, users), delivery)
        if stale_partitions:
            recomputed_df = self._enrich(self._messages.read(stale_partitions), users)
            self._enriched.replace(recomputed_df, covering=stale_partitions)

    def _outdated_by(self, changes: DataFrame) -> list[Partition]:
        """Find partitions with a message at or after a change to its device, pruning earlier hours."""
        (first_hour,) = changes.select(F.min(time_bucket("changed_at", HOUR))).first()
        if first_hour is None:
            return []
        hours = [
            hour for hour in self._messages.partitions(depth=1) if hour >= (first_hour,)
        ]
        earliest_changes = changes.groupBy("id").agg(F.min("changed_at").alias("since"))
        grouped_messages = self._messages.read(hours).groupBy("id", *_SLICE.names)
        latest_times = grouped_messages.agg(F.max("timestamp").alias("at"))
        return self._messages.partitions_of(
            latest_times.join(earliest_changes, "id").filter("at >= since")
        )

    def _enrich(self, messages: DataFrame, users: DataFrame) -> DataFrame:
        valid_from = F.col("changed_at").alias("timestamp")
        versions = self._changes.read().select(
            "id", valid_from, "change_id", "op", "email", "quota"
        )
        relevant_versions = versions.join(
            messages.select("id").distinct(), "id", "left_semi"
        )
        versioned_messages = as_of_join(messages, relevant_versions, "id", HOUR)

        # Only messages that predate their device's first change join to the initial user snapshot.
        initial_users = users.select("id", F.struct("email", "quota").alias("original"))
        joined_df = skew_aware_join(
            versioned_messages.withColumn("unchanged", F.col("version").isNull()),
            initial_users.withColumn("unchanged", F.lit(True)),
            ["id", "unchanged"],
            "left",
            keys_from=messages.withColumn("unchanged", F.explode(F.lit([True, False]))),
        )
        updated_user = F.when(
            F.col("version.op") != DELETE, F.struct("version.email", "version.quota")
        )
        return (
            joined_df.withColumn("user", F.coalesce(updated_user, "original"))
            .filter(all_not_null("user"))
            .select(*_MESSAGE.names, "user.*", *_SLICE.names)
        )
