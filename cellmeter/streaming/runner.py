"""Helpers for starting and monitoring streaming queries.

``trigger_interval`` (``every`` in callers) is the micro-batch interval, such as ``"1 minute"``.
Without it, a query processes all available data and then stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellmeter.session import ROCKSDB_STATE_SETTINGS, filter_unset_settings, settings
from cellmeter.sources.partitioned import PartitionedDataset
from cellmeter.sources.tables import Table

WINDOW = "5 minutes"
DELAY = "15 seconds"

# Merge session windows within each partition before the shuffle; otherwise every message from a
# high-volume device would be shuffled to the single task that holds its state.
_MERGE_SESSIONS_EARLY = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``handler(batch_df, delivery_id)`` for each micro-batch.

    A batch replayed after a failure keeps its delivery ID. The ID includes the query ID stored in
    the checkpoint, so batches from a new checkpoint are not mistaken for replays.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )
    return writer.queryName(checkpoint_dir).foreachBatch(process_batch).start()


def start_append_stream(
    df: DataFrame,
    table: Table | PartitionedDataset,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append every output row of a stream to a table exactly once.

    Uses the RocksDB state store unless the session configures another provider.
    """

    def append_batch(batch_df: DataFrame, delivery_id: str) -> None:
        if not table.append_once(batch_df, delivery_id):
            # The state store only advances if the replayed batch is computed.
            batch_df.write.format("noop").mode("append").save()

    spark = df.sparkSession
    with settings(
        spark,
        filter_unset_settings(spark, _MERGE_SESSIONS_EARLY | ROCKSDB_STATE_SETTINGS),
    ):
        return start_foreach_batch(df, append_batch, checkpoint_dir, trigger_interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
