"""A live table of where and when each device was last seen, with its cumulative usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.predicates import all_not_null
from cellmeter.operators.parsing import parse_messages
from cellmeter.schemas import ARRIVAL, LONG, TEXT, TIME, schema
from cellmeter.sources.upsert import BUCKETS, MergeOnReadTable
from cellmeter.streaming.runner import start_foreach_batch

DEVICE = schema(
    id=TEXT, last_seen=TIME, antenna_id=TEXT, app=TEXT, messages=LONG, bytes=LONG
)


class LastSeen:
    """Tracks each device's latest message, by timestamp then arrival, and its running totals."""

    def __init__(self, spark: SparkSession, base_dir: str, buckets: int = BUCKETS):
        storage_schema = schema(DEVICE, ARRIVAL)
        self._devices = MergeOnReadTable(
            spark, f"{base_dir}/devices", storage_schema, "id", _fold, buckets
        )
        self._checkpoint = f"{base_dir}/checkpoint"

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(records, self._update, self._checkpoint, every)

    def read(self) -> DataFrame:
        return self._devices.read().select(*DEVICE.names)

    def _update(self, batch_df: DataFrame, delivery: str) -> None:
        sightings = (
            parse_messages(batch_df, keep=ARRIVAL.names)
            .filter(all_not_null("id", "timestamp"))
            .withColumns({"last_seen": F.col("timestamp"), "messages": F.lit(1)})
        )
        self._devices.add(_fold(sightings), delivery)


def _fold(sightings: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct("last_seen", *ARRIVAL.names, "antenna_id", "app"))
    return (
        sightings.groupBy("id")
        .agg(
            latest_record.alias("newest"),
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("bytes"),
        )
        .select("id", "newest.*", "messages", "bytes")
    )
