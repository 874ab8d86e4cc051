"""Read the message topic as a stream of records, from Kafka or from Parquet files."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter import schemas
from cellmeter.functions.times import EPOCH


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Subscribe to a topic, passing ``options`` (e.g. ``startingOffsets``) to the Kafka source."""
    reader = spark.readStream.format("kafka").options(**options)
    return from_kafka(
        reader.option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .load()
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema that all jobs read."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        "value",
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType = schemas.RECORD
) -> DataFrame:
    """Stream existing and newly added Parquet files under ``path``."""
    return spark.readStream.schema(schema).parquet(path)


def compute_time_boundaries(
    df: DataFrame, num_splits: int, time_col: str = "arrived_at"
) -> list[datetime]:
    """Return the timestamps that divide the time range of ``df`` into equal intervals."""
    start, end = df.select(
        F.unix_seconds(F.min(time_col)), F.unix_seconds(F.max(time_col))
    ).first()
    start, end = start or 0, end or 0
    return [
        EPOCH + timedelta(seconds=start + (end - start) * i // num_splits)
        for i in range(1, num_splits)
    ]


def split(
    df: DataFrame, boundaries: Sequence[datetime], time_col: str = "arrived_at"
) -> list[DataFrame]:
    """Split ``df`` on a non-null time column. A row on a boundary goes to the later split."""
    splits = []
    for boundary in boundaries:
        splits.append(df.filter(F.col(time_col) < boundary))
        df = df.filter(F.col(time_col) >= boundary)
    return [*splits, df]


def replay(batches: Sequence[DataFrame], input_dir: str) -> Iterator[DataFrame]:
    """Append each batch to ``input_dir``, yielding a stream over the directory after each write."""
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        yield read_parquet_stream(batch_df.sparkSession, input_dir, batch_df.schema)
