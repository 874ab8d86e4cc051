"""Keyed Parquet tables that support upserts.

Updates that affect few partitions, such as recent hours, use copy-on-write. Updates spread across
all keys, such as devices, use merge-on-read: they are appended and compacted later.
"""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter import schemas
from cellmeter.session import cached
from cellmeter.sources import files
from cellmeter.sources.partitioned import Partition, PartitionedDataset

Merge = Callable[[DataFrame, DataFrame], DataFrame]
Reducer = Callable[[DataFrame], DataFrame]

BUCKETS = 16

_SLICE = "slice"
_SMALL_FILE_BYTES = 16 * 2**20


class UpsertTable:
    """A copy-on-write table. ``partition_expr`` maps a row's key to an integer, e.g. its hour."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_expr: Column
    ):
        self._slice_of = partition_expr.cast("bigint")
        storage_schema = schemas.schema(schema, **{_SLICE: schemas.LONG})
        self._folder = PartitionedDataset(spark, path, storage_schema, [_SLICE])

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        return self._folder.read(partitions).drop(_SLICE)

    def upsert(
        self, changes: DataFrame, delivery: str, merge: Merge
    ) -> list[Partition]:
        """Overwrite the affected partitions with ``merge(existing, changes)`` and return them.

        Each delivery is applied exactly once, even after retries or partial failures.
        """
        with cached(changes):
            affected_partitions = self._folder.partitions_of(self._sliced(changes))
            if affected_partitions:
                self._folder.rewrite(
                    delivery,
                    lambda: self._sliced(
                        merge(self.read(affected_partitions), changes)
                    ),
                )
        return affected_partitions

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE, self._slice_of)


class MergeOnReadTable:
    """A table that appends updates and merges the rows of each ``key`` with ``reducer`` on read.

    Write cost is proportional to the size of the update. A bucket is compacted once it has more
    than ``max_files`` small files. Reducing a subset of a key's rows early must not change the
    result. The bucket count cannot change after the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        reducer: Reducer,
        buckets: int = BUCKETS,
        max_files: int = 100,
    ):
        marker = f"{path}/_buckets/{buckets}"
        if not files.exists(spark, marker):
            if files.glob_paths(spark, f"{path}/_buckets/[0-9]*"):
                raise ValueError(
                    f"{path} was made with another number of buckets than {buckets}"
                )
            files.touch(spark, marker)
        self._bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
        self._fold = reducer
        self._max_files = max_files
        storage_schema = schemas.schema(schema, **{_SLICE: schemas.LONG})
        self._folder = PartitionedDataset(spark, path, storage_schema, [_SLICE])

    def read(self) -> DataFrame:
        return self._fold(self._folder.read().drop(_SLICE))

    def add(self, updates: DataFrame, delivery: str) -> None:
        """Append a delivery exactly once, even after retries or partial failures."""
        dataset = self._folder
        dataset.append_once(updates.withColumn(_SLICE, self._bucket), delivery)
        small_files = (
            dataset.data_files()
            .filter(F.col("length") < _SMALL_FILE_BYTES)
            .groupBy(_SLICE)
        )
        to_compact = dataset.partitions_of(
            small_files.count().filter(F.col("count") > self._max_files)
        )
        if to_compact:
            compacted_df = self._fold(dataset.read(to_compact).drop(_SLICE)).withColumn(
                _SLICE, self._bucket
            )
            dataset.rewrite(
                f"folding-{uuid4().hex}", lambda: compacted_df, covering=to_compact
            )
