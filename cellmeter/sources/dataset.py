"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmeter import schemas
from cellmeter.sources.archive import Archive, with_hour_partition
from cellmeter.sources.scratch import create_scratch_dir
from cellmeter.sources.topic import read_parquet_stream


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def records(self, topic: str = "usage_topic") -> DataFrame:
        """Read a recorded topic's raw payloads with their partition, offset and arrival time."""
        return self._read(topic, schemas.RECORD)

    def record_stream(self) -> DataFrame:
        """Read the recorded topic as a stream, with all records available as a single backlog."""
        # Unlike a plain path, a glob pattern can match either a single file or a directory.
        pattern = f"{self.folder}/{{usage_topic.parquet}}"
        return read_parquet_stream(self.spark, pattern)

    def arrivals(self) -> DataFrame:
        """Read only the arrival time, partition and offset of each topic record."""
        return self._read("usage_topic", schemas.ARRIVAL)

    def messages(self) -> DataFrame:
        """Read the archived messages with their partition columns."""
        return self._read("usage_archive", schemas.ARCHIVED_MESSAGE)

    def archive(self) -> Archive:
        """Return the hour-partitioned archive for read-only use.

        An already partitioned table is used in place; otherwise a partitioned copy is created.
        """
        source_archive = Archive(self.spark, self._path("usage_archive"))
        return (
            source_archive
            if source_archive.partitions(depth=1)
            else self.archive_copy()
        )

    def archive_copy(self, refile: bool = False) -> Archive:
        """Create an hour-partitioned working copy of the archive.

        If ``refile`` is set, partition columns are recomputed from each message's timestamp.
        """
        working_copy = Archive(
            self.spark, f"{create_scratch_dir(self.spark, 'archive')}/messages"
        )
        working_copy.import_once(
            with_hour_partition(self.messages()) if refile else self.messages(),
            "import",
        )
        return working_copy

    def users(self) -> DataFrame:
        return self._read("user_metadata", schemas.USER)

    def user_changes(self) -> DataFrame:
        return self._read("user_changes", schemas.USER_CHANGE)

    def hourly_metrics(self) -> DataFrame:
        return self._read("bytes_hourly", schemas.METRIC)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"
