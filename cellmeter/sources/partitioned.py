"""A partitioned Parquet dataset with partition-level reads, appends and overwrites.

A write that spans partitions is not atomic. Exactly-once writes therefore use named batches, called
deliveries: their rows are staged under ``_pending``, published, and then marked under ``_applied``.
After any failure, the next writer completes a staged delivery and skips an applied one.
Readers ignore both directories, because their names start with an underscore.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cellmeter import schemas
from cellmeter.session import cached, settings, get_max_partition_bytes
from cellmeter.sources import files
from cellmeter.sources.scratch import materialize

Partition = tuple[int | str | None, ...]
WriteLayout = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)

# The schema of Spark's binaryFile source.
_BINARY_FILE_SCHEMA = schemas.schema(
    path=schemas.TEXT,
    modificationTime=schemas.TIME,
    length=schemas.LONG,
    content=schemas.BINARY,
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Opening a small file costs more than writing its rows, so small writes also use all cores.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
# With one open writer per partition, a task avoids sorting, and thus spilling, its whole input.
# Spark falls back to sorting the remaining rows if a task sees more partitions than this.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}
# Parquet data expands over tenfold in memory. A task can sort this much input without spilling.
_MAX_SORT_BYTES = 16 * 2**20
# Below this row count, the read overhead of small files outweighs a one-time shuffle.
_MIN_ROWS_PER_FILE = 10_000
# Caps the broadcast size. Rows of any further (file, partition) groups are shuffled.
_MAX_RETAINED_PIECES = 1_000_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def as_they_lie(rows: DataFrame) -> DataFrame:
    """Write without a shuffle or sort. Use when each task holds only a few output partitions."""
    return rows


def validate_delivery_name(delivery: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", delivery):
        raise ValueError(
            f"{delivery!r}: name deliveries with letters, digits, - and _ only"
        )


class PartitionedDataset:
    """A plain Parquet dataset that any engine can read. Supports only one writer at a time.

    ``schema`` includes the partition columns. A partition is a tuple of their values; a shorter
    tuple selects all partitions with that prefix. Writes rebalance each partition into well-sized
    files, unless ``arrange`` specifies another layout. Rows are sorted by ``sort_by`` within each
    file, except with the :func:`as_they_lie` layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)

    def location(self, partition: Partition, root: str | None = None) -> str:
        segments = [
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(self.partition_by, partition)
        ]
        return "/".join([root or self.path, *segments])

    def partitions(self, depth: int | None = None) -> list[Partition]:
        """List partitions by directory, down to ``depth`` columns, without listing data files."""
        depth = depth or len(self.partition_by)
        return self._listed(self.path, depth)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions in ``rows``."""
        return [
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the others."""
        return self._load("parquet", self.schema, partitions)

    def data_files(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Return each file's partition and ``length`` in bytes, without opening any file."""
        file_schema = StructType(
            [*_BINARY_FILE_SCHEMA, *(self.schema[name] for name in self.partition_by)]
        )
        return self._load("binaryFile", file_schema, partitions).select(
            *self.partition_by, "length"
        )

    def append_once(
        self, rows: DataFrame, delivery: str, arrange: WriteLayout | None = None
    ) -> bool:
        """Append rows idempotently. Return False if the delivery was already applied."""
        staging_dir = self._begin(delivery)
        if staging_dir is None:
            return False
        self._write(rows, f"{staging_dir}/added", "errorifexists", arrange)
        self._commit(staging_dir, delivery)
        return True

    def import_once(self, source_df: DataFrame, delivery: str) -> bool:
        """Like :meth:`append_once`, for a large table read directly from a file scan.

        In a log written over time, most rows are already clustered by partition. Only the
        remaining rows are shuffled.
        """
        split_bytes = min(get_max_partition_bytes(self.spark), _MAX_SORT_BYTES)
        with settings(
            self.spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
        ):
            return self.append_once(source_df, delivery, self._gather_scattered)

    def holds(self, delivery: str) -> bool:
        return files.exists(self.spark, self._applied_marker(delivery))

    def replace(
        self,
        rows: DataFrame,
        arrange: WriteLayout | None = None,
        covering: Sequence[Partition] = (),
    ) -> None:
        """Overwrite only the partitions present in ``rows`` or listed in ``covering``.

        Use this for rows that do not depend on this dataset, so a failed write can be retried.
        """
        self.recover()
        non_empty_partitions = self._with_rows(covering)
        if not non_empty_partitions:
            self._write(rows, self.path, "overwrite", arrange)
            return
        with cached(rows):
            self._write(rows, self.path, "overwrite", arrange)
            self._write_empty(set(non_empty_partitions) - set(self.partitions_of(rows)))

    def rewrite(
        self,
        delivery: str,
        compute: Callable[[], DataFrame],
        validate: Callable[[DataFrame], None] | None = None,
        arrange: WriteLayout | None = None,
        covering: Sequence[Partition] = (),
    ) -> None:
        """Like :meth:`replace`, for rows derived from the existing data, once per ``delivery``.

        ``validate`` receives the staged rows before anything is overwritten, and may raise to
        abort the rewrite.
        """
        staging_dir = self._begin(delivery)
        if staging_dir is None:
            return
        compute().select(*self.schema.names).write.parquet(f"{staging_dir}/replacing")
        if validate:
            validate(self._replacing_rows(staging_dir))
        if covering:
            to_clear = set(covering) - set(
                self.partitions_of(self._replacing_rows(staging_dir))
            )
            markers = [
                self.location(partition, f"{staging_dir}/emptied")
                for partition in to_clear
            ]
            files.parallel_map(lambda marker: files.touch(self.spark, marker), markers)
        self._commit(staging_dir, delivery, arrange)

    def recover(self) -> None:
        """Complete any delivery that was staged but not fully published."""
        for marker in files.glob_paths(self.spark, f"{self.path}/_pending/*/READY"):
            staging_dir = marker.removesuffix("/READY")
            delivery = staging_dir.rpartition("/")[2].rpartition(".")[0]
            if not self.holds(delivery):
                log.warning(
                    "%s: finishing the interrupted delivery %s", self.path, delivery
                )
                self._publish(staging_dir, delivery)

    def drop(self, partitions: Iterable[Partition]) -> None:
        """Delete all rows from the given partitions.

        In a working copy created by this process, their directories are removed. In any other
        table, the directories are kept and overwritten with empty data.
        """
        remaining = [
            partition
            for partition in partitions
            if not files.remove_if_owned(self.spark, self.location(partition))
        ]
        self._write_empty(self._with_rows(remaining))

    def _gather_scattered(self, source_df: DataFrame) -> DataFrame:
        """Rebalance small (file, partition) groups and leave large ones unshuffled."""
        group_key = F.xxhash64("_metadata.file_path", *self.partition_by).alias(
            "_piece"
        )
        task_counts = (
            source_df.select(group_key)
            .groupBy("_piece", F.spark_partition_id())
            .count()
        )
        group_sizes = task_counts.groupBy("_piece").agg(F.avg("count").alias("rows"))
        large_groups = group_sizes.filter(F.col("rows") >= _MIN_ROWS_PER_FILE).limit(
            _MAX_RETAINED_PIECES
        )
        # Both joins must see the same keys, so that each row ends up in exactly one branch.
        retained_keys = F.broadcast(materialize(large_groups.select("_piece")))
        clustered_df, fragmented_df = (
            source_df.select("*", group_key)
            .join(retained_keys, "_piece", how)
            .select(*source_df.columns)
            for how in ("left_semi", "left_anti")
        )
        return clustered_df.union(fragmented_df.hint("rebalance", *self.partition_by))

    def _listed(self, root: str, depth: int) -> list[Partition]:
        partition_paths = files.glob_paths(
            self.spark, self.location(("*",) * depth, root)
        )
        return [
            tuple(map(self._value, path.split("/")[-depth:]))
            for path in partition_paths
        ]

    def _with_rows(self, partitions: Sequence[Partition]) -> list[Partition]:
        if not partitions or not files.exists(self.spark, self.path):
            return []
        return self.partitions_of(self.read(partitions))

    def _write_empty(self, partitions: Iterable[Partition]) -> None:
        """Clear each partition individually, since a partitioned write skips those with no rows."""
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        partition_paths = [self.location(partition) for partition in partitions]
        files.parallel_map(
            lambda path: empty_df.write.parquet(path, "overwrite"), partition_paths
        )

    def _load(
        self,
        file_format: str,
        schema: StructType,
        partitions: Iterable[Partition] | None,
    ) -> DataFrame:
        paths = (
            [self.path]
            if partitions is None
            else sorted(set(map(self.location, partitions)))
        )
        existing_paths = files.filter_existing_paths(self.spark, paths)
        if not existing_paths:
            return create_empty_df(self.spark, schema)
        # List directories with one task per core rather than one task per directory.
        num_cores = self.spark.sparkContext.defaultParallelism
        with settings(self.spark, {_LISTING_PARALLELISM_KEY: str(num_cores)}):
            return self.spark.read.load(
                existing_paths, file_format, schema, basePath=self.path
            )

    def _begin(self, delivery: str) -> str | None:
        """Create a staging directory for the delivery, or return None if it was already applied."""
        validate_delivery_name(delivery)
        self.recover()
        if self.holds(delivery):
            log.info(
                "%s: skipping delivery %s, which is stored already", self.path, delivery
            )
            return None
        return files.create_unique_folder(self.spark, f"{self.path}/_pending", delivery)

    def _commit(
        self, staging_dir: str, delivery: str, arrange: WriteLayout | None = None
    ) -> None:
        files.touch(self.spark, f"{staging_dir}/READY")
        self._publish(staging_dir, delivery, arrange)
        files.remove_if_owned(self.spark, staging_dir)

    def _publish(
        self, staging_dir: str, delivery: str, arrange: WriteLayout | None = None
    ) -> None:
        if files.exists(self.spark, f"{staging_dir}/added"):
            files.move_data_files(self.spark, f"{staging_dir}/added", self.path)
        else:
            self._write(
                self._replacing_rows(staging_dir), self.path, "overwrite", arrange
            )
            self._write_empty(
                self._listed(f"{staging_dir}/emptied", len(self.partition_by))
            )
        files.touch(self.spark, self._applied_marker(delivery))

    def _write(
        self, rows: DataFrame, path: str, mode: str, arrange: WriteLayout | None = None
    ) -> None:
        rows = rows.select(*self.schema.names)
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        output_df = (
            arrange(rows) if arrange else rows.hint("rebalance", *self.partition_by)
        )
        if self.sort_by and arrange is not as_they_lie:
            # This replaces the sort by partition columns that the writer would otherwise add.
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        writer = output_df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer_settings = _CONCURRENT_WRITER_SETTINGS if arrange is as_they_lie else {}
        with settings(rows.sparkSession, _SMALL_WRITE_SETTINGS | writer_settings):
            writer.partitionBy(*self.partition_by).parquet(path)

    def _replacing_rows(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_dir}/replacing")

    def _applied_marker(self, delivery: str) -> str:
        return f"{self.path}/_applied/{delivery}"

    def _value(self, dir_name: str) -> int | str | None:
        column, _, raw_value = dir_name.partition("=")
        if raw_value == _NULL_PARTITION:
            return None
        return (
            raw_value
            if isinstance(self.schema[column].dataType, StringType)
            else int(raw_value)
        )
