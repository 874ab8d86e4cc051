"""Result tables with idempotent writes."""

import re
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter import schemas
from cellmeter.functions.times import hour_of_day, in_hours, utc_date
from cellmeter.sources import files
from cellmeter.sources.partitioned import (
    PartitionedDataset,
    as_they_lie,
    validate_delivery_name,
    create_empty_df,
)

DELIVERY = "delivery"

_WHOLE_TABLE = "all"
_HOUR_NAME_PATTERN = re.compile(r"\d{4}-\d\d-\d\dT\d\d")


class Table(Protocol):
    """Interface for a result table, backed by either a Parquet directory or a database table."""

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def stored_schema(self) -> StructType:
        """Return the schema reported by the underlying storage."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def read_hours(self, hours: Sequence[datetime]) -> DataFrame:
        """Read the rows timestamped in the given UTC hours, regardless of how they were written."""

    def append_once(self, df: DataFrame, delivery: str) -> bool:
        """Append rows idempotently. Return False if the delivery was already applied."""

    def replace_hours(self, df: DataFrame, hours: Sequence[datetime]) -> None:
        """Overwrite the given UTC hours from ``df``, ignoring its rows outside those hours."""

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite a table that is always rebuilt in full."""

    def recover(self) -> None:
        """Complete an interrupted overwrite. Call this before deriving data from the table."""


class ParquetTable:
    """A :class:`Table` stored as Parquet, with one partition per delivery (named batch).

    Each hour's results form a delivery named after that hour, so overwriting them is cheap. Any
    other delivery, such as an import, is rewritten only if it has rows in an overwritten hour.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        storage_schema = schemas.schema(schema, **{DELIVERY: schemas.TEXT})
        self._folder = PartitionedDataset(spark, path, storage_schema, [DELIVERY])

    def create(self) -> None:
        self.append_once(create_empty_df(self.spark, self.schema), "schema")

    def stored_schema(self) -> StructType:
        return self.spark.read.parquet(self._folder.path).drop(DELIVERY).schema

    def read(self) -> DataFrame:
        return self.read_deliveries().drop(DELIVERY)

    def read_hours(self, hours: Sequence[datetime]) -> DataFrame:
        names = [*map(_format_hour_name, hours), *self._imports()]
        return self.read_deliveries(names).filter(in_hours(hours)).drop(DELIVERY)

    def read_deliveries(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read all deliveries, or only the named ones, including the delivery column."""
        return self._folder.read(None if names is None else [(name,) for name in names])

    def appended(self) -> list[str]:
        """Return the names of the deliveries that :meth:`append_once` has completed."""
        markers = files.glob_paths(self.spark, self._marker("*"))
        return [marker.rpartition("/")[2] for marker in markers]

    def append_once(self, df: DataFrame, delivery: str) -> bool:
        validate_delivery_name(delivery)
        if files.exists(self.spark, self._marker(delivery)):
            return False
        self._write_delivery(df, delivery)
        files.touch(self.spark, self._marker(delivery))
        return True

    def replace_hours(self, df: DataFrame, hours: Sequence[datetime]) -> None:
        dataset = self._folder
        in_target_hours = in_hours(hours)
        dataset.recover()
        overlapping = dataset.partitions_of(
            self.read_deliveries(self._imports()).filter(in_target_hours)
        )
        if overlapping:
            retained_df = dataset.read(overlapping).filter(~in_target_hours)
            dataset.rewrite(
                f"thinning-{uuid4().hex}", lambda: retained_df, covering=overlapping
            )
        delivery_col = F.concat_ws("T", utc_date(), F.lpad(hour_of_day(), 2, "0"))
        replacement_df = df.filter(in_target_hours).withColumn(DELIVERY, delivery_col)
        dataset.replace(
            replacement_df, covering=[(_format_hour_name(hour),) for hour in hours]
        )

    def replace_all(self, df: DataFrame) -> None:
        self.recover()
        old_partitions = self._folder.partitions()
        if not old_partitions:
            self._write_delivery(df, _WHOLE_TABLE)
            return
        replacement_df = df.withColumn(DELIVERY, F.lit(_WHOLE_TABLE))
        delivery = f"rebuild-{uuid4().hex}"
        self._folder.rewrite(
            delivery,
            lambda: replacement_df,
            arrange=as_they_lie,
            covering=old_partitions,
        )

    def recover(self) -> None:
        self._folder.recover()

    def empty_deliveries(self, names: Sequence[str]) -> None:
        """Delete all rows from the named deliveries. They remain marked as appended."""
        if names:
            self._folder.drop([(name,) for name in names])

    def _imports(self) -> list[str]:
        """List the non-hourly deliveries, which may contain rows from any hour."""
        return [
            name
            for (name,) in self._folder.partitions()
            if not _HOUR_NAME_PATTERN.fullmatch(name)
        ]

    def _write_delivery(self, df: DataFrame, name: str) -> None:
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.parquet(self._folder.location((name,)))

    def _marker(self, name: str) -> str:
        return f"{self._folder.path}/_appended/{name}"


def overwrite_table(path: str, df: DataFrame) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    table = ParquetTable(df.sparkSession, path, df.schema)
    table.replace_all(df)
    return table.read()


def _format_hour_name(hour: datetime) -> str:
    return f"{hour.date().isoformat()}T{hour.hour:02d}"
