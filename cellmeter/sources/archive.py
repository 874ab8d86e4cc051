"""The message archive: Parquet partitioned by UTC year, month, day and hour."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.functions.times import (
    collect_distinct_hours,
    hour_of_day,
    in_hours,
    parse_hour,
    utc_datetime,
    utc_date,
)
from cellmeter.sources import files
from cellmeter.sources.partitioned import PartitionedDataset
from cellmeter.sources.scratch import materialize

PARTITION_COLUMNS = schemas.HOUR_PARTITION.names

# Long ids make up most of a message. Sorting by them improves compression in the files and in
# downstream shuffles, regardless of the number of devices per hour.
_FILE_SORT_COLUMNS = ("id", "antenna_id", "app", "timestamp")


def with_hour_partition(messages: DataFrame) -> DataFrame:
    """Add UTC year, month, day and hour partition columns, all null if the timestamp is null."""
    return messages.withColumns(_derive_partition_columns())


def is_in_wrong_partition() -> Column:
    """Return a predicate for messages outside the partition :func:`with_hour_partition` assigns."""
    return ~F.least(
        *(
            F.col(name).eqNullSafe(expected)
            for name, expected in _derive_partition_columns().items()
        )
    )


class Archive(PartitionedDataset):
    """Messages partitioned by hour. Messages without a timestamp go to the null partition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schemas.ARCHIVED_MESSAGE, PARTITION_COLUMNS, _FILE_SORT_COLUMNS
        )

    def hours(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[datetime]:
        """Return the sorted UTC hours in ``[start, end)`` that have a partition."""
        hours = {
            utc_datetime(*partition)
            for partition in self.partitions()
            if None not in partition
        }
        return _filter_hours_in_range(hours, start, end)

    def read_hours(self, timestamps: Iterable[str | datetime]) -> DataFrame:
        """Read the UTC hour partitions containing ``timestamps``, which may have any UTC offset."""
        hours = map(parse_hour, timestamps)
        return self.read((hour.year, hour.month, hour.day, hour.hour) for hour in hours)

    def begin_expiry(self, cutoff_date: date) -> None:
        """Write a start marker for the expiry of messages before ``cutoff_date`` (UTC)."""
        sequence_number = len(self._expiries("begun"))
        files.touch(
            self.spark, f"{self.path}/_expiries/begun/{cutoff_date}.{sequence_number}"
        )

    def end_expiry(self) -> None:
        for name in set(self._expiries("begun")) - set(self._expiries("ended")):
            files.touch(self.spark, f"{self.path}/_expiries/ended/{name}")

    def is_expiring(self) -> bool:
        return self._expiries("begun") != self._expiries("ended")

    def expiry_count(self) -> int:
        return len(self._expiries("ended"))

    def horizon(self) -> date:
        """Return the retention cutoff. Earlier days hold only messages that arrived after expiry."""
        cutoff_dates = (
            date.fromisoformat(name.partition(".")[0])
            for name in self._expiries("begun")
        )
        return max(cutoff_dates, default=date.min)

    def unexpired(self, hours: Iterable[datetime]) -> list[datetime]:
        """Return the hours still within retention, whose results can be rebuilt from the archive."""
        cutoff_date = self.horizon()
        return [hour for hour in hours if hour.date() >= cutoff_date]

    def _expiries(self, state: str) -> list[str]:
        markers = files.glob_paths(self.spark, f"{self.path}/_expiries/{state}/[0-9]*")
        return [marker.rpartition("/")[2] for marker in markers]


class EventTimeArchive(Archive):
    """An archive view that reads hours by event time, regardless of the stored partition.

    A single scan finds messages in the wrong partition, including partitions with null values.
    The underlying archive is not modified.
    """

    def __init__(self, archive: Archive):
        super().__init__(archive.spark, archive.path)
        self._strays = materialize(
            with_hour_partition(self.read().filter(is_in_wrong_partition()))
        )

    def hours(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[datetime]:
        return _filter_hours_in_range(
            {*super().hours(), *collect_distinct_hours(self._strays)}, start, end
        )

    def read_hours(self, timestamps: Iterable[str | datetime]) -> DataFrame:
        hours = [parse_hour(timestamp) for timestamp in timestamps]
        correctly_partitioned = (
            super().read_hours(hours).filter(~is_in_wrong_partition())
        )
        return correctly_partitioned.unionByName(self._strays.filter(in_hours(hours)))


def _derive_partition_columns() -> dict[str, Column]:
    day = utc_date()
    return dict(
        zip(
            PARTITION_COLUMNS,
            [F.year(day), F.month(day), F.dayofmonth(day), hour_of_day()],
        )
    )


def _filter_hours_in_range(
    hours: set[datetime], start: datetime | None, end: datetime | None
) -> list[datetime]:
    return sorted(
        hour
        for hour in hours
        if (start is None or start <= hour) and (end is None or hour < end)
    )
