"""UTC time arithmetic.

Spark's ``year``, ``hour`` and ``to_date`` use the session time zone, so a stream and a batch
job in different zones would assign the same message to different hours. These helpers use
epoch-based arithmetic instead.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the half-open, epoch-aligned bucket containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def time_bucket_start(bucket: Column, seconds: int) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return F.timestamp_seconds(bucket * seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def hour_start(timestamp: Column | str = "timestamp") -> Column:
    return time_bucket_start(time_bucket(timestamp, HOUR), HOUR)


def hour_of_day(timestamp: Column | str = "timestamp") -> Column:
    return F.pmod(time_bucket(timestamp, HOUR), 24).cast("int")


def utc_date(timestamp: Column | str = "timestamp") -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_datetime(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def parse_hour(moment: str | datetime) -> datetime:
    """Parse an ISO-8601 date-time and truncate it to the UTC hour. The offset is required."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    if parsed.tzinfo is None:
        raise ValueError(
            f"{moment!r} has no UTC offset; end it with Z or, for example, +02:00"
        )
    return parsed.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)


def collect_distinct_hours(df: DataFrame) -> list[datetime]:
    """Collect the distinct UTC hours in ``df``, sorted. At most 8,784 values per year of data."""
    buckets = df.select(time_bucket("timestamp", HOUR)).dropna().distinct().collect()
    return sorted(EPOCH + timedelta(hours=bucket) for (bucket,) in buckets)


def in_hours(hours: Sequence[datetime]) -> Column:
    """Match rows with ``timestamp`` in the given UTC hours. The range filter is pushed down."""
    if not hours:
        return F.lit(False)
    ts = F.col("timestamp")
    in_range = (
        ts.isNotNull()
        & (ts >= min(hours))
        & (ts < add_seconds(F.lit(max(hours)), HOUR))
    )
    # A SQL string passes thousands of hours to the JVM in a single call.
    buckets_sql = ", ".join(str((hour - EPOCH) // timedelta(hours=1)) for hour in hours)
    return in_range & F.expr(
        f"floor(unix_seconds(`timestamp`) / {HOUR}) IN ({buckets_sql})"
    )
