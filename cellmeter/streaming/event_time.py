"""Watermarks that support event times before 1970.

Spark's initial watermark is the epoch, so it would drop earlier messages as late, even from a
backlog. Timestamps are therefore shifted forward by a whole number of slide intervals before they
enter Spark's state store, and shifted back on output.
"""

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.times import EPOCH, utc_datetime

# This offset shifts the earliest possible message timestamp well past the epoch.
_MIN_LEAD = EPOCH - utc_datetime(1, 1, 1) + timedelta(days=366)
_INTERVAL_PART_PATTERN = re.compile(
    r"(\d+(?:\.\d+)?)\s+(week|day|hour|minute|second|millisecond|microsecond)s?"
)


class EventTime:
    """Shifts event time for epoch-aligned windows starting every ``slide``, e.g. ``"5 minutes"``."""

    def __init__(self, slide: str):
        parts = {
            f"{unit}s": float(number)
            for number, unit in _INTERVAL_PART_PATTERN.findall(slide.lower())
        }
        interval = timedelta(**parts)
        if not interval:
            raise ValueError(f"{slide!r} is no length of time, such as '5 minutes'")
        self._lead = (_MIN_LEAD // interval + 1) * interval // timedelta(microseconds=1)

    def watermarked(self, messages: DataFrame, delay: str) -> DataFrame:
        shifted_time = F.timestamp_micros(F.unix_micros("timestamp") + self._lead)
        return messages.withColumn("timestamp", shifted_time).withWatermark(
            "timestamp", delay
        )

    def restored(self, time_col: Column | str) -> Column:
        return F.timestamp_micros(F.unix_micros(time_col) - self._lead)
