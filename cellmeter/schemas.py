"""Input and serving table schemas, and metric names."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LOG_POSITION = schema(log_partition=LONG, log_offset=LONG)
# Sorting by these columns gives the order of arrival.
ARRIVAL = schema(schema(arrived_at=TIME), LOG_POSITION)
RECORD = schema(LOG_POSITION, arrived_at=TIME, msg_key=TEXT, value=BINARY)
MESSAGE = schema(bytes=LONG, timestamp=TIME, app=TEXT, id=TEXT, antenna_id=TEXT)
HOUR_PARTITION = schema(year=INT, month=INT, day=INT, hour=INT)
ARCHIVED_MESSAGE = schema(MESSAGE, HOUR_PARTITION)

USER = schema(id=TEXT, name=TEXT, email=TEXT, quota=LONG)
USER_CHANGE = schema(schema(change_id=LONG, changed_at=TIME, op=TEXT), USER)

METRIC = schema(timestamp=TIME, id=TEXT, value=LONG, type=TEXT)
METRIC_KEY = ("timestamp", "id", "type")
QUOTA_BREACH = schema(email=TEXT, usage=LONG, quota=LONG, timestamp=TIME)

# Values of a metric row's `type` column; dashboards filter on these exact strings.
ANTENNA_TOTAL = "antenna_bytes_total"
DEVICE_TOTAL = "id_bytes_total"
APP_TOTAL = "app_bytes_total"
MAIL_TOTAL = "mail_bytes_total"
