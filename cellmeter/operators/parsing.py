"""Parsing of raw topic records into typed messages, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.payload import parse_json_timestamp, parse_json_integer

# Misspelt timestamp key sent by some antennas.
MISSPELT_TIME_KEY = "timestmap"


def parse_messages(
    records: DataFrame, keep: Sequence[str] = (), other_times: Sequence[str] = ()
) -> DataFrame:
    """Parse each record's JSON payload into bytes, timestamp, app, id and antenna_id.

    No records are dropped. Missing or wrongly typed fields are null, and a malformed payload yields
    null for all five. Input columns listed in ``keep`` are passed through and come first. Payload
    keys listed in ``other_times`` are parsed as timestamps and come last.
    """
    fields = [
        "bytes variant",
        "timestamp variant",
        "app string",
        "id string",
        "antenna_id string",
    ]
    fields += [f"{key} variant" for key in other_times]
    payload = F.from_json(F.col("value").cast("string"), ", ".join(fields))
    message = F.struct(
        parse_json_integer(F.col("bytes")).alias("bytes"),
        parse_json_timestamp(F.col("timestamp")).alias("timestamp"),
        "app",
        "id",
        "antenna_id",
        *(parse_json_timestamp(F.col(key)).alias(key) for key in other_times),
    )
    return records.select(*keep, _expand_struct_once(payload)).select(
        *keep, _expand_struct_once(message)
    )


def _expand_struct_once(struct_column: Column) -> Column:
    """Expand a struct into top-level columns, evaluating it only once.

    Spark would inline a plain projection into every downstream filter; a generator prevents this.
    """
    return F.inline(F.array(struct_column))


def recover_misspelt_times(
    records: DataFrame, fallback_key: str = MISSPELT_TIME_KEY
) -> DataFrame:
    """Fill in missing timestamps from ``fallback_key`` and return only the recovered messages."""
    return (
        parse_messages(records, other_times=[fallback_key])
        .filter(F.col(fallback_key).isNotNull() & F.col("timestamp").isNull())
        .withColumn("timestamp", F.col(fallback_key))
        .drop(fallback_key)
    )
