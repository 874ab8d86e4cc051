"""Enrichment of messages with user metadata."""

from pyspark.sql import DataFrame

from cellmeter import schemas
from cellmeter.operators.skew import skew_aware_join


def enrich(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join messages with user metadata on ``id``.

    Messages from unregistered devices are dropped, and duplicate registrations produce duplicate
    messages. The message columns come first, followed by id, name, email and quota.
    """
    message_columns = [name for name in messages.columns if name != "id"]
    return skew_aware_join(messages, users, "id").select(
        *message_columns, *schemas.USER.names
    )
