"""Export one JSON document per customer containing all of their archived usage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import DAY, utc_date
from cellmeter.operators.ordered import as_of_join
from cellmeter.operators.users import DELETE

DOCUMENT_SCHEMA = (
    "email string, devices array<struct<"
    "id string, usage array<struct<day date, app string, messages bigint, bytes bigint>>>>"
)


def run(
    messages: DataFrame, users: DataFrame, changes: DataFrame, export_dir: str
) -> None:
    """Write one JSON line per current or former email, overwriting any previous export.

    Each document lists the customer's devices, with message and byte totals per day and app for
    the periods in which the customer owned the device.
    """
    upserts = changes.filter(F.col("op") != DELETE)
    customers = users.select("email").union(upserts.select("email")).dropna().distinct()
    devices = (
        _attribute_usage_to_owners(messages, users, changes)
        .groupBy("email", "id")
        .agg(_collect_sorted_list("day", "app", "messages", "bytes").alias("usage"))
        .groupBy("email")
        .agg(_collect_sorted_list("id", "usage").alias("devices"))
    )
    documents = customers.join(devices, "email", "left")
    export_df = documents.withColumn("devices", F.coalesce("devices", F.array()))
    export_df.write.json(
        f"{export_dir}/documents", mode="overwrite", ignoreNullFields=False
    )


def read(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export as flat usage rows. A customer with no usage gets one row with 0 messages."""
    return (
        spark.read.json(f"{export_dir}/documents", DOCUMENT_SCHEMA, mode="FAILFAST")
        .select("email", F.inline_outer("devices"))
        .select("email", "id", F.inline_outer("usage"))
        .fillna({"messages": 0})
    )


def _attribute_usage_to_owners(
    messages: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Attribute usage to the device's owner at event time, or its initial owners before any change."""
    owner = F.when(F.col("op") != DELETE, F.col("email")).alias("email")
    versions = changes.select(
        "id", F.col("changed_at").alias("timestamp"), "change_id", owner
    )
    valid_messages = messages.filter(all_not_null("id", "timestamp")).select(
        "id", "timestamp", "app", "bytes"
    )
    initial_owners = (
        users.select("id", F.col("email").alias("first_email")).dropna().distinct()
    )
    return (
        as_of_join(valid_messages, versions.filter(all_not_null("id")), "id", DAY)
        .withColumns({"day": utc_date(), "unchanged": F.isnull("version")})
        .groupBy("id", "day", "app", "unchanged", "version.email")
        .agg(F.count("*").alias("messages"), F.sum("bytes").alias("bytes"))
        .join(
            initial_owners.withColumn("unchanged", F.lit(True)),
            ["id", "unchanged"],
            "left",
        )
        .groupBy(F.coalesce("email", "first_email").alias("email"), "id", "day", "app")
        .agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))
        .filter(all_not_null("email"))
    )


def _collect_sorted_list(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))
