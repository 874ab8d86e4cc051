"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.memory import enable_native_heap_trim
from cellmeter.session import settings
from cellmeter.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def row_key() -> Column:
    """Build a composite key that distinguishes documents even if ids are duplicated or null.

    Only rows with the same id and text hash share a key. The key is a struct, so joins on it are
    null-safe. Both fields are nullable to match the schema read back from a table; casting between
    nullable and non-nullable fields would add a shuffle.
    """
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("hash")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and ``row``, a struct that isolates input columns from intermediate ones."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``key``. Spark drops most duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        df.withColumn("_repeat", row_number)
        .filter(F.col("_repeat") == 1)
        .drop("_repeat")
    )


def partition_by_group(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition and sort by ``group`` for :func:`cellmeter.llm.arrays.rebatch_by_group`."""
    return df.repartition("group").sortWithinPartitions("group", *sort_cols)


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, read it back, and release shuffle files and native memory."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        materialized = materialize(df)
    enable_native_heap_trim(df.sparkSession)
    return materialized


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)
