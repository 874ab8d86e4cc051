"""Ordered window operations for groups that are too large for one task.

A window function sorts each group in a single task. These operators split each group into ordered
chunks that are processed in parallel. The window that spans the whole group processes only one
summary row per chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.times import time_bucket
from cellmeter.operators.skew import HotKeySalter
from cellmeter.sources.scratch import materialize

Aggregate = Callable[[str], Column]


def with_running_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Aggregate,
    value: Column,
    *,
    by: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    inclusive: bool = True,
) -> DataFrame:
    """Add the running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` within each ``by`` group.

    ``chunk`` must be non-decreasing in ``order``, with nulls first. If ``inclusive`` is false, the
    current row is excluded. This can also emulate ``lag``: the exclusive maximum of a struct that
    starts with the sort columns is the previous row.
    """
    chunk_window = (
        Window.partitionBy(*by, "_chunk")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        _add_chunk_prefix_rows(
            df.withColumns({"_chunk": chunk, "_value": value}), agg_func, by
        )
        .withColumn(output_column, agg_func("_value").over(chunk_window))
        .filter("_own")
        .drop("_chunk", "_value", "_own")
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a 1-based row number within each group, for sort orders without natural chunks.

    Range partitions serve as the chunks. They are materialized because Spark samples the data to
    choose their boundaries, and resampling would produce different ones.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    numbered = with_running_aggregate(
        materialize(partitioned),
        output_column,
        F.sum,
        F.lit(1),
        by=by,
        chunk=F.col("_range"),
        order=order,
    )
    return numbered.drop("_range")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    chunk_seconds: int,
    salted: bool = True,
) -> DataFrame:
    """Join each event to the ``version`` of its key in effect at the event's ``timestamp``.

    ``versions`` contains the join key, a valid-from ``timestamp`` (null means no lower bound) and
    other columns, which become the fields of the ``version`` struct and break ties in column order.
    ``version`` is null for events before the first version. This avoids joining each event to every
    version of its key.

    Events are independent, so skewed chunks are salted and their versions replicated to each salt
    bucket. Set ``salted`` to false if each chunk is known to contain few events.
    """
    chunk = time_bucket("timestamp", chunk_seconds).alias("_chunk")
    fields = [name for name in versions.columns if name not in (key, "timestamp")]
    version = F.struct("timestamp", *fields).alias("_value")
    chunked_events = events.select("*", chunk)
    chunked_versions = versions.select(key, "timestamp", chunk, version)
    timeline = _add_chunk_prefix_rows(
        chunked_events.unionByName(chunked_versions, allowMissingColumns=True),
        F.max,
        [key],
    )

    is_event = F.col("_value").isNull()
    salts = F.lit([0])
    if salted:
        salter = HotKeySalter(chunked_events, key, "_chunk")
        salts = F.when(is_event, F.array(salter.one(events.columns))).otherwise(
            salter.every()
        )
    running_window = (
        Window.partitionBy(key, "_chunk", "_piece")
        .orderBy("_own", "timestamp", is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_piece", F.explode(salts))
        .withColumn("version", F.max("_value").over(running_window))
        .filter(is_event)
        .select(*events.columns, "version")
    )


def magnitude_bucket(amount: Column) -> Column:
    """Return a log-scale chunk for sorting by amount: at most 65,536 buckets, each 0.07% wide."""
    return F.floor(F.log2(F.greatest(amount, F.lit(1))) * 1024)


def _add_chunk_prefix_rows(
    df: DataFrame, agg_func: Aggregate, by: Sequence[str]
) -> DataFrame:
    """Add a row per ``_chunk``, with ``_own`` false, aggregating ``_value`` over earlier chunks."""
    prefix_window = (
        Window.partitionBy(*by)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_rows = (
        df.groupBy(*by, "_chunk")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(prefix_window), "_own": F.lit(False)}
        )
        .filter(F.col("_value").isNotNull())
    )
    return df.withColumn("_own", F.lit(True)).unionByName(
        prefix_rows, allowMissingColumns=True
    )
