"""Map-side partial aggregation without a shuffle.

``groupBy`` also aggregates map-side, but then shuffles on all grouping columns. A subsequent join
on just one of them requires a second shuffle.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def sum_within_tasks(
    df: DataFrame,
    sum_columns: Sequence[str],
    order: Sequence[str],
    chunk_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Merge rows that agree in all but the whole numbers ``summable``, without a shuffle.

    A task merges ``chunk_bytes`` of rows at a time, so a sum may come out in several parts. A part
    is null if all of its values are. Each chunk is sorted, by ``order`` first: equal texts that
    stand side by side take little room in the next shuffle. No column may be nested.
    """
    if not all(
        isinstance(df.schema[name].dataType, IntegralType) for name in sum_columns
    ):
        raise TypeError(f"{', '.join(sum_columns)} must be whole numbers")
    group_columns = [*order, *df.drop(*order, *sum_columns).columns]
    widened = df.withColumns({name: F.col(name).cast("long") for name in sum_columns})

    # Nested functions are pickled by value, so executors do not need this package installed.
    def may_overflow(values: pa.ChunkedArray) -> bool:
        bounds = pc.min_max(values).as_py().values()
        return any(abs(bound or 0) * len(values) >= 2**63 for bound in bounds)

    def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        # Arrow sums overflow silently, so leave chunks that could overflow for Spark to aggregate.
        if any(may_overflow(table[name]) for name in sum_columns):
            return chunk
        groups = table.group_by(group_columns, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in sum_columns])
        renamed = sums.rename_columns([*group_columns, *sum_columns]).select(
            table.column_names
        )
        return renamed.sort_by(
            [(name, "ascending") for name in group_columns]
        ).to_batches(10_000)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from aggregate_chunk(chunk)
                chunk, buffered_bytes = [], 0
        if chunk:
            yield from aggregate_chunk(chunk)

    return widened.mapInArrow(aggregate_partition, widened.schema)
