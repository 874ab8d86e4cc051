import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from cellmeter.operators.partial_sums import sum_within_tasks
from cellmeter.schemas import DOUBLE, INT, LONG, TEXT, TIME, schema
from cellmeter.session import settings
from tests.support import assert_rows_equal, at, make_df, collect_tuples


def test_aggregates_and_sorts_within_partition(spark):
    rows = [
        (2, at(0.5), "b", 2**31 - 1),
        (-1, None, "a", 1),
        (None, at(0.5), None, 1),
    ] * 3
    rows += [(None, at(0.5), "b", 0), (7, at(1), "B", 1)]
    facts = make_df(
        spark, schema(bytes=LONG, time=TIME, key=TEXT, rows=INT), rows
    ).coalesce(1)
    assert collect_tuples(
        sum_within_tasks(facts, ["rows", "bytes"], order=["key"])
    ) == [
        (7, at(1), "B", 1),
        (-3, None, "a", 3),
        (6, at(0.5), "b", 3 * (2**31 - 1)),
        (None, at(0.5), None, 3),
    ]


def test_task_buffers_one_chunk_at_a_time(spark):
    facts = spark.range(1100, numPartitions=1).selectExpr("id % 2 AS key", "1 AS rows")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        partial_sums = sum_within_tasks(
            facts, ["rows"], order=["key"], chunk_bytes=3000
        )
        assert_rows_equal(partial_sums, [(0, 100), (1, 100)] * 5 + [(0, 50), (1, 50)])


def test_sum_overflow_raises_arithmetic_exception(spark):
    facts = make_df(spark, schema(key=TEXT, bytes=LONG), [("a", 2**62)] * 2).coalesce(1)
    with pytest.raises(ArithmeticException):
        sum_within_tasks(facts, ["bytes"], order=["key"]).agg(F.sum("bytes")).collect()


def test_rejects_fractional_columns_instead_of_truncating(spark):
    facts = make_df(spark, schema(key=TEXT, share=DOUBLE), [("a", 0.5)])
    with pytest.raises(TypeError, match="whole numbers"):
        sum_within_tasks(facts, ["share"], order=["key"])
