"""Filter and join predicates shared across reports."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Match rows where all ``columns`` are non-null. Unlike ``dropna``, this supports pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def has_traffic(*columns: str) -> Column:
    """Match messages with positive bytes where all ``columns`` are non-null."""
    return all_not_null(*columns) & (F.col("bytes") > 0)


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, *join_keys: str
) -> Column:
    """Build an equi-join condition that treats null keys as equal."""
    return reduce(and_, (left[key].eqNullSafe(right[key]) for key in join_keys))
