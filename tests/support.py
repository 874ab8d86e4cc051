"""Helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cellmeter import schemas

START = datetime(2025, 1, 6, 17, tzinfo=timezone.utc)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

INPUT_SCHEMAS = {
    "usage_topic": schemas.RECORD,
    "drift_topic": schemas.RECORD,
    "usage_archive": schemas.ARCHIVED_MESSAGE,
    "user_metadata": schemas.USER,
    "user_changes": schemas.USER_CHANGE,
    "bytes_hourly": schemas.METRIC,
}


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_message(seconds, size=1, id="d1", antenna="a1", app="CHAT"):
    return size, at(seconds), app, id, antenna


def payload(seconds, size=1, id="d1", antenna="a1", app="CHAT"):
    timestamp = None if seconds is None else at(seconds).isoformat()
    fields = {
        "timestamp": timestamp,
        "id": id,
        "antenna_id": antenna,
        "app": app,
        "bytes": size,
    }
    return json.dumps(fields).encode()


def make_arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_tuples(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return tuple(value) if isinstance(value, list) else value


def assert_rows_equal(result, expected):
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""

    def mask_floats(row):
        return tuple("float" if isinstance(value, float) else value for value in row)

    actual = collect_tuples(result)
    count_diff = Counter(map(mask_floats, actual))
    count_diff.subtract(map(mask_floats, expected))
    assert (
        not +count_diff and not -count_diff
    ), f"unexpected: {list(+count_diff)[:5]}; missing: {list(-count_diff)[:5]}"
    if any(isinstance(value, float) for row in actual for value in row):
        sorted_rows = (
            sorted(rows, key=lambda row: repr(mask_floats(row)))
            for rows in (actual, expected)
        )
        for actual_row, expected_row in zip(*sorted_rows):
            float_pairs = [
                pair
                for pair in zip(actual_row, expected_row)
                if isinstance(pair[0], float)
            ]
            within_tolerance = [
                math.isclose(*pair, rel_tol=1e-8, abs_tol=1e-12) for pair in float_pairs
            ]
            assert all(within_tolerance), f"{actual_row} is not {expected_row}"


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register the input tables in ``data_dir`` as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, collect_tuples(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]
