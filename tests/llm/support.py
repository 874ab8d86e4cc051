"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame

DOCUMENT = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "key row group hash size spans items words place range score label host taken due _repeat count"
).split()


def make_df(spark, schema: pa.Schema, rows) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents(spark, rows) -> DataFrame:
    """Create documents with an extra column for each of :data:`CONFLICTING_COLUMN_NAMES`."""
    return with_conflicting_columns(make_df(spark, DOCUMENT, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def check_and_drop_extra_columns(docs: DataFrame) -> DataFrame:
    """Assert that the extra columns from :func:`make_documents` are unchanged, then drop them."""
    assert docs.columns == [*DOCUMENT.names, *CONFLICTING_COLUMN_NAMES]
    table = docs.toArrow()
    assert {
        value for name in CONFLICTING_COLUMN_NAMES for value in table[name].to_pylist()
    } <= {"mine"}
    return table.select(DOCUMENT.names)


def random_words(word_count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(word_count)]


def random_text(word_count: int, seed: int) -> str:
    return " ".join(random_words(word_count, seed))


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "MapInArrow"))
