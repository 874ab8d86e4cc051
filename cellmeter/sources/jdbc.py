"""Result tables in a relational database.

Spark commits JDBC writes per task, so a failed job leaves a partially written batch and a
retried task can insert duplicates. Executors therefore write to a staging table, and a single
database transaction publishes its rows to the table that dashboards read.
"""

import os
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from cellmeter.functions.times import in_hours
from cellmeter.session import cached, is_local
from cellmeter.sources.partitioned import create_empty_df

URL_SETTING = "spark.cellmeter.jdbc.url"
COMMIT_LOG_TABLE = "cellmeter_deliveries"
CONNECTIONS = 8

_STAGING_ATTEMPTS = 3
_ONE_HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` go to Spark's JDBC source, e.g. ``driver`` and ``user``.

    ``connections`` limits how many tasks access the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS

    @classmethod
    def from_environment(
        cls, url: str, connections: int = CONNECTIONS, /, **options: str
    ) -> "Database":
        """Read CELLMETER_DB_USER and CELLMETER_DB_PASSWORD, which stay out of process listings."""
        env_values = {
            key: os.environ.get(f"CELLMETER_DB_{key.upper()}")
            for key in ("user", "password")
        }
        credentials = {
            key: value for key, value in env_values.items() if value is not None
        }
        return cls(url, credentials | options, connections)

    def spark_options(self) -> dict[str, str]:
        defaults = {
            "numPartitions": str(self.connections),
            "fetchsize": "10000",
            "batchsize": "10000",
        }
        return {**defaults, **self.options, "url": self.url}

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator["Transaction"]:
        """Open a transaction that commits on success and rolls back on error."""
        if "driver" in self.options:
            # Unlike DriverManager, Spark's registry also finds drivers supplied with --jars.
            registry = (
                spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.options["driver"])
        properties = spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.cellmeter.jdbc.url``.

    In local mode, an unset URL falls back to an embedded, in-memory Derby database that exists
    for the duration of the block and is visible only to its own process.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database.from_environment(url)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    derby_url = f"jdbc:derby:memory:{uuid4().hex}"
    try:
        yield Database(f"{derby_url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{derby_url};drop=true")


class Transaction:
    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *parameters) -> None:
        self._prepare(sql, parameters).execute()

    def count(self, sql: str, *parameters) -> int:
        return int(self.first_row(sql, *parameters)[0])

    def first_row(self, sql: str, *parameters) -> list[str | None]:
        result = self._prepare(sql, parameters).executeQuery()
        result.next()
        values = [
            result.getString(1 + i)
            for i in range(result.getMetaData().getColumnCount())
        ]
        result.close()
        return values

    def has_table(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        namespace = self._connection.getCatalog(), self._connection.getSchema()
        return metadata.getTables(*namespace, stored_name, None).next()

    def quote(self, column: str) -> str:
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return f"{quote_char}{column}{quote_char}"

    def _prepare(self, sql: str, parameters: Sequence):
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(parameters, start=1):
            statement.setObject(position, value)
        return statement


class JdbcTable:
    """A JDBC-backed :class:`~cellmeter.sources.tables.Table`. Columns are matched by name."""

    def __init__(
        self, spark: SparkSession, database: Database, name: str, schema: StructType
    ):
        if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", name):
            raise ValueError(f"{name!r} is not a plain table name")
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema

    def create(self) -> None:
        self._save(create_empty_df(self.spark, self.schema), self.name, "ignore")

    def stored_schema(self) -> StructType:
        return self._load(dbtable=self.name).schema

    def read(self) -> DataFrame:
        return self._scan()

    def read_hours(self, hours: Sequence[datetime]) -> DataFrame:
        if not hours:
            return create_empty_df(self.spark, self.schema)
        return self._scan(min(hours), max(hours) + _ONE_HOUR).filter(in_hours(hours))

    def append_once(self, df: DataFrame, batch_id: str) -> bool:
        if self._is_delivered(batch_id):
            return False
        with self._publishing(df) as transaction:
            # The primary key makes a second concurrent write of this batch fail and roll back.
            transaction.execute(
                f"INSERT INTO {COMMIT_LOG_TABLE} VALUES (?, ?)", self.name, batch_id
            )
        return True

    def replace_hours(self, df: DataFrame, hours: Sequence[datetime]) -> None:
        timestamp_column = self._stored_names()["timestamp"]
        with self._publishing(df.filter(in_hours(hours))) as transaction:
            column = transaction.quote(timestamp_column)
            for start, end in _merge_hour_ranges(hours):
                transaction.execute(
                    f"DELETE FROM {self.name} WHERE {column} >= ? AND {column} < ?",
                    start,
                    end,
                )

    def replace_all(self, df: DataFrame) -> None:
        with self._publishing(df) as transaction:
            transaction.execute(f"DELETE FROM {self.name}")

    def recover(self) -> None:
        """Do nothing; the database rolls back incomplete writes automatically."""

    def _is_delivered(self, batch_id: str) -> bool:
        with self.database.transaction(self.spark) as transaction:
            if not transaction.has_table(COMMIT_LOG_TABLE):
                transaction.execute(
                    f"CREATE TABLE {COMMIT_LOG_TABLE} (table_name VARCHAR(255) NOT NULL, "
                    "delivery VARCHAR(255) NOT NULL, PRIMARY KEY (table_name, delivery))"
                )
            query = f"SELECT COUNT(*) FROM {COMMIT_LOG_TABLE} WHERE table_name = ? AND delivery = ?"
            return transaction.count(query, self.name, batch_id) > 0

    @contextmanager
    def _publishing(self, df: DataFrame) -> Iterator[Transaction]:
        """Stage ``df`` and yield a transaction that inserts the staged rows before committing."""
        stored_names = self._stored_names()
        with self._staged(df) as staging_table, self.database.transaction(
            self.spark
        ) as transaction:
            yield transaction
            target_columns = ", ".join(
                transaction.quote(stored_names[name]) for name in self.schema.names
            )
            source_columns = ", ".join(map(transaction.quote, self.schema.names))
            transaction.execute(
                f"INSERT INTO {self.name} ({target_columns}) SELECT {source_columns} FROM {staging_table}"
            )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Yield the name of a temporary staging table containing each row exactly once.

        Comparing row counts is sufficient, because task retries can only add duplicates.
        """
        with cached(df.select(*self.schema.names)) as cached_df:
            expected_count = cached_df.count()
            for _ in range(_STAGING_ATTEMPTS):
                staging_table = f"cellmeter_stage_{uuid4().hex[:12]}"
                try:
                    self._save(cached_df, staging_table, "errorifexists")
                    with self.database.transaction(self.spark) as transaction:
                        staged_count = transaction.count(
                            f"SELECT COUNT(*) FROM {staging_table}"
                        )
                    if staged_count == expected_count:
                        yield staging_table
                        return
                finally:
                    with self.database.transaction(self.spark) as transaction:
                        if transaction.has_table(staging_table):
                            transaction.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"{self.name}: staged {staged_count} rows where {expected_count} were sent"
        )

    def _scan(self, *bounds: datetime) -> DataFrame:
        """Read all rows, range-partitioned on the first timestamp or long column.

        ``bounds`` sets the range over which partitions are balanced; it does not filter rows.
        """
        range_fields = [
            col
            for col in self.schema
            if isinstance(col.dataType, (TimestampType, LongType))
        ]
        predicates = ["1 = 1"]
        if range_fields:
            name = self._stored_names()[range_fields[0].name]
            dtype = range_fields[0].dataType
            with self.database.transaction(self.spark) as transaction:
                column = transaction.quote(name)
                split_points = self._even_cuts(
                    transaction, column, isinstance(dtype, TimestampType), bounds
                )
            if split_points:
                predicates = [
                    f"{column} <= {split_points[0]} OR {column} IS NULL",
                    *(
                        f"{column} > {low} AND {column} <= {high}"
                        for low, high in pairwise(split_points)
                    ),
                    f"{column} > {split_points[-1]}",
                ]
        options = self.database.spark_options()
        df = self.spark.read.jdbc(
            options.pop("url"), self.name, predicates=predicates, properties=options
        )
        return df.select(*(F.col(name).alias(name) for name in self.schema.names))

    def _even_cuts(
        self,
        transaction: Transaction,
        column: str,
        is_timestamp: bool,
        bounds: Sequence[datetime],
    ) -> list[str]:
        """Return split points, as SQL literals, for at most one range partition per connection.

        Repeatedly bisects the range with the most rows and shrinks each half to its actual min and
        max. An outlier, such as a row from 1970, costs one split; a fixed stride would waste all.
        """
        parse, to_literal = (
            (datetime.fromisoformat, "'{}'".format) if is_timestamp else (int, str)
        )

        def query_range_stats(predicate: str, *parameters) -> list[tuple]:
            query = (
                f"SELECT COUNT({column}), MIN({column}), MAX({column}) FROM {self.name}"
            )
            row_count, low, high = transaction.first_row(
                f"{query} WHERE {predicate}", *parameters
            )
            return [] if low is None else [(int(row_count), parse(low), parse(high))]

        ranges = query_range_stats(
            f"{column} >= ? AND {column} < ?" if bounds else "1 = 1", *bounds
        )
        for _ in range(self.database.connections - 1):
            splittable = [
                (row_count, low, high) for row_count, low, high in ranges if low < high
            ]
            if not splittable:
                break
            ranges.remove(largest_range := max(splittable))
            _, low, high = largest_range
            midpoint = to_literal(low + (high - low) // 2)
            ranges += query_range_stats(
                f"{column} >= {to_literal(low)} AND {column} <= {midpoint}"
            )
            ranges += query_range_stats(
                f"{column} > {midpoint} AND {column} <= {to_literal(high)}"
            )
        return [to_literal(high) for high in sorted(high for *_, high in ranges)[:-1]]

    def _stored_names(self) -> dict[str, str]:
        return {name.lower(): name for name in self.stored_schema().names}

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.format("jdbc").load(
            **self.database.spark_options(), **options
        )

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        writer = (
            df.write.format("jdbc").mode(mode).options(**self.database.spark_options())
        )
        if "type" in self.schema.names:
            # Some databases store unbounded text as a CLOB, which pushed-down filters cannot compare.
            writer = writer.option("createTableColumnTypes", "type VARCHAR(4000)")
        writer.option("dbtable", table).save()


def _merge_hour_ranges(hours: Sequence[datetime]) -> list[tuple[datetime, datetime]]:
    """Merge consecutive hours into half-open ``[start, end)`` ranges."""
    starts = set(hours)
    ends = {hour + _ONE_HOUR for hour in hours}
    return list(zip(sorted(starts - ends), sorted(ends - starts)))
