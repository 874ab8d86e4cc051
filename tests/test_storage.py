from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.sources import files, scratch
from cellmeter.sources.archive import Archive, with_hour_partition
from cellmeter.sources.jdbc import Database, JdbcTable, Transaction
from cellmeter.sources.partitioned import PartitionedDataset
from cellmeter.sources.upsert import MergeOnReadTable, UpsertTable
from tests.support import assert_rows_equal, at, make_df, make_message

COUNT_SCHEMA = schemas.schema(id=schemas.TEXT, value=schemas.LONG)


def make_metric_row(hour, value=1, id="k"):
    return at(3600 * hour), id, value, schemas.APP_TOTAL


def fold(rows):
    return rows.groupBy("id").agg(F.sum("value").alias("value"))


def add(stored, changes):
    return fold(stored.unionByName(changes))


def test_jdbc_append_matches_existing_table_columns_by_name(spark, database):
    with database.transaction(spark) as transaction:
        transaction.execute(
            "CREATE TABLE users (quota BIGINT, email VARCHAR(9), note VARCHAR(9), "
            "name VARCHAR(9), id VARCHAR(9))"
        )
    users_table = JdbcTable(spark, database, "users", schemas.USER)
    rows = [("d1", "N", "e", 5), ("d2", None, "f", 90), ("d3", "", None, None)]
    users_table.append_once(make_df(spark, schemas.USER, rows), "seed")
    assert_rows_equal(users_table.read(), rows)


def test_jdbc_append_excludes_duplicates_from_task_retries(
    spark, database, monkeypatch
):
    table = JdbcTable(spark, database, "bytes", schemas.METRIC)
    table.create()
    original_save = JdbcTable._save

    def save_with_duplicates(self, rows, name, mode):
        monkeypatch.setattr(JdbcTable, "_save", original_save)
        original_save(self, rows.union(rows), name, mode)

    monkeypatch.setattr(JdbcTable, "_save", save_with_duplicates)
    table.append_once(make_df(spark, schemas.METRIC, [make_metric_row(0)]), "first")
    assert_rows_equal(table.read(), [make_metric_row(0)])


def test_failed_jdbc_append_can_be_retried(spark, database, crash_once):
    table = JdbcTable(spark, database, "bytes", schemas.METRIC)
    table.create()
    table.append_once(make_df(spark, schemas.METRIC, [make_metric_row(0)]), "first")
    second_batch_df = make_df(spark, schemas.METRIC, [make_metric_row(1)])
    crash_once(Transaction, "execute", after=True, skip=1)
    with pytest.raises(OSError):
        table.append_once(second_batch_df, "second")
    assert_rows_equal(table.read(), [make_metric_row(0)])
    assert table.append_once(second_batch_df, "second")
    assert_rows_equal(table.read(), [make_metric_row(0), make_metric_row(1)])


def test_database_repr_hides_credentials(monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv("CELLMETER_DB_PASSWORD", "not-a-real-password")
    database = Database.from_environment(
        "jdbc:postgresql://db.invalid/x?password=not-a-real-one"
    )
    assert database.spark_options()["password"] == "not-a-real-password"
    assert "not-a-real" not in repr(database)


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="plain table name"):
        JdbcTable(
            spark, Database("jdbc:none"), "bytes; DROP TABLE bytes", schemas.METRIC
        )


def test_read_hours_scans_only_requested_partitions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    messages = [
        make_message(0),
        make_message(3599),
        make_message(3600),
        make_message(None),
    ]
    archive.append_once(
        with_hour_partition(make_df(spark, schemas.MESSAGE, messages)), "first"
    )
    assert archive.hours() == [at(0), at(3600)]
    hour_df = archive.read_hours([at(0), at(-3600)])
    assert_rows_equal(hour_df, [(*row, 2025, 1, 6, 17) for row in messages[:2]])
    assert all(
        "/year=2025/month=1/day=6/hour=17/" in path for path in hour_df.inputFiles()
    )


@pytest.mark.parametrize("after", [False, True])
def test_upsert_is_idempotent_after_crash_during_overwrite(
    spark, tmp_path, crash_once, after
):
    table = UpsertTable(
        spark, str(tmp_path), COUNT_SCHEMA, F.pmod(F.hash("id"), F.lit(4))
    )
    changes = make_df(spark, COUNT_SCHEMA, [("a", 1), ("b", 2), (None, 3)])
    table.upsert(changes, "first", add)
    crash_once(PartitionedDataset, "_write", after=after)
    with pytest.raises(OSError):
        table.upsert(changes, "second", add)
    table.upsert(changes, "second", add)
    table.upsert(changes, "first", add)
    assert_rows_equal(table.read(), [("a", 2), ("b", 4), (None, 6)])


def test_merge_on_read_writes_only_deltas_until_bucket_is_compacted(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), COUNT_SCHEMA, "id", fold, buckets=2, max_files=3
    )
    table.add(make_df(spark, COUNT_SCHEMA, [(f"d{i}", 1) for i in range(1000)]), "seed")
    for batch_id, expected_count in (
        ("a", 1001),
        ("a", 1001),
        ("b", 1002),
        ("c", 1000),
    ):
        table.add(make_df(spark, COUNT_SCHEMA, [("d7", 1)]), batch_id)
        assert spark.read.parquet(str(tmp_path)).count() == expected_count
    assert_rows_equal(table.read().filter("value > 1"), [("d7", 4)])


def test_merge_on_read_rejects_bucket_count_mismatch(spark, tmp_path):
    for _ in range(2):
        MergeOnReadTable(spark, str(tmp_path), COUNT_SCHEMA, "id", fold, 4)
    with pytest.raises(ValueError, match="another number of buckets"):
        MergeOnReadTable(spark, str(tmp_path), COUNT_SCHEMA, "id", fold, 8)


def test_remove_if_owned_deletes_only_dirs_created_by_this_process(spark, tmp_path):
    owned_dir = files.create_unique_folder(spark, str(tmp_path), "work")
    assert not files.remove_if_owned(spark, str(tmp_path))
    assert not files.remove_if_owned(spark, f"{owned_dir}/..")
    assert Path(owned_dir).exists()
    assert files.remove_if_owned(spark, owned_dir)
    assert not Path(owned_dir).exists()


def test_cleanup_removes_only_scratch_dirs_created_in_context(spark):
    existing_dir = scratch.create_scratch_dir(spark, "earlier")
    with scratch.tidy_afterwards(spark):
        scoped_dir = scratch.create_scratch_dir(spark, "inside")
    assert files.filter_existing_paths(spark, [existing_dir, scoped_dir]) == [
        existing_dir
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert scratch.get_scratch_root(session) == "hdfs:///shared"
