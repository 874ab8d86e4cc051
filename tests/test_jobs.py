from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.jobs import (
    backfill,
    compaction,
    correction,
    erasure,
    refiling,
    repair,
    retention,
)
from cellmeter.jobs.user_merge import UserStore
from cellmeter.schemas import ANTENNA_TOTAL, APP_TOTAL, MAIL_TOTAL
from cellmeter.sources.archive import Archive, with_hour_partition
from cellmeter.sources.partitioned import PartitionedDataset
from cellmeter.sources.scratch import create_scratch_dir
from cellmeter.sources.tables import ParquetTable
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    make_message,
    payload,
    collect_tuples,
)

HOUR, DAY = 3600, 86400


def make_metric_rows(seconds, value):
    keys = {ANTENNA_TOTAL: "a1", APP_TOTAL: "CHAT", MAIL_TOTAL: "e1"}
    return [(at(seconds), key, value, metric) for metric, key in keys.items()]


def store(archive, *messages):
    df = with_hour_partition(make_df(archive.spark, schemas.MESSAGE, messages))
    archive.append_once(df, uuid4().hex)


def append_to_wrong_partition(archive, message, hour):
    df = make_df(
        archive.spark, schemas.ARCHIVED_MESSAGE, [(*message, 2025, 1, 6, hour)]
    )
    archive.append_once(df, uuid4().hex)


@pytest.fixture
def users(spark):
    return make_df(spark, schemas.USER, [("d1", "N", "e1", 10)])


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def working_copy(spark):
    return Archive(spark, f"{create_scratch_dir(spark, 'test')}/archive")


@pytest.fixture
def hourly_table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "hourly"), schemas.METRIC)


def test_backfill_resumes_after_crash(
    spark, tmp_path, archive, users, hourly_table, crash_once
):
    store(
        archive,
        make_message(0, 1),
        make_message(HOUR, 2),
        make_message(2 * HOUR, 3),
        make_message(None),
    )
    progress = ParquetTable(
        spark, str(tmp_path / "progress"), backfill.COMPLETED_HOUR_SCHEMA
    )
    job_args = archive, users, hourly_table, progress
    crash_once(ParquetTable, "append_once", skip=1)
    with pytest.raises(OSError):
        backfill.run(*job_args, hours_per_step=1)
    assert backfill.run(*job_args) == [at(HOUR), at(2 * HOUR)]
    assert backfill.run(*job_args) == []

    store(archive, make_message(HOUR, 5))
    assert backfill.run(*job_args, start=at(HOUR), end=at(2 * HOUR), redo=True) == [
        at(HOUR)
    ]
    assert_rows_equal(
        hourly_table.read(),
        make_metric_rows(0, 1)
        + make_metric_rows(HOUR, 7)
        + make_metric_rows(2 * HOUR, 3),
    )


def test_backfill_aggregates_mispartitioned_messages_by_event_hour(
    spark, tmp_path, archive, users, hourly_table
):
    store(archive, make_message(0, 120), make_message(HOUR, 2))
    append_to_wrong_partition(archive, make_message(5, 1), hour=18)
    append_to_wrong_partition(archive, make_message(DAY, 4), hour=None)
    progress = ParquetTable(
        spark, str(tmp_path / "progress"), backfill.COMPLETED_HOUR_SCHEMA
    )
    backfill.run(archive, users, hourly_table, progress, hours_per_step=1)
    assert_rows_equal(
        hourly_table.read(),
        make_metric_rows(0, 121) + make_metric_rows(HOUR, 2) + make_metric_rows(DAY, 4),
    )


def test_refiling_resumes_after_crash_and_skips_unaffected_partitions(
    archive, crash_once
):
    store(archive, make_message(0, 1), make_message(DAY, 2))
    append_to_wrong_partition(archive, make_message(5, 4), hour=18)
    append_to_wrong_partition(archive, make_message(None, 8), hour=17)
    unaffected_files = archive.read_hours([at(DAY)]).inputFiles()
    crash_once(PartitionedDataset, "_write_empty")
    with pytest.raises(OSError):
        refiling.run(archive)
    expected = [
        (6, 17, 2, 0, 0, 2, 5),
        (7, 17, 1, 0, 0, 1, 2),
        (None, None, 1, 0, 0, 1, 8),
    ]
    assert_rows_equal(refiling.run(archive).drop("year", "month"), expected)
    assert archive.read_hours([at(DAY)]).inputFiles() == unaffected_files


def test_correction_counts_late_records_once_and_skips_unaffected_hours(
    spark, archive, users, hourly_table
):
    store(archive, make_message(0, 1), make_message(HOUR, 2))
    initial_df = make_df(
        spark, schemas.METRIC, make_metric_rows(0, 1) + make_metric_rows(HOUR, 2)
    )
    hourly_table.replace_hours(initial_df, archive.hours())
    unaffected_files = hourly_table.read_hours([at(0)]).inputFiles()
    resent_records = [(0, offset, at(DAY), None, payload(HOUR, 2)) for offset in (1, 2)]
    late_df = make_df(
        spark, schemas.RECORD, resent_records + [(0, 3, at(DAY), None, None)]
    )

    changes = correction.run(late_df, "late", archive, users, hourly_table)
    assert_rows_equal(
        changes, [(*row, 2, "updated") for row in make_metric_rows(HOUR, 6)]
    )
    assert_rows_equal(correction.run(late_df, "late", archive, users, hourly_table), [])
    assert_rows_equal(
        hourly_table.read(), make_metric_rows(0, 1) + make_metric_rows(HOUR, 6)
    )
    assert archive.read().count() == 5
    assert hourly_table.read_hours([at(0)]).inputFiles() == unaffected_files


def test_repair_is_idempotent(spark, tmp_path, hourly_table):
    conflicting_rows = [(at(0), None, value, APP_TOTAL) for value in (1, 1, 2, None)]
    consistent_rows = [(at(0), "k", value, APP_TOTAL) for value in (5, 5, None)]
    duplicated_df = make_df(spark, schemas.METRIC, conflicting_rows + consistent_rows)
    conflicts = ParquetTable(spark, str(tmp_path / "conflicts"), schemas.METRIC)
    repair.run(duplicated_df, hourly_table, conflicts)
    repair.run(duplicated_df, hourly_table, conflicts)
    repair.run(hourly_table.read(), hourly_table, conflicts)
    assert_rows_equal(hourly_table.read(), [conflicting_rows[2], consistent_rows[0]])
    assert_rows_equal(conflicts.read(), conflicting_rows)


def test_compaction_recovers_without_data_loss_or_duplicates(working_copy, crash_once):
    archive = working_copy
    store(archive, make_message(0), make_message(None), make_message(HOUR))
    store(archive, make_message(0), make_message(None))
    rows = collect_tuples(archive.read())
    unaffected_files = archive.read_hours([at(HOUR)]).inputFiles()
    crash_once(PartitionedDataset, "_write")
    with pytest.raises(OSError):
        compaction.run(archive)
    # Worst case: a partition's old files are deleted and its new files are not yet in place.
    archive.drop([(2025, 1, 6, 17)])

    compaction.run(archive)
    assert_rows_equal(archive.read(), rows)
    assert len(archive.read().inputFiles()) == 3
    assert archive.read_hours([at(HOUR)]).inputFiles() == unaffected_files


def test_compaction_keeps_old_files_on_row_count_mismatch(archive, monkeypatch):
    store(archive, make_message(0))
    store(archive, make_message(1))
    old_files = set(archive.read().inputFiles())
    original_method = PartitionedDataset._replacing_rows
    monkeypatch.setattr(
        PartitionedDataset,
        "_replacing_rows",
        lambda *args: original_method(*args).limit(1),
    )
    with pytest.raises(RuntimeError, match="Row counts differ"):
        compaction.run(archive)
    archive.recover()
    assert set(archive.read().inputFiles()) == old_files


def test_compaction_splits_large_partition_into_multiple_files(tmp_path, archive):
    for batch in range(5):
        store(
            archive,
            *(make_message(n, n * 7919, id=f"device-{batch}-{n}") for n in range(1000)),
        )
    compaction.run(archive, file_bytes=30_000)
    sizes = [
        path.stat().st_size for path in tmp_path.glob("archive/year=*/**/*.parquet")
    ]
    assert 1 < len(sizes) <= -(-sum(sizes) // 30_000)
    assert archive.read().distinct().count() == archive.read().count() == 5000


def test_retention_counts_each_message_once(spark, tmp_path, working_copy, crash_once):
    archive = working_copy
    rollups = retention.RollupStore(spark, str(tmp_path))
    store(
        archive,
        make_message(0, 1),
        make_message(HOUR, 2),
        make_message(DAY, 4),
        make_message(None, 8),
    )
    crash_once(PartitionedDataset, "drop")
    with pytest.raises(OSError):
        retention.run(archive, rollups, date(2025, 1, 7))
    # Half of the day's partitions were dropped before the crash, then late data arrives for it.
    archive.drop([(2025, 1, 6, 17)])
    store(archive, make_message(HOUR, 16))

    retention.run(archive, rollups, date(2025, 1, 7))
    assert_rows_equal(archive.read().select("bytes"), [(4,), (8,)])
    assert_rows_equal(rollups.read(), [(date(2025, 1, 6), "d1", 3, 19)])


def test_retention_empties_expired_partitions_of_non_scratch_archive(
    spark, tmp_path, archive
):
    rollups = retention.RollupStore(spark, str(tmp_path / "history"))
    store(archive, make_message(0, 1), make_message(DAY, 4))
    (unrelated_file := tmp_path / "archive/year=2025/month=1/day=6/_note").touch()
    for _ in range(2):
        retention.run(archive, rollups, date(2025, 1, 7))
    assert archive.read().count() == 1 and unrelated_file.exists()
    tiers = retention.compute_usage_by_tier(archive, rollups).select("tier", "bytes")
    assert_rows_equal(tiers, [("summary", 1), ("raw", 4)])


def test_erasure_rewrites_only_affected_partitions(spark, working_copy):
    archive = working_copy
    retained_messages = [
        make_message(0, 1),
        make_message(0, 2, id=None),
        make_message(2 * HOUR, 4),
    ]
    store(
        archive,
        *retained_messages,
        make_message(0, id="gone"),
        make_message(HOUR, id="gone"),
    )
    unaffected_files = archive.read_hours([at(2 * HOUR)]).inputFiles()
    report = erasure.run(archive, spark.range(2).select(F.lit("gone").alias("id")))
    expected = [(17, 3, 1, 2, 3), (18, 1, 1, 0, 0), (19, 1, 0, 1, 4)]
    assert_rows_equal(report.drop("year", "month", "day"), expected)
    assert_rows_equal(archive.read().select(*schemas.MESSAGE.names), retained_messages)
    assert archive.read_hours([at(2 * HOUR)]).inputFiles() == unaffected_files


def test_resumed_erasure_empties_partition_with_no_retained_rows(
    spark, archive, crash_once
):
    store(
        archive,
        make_message(0),
        make_message(0, id="gone"),
        make_message(HOUR, id="gone"),
    )
    devices = spark.range(1).select(F.lit("gone").alias("id"))
    crash_once(PartitionedDataset, "_write_empty")
    with pytest.raises(OSError):
        erasure.run(archive, devices)
    erasure.run(archive, devices)
    assert_rows_equal(spark.read.parquet(archive.path).select("id"), [("d1",)])


def test_stale_change_does_not_override_newer_update_or_delete(spark, tmp_path):
    seed = [(id, "N", "old", 1) for id in ("d1", "d1", "d2", "d3", "d3", None)]
    newer = [
        (5, at(9), "delete", "d1", None, None, None),
        (4, at(9), "update", "d2", "M", None, 2),
    ]
    null_id_change = (9, at(0), "insert", None, "N", "lost", 1)
    older = [
        (sequence, at(9), "update", f"d{sequence}", "N", "stale", 3)
        for sequence in (1, 2, 7)
    ]
    users = UserStore(spark, str(tmp_path), buckets=2)
    users.seed(make_df(spark, schemas.USER, seed))
    users.apply(make_df(spark, schemas.USER_CHANGE, newer), "newer")
    for _ in range(2):
        users.apply(
            make_df(spark, schemas.USER_CHANGE, [*older, null_id_change]), "older"
        )
    assert_rows_equal(
        users.read(), [("d2", "M", None, 2), ("d7", "N", "stale", 3), *seed[3:]]
    )
    assert_rows_equal(users.rejected.read(), [null_id_change])
