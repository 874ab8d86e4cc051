"""Test streaming jobs by stopping and restarting them from checkpoints between input batches."""

import pytest
from pyspark.errors import StreamingQueryException

from cellmeter import schemas
from cellmeter.functions.times import EPOCH
from cellmeter.jobs import compaction
from cellmeter.sources import files
from cellmeter.sources.archive import Archive
from cellmeter.sources.partitioned import PartitionedDataset
from cellmeter.sources.tables import ParquetTable
from cellmeter.sources.topic import read_parquet_stream
from cellmeter.sources.upsert import UpsertTable
from cellmeter.streaming import monitors, speed_layer
from cellmeter.streaming.dedup import Deduplication
from cellmeter.streaming.last_seen import LastSeen
from cellmeter.streaming.live_enrichment import LiveEnrichment
from cellmeter.streaming.live_totals import LiveTotals
from cellmeter.streaming.quarantine import Quarantine
from cellmeter.streaming.quota_alerts import QuotaAlerts
from cellmeter.streaming.runner import await_queries
from cellmeter.streaming.silence import SilenceAlerts
from tests.support import assert_rows_equal, at, make_df, make_message, payload

EPOCH_OFFSET_SECONDS = (EPOCH - at(0)).total_seconds()


def fail_and_restart(start_query):
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        await_queries(start_query())
    await_queries(start_query())


def filter_antenna_totals(df):
    return df.filter(df["type"] == schemas.ANTENNA_TOTAL).drop("type")


@pytest.fixture
def users(spark):
    return make_df(spark, schemas.USER, [("d1", "N", "e1", 10)])


def test_max_ahead_seconds_prevents_clock_skew_from_closing_windows(
    spark, tmp_path, send
):
    table = ParquetTable(spark, str(tmp_path / "bytes"), schemas.METRIC)
    job_args = (
        table,
        str(tmp_path / "checkpoint"),
        speed_layer.WindowConfig("1 minute", max_ahead_seconds=90),
    )
    await_queries(
        speed_layer.start_totals_stream(
            send(payload(0, 1), payload(86400, 2)), *job_args
        )
    )
    await_queries(
        speed_layer.start_totals_stream(send(payload(30, 4), payload(90, 8)), *job_args)
    )
    assert_rows_equal(filter_antenna_totals(table.read()), [(at(0), "a1", 5)])


def test_far_future_messages_are_quarantined_exactly_once(
    spark, tmp_path, send, crash_once
):
    table = ParquetTable(spark, str(tmp_path / "bytes"), schemas.METRIC)
    quarantine_table = ParquetTable(
        spark, str(tmp_path / "aside"), speed_layer.QUARANTINED_MESSAGE
    )
    records = send(
        payload(305, 1), payload(305.001, 2), payload(None, 4), arrivals=[5] * 3
    )
    job_args = (
        records,
        table,
        None,
        str(tmp_path / "checkpoints"),
        speed_layer.WindowConfig(max_ahead_seconds=300),
    )
    crash_once(quarantine_table, "append_once", after=True)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        speed_layer.run(*job_args, quarantine=quarantine_table)
    speed_layer.run(*job_args, quarantine=quarantine_table)
    assert_rows_equal(quarantine_table.read(), [(*make_message(305.001, 2), at(5))])


def test_speed_layer_counts_pre_epoch_backlog_and_uses_rocksdb_state_store(
    spark, tmp_path, send
):
    table = ParquetTable(spark, str(tmp_path / "bytes"), schemas.METRIC)
    archive = Archive(spark, str(tmp_path / "archive"))
    records = send(
        payload(EPOCH_OFFSET_SECONDS - 1, 1),
        payload(EPOCH_OFFSET_SECONDS, 2),
        payload(0, 4),
    )
    speed_layer.run(
        records,
        table,
        archive,
        f"{tmp_path}/checkpoints",
        speed_layer.WindowConfig("7 minutes"),
    )
    assert_rows_equal(
        filter_antenna_totals(table.read()),
        [(at(EPOCH_OFFSET_SECONDS - 420), "a1", 1), (EPOCH, "a1", 2)],
    )
    assert_rows_equal(archive.read().select("year"), [(1969,), (1970,), (2025,)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoints/totals/offsets/0").read_text()
    )


def test_totals_query_failure_stops_archive_query(spark, tmp_path, send, crash_once):
    table = ParquetTable(spark, str(tmp_path / "bytes"), schemas.METRIC)
    archive = Archive(spark, str(tmp_path / "archive"))
    job_args = (
        send(payload(0), payload(-9000), None),
        table,
        archive,
        str(tmp_path / "checkpoints"),
    )
    crash_once(ParquetTable, "append_once")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        speed_layer.run(*job_args, every="1 second")
    assert spark.streams.active == []

    speed_layer.run(*job_args)
    assert_rows_equal(archive.read().select("hour"), [(17,), (14,), (None,)])
    assert_rows_equal(archive.read_hours([at(0)]), [(*make_message(0), 2025, 1, 6, 17)])


@pytest.mark.parametrize(
    "step, skip", [("touch", 0), ("_move_or_list", 5), ("touch", 1)]
)
def test_archive_batch_is_written_exactly_once_after_crash(
    spark, tmp_path, send, crash_once, step, skip
):
    """Crash before the batch is saved, between its two hourly partitions, or before its commit."""
    archive = Archive(spark, str(tmp_path / "archive"))
    checkpoint = str(tmp_path / "checkpoint")
    await_queries(
        speed_layer.start_archive_stream(
            send(payload(0, 1), payload(3600, 2)), archive, checkpoint
        )
    )
    records = send(payload(1, 4), payload(3601, 8))
    crash_once(files, step, skip=skip)
    fail_and_restart(
        lambda: speed_layer.start_archive_stream(records, archive, checkpoint)
    )
    assert_rows_equal(
        archive.read().select("hour", "bytes"), [(17, 1), (18, 2), (17, 4), (18, 8)]
    )


def test_streamed_archive_can_be_compacted_between_runs(spark, tmp_path, send):
    archive = Archive(spark, str(tmp_path / "archive"))
    checkpoint = str(tmp_path / "checkpoint")
    for num_bytes in (1, 2):
        await_queries(
            speed_layer.start_archive_stream(
                send(payload(0, num_bytes)), archive, checkpoint
            )
        )
    compaction.run(archive)
    assert len(archive.read().inputFiles()) == 1
    await_queries(
        speed_layer.start_archive_stream(send(payload(0, 4)), archive, checkpoint)
    )
    assert_rows_equal(
        spark.read.parquet(archive.path).select("bytes"), [(1,), (2,), (4,)]
    )


def test_quarantine_recovers_from_crash_between_writes(
    spark, tmp_path, send, crash_once
):
    # Synthetic corrupt payload.
    corrupt_payload = b"\xff\x00{"
    records = send(payload(0, 0, app=""), payload(0, -1), corrupt_payload)
    job = Quarantine(spark, str(tmp_path / "job"))
    crash_once(ParquetTable, "append_once", after=True)
    fail_and_restart(lambda: job.start(records))
    assert_rows_equal(job.valid.read(), [(0, 0, *make_message(0, 0, app=""))])
    rejected_df = job.rejected.read().select("value", "reason")
    assert_rows_equal(
        rejected_df,
        [(payload(0, -1), "negative_bytes"), (corrupt_payload, "no_fields")],
    )


def test_deduplicates_across_replay_and_restart(spark, tmp_path, send, crash_once):
    job = Deduplication(spark, str(tmp_path / "job"))
    records = send(payload(0, None), payload(0, None), payload(None), payload(900_000))
    crash_once(PartitionedDataset, "append_once", after=True)
    fail_and_restart(lambda: job.start(records))
    await_queries(job.start(send(payload(0, None), payload(0, 2))))
    assert_rows_equal(
        job.read(), [make_message(0, None), make_message(0, 2), make_message(900_000)]
    )


def test_deduplication_compares_only_stored_messages_with_matching_event_times(
    spark, tmp_path, send, monkeypatch
):
    job = Deduplication(spark, str(tmp_path / "job"))
    candidate_counts = []
    await_queries(job.start(send(*map(payload, range(5000)))))
    original_stored_around = Deduplication._stored_around

    def spy_stored_around(*args):
        candidate_counts.append(original_stored_around(*args).count())
        return original_stored_around(*args)

    monkeypatch.setattr(Deduplication, "_stored_around", spy_stored_around)
    await_queries(job.start(send(payload(7), payload(4999), payload(5000))))
    assert candidate_counts == [2] and job.read().count() == 5001


def test_late_message_updates_hourly_total_exactly_once(
    spark, tmp_path, send, users, crash_once
):
    job = LiveTotals(spark, str(tmp_path / "job"))
    await_queries(job.start(send(payload(0, 1), payload(90_000, 2)), users))
    records = send(payload(10, 4))
    crash_once(UpsertTable, "upsert", after=True)
    fail_and_restart(lambda: job.start(records, users))
    assert_rows_equal(
        filter_antenna_totals(job.read()), [(at(0), "a1", 5), (at(90_000), "a1", 2)]
    )


def test_late_message_updates_totals_but_not_last_seen_antenna(spark, tmp_path, send):
    job = LastSeen(spark, str(tmp_path / "job"))
    await_queries(job.start(send(payload(60, 1), payload(60, 2, antenna=None))))
    await_queries(job.start(send(payload(59, 4, antenna="earlier"))))
    assert_rows_equal(job.read(), [("d1", at(60), None, "CHAT", 3, 7)])


def test_quota_alert_is_raised_exactly_once(spark, tmp_path, send, users, crash_once):
    job = QuotaAlerts(spark, str(tmp_path / "job"))
    await_queries(job.start(send(payload(0, 10)), users))
    assert_rows_equal(job.read(), [])

    records = send(payload(9, 3), payload(1, -8), arrivals=[20, 21])
    crash_once(ParquetTable, "append_once")
    fail_and_restart(lambda: job.start(records, users))
    await_queries(job.start(send(payload(30, 50), arrivals=[30]), users))
    assert_rows_equal(job.read(), [("e1", at(0), 10, 13, at(20))])


def test_silence_alert_stays_open_until_antenna_reports_again(
    spark, tmp_path, send, crash_once
):
    job = SilenceAlerts(spark, str(tmp_path / "job"))
    payloads = payload(0), payload(0, antenna="a2"), None
    await_queries(job.start(send(*payloads, arrivals=[0, 1, 3601])))
    assert_rows_equal(job.read(), [("a1", at(0), None)])

    records = send(payload(0, antenna="a2"), payload(0), arrivals=[3601, 5000])
    crash_once(UpsertTable, "upsert", after=True, skip=1)
    fail_and_restart(lambda: job.start(records))
    assert_rows_equal(job.read(), [("a1", at(0), at(5000))])


def test_late_user_change_updates_enriched_messages_without_restart(
    spark, tmp_path, send, users
):
    change_feed_dir = tmp_path / "feed"
    change_feed_dir.mkdir()
    job = LiveEnrichment(spark, str(tmp_path / "job"))
    records = send(payload(0), payload(10), payload(20), payload(20, id="d2"))
    changes = read_parquet_stream(spark, str(change_feed_dir), schemas.USER_CHANGE)
    query = job.start(records, users, changes, every="0 seconds")
    try:
        query.processAllAvailable()
        assert_rows_equal(job.read().select("email"), [("e1",)] * 3)
        late_changes = [
            (1, at(10), "update", "d1", "N", "moved", 1),
            (2, at(20), "delete", "d1", None, None, None),
            (3, at(5), "insert", "d2", "N", "joined", 1),
        ]
        make_df(spark, schemas.USER_CHANGE, late_changes).coalesce(1).write.mode(
            "append"
        ).parquet(str(change_feed_dir))
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [(at(0), "e1"), (at(10), "moved"), (at(20), "joined")]
    assert_rows_equal(job.read().select("timestamp", "email"), expected)


def test_late_user_change_rewrites_only_affected_partition(spark, tmp_path, send):
    (change_feed_dir := tmp_path / "feed").mkdir()
    users = make_df(spark, schemas.USER, [(f"d{n}", "N", "old", 1) for n in range(20)])
    job = LiveEnrichment(spark, f"{tmp_path}/job")
    changes = read_parquet_stream(spark, str(change_feed_dir), schemas.USER_CHANGE)
    records = send(
        *(payload(3600 * hour, id=f"d{n}") for hour in range(3) for n in range(20))
    )
    await_queries(job.start(records, users, changes))
    initial_files = set(job.read().inputFiles())

    late_changes = [(1, at(7000), "update", "d1", "N", "new", 1)]
    make_df(spark, schemas.USER_CHANGE, late_changes).write.mode("append").parquet(
        str(change_feed_dir)
    )
    await_queries(job.start(records, users, changes))
    assert (
        len(initial_files - set(job.read().inputFiles())) == 1 < len(initial_files) / 6
    )
    assert_rows_equal(job.read().groupBy("email").count(), [("old", 59), ("new", 1)])


def test_open_session_continues_after_restart(spark, tmp_path, send):
    job = monitors.Monitor(spark, str(tmp_path / "job"), monitors.device_sessions)
    await_queries(job.start(send(payload(0, 1), payload(600, 2, antenna="a2"))))
    assert_rows_equal(job.read(), [])
    await_queries(
        job.start(
            send(payload(1200, 4, app=None), payload(1801), payload(1815, id="d2"))
        )
    )
    assert_rows_equal(job.read(), [("d1", at(0), at(1200), 3, 7, 2, 1)])
