"""Test scalability properties that small-data results do not reveal: scans, shuffles and skew."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.analytics.apps import compute_share_trend
from cellmeter.analytics.audits import layer_differences, find_unregistered_devices
from cellmeter.analytics.billing import find_false_positive_breaches
from cellmeter.analytics.dashboards import build_usage_cube
from cellmeter.analytics.devices import compute_rolling_hour_peaks
from cellmeter.analytics.mobility import detect_handovers
from cellmeter.jobs import compaction
from cellmeter.models.anomalies import aggregate_daily_device_measures
from cellmeter.operators.enrich import enrich
from cellmeter.operators.metrics import MAIL_METRIC, hourly_totals
from cellmeter.operators.ordered import as_of_join, with_row_number
from cellmeter.operators.parsing import parse_messages
from cellmeter.operators.skew import skew_aware_join
from cellmeter.session import settings
from cellmeter.sources.archive import Archive, with_hour_partition
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.partitioned import PartitionedDataset, as_they_lie
from cellmeter.sources.tables import overwrite_table
from cellmeter.streaming import speed_layer
from cellmeter.streaming.runner import await_queries
from tests.support import (
    NO_BROADCAST,
    make_arrow_table,
    assert_rows_equal,
    at,
    make_df,
    make_message,
    payload,
    collect_tuples,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles_of(plan_of):
    """Return a function that lists the key columns of each hash shuffle in a DataFrame's plan."""

    def get_shuffle_keys(df):
        exchanges = re.findall(r"Exchange hashpartitioning\((.*)\)", plan_of(df))
        return [set(re.findall(r"(\w+)#\d+", exchange)) for exchange in exchanges]

    return get_shuffle_keys


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def test_email_totals_prune_columns_and_push_down_filters(data, plan_of):
    plan = plan_of(hourly_totals(data.messages(), data.users(), MAIL_METRIC))
    assert "ReadSchema: struct<bytes:bigint,timestamp:timestamp,id:string>" in plan
    assert "PushedFilters: [IsNotNull(id), IsNotNull(timestamp)]" in plan


def test_hourly_metrics_scan_archive_once(data, plan_of, no_broadcast):
    assert (
        plan_of(hourly_totals(data.messages(), data.users())).count("usage_archive")
        == 1
    )


def test_daily_device_measures_use_one_scan_plus_handover_scan(data, plan_of):
    assert (
        plan_of(aggregate_daily_device_measures(data.messages())).count("usage_archive")
        == 2
    )


def test_payload_is_parsed_once_when_filtering_multiple_fields(data, plan_of):
    plan = plan_of(
        parse_messages(data.records()).filter("bytes > 0 AND app = 'CHAT' AND id > ''")
    )
    assert plan.count("from_json(") == 1


def test_users_are_broadcast_only_below_threshold(spark, data, plan_of):
    assert "BroadcastHashJoin" in plan_of(enrich(data.messages(), data.users()))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert "Broadcast" not in plan_of(enrich(data.messages(), data.users()))


@pytest.mark.parametrize("combine", [F.array, F.struct])
def test_salted_join_distributes_composite_hot_key(spark, combine):
    key_field = F.when(F.col("id") >= 10_000, F.col("id"))
    facts = spark.range(20_000).select("id", combine(key_field.alias("n")).alias("key"))
    lookup = facts.select("key").distinct()
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            skew_aware_join(facts, lookup, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
        row_counts = [count for _, count in collect_tuples(partition_counts)]
    assert sum(row_counts) == 20_000 and max(row_counts) < 20_000 / 4


def test_as_of_join_distributes_identical_timestamps_across_partitions(spark):
    constant_columns = {"id": F.lit("d1"), "timestamp": F.lit(at(9))}
    skewed_df = spark.range(20_000).toDF("number").withColumns(constant_columns)
    version_schema = schemas.schema(
        id=schemas.TEXT, timestamp=schemas.TIME, quota=schemas.LONG
    )
    versions = make_df(
        spark,
        version_schema,
        [("d1", at(seconds), seconds) for seconds in (-9000, 5, 10)],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = as_of_join(skewed_df, versions, "id", chunk_seconds=3600)
        partition_counts = collect_tuples(
            joined.groupBy(F.spark_partition_id(), "version.quota").count()
        )
    assert {quota for _, quota, _ in partition_counts} == {5}
    assert (
        sum(count for *_, count in partition_counts)
        == 20_000
        > 4 * max(count for *_, count in partition_counts)
    )


def test_salted_join_distributes_hot_key_using_precomputed_counts(spark):
    facts = spark.range(20_000).select("id", F.least("id", F.lit(10_000)).alias("key"))
    key_counts = facts.groupBy("key").count()
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        joined = skew_aware_join(
            facts, key_counts, "key", keys_from=key_counts, counted_in="count"
        )
        row_counts = [
            count
            for _, count in collect_tuples(
                joined.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(row_counts) == 20_000 > 4 * max(row_counts)


def test_row_number_distributes_large_group_across_partitions(spark):
    df = spark.range(20_000).select("id", (F.col("id") < 3).alias("group"))
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, fixed_partitions_conf):
        numbered_df = with_row_number(df, "place", by=["group"], order=[F.desc("id")])
        rows = collect_tuples(numbered_df.select("id", "place", F.spark_partition_id()))
    assert [row_number for _, row_number, _ in sorted(rows)] == [
        3,
        2,
        1,
        *range(19_997, 0, -1),
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 20_000 / 3


def test_daily_ranking_distributes_high_cardinality_apps_across_partitions(spark):
    bytes_with_ties = F.greatest(F.col("id") - 9_998, F.lit(1))
    app_usage = spark.range(20_000).select(
        F.col("id").cast("string"), bytes_with_ties, F.lit(at(0))
    )
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        trend = compute_share_trend(app_usage.toDF("app", "bytes", "timestamp"))
        rows = collect_tuples(trend.select("bytes", "rank", F.spark_partition_id()))
    assert all(rank == 10_002 - size for size, rank, _ in rows)
    assert (
        len(rows)
        == 20_000
        > 4 * max(Counter(partition_id for *_, partition_id in rows).values())
    )


def test_rolling_peak_of_high_volume_device_sums_across_minutes(spark, no_broadcast):
    # Ten messages a second for 80 minutes, from 20 minutes past the hour.
    event_time = F.timestamp_millis(F.unix_millis(F.lit(at(1200))) + 100 * F.col("id"))
    messages = (
        spark.range(48_000)
        .select(F.lit("d1"), event_time, F.lit(1))
        .toDF("id", "timestamp", "bytes")
    )
    peaks = compute_rolling_hour_peaks(
        messages, make_df(spark, schemas.USER, [("d1", "N", "e1", 30_000)])
    )
    assert_rows_equal(peaks, [("d1", 36_000, at(4799.9), 24_000, 30_000, True)])


def test_archive_stream_writes_multiple_files_only_for_large_partitions(
    spark, tmp_path, send
):
    for batch in range(4):
        peak_payloads = [
            payload(second, second, id=f"d{batch}-{second}") for second in range(1000)
        ]
        records = send(*peak_payloads, payload(-86400))
    archive = Archive(spark, str(tmp_path / "archive"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        await_queries(
            speed_layer.start_archive_stream(
                records, archive, str(tmp_path / "checkpoint")
            )
        )
    files_per_day = Counter(path.split("/")[-3] for path in archive.read().inputFiles())
    assert files_per_day["day=5"] == 1 < files_per_day["day=6"]


def test_overwrite_table_writes_one_file_per_input_partition(spark, tmp_path):
    assert (
        len(
            overwrite_table(
                str(tmp_path), spark.range(1000, numPartitions=5)
            ).inputFiles()
        )
        == 5
    )


def test_partitioned_archive_is_read_in_place(spark, tmp_path, data):
    archive = Archive(spark, f"{tmp_path}/usage_archive.parquet")
    archive.append_once(data.messages(), "import")
    partitioned_data = Dataset(spark, str(tmp_path))
    assert partitioned_data.archive().path == archive.path
    assert_rows_equal(partitioned_data.messages(), collect_tuples(data.messages()))


def test_billed_and_deduplicated_usage_share_one_scan(
    data, plan_of, shuffles_of, no_broadcast
):
    breaches = find_false_positive_breaches(data.messages(), data.users())
    assert plan_of(breaches).count("usage_archive") == 1
    assert not any("bytes" in keys for keys in shuffles_of(breaches))


def test_handover_detection_shuffles_once(data, shuffles_of):
    assert shuffles_of(detect_handovers(data.messages())) == [{"id", "hour"}]


def test_unregistered_device_audit_scans_users_once_without_broadcast(data, plan_of):
    plan = plan_of(find_unregistered_devices(data.messages(), data.users()))
    assert "Broadcast" not in plan and plan.count("user_metadata") == 1


def test_cube_does_not_shuffle_device_ids_per_grouping_set(data, shuffles_of):
    shuffles = shuffles_of(build_usage_cube(data.messages()))
    grouping_set_shuffles = [keys for keys in shuffles if "spark_grouping_id" in keys]
    assert grouping_set_shuffles == [{"day", "antenna_id", "app", "spark_grouping_id"}]


def test_archive_files_are_sorted_by_device(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    messages = [make_message(second, id=f"d{second % 5}") for second in range(20)]
    devices = sorted((device,) for *_, device, _ in messages)
    df = with_hour_partition(make_df(spark, schemas.MESSAGE, messages))
    archive.append_once(df, "first")
    assert collect_tuples(archive.read().select("id")) == devices
    archive.append_once(df, "second")
    compaction.run(archive)
    assert collect_tuples(archive.read().select("id")) == sorted(2 * devices)


def test_write_with_existing_partitioning_skips_sort(spark, tmp_path):
    df = spark.range(100, numPartitions=1).withColumn("part", F.col("id") % 4)
    dataset = PartitionedDataset(spark, str(tmp_path / "copy"), df.schema, ["part"])
    dataset.replace(df, as_they_lie)
    # A write has no DataFrame to explain, so read its plan from the SQL execution history.
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_rows_equal(dataset.read(), collect_tuples(df))


@pytest.mark.parametrize("refile", [False, True])
def test_import_compacts_only_fragmented_partitions(spark, tmp_path, refile):
    unpartitioned_dir = tmp_path / "usage_archive.parquet"
    peak_messages = [
        (*make_message(n % 3600, n, id=f"d{n % 7}"), 2025, 1, 6, 17)
        for n in range(12_000)
    ]
    messages = [
        *peak_messages,
        (*make_message(-1), 2025, 1, 6, 16),
        (*make_message(None), None, None, None, None),
    ]
    unpartitioned_dir.mkdir()
    for part in range(3):
        pq.write_table(
            make_arrow_table(schemas.ARCHIVED_MESSAGE, messages),
            unpartitioned_dir / f"{part}.parquet",
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        archive = Dataset(spark, str(tmp_path)).archive_copy(refile)
    assert_rows_equal(archive.read(), 3 * messages)
    assert_rows_equal(
        archive.data_files().groupBy("hour").count(), [(17, 3), (16, 1), (None, 1)]
    )
    for path in archive.read().inputFiles():
        devices = collect_tuples(spark.read.parquet(path).select("id"))
        assert devices == sorted(devices)


@pytest.mark.parametrize("totals", [hourly_totals, layer_differences])
def test_user_join_shuffles_messages_once(data, shuffles_of, no_broadcast, totals):
    shuffles = shuffles_of(totals(data.messages(), data.users()))
    assert {"id"} in shuffles and not any(
        {"id", "antenna_id"} <= keys for keys in shuffles
    )
