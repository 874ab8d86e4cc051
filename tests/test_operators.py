from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.operators.enrich import enrich
from cellmeter.operators.metrics import hourly_totals, aggregate_window_totals
from cellmeter.operators.ordered import as_of_join, with_running_aggregate
from cellmeter.operators.skew import skew_aware_join
from cellmeter.schemas import (
    ANTENNA_TOTAL,
    APP_TOTAL,
    LONG,
    MAIL_TOTAL,
    TEXT,
    TIME,
    schema,
)
from cellmeter.session import settings
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    at,
    make_df,
    make_message,
    collect_tuples,
)


def test_windows_are_half_open_and_keep_null_keys_and_values(spark):
    messages = [
        make_message(0, 10),
        make_message(3599.999999, 20),
        make_message(3600, 30),
        make_message(None, 40),
        make_message(600, 50, antenna=None),
        make_message(600, None, antenna="mute"),
    ]
    metric = {ANTENNA_TOTAL: "antenna_id"}
    totals = aggregate_window_totals(
        make_df(spark, schemas.MESSAGE, messages), metric, "1 hour"
    )
    expected = [(0, "a1", 30), (3600, "a1", 30), (0, None, 50), (0, "mute", None)]
    assert_rows_equal(
        totals,
        [(at(start), key, value, ANTENNA_TOTAL) for start, key, value in expected],
    )


def test_enrichment_drops_unmatched_devices_and_fans_out_on_duplicate_users(spark):
    messages = make_df(
        spark, schemas.MESSAGE, [make_message(0, id=id) for id in ("1", "2", None, "x")]
    )
    users = make_df(
        spark, schemas.USER, [(id, "N", "e", 5) for id in ("1", "2", "2", None)]
    )
    enriched = enrich(messages, users)
    assert (
        enriched.columns == "bytes timestamp app antenna_id id name email quota".split()
    )
    assert_rows_equal(enriched.select("id"), [("1",), ("2",), ("2",)])


def test_hourly_totals_match_sums_of_enriched_messages(spark, odd_dir):
    messages = spark.read.parquet(f"{odd_dir}/usage_archive.parquet")
    users = spark.read.parquet(f"{odd_dir}/user_metadata.parquet")
    metrics = {ANTENNA_TOTAL: "antenna_id", APP_TOTAL: "app", MAIL_TOTAL: "email"}
    totals = hourly_totals(messages, users)
    assert_rows_equal(
        totals,
        collect_tuples(
            aggregate_window_totals(enrich(messages, users), metrics, "1 hour")
        ),
    )
    totals_by_type = (
        totals.groupBy("timestamp").pivot("type", list(metrics)).sum("value")
    )
    assert all(len(set(sums)) == 1 for _, *sums in collect_tuples(totals_by_type))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 900 + [None] * 50 + [f"k{n}" for n in range(2000)]
    facts = make_df(
        spark, schema(key=TEXT, fact=LONG), [(key, len(key or "")) for key in keys]
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("k7", 4),
        ("k7", 4),
        ("unused", 5),
    ]
    lookup = make_df(spark, schema(key=TEXT, entry=LONG), lookup_rows)
    expected = collect_tuples(facts.join(lookup, "key", how))
    with settings(spark, NO_BROADCAST):
        assert_rows_equal(skew_aware_join(facts, lookup, "key", how), expected)


def test_salted_join_preserves_sums_when_preaggregating_facts(spark):
    rows = [("hot", 2)] * 900 + [("hot", None), ("mute", None), (None, 5), ("cold", -1)]
    facts = make_df(spark, schema(key=TEXT, bytes=LONG), rows)
    lookup = make_df(
        spark, schema(key=TEXT, entry=LONG), [("hot", 1), ("hot", 2), ("mute", 3)]
    )
    with settings(spark, NO_BROADCAST):
        joined = skew_aware_join(facts, lookup, "key", "left", summable=["bytes"])
        expected = [("hot", 1800, 1), ("hot", 1800, 2), ("mute", None, 3)]
        assert_rows_equal(joined, expected + [(None, 5, None), ("cold", -1, None)])


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="one type on both sides"):
        skew_aware_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), "id"
        )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    facts = spark.range(20_000).select("id", key)
    lookup = spark.range(20_000).toDF("key")
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            skew_aware_join(facts, lookup, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(count for _, count in collect_tuples(partition_counts)) < 20_000 / 4


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_sum_accumulates_across_chunks(spark, inclusive):
    rng, rows, expected = Random(1), [], []
    for group in ("a", None):
        positions = sorted(rng.sample(range(400), 60))
        values = [rng.randrange(-9, 10) for _ in positions]
        sums = list(accumulate(values))
        for row in zip(positions, values, sums if inclusive else [None, *sums]):
            rows.append((group, *row[:2]))
            expected.append((group, *row))
    result = with_running_aggregate(
        make_df(spark, schema(group=TEXT, position=LONG, value=LONG), rows),
        "sum",
        F.sum,
        F.col("value"),
        by=["group"],
        chunk=F.floor(F.col("position") / 10),
        order=["position"],
        inclusive=inclusive,
    )
    assert_rows_equal(result, expected)


def test_as_of_join_matches_version_effective_at_event_time(spark):
    versions = [("a", None, 0), ("a", at(100), 2), ("a", at(100), 1), ("b", at(500), 3)]
    expected = [
        ("a", 99, 0),
        ("a", 100, 2),
        ("a", 9000, 2),
        ("b", 499, None),
        ("c", 900, None),
    ]
    events = [(key, at(seconds)) for key, seconds, _ in expected]
    joined = as_of_join(
        make_df(spark, schema(id=TEXT, timestamp=TIME), events),
        make_df(spark, schema(id=TEXT, timestamp=TIME, number=LONG), versions),
        "id",
        chunk_seconds=60,
    )
    assert_rows_equal(
        joined.select("id", "timestamp", "version.number"),
        [(key, at(seconds), number) for key, seconds, number in expected],
    )
