from collections import Counter

import pyarrow as pa
import pytest

from cellmeter.llm import plans
from cellmeter.llm.mixing import MixConfig, apply_mix, assign_cyclic_weights, plan_mix
from cellmeter.session import settings
from tests.llm.support import (
    make_documents,
    check_and_drop_extra_columns,
    random_text,
    make_df,
)
from tests.support import assert_rows_equal, collect_tuples

WEIGHT = pa.schema({"source": pa.string(), "weight": pa.float64()})
WEIGHTS = [
    ("big", 1),
    ("mid", 1),
    ("mid", 1),
    ("tiny", 3),
    (None, 2),
    ("blank", 1),
    ("off", 0),
]
ROWS = [
    *((doc_id, random_text(1 + doc_id % 19, doc_id), "big") for doc_id in range(3000)),
    *((doc_id, f" {random_text(11, doc_id)}\n", "mid") for doc_id in range(3000, 3900)),
    *[(4000, "one\x0btwo\xa0three", "tiny"), (None, "a b", None), (None, "a b", None)],
    *[
        (4001, None, "blank"),
        (4002, " ", "big"),
        (4003, "a b", "off"),
        (4004, "a b", "unlisted"),
    ],
]


def compute_expected_targets(sizes, weights):
    """Compute per-source targets by iteratively capping sources and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(plan, weights):
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in plan:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
        truncated_docs[row["source"]] += row["taken"] % max(row["size"], 1) > 0
    targets = compute_expected_targets(sizes, weights)
    for row in plan:
        epochs = round(row["target"]) // max(row["source_size"], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["source_size"] == sizes[row["source"]]
    assert all(
        abs(sampled_words[source] - target) <= 0.5001
        for source, target in targets.items()
    )
    assert max(truncated_docs.values()) <= 1


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        make_documents(spark, ROWS), make_df(spark, WEIGHT, WEIGHTS)
    ).toArrow()


def test_each_source_meets_target_word_count(plan):
    assert len(plan) == len(ROWS)
    assert_meets_targets(plan.to_pylist(), dict(WEIGHTS) | {"mid": 2, "unlisted": 0})


def test_sampling_depends_on_seed_not_partitioning(spark, no_broadcast, plan):
    docs = make_documents(spark, ROWS[::-1]).repartition(3)
    weights = make_df(spark, WEIGHT, WEIGHTS)
    with settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        assert_rows_equal(plan_mix(docs, weights), collect_tuples(plan))
    assert set(collect_tuples(plan_mix(docs, weights, MixConfig(seed=1)))) != set(
        collect_tuples(plan)
    )


def test_mixed_rows_match_planned_word_counts(spark, plan):
    mixed = check_and_drop_extra_columns(
        apply_mix(make_documents(spark, ROWS), make_df(spark, WEIGHT, WEIGHTS))
    )
    texts = {row[0]: row[1] for row in ROWS}
    remaining_words = Counter()
    for row in plan.to_pylist():
        remaining_words[row["doc_id"]] += row["taken"]
    for doc_id, text, _ in collect_tuples(mixed):
        assert text and texts[doc_id].startswith(text)
        remaining_words[doc_id] -= len(text.encode().split())
    assert not any(remaining_words.values())


def test_long_document_is_truncated_at_word_budget(spark):
    docs = make_documents(spark, [(1, random_text(200_000, 1), "big")])
    mixed = apply_mix(docs, make_df(spark, WEIGHT, WEIGHTS), MixConfig(share=1.25))
    assert_rows_equal(
        mixed.select("text"), [(random_text(200_000, 1),), (random_text(50_000, 1),)]
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sorted_sources = ["", "Z", "a10", "a2", "￮", "😀", None]
    docs = make_documents(
        spark, [(0, "", source) for source in sorted_sources[::-1] * 2]
    )
    assert_rows_equal(
        assign_cyclic_weights(docs, (1, 2, 3)),
        list(zip(sorted_sources, [1, 2, 3, 1, 2, 3, 1])),
    )


def test_caps_cascade_across_thousands_of_sources(spark, no_broadcast):
    hosts = [f"host{i:04}" for i in range(2000)]
    docs = make_documents(
        spark, [(n, "w " * (5000 // (n + 1)), host) for n, host in enumerate(hosts)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = (
            plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3))).toArrow().to_pylist()
        )
    assert_meets_targets(plan, {host: 1 + i % 3 for i, host in enumerate(hosts)})


def test_budget_exceeding_all_caps_uses_max_epochs(spark):
    docs = make_documents(spark, [(1, "a b", "big"), (2, "c", "mid"), (3, "d", "off")])
    plan = plan_mix(docs, make_df(spark, WEIGHT, WEIGHTS), MixConfig(share=10))
    assert_rows_equal(
        plan.select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 3.0, 3), (3, 0.0, 0)],
    )


def test_empty_input_returns_empty_mix(spark):
    empty_docs = make_documents(spark, [])
    for weights in (
        make_df(spark, WEIGHT, WEIGHTS),
        assign_cyclic_weights(empty_docs, (1, 2, 3)),
    ):
        assert apply_mix(empty_docs, weights).count() == 0


def test_plan_meets_targets_on_sample_data(spark, sample_dir):
    rows = plans.plan_source_mix(spark, sample_dir).toArrow().to_pylist()
    sources = sorted({row["source"] for row in rows})
    assert_meets_targets(rows, {source: 1 + i % 3 for i, source in enumerate(sources)})
