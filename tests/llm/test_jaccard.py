import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm import plans
from cellmeter.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cellmeter.llm.shingles import compute_sorted_shingles
from cellmeter.llm.tiles import build_bitmaps, compute_overlap_bounds
from tests.llm.support import (
    make_documents,
    check_and_drop_extra_columns,
    random_text,
    random_words,
)
from tests.support import assert_rows_equal, collect_tuples

hypothesis_settings = settings(deadline=None, database=None)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, similarity):
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    labels = np.arange(len(rows))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            labels[labels == labels[j]] = labels[i]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return [
        (row[0], len(shingle_set), min_id_by_label.get(label))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def make_edge_case_texts(seed):
    """Generate near-threshold clusters, long transitive chains, boilerplate and very short texts."""
    rng, texts = random.Random(seed), []
    for cluster_id, (length, cluster_size) in enumerate(
        [(120, 150), (60, 30), (25, 20), (300, 8)]
    ):
        for _ in range(cluster_size):
            words = random_words(length, cluster_id)[
                : length - rng.randrange(length // 8)
            ]
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    texts += [
        " ".join(random_words(600, 9)[start : start + 80]) for start in range(0, 500, 9)
    ]
    texts += [
        " ".join(random_words(400, 10)[: int(8 * 1.12**step)]) for step in range(34)
    ]
    texts += [
        f"{random_text(40, 11)} {random_text(rng.randrange(14), 100 + n)}"
        for n in range(60)
    ]
    texts += [
        " ".join(random_words(rng.randrange(12), n, vocabulary=2)) for n in range(120)
    ]
    rng.shuffle(texts)
    return texts


EDGE_CASE_ROWS = [
    *[(-1, None), (-2, None), (-3, ""), (-4, " \t\n\x0b\x0c\r")],
    *[
        (-5, "Two WORDS"),
        (-6, "\ntwo\x0bwords "),
        (-7, "two\xa0words"),
        (-8, "É"),
        (-9, "é"),
    ],
    *[
        (None, random_text(30, 20)),
        (-10, random_text(30, 20)),
        (None, random_text(30, 21)),
    ],
    *[
        (-11, random_text(30, 22)),
        (-11, random_text(30, 22)),
        (-11, random_text(30, 23)),
    ],
    *[(-12, random_text(50_000, 24)), (-13, random_text(49_000, 24))],
    # Sets of 75, 100 and 134 shingles: exactly at the similarity threshold, and just below it.
    *[
        (-14, random_text(79, 25)),
        (-15, random_text(104, 25)),
        (-16, random_text(138, 25)),
    ],
]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(5, 75, 16), SimilarityConfig(2, 90, 3)]
)
def test_groups_match_brute_force(spark, no_broadcast, similarity):
    rows = [*enumerate(make_edge_case_texts(similarity.percent)), *EDGE_CASE_ROWS]
    actual = find_near_duplicate_groups(
        make_documents(spark, rows).repartition(3), similarity
    )
    assert_rows_equal(actual, brute_force_clusters(rows, similarity))


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    expected = [
        (1, random_text(100, 1), "a"),
        (4, random_text(50, 4), None),
        (None, random_text(9, 6), "a"),
    ]
    expected += [(7, None, "a"), (8, None, "a")]
    duplicates = [
        (2, random_text(98, 1), "b"),
        (None, random_text(99, 1), "b"),
        expected[1],
        expected[3],
    ]
    assert_rows_equal(
        check_and_drop_extra_columns(
            drop_near_duplicates(make_documents(spark, duplicates + expected))
        ),
        expected,
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_plan_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = collect_tuples(connection.sql(plans.JACCARD_GROUPS_SQL).to_arrow_table())
    assert_rows_equal(plans.find_jaccard_groups(spark, sample_dir), expected)


@hypothesis_settings
@given(st.lists(st.text("aAbé\x00 \n", max_size=40), min_size=1), st.integers(1, 5))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashes, sizes = compute_sorted_shingles(pa.array(texts), width)
    hash_sets = [
        set(chunk.tolist()) for chunk in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    shingle_sets = [shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, shingle_sets))
    assert [len(hash_sets[0] & other) for other in hash_sets] == [
        len(shingle_sets[0] & other) for other in shingle_sets
    ]


@hypothesis_settings
@given(st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=1))
def test_bitmap_bounds_never_underestimate_overlap(hash_sets):
    bitmaps = build_bitmaps([np.array(sorted(hash_set)) for hash_set in hash_sets])
    bounds = compute_overlap_bounds(
        bitmaps, np.array(list(map(len, hash_sets))), 0, np.arange(len(hash_sets))
    )
    assert all(
        bound >= len(hash_sets[0] & hash_set)
        for bound, hash_set in zip(bounds, hash_sets)
    )
