import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm import plans
from cellmeter.llm.repeats import remove_repeats
from cellmeter.llm.suffix_sort import rank_suffixes
from tests.llm.support import make_documents, random_text
from tests.support import assert_rows_equal, collect_tuples

FRAGMENTS = [b"a" * 19, b"ab" * 9, b"\0", b"\xff", b"b"]


def brute_force_remove_repeats(rows, length):
    """Yield the document ID, removed range boundaries and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[offset : offset + length] for offset in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        duplicate_mask = np.zeros(len(text), bool)
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[offset : offset + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        )
        yield doc_id, tuple(boundaries.tolist()), np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def make_edge_case_rows(length):
    rng = random.Random(length)
    source_text = random_text(40 * length, 0)
    passage = source_text[: 2 * length]
    exact_length = source_text[-length:]
    too_short = source_text[-3 * length : -2 * length - 1]
    texts = [
        f"{random_text(length // 8, n)}{passage}{random_text(length // 8, -n - 100)}"
        for n in range(1, 40)
    ]
    for n in range(40):
        offset = rng.randrange(10 * length, 30 * length)
        texts.append(
            random_text(n, 200 + n)
            + source_text[offset : offset + rng.randrange(3 * length)]
            + "é" * n
        )
    texts += [
        f"<{exact_length}>",
        f"[{exact_length}]",
        f"<{too_short}>",
        f"[{too_short}]",
        f"{too_short}|{too_short}",
    ]
    texts += [
        "a" * (length + 1),
        "b" * length,
        "cd" * length,
        "efg" * (length // 3 + 1),
        "\0" * 5000,
    ]
    # Matches must not span document boundaries, even if two adjacent texts concatenate to a third.
    full_text = random_text(length, 500)[: length + 10]
    texts += [full_text, full_text[: length // 2], full_text[length // 2 :], None, ""]
    texts += [random_text(30_000, 600) + passage + random_text(1000, 601) * 2]
    duplicate_row = (9000, random_text(length, 700))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (9000, random_text(length, 701)),
        (None, passage),
        (None, "x"),
    ]


@pytest.mark.parametrize(("length", "bucket_windows"), [(400, 2**19), (33, 20)])
def test_substring_deduplication_matches_brute_force(
    spark, no_broadcast, length, bucket_windows
):
    rows = make_edge_case_rows(length)
    result = remove_repeats(
        make_documents(spark, rows).coalesce(2), length, bucket_windows
    )
    boundaries_expr = "flatten(transform(removed, span -> array(span.start, span.end)))"
    assert_rows_equal(
        result.selectExpr("doc_id", boundaries_expr, "kept"),
        list(brute_force_remove_repeats(rows, length)),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_report_covers_every_sample_document(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    rows = collect_tuples(
        pq.read_table(data_dir / "documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(remaining_bytes),
            len(boundaries) // 2,
            sha256(remaining_bytes).hexdigest(),
        )
        for (_, text), (doc_id, boundaries, remaining_bytes) in zip(
            rows, brute_force_remove_repeats(rows, 400)
        )
    ]
    assert_rows_equal(plans.report_repeated_passages(spark, str(data_dir)), expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=40).map(b"".join), st.integers(16, 38)
)
def test_suffix_ranks_match_lexicographic_order_within_groups(text, depth):
    starts = np.arange(len(text) - depth + 1)
    group_sizes = np.array([len(starts) // 2, len(starts) - len(starts) // 2])
    sort_keys = [
        (offset >= group_sizes[0], text[offset : offset + depth]) for offset in starts
    ]
    ranks = rank_suffixes(np.frombuffer(text, np.uint8), starts, group_sizes, depth)
    assert ranks.tolist() == list(map(sorted(sort_keys).index, sort_keys))
