import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

from cellmeter.llm import plans
from cellmeter.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents,
    check_and_drop_extra_columns,
    random_text,
    make_df,
    random_words,
)
from tests.support import assert_rows_equal, collect_tuples

ITEM = pa.schema({"item_id": pa.int64(), "text": pa.string()})
ITEMS = [
    *[
        (2, random_text(30, 1)),
        (10, random_text(12, 1)),
        (2, random_text(30, 1)),
        (3, "Café au lait?"),
        (4, "Zebra"),
    ],
    *[(None, random_text(10, 5)), (6, None), (7, "?!"), (8, "la " * 10)],
]
ROWS = [
    (
        1,
        f"{random_text(20, 9)} {random_text(15, 1).upper().replace(' ', ', ')}; {random_text(5, 8)}",
        "s",
    ),
    (2, f"{random_text(9, 1)} other {' '.join(random_words(30, 1)[21:])}", "s"),
    (3, "  (café-AU_lait) zebra! Then CAFÉ au lait, zebras, zebra", "s"),
    (4, "la " * 30_000, "s"),
    (None, random_text(10, 5), None),
    *[
        (5, "a zebra", "s"),
        (5, "a zebra", "s"),
        (5, "a horse", "s"),
        (6, None, "s"),
        (None, "", "s"),
    ],
]


def brute_force_contamination(rows, items):
    def split_words(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), tuple(sorted(matched_positions)), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def test_contamination_matches_brute_force_with_multiple_benchmark_blocks(
    spark, no_broadcast
):
    actual = find_contamination(
        make_documents(spark, ROWS), make_df(spark, ITEM, ITEMS), block_bytes=3000
    )
    positions_expr = (
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    )
    assert_rows_equal(
        actual.selectExpr("doc_id", "n_words", positions_expr, "items"),
        list(brute_force_contamination(ROWS, ITEMS)),
    )


def test_drops_contaminated_rows_but_keeps_clean_rows_with_same_id(spark):
    clean_docs = drop_contaminated(
        make_documents(spark, ROWS), make_df(spark, ITEM, ITEMS)
    )
    assert_rows_equal(check_and_drop_extra_columns(clean_docs), [ROWS[1], *ROWS[-3:]])


def test_span_removal_preserves_remaining_text(spark):
    clean_docs = remove_contaminated_spans(
        make_documents(spark, ROWS), make_df(spark, ITEM, ITEMS)
    )
    expected_texts = [
        f"{random_text(20, 9)} {random_text(5, 8)}",
        ROWS[1][1],
        "  (Then CAFÉ au lait, zebras, ",
        "",
        "",
    ]
    expected_texts += ["a ", "a ", "a horse", None, ""]
    assert_rows_equal(
        check_and_drop_extra_columns(clean_docs),
        [(row[0], text, row[2]) for row, text in zip(ROWS, expected_texts)],
    )


def test_empty_inputs_produce_no_matches(spark):
    assert drop_contaminated(
        make_documents(spark, ROWS), make_df(spark, ITEM, [])
    ).count() == len(ROWS)
    assert (
        find_contamination(
            make_documents(spark, []), make_df(spark, ITEM, ITEMS)
        ).count()
        == 0
    )


def test_plan_matches_brute_force_on_sample_data(spark, sample_dir):
    rows, items = (
        collect_tuples(pq.read_table(f"{sample_dir}/{name}.parquet"))
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            word_count,
            len(positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, word_count, positions, item_ids in brute_force_contamination(
            rows, items
        )
    ]
    report = plans.report_benchmark_overlap(spark, sample_dir)
    assert_no_python_udfs(report)
    assert_rows_equal(report, expected)
    assert any(row[-1] for row in expected)
