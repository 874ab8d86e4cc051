import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cellmeter.llm import plans
from cellmeter.llm.host_rules import (
    apply_host_rules,
    extract_host,
    estimate_host_failure_rates,
)
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents,
    random_text,
    random_words,
)
from tests.support import assert_rows_equal, collect_tuples

SIGNALS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD = re.compile(r"\S+", re.ASCII)


def brute_force_signals(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count, duplicate_line_count = sum(map(text.count, "#*$%&|<>")), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 50 or 2 * repeated_word_count > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        repeated_word_count,
        failed,
    )


def test_signals_match_brute_force_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a a",
        "a a a a",
        "😀é\xa0x <#>\x0by",
        "x\nx\r\nx\n\n\n x\nx",
    ]
    texts += [
        random_text(49, 1),
        random_text(50, 1),
        " ".join(random_words(100_000, 2, vocabulary=70)),
    ]
    # Boundary cases: exactly half of the words repeat, then just over half.
    texts += [
        f"{random_text(15, 3)} {random_text(word_count, 4)} {random_text(15, 3)}"
        for word_count in (30, 29)
    ]
    rows = [*enumerate(texts), (None, "a b"), (3, "a")]
    assert_rows_equal(
        apply_host_rules(make_documents(spark, rows)).select(SIGNALS),
        [brute_force_signals(*row) for row in rows],
    )


def test_rejects_host_only_with_sufficient_evidence(spark, no_broadcast):
    host_counts = {"spam": (90, 10), "small": (2, 1), None: (30, 1)}
    host_counts |= {f"site{i}": (i % 4, 30) for i in range(150)}
    rows = [
        (0, text, host)
        for host, (fail_count, pass_count) in host_counts.items()
        for text in ["buy now"] * fail_count + [random_text(50, 1)] * pass_count
    ]
    actual = (
        apply_host_rules(make_documents(spark, rows))
        .filter("kept")
        .groupBy("host")
        .count()
    )
    assert_rows_equal(
        actual,
        [
            (host, pass_count)
            for host, (_, pass_count) in host_counts.items()
            if host != "spam"
        ],
    )


def test_smoothed_rates_approximate_posterior_mean_under_true_prior(spark):
    rng = np.random.default_rng(1)
    true_rates = rng.beta(2, 8, 2000)
    doc_counts = rng.integers(1, 20, 2000)
    hosts = np.repeat(np.arange(2000), doc_counts)
    failed = rng.random(len(hosts)) < true_rates[hosts]
    estimated_rates = estimate_host_failure_rates(
        spark.createDataFrame(pa.table({"host": hosts, "failed": failed}))
    )
    posterior_means = (np.bincount(hosts, failed) + 2) / (doc_counts + 10)
    assert (
        abs(
            estimated_rates.toArrow().sort_by("host")["host_rate"].to_numpy()
            - posterior_means
        ).max()
        < 0.03
    )


def test_extracts_host_from_url(spark):
    urls = spark.sql(
        "VALUES ('https://WWW.Example.org:8/a?b'), ('not a url'), (NULL)"
    ).toDF("url")
    assert_rows_equal(
        urls.select(extract_host("url")), [("example.org",), (None,), (None,)]
    )


def test_empty_input_produces_no_rows(spark):
    assert apply_host_rules(make_documents(spark, [])).count() == 0


def test_plan_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = collect_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    report = plans.evaluate_host_rules(spark, sample_dir)
    assert_no_python_udfs(report)
    signals = [brute_force_signals(*row) for row in rows]
    assert_rows_equal(
        report.drop("host_rate"), [(*row, not row[-1]) for row in signals]
    )
