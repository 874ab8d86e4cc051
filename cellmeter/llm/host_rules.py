"""Document-level and host-level quality filters in pure Spark SQL.

A host whose documents mostly fail the rules is rejected entirely, which also removes its
low-quality documents that happen to pass. Failure rates are noisy for small hosts, so each rate is
shrunk towards the global rate using a beta prior fitted to all hosts (empirical Bayes smoothing).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.frames import (
    WORD_PATTERN,
    let,
    extract_matches,
    materialize_to_storage,
    sanitized_text,
)
from cellmeter.operators.skew import skew_aware_join

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document and host quality filters.

    A document with too few words or too many repeated words is rejected and counts towards its
    host's failure rate. Symbols and duplicate lines also occur in legitimate tables and lists, so
    those rules only affect the host's rate. The repeat and symbol percentages are relative to the
    word count, and the duplicate line percentage to the line count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_rate: float = 0.5


def apply_host_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's :func:`compute_text_signals` counts, ``host_rate`` and ``kept`` flag.

    A document is kept unless it is ``base_failed`` or its host's smoothed failure rate exceeds
    ``max_host_rate``. Documents with a null host are unrelated, so they get no rate and are
    evaluated individually. Null and empty texts fail, and duplicate rows are all counted.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_noisy = (100 * F.col("n_symbols") > rules.max_symbol_percent * n_words) | (
        100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col("n_lines")
    )
    nested_signals = docs.select(
        "doc_id", host, compute_text_signals(sanitized_text())
    ).toDF("doc_id", "host", "of")
    counts = materialize_to_storage(nested_signals).select("doc_id", "host", "of.*")
    signals = counts.withColumn("base_failed", base_failed)
    host_rates = materialize_to_storage(
        estimate_host_failure_rates(
            signals.select("host", (base_failed | is_noisy).alias("failed"))
        )
    )
    is_host_rejected = F.coalesce(
        F.col("host_rate") > rules.max_host_rate, F.lit(False)
    )
    return skew_aware_join(signals, host_rates, "host", "left").select(
        *signals.columns, "host_rate", (~base_failed & ~is_host_rejected).alias("kept")
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Return ``host_rate``, the posterior mean rate of ``failed`` rows, for each non-null host."""
    count_exprs = [F.count("*").alias("docs"), F.count_if("failed").alias("failures")]
    host_counts = materialize_to_storage(
        outcomes.dropna(subset="host").groupBy("host").agg(*count_exprs)
    )
    prior_mean, prior_weight = _fit_beta_prior(host_counts)
    posterior_mean = (F.col("failures") + prior_mean * prior_weight) / (
        F.col("docs") + prior_weight
    )
    return host_counts.select("host", posterior_mean.alias("host_rate"))


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host name without ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def compute_text_signals(text: Column) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(
            lines, lambda nonblank_lines: build_signals(words, nonblank_lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. An array sort groups duplicates without a shuffle."""

    def build_trigram(start: Column) -> Column:
        trigram_text = F.concat_ws(
            " ", words[start], words[start + 1], words[start + 2]
        )
        return F.struct(trigram_text.alias("words"), start.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(trigrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (trigram["words"] == prev_text) | (trigram["words"] == next_text)

        positions = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda trigram: F.sequence(trigram.at, trigram.at + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
        ),
        count_covered_words,
    )


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and weight (alpha + beta) by the method of moments.

    The variance of the observed rates combines sampling noise and true between-host variance. The
    smaller the between-host component, the stronger the prior (Kleinman, "Proportions with
    extraneous variance", 1973).
    """
    n_docs = F.col("docs").cast("double")
    n_failures = F.col("failures").cast("double")
    moments = [n_docs, n_failures, n_docs * n_docs, n_failures * n_failures / n_docs]
    n_hosts, total_docs, total_failures, sum_sq_docs, weighted_sum_sq_rates = (
        host_counts.select(F.count("*"), *map(F.sum, moments)).first()
    )
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    mean = total_failures / total_docs if n_hosts else 0.0
    if mean in (0, 1):
        return mean, max_weight
    overdispersion = (weighted_sum_sq_rates - total_docs * mean**2) / (
        mean * (1 - mean)
    ) - (n_hosts - 1)
    max_overdispersion = total_docs - sum_sq_docs / total_docs - (n_hosts - 1)
    if overdispersion <= 0 or max_overdispersion <= 0:
        return mean, max_weight
    return mean, min(
        max(max_overdispersion / overdispersion - 1, min_weight), max_weight
    )
