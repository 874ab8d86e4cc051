"""Detect and remove benchmark contamination in training documents using only Spark SQL.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII whitespace, punctuation and case. A benchmark item yields one n-gram per window of
``ngram_size`` words. A shorter item yields a single n-gram; one with no words or text yields none.

Benchmark n-grams are broadcast and joined map-side to the document n-grams by hash. Candidates are
then verified by exact text comparison to rule out hash collisions. Only matches are shuffled.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.frames import (
    to_keyed_rows,
    let,
    extract_matches,
    row_key,
    materialize_to_storage,
    sanitized_text,
)

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_NGRAM_WIDTH = 10
_BLOCK_BYTES = 64 * 2**20
# Conservative estimate of the row, map and array overhead per (n-gram, item id) entry.
_ENTRY_BYTES = 160


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = _NGRAM_WIDTH,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``spans`` and ``items`` for every row.

    ``benchmark`` has the columns item_id and text. ``spans`` are maximal runs of matched words, as
    half-open word index ranges. ``items`` are the distinct matched ids as sorted strings; an item
    with a null id contributes to spans but is not listed. Null text has no words. Duplicate
    documents each get a row, and duplicate items count once.

    N-grams exceeding ``block_bytes`` are broadcast in multiple blocks, each costing a corpus scan.
    """
    n_words = F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN)).cast("long")
    word_counts = docs.select(row_key().alias("key"), n_words.alias("n_words"))
    joined_df = word_counts.join(
        _find_benchmark_matches(docs, benchmark, ngram_size, block_bytes), "key", "left"
    )
    match_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "items")
    )
    return joined_df.select("key.doc_id", "n_words", *match_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = _NGRAM_WIDTH,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return, unchanged, the rows for which :func:`find_contamination` finds no match."""
    contaminated_keys = _find_benchmark_matches(
        docs, benchmark, ngram_size, block_bytes
    ).select("key")
    return (
        to_keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = _NGRAM_WIDTH,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return all rows with matched words and their trailing separators removed from the text."""
    joined_df = to_keyed_rows(docs).join(
        _find_benchmark_matches(docs, benchmark, ngram_size, block_bytes), "key", "left"
    )
    text = F.col("row.text")

    def concat_unmatched_words(words: Column) -> Column:
        starts = F.array_prepend("spans.end", 0)
        ends = F.array_append("spans.start", F.size(words))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "")

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    unmatched_text = let(
        extract_matches(text, f"{_WORD_PATTERN}[{_SEPARATORS}]*"),
        concat_unmatched_words,
    )
    clean_text = F.when(F.col("spans").isNull(), text).otherwise(
        F.concat(leading_separators, unmatched_text)
    )
    return joined_df.select(
        F.col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> DataFrame:
    """Return ``key``, ``spans`` and ``items`` for each contaminated document."""
    benchmark_ngrams = materialize_to_storage(
        _extract_benchmark_ngrams(benchmark, ngram_size)
    )
    entry_bytes = F.octet_length(F.concat_ws("", "ngram", "item")) + _ENTRY_BYTES
    total_bytes, lengths = benchmark_ngrams.select(
        F.sum(entry_bytes), F.collect_set("length")
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    doc_ngrams = _hash_document_ngrams(docs, lengths or [ngram_size])
    verified_items = F.try_element_at(
        "items_of", F.array_join(_slice_ngram_words(), " ")
    )
    block_matches = []
    for block in range(n_blocks):
        lookup = _group_ngrams_by_hash(
            benchmark_ngrams.filter(F.pmod("hash", F.lit(n_blocks)) == block)
        )
        candidates = doc_ngrams.join(F.broadcast(lookup), "hash")
        block_matches.append(
            materialize_to_storage(
                candidates.select(
                    "key", "at", "length", verified_items.alias("items")
                ).dropna()
            )
        )

    ngram_positions = F.sequence("at", F.col("at") + F.col("length") - 1)
    matched_positions, items = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(column))))
        for column in (ngram_positions, "items")
    )
    matches_by_doc = reduce(DataFrame.union, block_matches).groupBy("key")
    return materialize_to_storage(
        matches_by_doc.agg(
            let(matched_positions, _collapse_to_ranges).alias("spans"),
            items.alias("items"),
        )
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), _words().alias("words")
    )
    positions = _explode_word_positions(items).withColumn(
        "length", F.least(F.size("words"), F.lit(ngram_size))
    )
    ngram = F.array_join(_slice_ngram_words(), " ").alias("ngram")
    return (
        _with_ngram_hash(positions).select("hash", "length", ngram, "item").distinct()
    )


def _group_ngrams_by_hash(ngrams: DataFrame) -> DataFrame:
    """Return one row per hash, with a map from its n-grams to their item ids."""
    items = ngrams.groupBy("hash", "ngram").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    entries = F.collect_list(F.struct("ngram", "items"))
    return items.groupBy("hash").agg(F.map_from_entries(entries).alias("items_of"))


def _hash_document_ngrams(docs: DataFrame, lengths: list[int]) -> DataFrame:
    positions = _explode_word_positions(
        docs.select(row_key().alias("key"), _words().alias("words"))
    )
    return _with_ngram_hash(
        positions.withColumn("length", F.explode(F.lit(sorted(lengths))))
    )


def _explode_word_positions(df: DataFrame) -> DataFrame:
    # With an inner explode, Spark would infer a non-empty filter that tokenizes every text again.
    return df.select("*", F.posexplode_outer("words").alias("at", "word")).drop("word")


def _with_ngram_hash(positions: DataFrame) -> DataFrame:
    valid_positions = positions.filter(F.col("at") + F.col("length") <= F.size("words"))
    return valid_positions.withColumn("hash", F.xxhash64(_slice_ngram_words()))


def _slice_ngram_words() -> Column:
    return F.slice("words", F.col("at") + 1, F.col("length"))


def _words() -> Column:
    return extract_matches(
        F.translate(sanitized_text(), string.ascii_uppercase, string.ascii_lowercase),
        _WORD_PATTERN,
    )


def _collapse_to_ranges(numbers: Column) -> Column:
    """Collapse sorted distinct integers into half-open ranges of consecutive values."""
    run_starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    run_ends = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
