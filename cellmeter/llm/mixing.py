"""Weighted mixing of data sources with exact word budgets.

Documents are ordered pseudo-randomly within each source by a seeded hash. A source whose budget
exceeds its size is upsampled by whole epochs. The remaining budget is filled from the start of the
hash order, and the document that crosses the limit is truncated.

No task processes an entire source. The hash space is split into equal ranges that are sorted in
parallel, and the source-wide running sum uses only each range's word total. No task processes all
sources either, so the number of sources can be as large as the number of hosts in a crawl.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellmeter.llm.frames import (
    WORD_PATTERN,
    extract_matches,
    get_shuffle_partitions,
    materialize_to_storage,
    sanitized_text,
)
from cellmeter.operators.ordered import with_row_number

_MIN_RANGE_BITS = 10
# Unlike float sums, decimal sums do not depend on summation order.
_WEIGHT_TYPE = "decimal(28, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    The target size is ``share`` times the corpus word count, and each source is capped at
    ``max_epochs`` epochs. Budget above a source's cap is redistributed to the others by weight.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's word count (``size``) and words sampled across all epochs (``taken``).

    ``weights`` has the columns ``source`` and ``weight``. The words sampled from a source sum to
    its rounded ``target``, and depend only on the rows and the seed, not on partitioning.

    A null source is treated as its own source, a null text has size 0, and duplicate rows are all
    counted. Multiple weights for one source are summed to twelve decimal places. A source without
    a positive weight contributes no words.
    """
    allocations = _allocate_word_budgets(docs, weights, config, F.struct("doc_id"))
    return allocations.select(
        "row.doc_id", "range.source", "size", "source_size", "target", "taken"
    )


def apply_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows sampled by :func:`plan_mix`, once per epoch, excluding rows with no words.

    At most one row per source has its text truncated, after the last word of the budget.
    """
    allocations = _allocate_word_budgets(docs, weights, config, F.struct("*")).filter(
        F.col("taken") > 0
    )
    remaining_per_epoch = F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    text = F.col("row.text")
    remaining_words = F.col("due")
    truncated_text = F.array_join(
        F.slice(
            extract_matches(text, rf"\G\s*+{WORD_PATTERN}"),
            1,
            remaining_words.cast("int"),
        ),
        "",
    )
    row = F.col("row").withField(
        "text", F.when(remaining_words < F.col("size"), truncated_text).otherwise(text)
    )
    return (
        allocations.withColumn("due", remaining_per_epoch)
        .select(row.alias("row"))
        .select("row.*")
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked_sources = with_row_number(
        sources, "place", by=[], order=[F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return ranked_sources.select(
        "source", F.lit(list(cycle))[cycle_index].alias("weight")
    )


def _allocate_word_budgets(
    docs: DataFrame, weights: DataFrame, config: MixConfig, payload: Column
) -> DataFrame:
    range_bits = max(_MIN_RANGE_BITS, get_shuffle_partitions(docs).bit_length() + 2)
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    # Struct keys are null-safe, so the join and the window can share one shuffle.
    range_key = F.struct(
        "source", F.shiftright(sort_key, 64 - range_bits).alias("number")
    )
    word_count = F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")
    keyed_docs = docs.select(payload, range_key, sort_key, word_count).toDF(
        "row", "range", "place", "size"
    )

    range_totals = materialize_to_storage(
        keyed_docs.groupBy("range").agg(F.sum("size").alias("words"))
    )
    range_totals = range_totals.withColumn("origin", F.struct("range.source"))
    range_offset = _exclusive_running_sum(
        "words", Window.partitionBy("origin").orderBy("range.number")
    )
    budgets = range_totals.withColumn("before_range", range_offset).join(
        _compute_source_targets(range_totals, weights, config), "origin"
    )

    range_window = Window.partitionBy("range").orderBy("place")
    word_offset = F.col("before_range") + _exclusive_running_sum("size", range_window)
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, epoch_size)
    remainder = budget % epoch_size
    sampled_words = full_epochs * F.col("size") + F.least(
        "size", F.greatest(remainder - word_offset, F.lit(0))
    )
    return (
        materialize_to_storage(budgets)
        .join(keyed_docs, "range")
        .withColumn("taken", sampled_words)
    )


def _compute_source_targets(
    range_totals: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's word target: its weight times a common scale factor, up to its cap."""
    weight_sum = F.sum(F.col("weight").cast(_WEIGHT_TYPE)).alias("weight")
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(weight_sum)
    source_sizes = range_totals.groupBy("origin").agg(
        F.sum("words").alias("source_size")
    )
    bounds = {
        "weight": F.greatest("weight", F.lit(0)),
        "cap": F.col("source_size") * config.max_epochs,
    }
    sources = materialize_to_storage(
        source_sizes.join(source_weights, "origin", "left").withColumns(bounds)
    )
    target = F.least(
        "cap", F.col("weight") * _solve_words_per_weight(sources, config.share)
    )
    return sources.select("origin", "source_size", target.alias("target"))


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for the words per unit of weight at which the targets sum to the mix size.

    Uses water-filling: each iteration caps the sources that exceed their limit and redistributes
    the remaining budget among the others. The estimate can only increase, so it has converged once
    an iteration leaves it unchanged.
    """
    estimate = 0.0
    while True:
        is_capped = F.col("cap") < F.col("weight") * estimate
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))).cast("double"),
        ).first()
        next_estimate = (
            (total_words * share - capped_words) / uncapped_weight
            if uncapped_weight
            else estimate
        )
        if next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
