"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Sets are compared in *tiles*: pairs of bounded-size blocks, each within one band of set sizes.
Comparing all blocks in adjacent bands would take quadratic time, so tiles are only generated where
a match is possible:

1. Sets that cannot match any other are filtered out, and identical sets collapse into one *node*.
2. A node's *prefix* holds enough of its rarest shingles that similar nodes must share one of them
   (prefix filtering).
3. Nodes with the same representative shingle are compared in a ring of seed tiles. This finds most
   edges, and merges even a very large near-duplicate cluster into one component at linear cost.
4. Blocks that share a prefix shingle and are not yet known to be connected are compared in a second
   pass. This finds every remaining edge that could change a component.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.frames import (
    to_keyed_rows,
    deduplicate_by_key,
    materialize_to_storage,
)
from cellmeter.llm.shingles import build_shingle_sets
from cellmeter.llm.tiles import BOTH, LEFT, RIGHT, find_tile_edges
from cellmeter.operators.graph import connected_components

# Each node counts as at least this many shingles, which limits the nodes per block for short texts.
_MIN_NODE_WEIGHT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``.
    A block holds about ``block_nodes`` short texts, or fewer long ones. Block size does not affect
    the result.
    """

    width: int = 5
    percent: int = 75
    block_nodes: int = 128

    def __post_init__(self):
        if self.width < 1 or self.block_nodes < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and block_nodes must be positive, and percent 1 to 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the minimum id in the row's connected component, including its own. Words
    are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A
    text shorter than the shingle width forms a single shingle. Null and blank texts match nothing.
    Rows that share an id are separate documents, and ``component_id`` is null only if every id in
    the group is null.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row with the minimum id per :func:`find_near_duplicate_groups` group.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    canonical_keys = (
        _assign_duplicate_groups(docs, similarity)
        .filter(F.col("key") == F.col("first"))
        .select("key")
    )
    return (
        deduplicate_by_key(to_keyed_rows(docs))
        .join(canonical_keys.distinct(), "key", "left_semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key`` and ``size``, and its group's canonical key as ``first``.

    Joins on potentially skewed keys have both sides materialized so Spark can split hot partitions.
    """
    shingle_sets = materialize_to_storage(
        build_shingle_sets(docs, similarity.width, similarity.percent)
    )
    is_candidate = F.col("digest").isNotNull()
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key")).alias("earliest")
    grouped_sets = shingle_sets.filter(is_candidate).groupBy("digest", "size")
    nodes = grouped_sets.agg(min_key, F.first("shingles").alias("shingles"))
    nodes = materialize_to_storage(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )

    labelled = nodes.drop("shingles").join(
        _find_components(nodes, similarity), "node", "left"
    )
    labelled = materialize_to_storage(
        labelled.withColumn("label", F.coalesce("label", "node"))
    )
    canonical_keys = materialize_to_storage(
        labelled.groupBy("label").agg(F.min("earliest")["key"].alias("first"))
    )
    clustered = shingle_sets.filter(is_candidate).join(
        labelled.join(canonical_keys, "label"), ["digest", "size"]
    )
    singletons = shingle_sets.filter(~is_candidate).select(
        "key", "size", F.col("key").alias("first")
    )
    return clustered.select(*singletons.columns).union(singletons)


def _find_components(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node`` and its connected component ``label`` for nodes that may have a match."""
    shingles = nodes.select("node", "shingles")
    members = materialize_to_storage(
        _compute_signatures(nodes, similarity.percent)
    ).withColumn("label", F.col("node"))
    for build_tiles in (_build_seed_tiles, _build_cross_component_tiles):
        tiles = build_tiles(members, similarity).join(shingles, "node")
        components = connected_components(
            materialize_to_storage(find_tile_edges(tiles, similarity.percent))
        )
        relabelled = members.join(components.toDF("label", "merged"), "label", "left")
        members = materialize_to_storage(
            relabelled.withColumn("label", F.coalesce("merged", "label")).drop("merged")
        )
    return members.select("node", "label")


def _compute_signatures(nodes: DataFrame, threshold_percent: int) -> DataFrame:
    """Compute each node's shared ``prefix`` shingles and two representative (``typical``) shingles.

    Nodes with no shared prefix shingle are dropped. The representatives are the smallest hashes
    among shingles near the node's median frequency. This excludes both boilerplate and one-off
    edits, so near-duplicates almost always share one of the two.
    """
    postings = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = materialize_to_storage(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "shingle"))
    ).alias("shared")
    shared_shingles = (
        postings.join(frequencies, "shingle")
        .groupBy("node", "size")
        .agg(sorted_by_frequency)
    )

    min_overlap = F.call_function(
        "div", F.col("size") * threshold_percent + 99, F.lit(100)
    )
    prefix_length = (F.size("shared") - min_overlap + 1).cast("int")
    median = F.col("shared")[F.shiftright(F.size("shared"), 1)]["count"]
    near_median = F.filter(
        "shared", lambda entry: entry["count"].between(median / 2, median * 2)
    )
    return shared_shingles.filter(prefix_length > 0).select(
        "node",
        "size",
        F.slice("shared.shingle", 1, prefix_length).alias("prefix"),
        F.slice(F.sort_array(near_median["shingle"]), 1, 2).alias("typical"),
    )


def _build_seed_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Block nodes by representative shingle and pair each block with the next in a ring."""
    keyed_nodes = members.select(
        "node", "label", "size", F.explode("typical").alias("family")
    )
    tile_ids = F.array_distinct(
        F.array("block", (F.col("block") + 1) % F.col("blocks"))
    )
    return (
        _assign_blocks(keyed_nodes, similarity)
        .withColumn("tile", F.explode(tile_ids))
        .select(
            F.xxhash64("family", "tile").alias("group"),
            F.lit(BOTH).alias("side"),
            "node",
            "label",
        )
    )


def _build_cross_component_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles for size-compatible nodes in different components that share a prefix shingle.

    The shingle join runs on match groups (``party``) rather than nodes. A large component forms one
    match group per size band, so its own blocks are never paired. Each block of the remaining nodes
    is a separate match group.
    """
    postings = members.select("node", "label", F.explode("prefix").alias("shingle"))
    spans_components = (F.min("label") != F.max("label")).alias("is_open")
    candidate_shingles = materialize_to_storage(
        postings.groupBy("shingle")
        .agg(spans_components)
        .filter("is_open")
        .select("shingle")
    )
    prefix_agg = F.collect_list("shingle").alias("prefix")
    candidate_prefixes = (
        postings.join(candidate_shingles, "shingle").groupBy("node").agg(prefix_agg)
    )
    candidates = members.drop("prefix").join(candidate_prefixes, "node")
    assignments = materialize_to_storage(
        _assign_match_groups(materialize_to_storage(candidates), similarity)
    )

    match_group = F.struct("party", "band", "blocks", "crowd")
    group_postings = materialize_to_storage(
        assignments.select(
            match_group.alias("holder"), F.explode("prefix").alias("shingle")
        ).distinct()
    )
    a, b = F.col("a"), F.col("b")
    is_candidate_pair = (a.party <= b.party) & (F.abs(a.band - b.band) <= 1)
    is_cross_component = F.coalesce(a.crowd != b.crowd, F.lit(True))
    pairs = group_postings.toDF("a", "shingle").join(
        group_postings.toDF("b", "shingle"), "shingle"
    )
    tiles = (
        pairs.filter(is_candidate_pair & is_cross_component).select("a", "b").distinct()
    )
    for group_col in "ab":
        block_ids = F.sequence(F.lit(0), F.col(group_col).blocks - 1)
        tiles = tiles.withColumn(f"{group_col}_block", F.explode(block_ids))

    def build_tile_side(group_col: str, side: int) -> Column:
        block = F.col(f"{group_col}_block").alias("block")
        return F.struct(
            F.col(group_col).party.alias("party"), block, F.lit(side).alias("side")
        )

    tile_sides = F.when(a.party == b.party, F.array(build_tile_side("a", BOTH)))
    tile_sides = tile_sides.otherwise(
        F.array(build_tile_side("a", LEFT), build_tile_side("b", RIGHT))
    )
    tile_id = F.xxhash64(a.party, "a_block", b.party, "b_block").alias("group")
    return tiles.select(tile_id, F.inline(tile_sides)).join(
        assignments, ["party", "block"]
    )


def _assign_match_groups(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add the size ``band``, match group (``party``), ``block`` index and block count (``blocks``).

    ``crowd`` is the component label if the component fills over a quarter of a block, else null.
    """
    component_sizes = members.groupBy("label").agg(
        _estimate_block_count(similarity).alias("filled")
    )
    large_components = component_sizes.filter(F.col("filled") > 0.25).select(
        "label", F.col("label").alias("crowd")
    )
    # Matching sets differ in size by less than this factor, so their bands are equal or adjacent.
    band = F.floor(F.log("size") / math.log(100.1 / similarity.percent))
    blocking_key = F.xxhash64(
        "band", F.isnull("crowd"), F.coalesce("crowd", F.col("typical")[0])
    )
    banded = members.join(
        materialize_to_storage(large_components), "label", "left"
    ).withColumn("band", band)
    assignments = _assign_blocks(banded.withColumn("family", blocking_key), similarity)

    in_small_component = F.isnull("crowd")
    return assignments.withColumns(
        {
            "party": F.when(
                in_small_component, F.xxhash64("family", "block")
            ).otherwise(F.col("family")),
            "block": F.when(in_small_component, 0).otherwise(F.col("block")),
            "blocks": F.when(in_small_component, 1).otherwise(F.col("blocks")),
        }
    )


def _assign_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition the nodes of each blocking key (``family``) into as many blocks as needed."""
    block_counts = members.groupBy("family").agg(
        F.ceil(_estimate_block_count(similarity)).alias("blocks")
    )
    with_block_counts = members.join(
        materialize_to_storage(block_counts.filter(F.col("blocks") > 1)),
        "family",
        "left",
    )
    return with_block_counts.fillna({"blocks": 1}).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )


def _estimate_block_count(similarity: SimilarityConfig) -> Column:
    weight = F.greatest("size", F.lit(_MIN_NODE_WEIGHT))
    return F.sum(weight) / (_MIN_NODE_WEIGHT * similarity.block_nodes)
