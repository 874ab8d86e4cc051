"""Graph algorithms implemented as iterative joins and aggregations.

Edges are DataFrames with the columns ``a`` and ``b``. Each algorithm runs until convergence and
truncates its lineage using the shared checkpoint directory.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter.operators.skew import HotKeySalter, skew_aware_join
from cellmeter.sources.scratch import checkpoint, materialize, create_scratch_dir


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    endpoints = F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    return edges.select(endpoints, *edges.drop("a", "b").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node id.

    Uses randomized contraction: each iteration groups nodes by the minimum-hash node in their
    neighbourhood and contracts each group to one node. Even a long path shrinks by a constant
    fraction per iteration
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    not_self_loop = F.col("a") != F.col("b")
    active_edges = materialize(symmetrize_edges(edges).filter(not_self_loop).distinct())
    mappings = []
    while not mappings or not active_edges.isEmpty():
        a, b = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(mappings))), F.col(endpoint).alias("n")
            )
            for endpoint in "ab"
        )
        by_node = active_edges.groupBy(F.col("a").alias("node"))
        mappings.append(
            materialize(by_node.agg(F.min(F.least(a, b))["n"].alias("group")))
        )
        active_edges = materialize(
            _contract_edges(active_edges, mappings[-1]).filter(not_self_loop).distinct()
        )
    return _resolve_group_labels(mappings).withColumnRenamed("group", "component")


def cluster_with_size_limit(edges: DataFrame, max_size: int) -> DataFrame:
    """Label each ``node`` with its ``cluster``, identified by its smallest node id.

    Clusters are merged greedily along the edges with the highest ``weight`` until merging any two
    adjacent clusters would exceed ``max_size``. Each cluster is connected, and most of the edge
    weight tends to fall within clusters.
    """
    sized_edges = symmetrize_edges(edges).withColumns(
        {"a_size": F.lit(1), "b_size": F.lit(1)}
    )
    active_edges = materialize(_filter_mergeable_edges(sized_edges, max_size))
    mappings = []
    while not mappings or not active_edges.isEmpty():
        mappings.append(materialize(_merge_best_neighbours(active_edges, max_size)))
        active_edges = materialize(
            _filter_mergeable_edges(
                _contract_edges(active_edges, mappings[-1]), max_size
            )
        )
    return _resolve_group_labels(mappings).withColumnRenamed("group", "cluster")


def _filter_mergeable_edges(edges: DataFrame, max_size: int) -> DataFrame:
    """Keep edges between clusters that can still merge, summing the weights of parallel edges.

    Clusters only grow, so a dropped edge can never become mergeable again.
    """
    return (
        edges.filter(
            (F.col("a") != F.col("b")) & (F.col("a_size") + F.col("b_size") <= max_size)
        )
        .groupBy("a", "b", "a_size", "b_size")
        .agg(F.sum("weight").alias("weight"))
    )


def _merge_best_neighbours(edges: DataFrame, max_size: int) -> DataFrame:
    """Run one merge iteration and return each ``node``, its new ``group`` and the group ``size``.

    Mutual best neighbours merge into a pair. Nodes whose best neighbour is in that pair are then
    added, up to ``max_size``. The strongest edge overall always forms a pair, ensuring progress.
    """
    low = F.least("a", "b")
    high = F.greatest("a", "b")
    density = F.col("weight") / (F.col("a_size") + F.col("b_size"))
    edge_priority = F.struct(density, F.xxhash64(low, high), low, high)
    best_neighbours = materialize(
        edges.groupBy("a", "a_size").agg(
            F.max_by("b", edge_priority).alias("b"), F.max(density).alias("density")
        )
    )
    neighbour_lookup = best_neighbours.select(
        F.col("a").alias("b"), F.col("b").alias("reply")
    )
    # Each node's candidate pair consists of its best neighbour and that node's best neighbour.
    candidates = skew_aware_join(best_neighbours, neighbour_lookup, "b").withColumns(
        {
            "pair": F.array_sort(F.array("b", "reply")),
            "mutual": F.col("a") == F.col("reply"),
        }
    )
    pair_window = Window.partitionBy("pair").orderBy(
        F.desc("mutual"), F.desc("density"), "a"
    )
    accepted = (
        candidates.withColumn("place", F.row_number().over(pair_window))
        .filter(F.col("place") <= max_size)
        .withColumns(
            {
                "formed": F.first("mutual").over(pair_window),
                "fill": F.sum("a_size").over(pair_window),
            }
        )
        .filter(F.col("formed") & (F.col("fill") <= max_size))
        .select(
            "a",
            F.col("pair")[0].alias("group"),
            F.max("fill").over(Window.partitionBy("pair")).alias("size"),
        )
    )
    return best_neighbours.join(accepted, "a", "left").select(
        F.col("a").alias("node"),
        F.coalesce("group", "a").alias("group"),
        F.coalesce("size", "a_size").alias("size"),
    )


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Map both endpoints to their groups; each extra ``groups`` column x becomes a_x and b_x."""
    contracted = edges
    for endpoint in "ab":
        renames = {
            name: f"{endpoint}_{name}" for name in groups.drop("node", "group").columns
        }
        lookup = groups.withColumnsRenamed({"node": endpoint, **renames})
        joined = skew_aware_join(
            contracted.drop(*renames.values()), lookup, endpoint, keys_from=edges
        )
        contracted = joined.drop(endpoint).withColumnRenamed("group", endpoint)
    return contracted


def _resolve_group_labels(mappings: list[DataFrame]) -> DataFrame:
    """Compose the mappings and label each original node with its final group's smallest node id."""
    groups = mappings[-1].select("node", "group")
    for mapping in reversed(mappings[:-1]):
        parent_groups = groups.toDF("group", "later")
        joined = skew_aware_join(
            mapping.select("node", "group"), parent_groups, "group", "left"
        )
        groups = materialize(
            joined.select("node", F.coalesce("later", "group").alias("group"))
        )
    labels = groups.groupBy("group").agg(F.min("node").alias("name"))
    return skew_aware_join(groups, labels, "group").select(
        "node", F.col("name").alias("group")
    )


def hops_from_hubs(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node``, its component's ``hub`` and the shortest path length in ``hops``.

    ``nodes`` has the columns node and priority, and ``edges`` must contain both directions. The hub
    is the highest-priority node, with ties broken by smallest id. A breadth-first search runs from
    all hubs at once. Each iteration expands only the frontier and needs to exclude only the nodes
    visited in the last two levels.
    """
    spark = nodes.sparkSession
    node_components = nodes.join(connected_components(edges), "node", "left")
    top_node = F.min(F.struct(-F.col("priority"), "node"))["node"]
    hubs = node_components.groupBy(F.coalesce("component", "node")).agg(
        top_node.alias("hub")
    )
    level = hubs.select(F.col("hub").alias("node"), "hub")

    levels_dir = create_scratch_dir(spark, "rings")
    schema = level.schema
    recent_paths = []
    for hops in count():
        recent_paths = [*recent_paths[-1:], f"{levels_dir}/hops={hops}"]
        level.write.parquet(recent_paths[-1])
        frontier = spark.read.schema(schema).parquet(recent_paths[-1])
        if frontier.isEmpty():
            return spark.read.schema(
                StructType([*schema]).add("hops", "integer")
            ).parquet(levels_dir)
        neighbours = skew_aware_join(edges, frontier.toDF("a", "hub"), "a").select(
            "b", "hub"
        )
        visited = (
            spark.read.schema(schema)
            .parquet(*recent_paths)
            .withColumn("is_new", F.lit(False))
        )
        by_node = visited.union(neighbours.withColumn("is_new", F.lit(True))).groupBy(
            "node", "hub"
        )
        level = (
            by_node.agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    checkpoint_interval: int = 7,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over directed edges with a ``weight``.

    Scores sum to 1. Iteration stops when no score's relative change would exceed ``tolerance``.
    Dangling nodes use the same uniform teleport distribution as other nodes, so their rank can be
    ignored during iteration and accounted for by the final normalization.

    When edge weights are roughly symmetric, momentum cuts the iteration count to a third. It hurts
    convergence on directed cycles, so it is disabled once it underperforms plain power iteration.
    """
    out_weights = edges.groupBy("a").agg(F.sum("weight").alias("outgoing"))
    transition_prob = (F.col("weight") / F.col("outgoing")).alias("share")
    normalized_edges = skew_aware_join(edges, out_weights, "a").select(
        "a", "b", transition_prob
    )
    # Salt the out-edges of high-degree nodes; each salt bucket gets a copy of the node's score.
    salter = HotKeySalter(edges, "a")
    with_self_loops = normalized_edges.union(nodes.select("node", "node", F.lit(0.0)))
    salted_edges = materialize(with_self_loops.withColumn("piece", salter.one(["b"])))

    is_self_loop = F.col("a") == F.col("b")
    current, previous = (
        F.max(F.when(is_self_loop, F.col(name))) for name in ("score", "previous")
    )
    base_score = 1 - damping + damping * F.sum(F.col("score") * F.col("share"))
    state = nodes.select("node", F.lit(1.0), F.lit(1.0)).toDF("a", "score", "previous")
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    error = math.inf
    while error > tolerance:
        update_exprs = [
            (previous + momentum * (base_score - previous)).alias("score"),
            current.alias("previous"),
            (
                F.abs(base_score - current) / F.greatest(base_score, F.lit(1 - damping))
            ).alias("error"),
        ]
        state = _propagate_messages(
            state, salted_edges, salter, update_exprs, checkpoint_interval
        )
        baseline_error = error * damping**checkpoint_interval
        error, total = state.select(
            F.zeroifnull(F.max("error")), F.sum("score")
        ).first()
        if error > baseline_error:
            momentum = 1.0
    return state.select(
        F.col("a").alias("node"), (F.col("score") / F.lit(total)).alias("score")
    )


def _propagate_messages(
    state: DataFrame,
    edges: DataFrame,
    salter: HotKeySalter,
    update_exprs: list[Column],
    iterations: int,
) -> DataFrame:
    """Repeatedly send each node's state along its out-edges and aggregate by destination."""
    for _ in range(iterations):
        replicated_state = state.withColumn("piece", F.explode(salter.every()))
        # Without the hint, Spark may broadcast the edges, which compress well, and join them all in
        # the single task holding the state. With it, they are shuffled once for all iterations.
        messages = edges.join(replicated_state.hint("shuffle_hash"), ["a", "piece"])
        state = messages.groupBy("b").agg(*update_exprs).withColumnRenamed("b", "a")
    return checkpoint(state)
