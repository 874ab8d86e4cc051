"""Device mobility reports and the network topology inferred from handovers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.functions.times import (
    HOUR,
    MINUTE,
    hour_of_day,
    hour_start,
    add_seconds,
    time_bucket,
)
from cellmeter.operators import graph
from cellmeter.operators.skew import skew_aware_join
from cellmeter.sources.scratch import materialize

HANDOVER_SECONDS = 5 * MINUTE

_OBSERVATION_COLUMNS = ("id", "timestamp", "antenna_id")
# First and last UTC hour of the working day.
_DAYTIME_HOURS = (8, 17)


def detect_handovers(messages: DataFrame) -> DataFrame:
    """Return one row per handover: id, timestamp, from_antenna, to_antenna and bounced.

    A device's distinct observations are ordered by time, then antenna. Two consecutive ones on
    different antennas at most five minutes apart form a handover at the later timestamp.
    ``bounced`` flags a ping-pong handover, where the next observation is a handover back.
    """
    # The window is partitioned by device and hour. Replicate observations near an hour boundary
    # into the adjacent partition so that handovers across the boundary are detected.
    hour_bounds = (
        time_bucket(add_seconds("timestamp", sign * HANDOVER_SECONDS), HOUR)
        for sign in (-1, 1)
    )
    device_window = Window.partitionBy("id", "hour").orderBy("timestamp", "antenna_id")

    def get_adjacent_antenna(offset: int) -> Column:
        adjacent_time = F.lead("timestamp", offset).over(device_window)
        is_in_range = adjacent_time.between(
            *(add_seconds("timestamp", sign * HANDOVER_SECONDS) for sign in (-1, 1))
        )
        return F.when(is_in_range, F.lead("antenna_id", offset).over(device_window))

    return (
        messages.filter(all_not_null(*_OBSERVATION_COLUMNS))
        .select(*_OBSERVATION_COLUMNS)
        .withColumn("hour", F.explode(F.sequence(*hour_bounds)))
        # Deduplication and the window share one shuffle.
        .repartition("id", "hour")
        .distinct()
        .withColumns(
            {
                "from_antenna": get_adjacent_antenna(-1),
                "next_antenna": get_adjacent_antenna(1),
            }
        )
        .filter(F.col("hour") == time_bucket("timestamp", HOUR))
        .filter(F.col("from_antenna") != F.col("antenna_id"))
        .select(
            "id",
            "timestamp",
            "from_antenna",
            F.col("antenna_id").alias("to_antenna"),
            F.col("next_antenna").eqNullSafe(F.col("from_antenna")).alias("bounced"),
        )
    )


def count_handovers(messages: DataFrame) -> DataFrame:
    """Count handovers, distinct devices and bounces per ordered pair of antennas."""
    return (
        detect_handovers(messages)
        .groupBy("from_antenna", "to_antenna")
        .agg(
            F.count("*").alias("handovers"),
            F.count_distinct("id").alias("devices"),
            F.count_if("bounced").alias("bounces"),
        )
    )


def find_suspected_clones(messages: DataFrame, min_handovers: int = 10) -> DataFrame:
    """Find antenna pairs with at least ``min_handovers`` handovers, all from one device id."""
    return (
        _count_undirected_handovers(messages)
        .filter(~F.col("shared") & (F.col("handovers") >= min_handovers))
        .drop("shared")
    )


def compute_commuter_flows(messages: DataFrame) -> DataFrame:
    """Count devices per pair of home (off-hours) and daytime antennas, which may be the same.

    A device's antenna for each part of the day is the one it used in the most clock hours, with
    ties broken by smallest id. Counting hours rather than messages keeps one burst from dominating.
    """
    active_hours = (
        messages.filter(all_not_null(*_OBSERVATION_COLUMNS))
        .select("id", "antenna_id", hour_start().alias("timestamp"))
        .distinct()
        .groupBy(
            "id", "antenna_id", hour_of_day().between(*_DAYTIME_HOURS).alias("by_day")
        )
        .agg(F.count("*").alias("hours"))
    )

    def get_top_antenna(condition: Column) -> Column:
        return F.min_by(
            "antenna_id", F.when(condition, F.struct(-F.col("hours"), "antenna_id"))
        )

    return (
        active_hours.groupBy("id")
        .agg(
            get_top_antenna(~F.col("by_day")).alias("home_antenna"),
            get_top_antenna(F.col("by_day")).alias("day_antenna"),
        )
        .filter(all_not_null("home_antenna", "day_antenna"))
        .groupBy("home_antenna", "day_antenna")
        .agg(F.count("*").alias("devices"))
    )


def find_coverage_components(messages: DataFrame) -> DataFrame:
    """Return each antenna's neighbour count, component hub and size, and hop count from the hub.

    Antennas are neighbours if at least two devices moved between them. The hub of a connected
    component is its highest-degree antenna, and ``island_size`` is its number of antennas.
    """
    shared_pairs = (
        _count_undirected_handovers(messages)
        .filter("shared")
        .select("antenna_a", "antenna_b")
    )
    edges = materialize(graph.symmetrize_edges(shared_pairs.toDF("a", "b")))
    degrees = _compute_weighted_degrees(
        messages, edges.withColumn("weight", F.lit(1).cast("bigint"))
    )
    antennas = degrees.select("antenna_id", F.col("leaving").alias("neighbours"))
    hub_distances = graph.hops_from_hubs(antennas.toDF("node", "priority"), edges)
    component_sizes = materialize(
        hub_distances.groupBy("hub").agg(F.count("*").alias("island_size"))
    )
    return (
        skew_aware_join(
            hub_distances.withColumnRenamed("node", "antenna_id"),
            component_sizes,
            "hub",
        )
        .join(antennas, "antenna_id")
        .select("antenna_id", "neighbours", "hub", "island_size", "hops")
    )


def compute_antenna_pagerank(messages: DataFrame) -> DataFrame:
    """Compute each antenna's handover PageRank ``score`` and its inbound and outbound counts."""
    edges = _build_handover_edges(messages)
    antennas = _compute_weighted_degrees(messages, edges).toDF(
        "antenna_id", "handovers_in", "handovers_out"
    )
    scores = graph.page_rank(antennas.select(F.col("antenna_id").alias("node")), edges)
    return scores.withColumnRenamed("node", "antenna_id").join(antennas, "antenna_id")


def assign_tracking_areas(messages: DataFrame, max_antennas: int = 12) -> DataFrame:
    """Cluster antennas into connected, size-limited areas so that most handovers are intra-area.

    The area id is its smallest antenna id.
    """
    edges = _build_handover_edges(messages)
    areas = materialize(graph.cluster_with_size_limit(edges, max_antennas))
    edges_with_areas = symmetric_edges = graph.symmetrize_edges(edges)
    for endpoint in "ab":
        edges_with_areas = skew_aware_join(
            edges_with_areas,
            areas.toDF(endpoint, f"{endpoint}_area"),
            endpoint,
            "left",
            keys_from=symmetric_edges,
        )
    intra_area_weight = F.when(F.col("a_area") == F.col("b_area"), F.col("weight"))
    return (
        edges_with_areas.withColumnRenamed("a", "antenna_id")
        .unionByName(_get_distinct_antennas(messages), allowMissingColumns=True)
        .groupBy("antenna_id")
        .agg(
            F.coalesce(F.max("a_area"), "antenna_id").alias("area_id"),
            F.zeroifnull(F.sum("weight")).alias("handovers"),
            F.zeroifnull(F.sum(intra_area_weight)).alias("inside_handovers"),
        )
    )


def _count_undirected_handovers(messages: DataFrame) -> DataFrame:
    """Count handovers per unordered antenna pair; ``shared`` flags pairs with multiple devices."""
    endpoints = ("from_antenna", "to_antenna")
    return (
        detect_handovers(messages)
        .groupBy(
            F.least(*endpoints).alias("antenna_a"),
            F.greatest(*endpoints).alias("antenna_b"),
        )
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("handovers"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            (F.min("id") != F.max("id")).alias("shared"),
        )
    )


def _build_handover_edges(messages: DataFrame) -> DataFrame:
    handover_counts = (
        detect_handovers(messages).groupBy("from_antenna", "to_antenna").count()
    )
    return materialize(handover_counts.toDF("a", "b", "weight"))


def _get_distinct_antennas(messages: DataFrame) -> DataFrame:
    """Return all observed antennas, including those without handovers."""
    return (
        messages.filter(all_not_null(*_OBSERVATION_COLUMNS))
        .select("antenna_id")
        .distinct()
    )


def _compute_weighted_degrees(messages: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each antenna's weighted in-degree (``arriving``) and out-degree (``leaving``)."""
    zero = F.lit(0).cast("bigint")
    endpoint_weights = F.stack(F.lit(2), "b", "weight", zero, "a", zero, "weight")
    return materialize(
        edges.select(endpoint_weights.alias("antenna_id", "arriving", "leaving"))
        .union(_get_distinct_antennas(messages).select("antenna_id", zero, zero))
        .groupBy("antenna_id")
        .agg(F.sum("arriving").alias("arriving"), F.sum("leaving").alias("leaving"))
    )
