"""Customer segmentation based on each device's app usage."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.operators.skew import skew_aware_join
from cellmeter.sources.scratch import checkpoint, materialize

_SEED = 17
# Squared distances that differ by less than this are treated as equal.
_EPSILON = 1e-12


class Segmentation(NamedTuple):
    devices: DataFrame
    """id, messages, segment, and the squared ``distance`` to the segment's centroid."""
    centres: DataFrame
    """segment, app, and the app's mean ``share`` of messages across the segment's devices."""


def segment_devices_by_usage(
    messages: DataFrame, k: int = 5, tolerance: float = 0.01
) -> Segmentation:
    """Cluster devices into ``k`` segments by each app's share of their messages.

    Starts from :func:`compute_initial_clusters`, then recomputes exact centroids and distances over
    all apps. Stops when the fraction of devices closer to another centroid is at most ``tolerance``
    and no empty segment can be filled.
    """
    device_window = Window.partitionBy("id")
    profiles = checkpoint(
        messages.filter(all_not_null("id", "app"))
        .groupBy("id", "app")
        .count()
        .withColumn("messages", F.sum("count").over(device_window))
        .select(
            "id",
            "app",
            "messages",
            (F.col("count") / F.col("messages")).alias("weight"),
        )
    )
    assignments = compute_initial_clusters(profiles, k, attempts=3)
    while True:
        devices, centroids = _compute_centroids_and_distances(profiles, assignments, k)
        reassignment_rate, used_segments, farthest_id = devices.select(
            F.avg((F.col("nearest") != F.col("segment")).cast("int")),
            F.collect_set("segment"),
            F.max(F.when(F.col("distance") > _EPSILON, F.struct("distance", "id")))[
                "id"
            ],
        ).first()
        empty_segments = set(range(k)) - set(used_segments)
        if empty_segments and farthest_id is not None:
            segment = F.when(F.col("id") == farthest_id, min(empty_segments)).otherwise(
                F.col("segment")
            )
        elif reassignment_rate and reassignment_rate > tolerance:
            segment = F.col("nearest")
        else:
            return Segmentation(devices.drop("nearest"), centroids)
        assignments = devices.select("id", segment.alias("segment"))


def compute_initial_clusters(
    weights: DataFrame, k: int, attempts: int = 1, num_top_apps: int = 256
) -> DataFrame:
    """Run k-means on (id, app, weight) rows and return ``id`` and ``segment``.

    The ``num_top_apps`` apps with the highest total weight each get their own feature. The rest are
    hashed into the same number of extra features, so every app contributes and the model size is
    bounded regardless of app cardinality. Poor initialization can waste a cluster on a few
    outliers, so the best of several ``attempts`` is kept. The result is deterministic and
    independent of row order.
    """
    app_weights = weights.groupBy("app").agg(
        F.round(F.sum("weight"), 6).alias("weight")
    )
    top_apps = [
        row.app
        for row in app_weights.orderBy(F.desc("weight"), "app").take(num_top_apps)
    ]
    if not top_apps:
        return weights.select("id", F.lit(0).alias("segment"))
    top_app_index = F.nullifzero(F.array_position(F.lit(top_apps), F.col("app"))) - 1
    feature_index = F.coalesce(
        top_app_index, len(top_apps) + F.pmod(F.xxhash64("app"), F.lit(len(top_apps)))
    )
    feature_indices = F.sequence(F.lit(0), F.lit(2 * len(top_apps) - 1))
    dense_features = F.transform(
        feature_indices, lambda index: F.zeroifnull(F.col("mix")[index])
    )
    vectors = checkpoint(
        weights.repartition(weights.sparkSession.sparkContext.defaultParallelism, "id")
        .groupBy("id", feature_index.alias("axis"))
        .agg(F.round(F.sum("weight"), 12).alias("weight"))
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("axis", "weight"))).alias("mix")
        )
        .sortWithinPartitions("id")
        .select("id", array_to_vector(dense_features).alias("features"))
    )
    k_means = KMeans(k=k, maxIter=40, predictionCol="segment")
    models = [
        k_means.setSeed(_SEED + attempt).fit(vectors) for attempt in range(attempts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return checkpoint(best_model.transform(vectors).select("id", "segment"))


def _compute_centroids_and_distances(
    profiles: DataFrame, assignments: DataFrame, k: int
) -> Segmentation:
    """Compute centroids, each device's squared distance to its own, and its ``nearest`` segment."""
    segment_sizes = dict(assignments.groupBy("segment").count().collect())
    weight = F.col("weight")
    centroid = F.col("centre")
    means = [
        F.sum(F.when(F.col("segment") == segment, weight).otherwise(0.0))
        / segment_sizes.get(segment, 1)
        for segment in range(k)
    ]
    by_app = profiles.join(assignments, "id").groupBy("app")
    app_means = materialize(by_app.agg(F.array(*means).alias("centre")))
    squared_norms = app_means.select(
        *(F.sum(centroid[segment] ** 2) for segment in range(k))
    ).first()
    # Expanding |p - c|^2 as |c|^2 + sum(p * (p - 2c)) limits the sum to the apps the device uses.
    distances = [
        (
            F.greatest(
                squared_norms[segment]
                + F.sum(weight * (weight - 2 * centroid[segment])),
                F.lit(0.0),
            )
            if segment in segment_sizes
            else F.lit(float("inf"))
        )
        for segment in range(k)
    ]
    assigned_distance = F.get("distances", "segment")
    min_distance = F.array_min("distances")
    argmin = (F.array_position("distances", min_distance) - 1).cast("int")
    nearest = F.when(assigned_distance - min_distance > _EPSILON, argmin).otherwise(
        F.col("segment")
    )
    devices = materialize(
        skew_aware_join(profiles, app_means, "app")
        .groupBy("id")
        .agg(
            F.max("messages").alias("messages"), F.array(*distances).alias("distances")
        )
        .join(assignments, "id")
        .select(
            "id",
            "messages",
            "segment",
            assigned_distance.alias("distance"),
            nearest.alias("nearest"),
        )
    )
    centroids = app_means.select(
        "app", F.posexplode("centre").alias("segment", "share")
    )
    return Segmentation(
        devices, centroids.filter("share > 0").select("segment", "app", "share")
    )
