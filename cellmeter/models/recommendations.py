"""App recommendations for each device, based on devices with similar usage."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.predicates import all_not_null
from cellmeter.models.segments import compute_initial_clusters
from cellmeter.operators.ordered import with_row_number
from cellmeter.operators.skew import skew_aware_join
from cellmeter.sources.scratch import checkpoint, materialize

# Prior weight, in devices, for smoothing a cluster's app usage rates toward the global rates.
_PRIOR_DEVICES = 20


def recommend_apps(
    messages: DataFrame, cut_off: datetime, top_k: int = 3, n_clusters: int = 6
) -> DataFrame:
    """Return each device's ``top_k`` unused apps, ranked by popularity within its cluster.

    Devices are clustered by the apps they used before ``cut_off``, and ``score`` estimates the
    share of the cluster that uses the app. Later messages only determine ``used_later``.
    """
    is_before_cut_off = F.col("timestamp") < cut_off
    app_usage = checkpoint(
        messages.filter(all_not_null("id", "app", "timestamp"))
        .groupBy("id", "app")
        .agg(
            F.bool_or(is_before_cut_off).alias("used"),
            F.bool_or(~is_before_cut_off).alias("used_later"),
        )
    )
    device_window = Window.partitionBy("id")
    past_usage = app_usage.filter("used").select(
        "id", "app", F.count("*").over(device_window).alias("apps")
    )
    assignments = compute_initial_clusters(
        past_usage.withColumn("weight", 1 / F.sqrt("apps")), n_clusters
    )
    clustered_usage = checkpoint(past_usage.join(assignments, "id"))

    # If a device uses n apps, its best unused apps are among its cluster's top n + `top_k`.
    # Limit the candidates to those to avoid a cross join with every app.
    positions = F.explode(F.sequence(F.lit(1), F.col("apps").cast("int") + top_k))
    candidates = (
        clustered_usage.select("id", "segment", "apps")
        .distinct()
        .withColumn("position", positions)
        .select("id", F.array("segment", "position").alias("place"))
    )
    return (
        skew_aware_join(
            candidates,
            _rank_apps_by_cluster(clustered_usage, assignments, n_clusters),
            "place",
        )
        .join(app_usage, ["id", "app"], "left")
        .fillna(False, ["used", "used_later"])
        .filter(~F.col("used"))
        .withColumn("rank", F.row_number().over(device_window.orderBy("place")))
        .filter(F.col("rank") <= top_k)
        .select("id", "rank", "app", "score", "used_later")
    )


def _rank_apps_by_cluster(
    clustered_usage: DataFrame, assignments: DataFrame, n_clusters: int
) -> DataFrame:
    """Score and rank every app in every cluster. ``place`` is the [cluster, rank] join key."""
    cluster_sizes = dict(assignments.groupBy("segment").count().collect())
    global_rate = F.count("*") / max(sum(cluster_sizes.values()), 1)
    scores = [
        (F.count_if(F.col("segment") == cluster) + _PRIOR_DEVICES * global_rate)
        / (cluster_sizes.get(cluster, 0) + _PRIOR_DEVICES)
        for cluster in range(n_clusters)
    ]
    scored = (
        clustered_usage.groupBy("app")
        .agg(F.array(*scores).alias("scores"))
        .select("app", F.posexplode("scores").alias("segment", "score"))
    )
    ranked = with_row_number(
        scored, "position", by=["segment"], order=[F.desc("score"), "app"]
    )
    join_key = F.array("segment", F.col("position").cast("int"))
    return materialize(ranked.select("app", "score", join_key.alias("place")))
