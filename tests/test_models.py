"""Test model accuracy on holdout data and check that it never leaks into training."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.analytics.antennas import compute_hourly_load
from cellmeter.analytics.billing import aggregate_customer_hourly_usage
from cellmeter.functions.times import utc_datetime
from cellmeter.models.anomalies import (
    MEASURES,
    compute_anomaly_scores,
    aggregate_daily_device_measures,
)
from cellmeter.models.forecast import forecast_load
from cellmeter.models.recommendations import recommend_apps
from cellmeter.models.risk import breach_risk, predict_churn_risk
from cellmeter.models.segments import compute_initial_clusters, segment_devices_by_usage
from cellmeter.plans import predictions
from cellmeter.sources.dataset import Dataset
from tests.support import (
    assert_rows_equal,
    at,
    connect_duckdb,
    make_df,
    make_message,
    collect_tuples,
)

DAY = timedelta(days=1)
LAST_DAY = utc_datetime(2025, 1, 5)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


def compute_roc_auc(rows):
    """Return the probability that a random positive outranks a random negative (ties count half)."""
    positive = np.array([risk for *_, risk, label in rows if label])
    negative = np.array([risk for *_, risk, label in rows if not label])
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def count_app_messages_by_device(data_dir, condition="true"):
    """Return a mapping from device ID to message counts per app."""
    sql = f"""SELECT id, app, count(*) FROM usage_archive
              WHERE id IS NOT NULL AND app IS NOT NULL AND {condition} GROUP BY ALL"""
    app_counts = defaultdict(dict)
    for id, app, message_count in connect_duckdb(data_dir).sql(sql).fetchall():
        app_counts[id][app] = message_count
    return app_counts


def test_forecast_beats_previous_day_and_constant_baselines(
    spark, data_dir, sample_dir
):
    loads = {
        row[:2]: row[2]
        for row in collect_tuples(
            compute_hourly_load(Dataset(spark, data_dir).messages())
        )
    }
    result = predictions.antenna_load_forecast(spark, data_dir).toArrow()
    antennas = {antenna for antenna, hour in loads if hour < LAST_DAY}
    keys = [
        (antenna, LAST_DAY + timedelta(hours=hour))
        for antenna in antennas
        for hour in range(24)
    ]
    assert_rows_equal(
        result.drop(["forecast_bytes"]), [(*key, loads.get(key, 0)) for key in keys]
    )

    rows = collect_tuples(result)
    actual, forecast = (np.log1p([row[column] for row in rows]) for column in (2, 3))
    previous_day = np.log1p(
        [loads.get((antenna, hour - DAY), 0) for antenna, hour, _, _ in rows]
    )
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    if data_dir == sample_dir:
        baseline_mse = min(np.mean((previous_day - actual) ** 2), actual.var())
        assert np.mean((forecast - actual) ** 2) < 0.8 * baseline_mse


def test_forecast_learns_daily_seasonality_per_antenna(spark):
    peak_hours = {"office": 0, "bar": 5}
    messages = [
        make_message(3600 * hour - 86400 * day, 1000, antenna=antenna)
        for antenna, hour in peak_hours.items()
        for day in range(1, 6)
    ]
    result = forecast_load(
        make_df(spark, schemas.MESSAGE, messages), utc_datetime(2025, 1, 6)
    )
    expected = [
        (antenna, at(3600 * hour), 0, 1000.0) for antenna, hour in peak_hours.items()
    ]
    assert_rows_equal(result.filter("forecast_bytes > 0"), expected)


def test_forecast_trains_on_full_history(spark):
    messages = [make_message(-86400 * day, 1000) for day in range(100, 105)]
    result = forecast_load(
        make_df(spark, schemas.MESSAGE, messages), utc_datetime(2025, 1, 6)
    )
    assert_rows_equal(result.filter("forecast_bytes > 0"), [("a1", at(0), 0, 1000.0)])


def test_initial_clusters_separate_devices_by_long_tail_apps(spark):
    common = [(f"d{n}", f"app{app}", 1.0) for n in range(10) for app in range(300)]
    rare = [(f"d{n}", f"rare{n % 2}-{app}", 1.0) for n in range(10) for app in range(5)]
    weight_schema = schemas.schema(
        id=schemas.TEXT, app=schemas.TEXT, weight=schemas.DOUBLE
    )
    segments = dict(
        collect_tuples(
            compute_initial_clusters(make_df(spark, weight_schema, common + rare), 2)
        )
    )
    assert [segments[f"d{n}"] == segments["d0"] for n in range(10)] == [True, False] * 5


def test_breach_risk_ranks_next_day_breaches_higher(spark, data_dir, sample_dir):
    data = Dataset(spark, data_dir)
    hourly_usage = collect_tuples(
        aggregate_customer_hourly_usage(data.messages(), data.users())
    )
    known_customers = {
        (email, quota) for email, hour, _, quota in hourly_usage if hour < LAST_DAY
    }
    holdout_usage = [
        (email, usage)
        for email, hour, usage, _ in hourly_usage
        if hour.date() == LAST_DAY.date()
    ]
    expected = [
        (
            email,
            quota,
            any(
                usage_email == email and usage > quota
                for usage_email, usage in holdout_usage
            ),
        )
        for email, quota in known_customers
        if quota is not None
    ]
    result = predictions.quota_breach_prediction(spark, data_dir).toArrow()
    assert_rows_equal(result.drop(["risk"]), expected)
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())
    if data_dir == sample_dir:
        assert compute_roc_auc(collect_tuples(result)) > 0.85


def test_churn_risk_ranks_churned_devices_higher(spark, data_dir, sample_dir):
    sql = """SELECT id, count(DISTINCT "timestamp"::DATE) FILTER ("timestamp" < '2025-01-02') AS n,
                    max("timestamp") < '2025-01-02'
             FROM usage_archive
             WHERE id IS NOT NULL AND "timestamp" >= '2024-12-26' AND "timestamp" < '2025-01-06'
             GROUP BY id HAVING n > 0"""
    result = predictions.device_churn_prediction(spark, data_dir).toArrow()
    assert_rows_equal(
        result.drop(["risk"]), connect_duckdb(data_dir).sql(sql).fetchall()
    )
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())
    if data_dir == sample_dir:
        assert compute_roc_auc(collect_tuples(result)) > 0.85


def test_churn_risk_falls_back_to_inactivity_with_insufficient_history(spark):
    messages = make_df(
        spark,
        schemas.MESSAGE,
        [make_message(-86400, id="quiet"), make_message(0, id="busy")],
    )
    risks = dict(
        collect_tuples(
            predict_churn_risk(messages, utc_datetime(2025, 1, 7)).select("id", "risk")
        )
    )
    assert 0 < risks["busy"] < risks["quiet"] < 1


def test_recommendations_exclude_used_apps_and_beat_popularity_baseline(
    spark, data_dir, sample_dir
):
    train_counts = count_app_messages_by_device(
        data_dir, """"timestamp" < '2024-12-30'"""
    )
    holdout_counts = count_app_messages_by_device(
        data_dir, """"timestamp" >= '2024-12-30'"""
    )
    popularity = Counter(app for apps in train_counts.values() for app in apps)
    ranked_apps = sorted(popularity, key=lambda app: (-popularity[app], app))
    recs_by_device = defaultdict(list)
    for id, *recommendation in sorted(
        collect_tuples(predictions.app_recommendations(spark, data_dir))
    ):
        recs_by_device[id].append(recommendation)

    hits = baseline_hits = 0
    for id, used_apps in train_counts.items():
        candidates, device_recs = [
            app for app in ranked_apps if app not in used_apps
        ], recs_by_device.pop(id, [])
        ranks, apps, scores, outcomes = (
            [row[column] for row in device_recs] for column in range(4)
        )
        assert ranks == [1, 2, 3][: len(candidates)]
        assert len(set(apps) & set(candidates)) == len(apps)
        assert scores == sorted(scores, reverse=True)
        assert outcomes == [app in holdout_counts[id] for app in apps]
        hits += sum(outcomes)
        baseline_hits += sum(app in holdout_counts[id] for app in candidates[:3])
    assert not recs_by_device
    if data_dir == sample_dir:
        assert hits > 1.2 * baseline_hits


@pytest.mark.parametrize(
    "model, outcome",
    [
        (
            lambda messages, users, cutoff: forecast_load(messages, cutoff),
            "actual_bytes",
        ),
        (breach_risk, "breached"),
        (
            lambda messages, users, cutoff: predict_churn_risk(messages, cutoff),
            "churned",
        ),
        (
            lambda messages, users, cutoff: recommend_apps(messages, cutoff),
            "used_later",
        ),
    ],
    ids=["forecast", "breach", "churn", "suggestions"],
)
def test_holdout_data_does_not_leak_into_predictions(spark, sample_dir, model, outcome):
    data = Dataset(spark, sample_dir)
    cutoff = utc_datetime(2025, 1, 2)
    train_df = data.messages().filter(F.col("timestamp") < cutoff).repartition(3)
    expected = collect_tuples(model(train_df, data.users(), cutoff).drop(outcome))
    assert_rows_equal(
        model(data.messages(), data.users(), cutoff).drop(outcome), expected
    )


def test_devices_are_assigned_to_nearest_centroid(spark, data_dir):
    app_counts = count_app_messages_by_device(data_dir)
    rows = collect_tuples(predictions.device_usage_segments(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        id: sum(counts.values()) for id, counts in app_counts.items()
    }
    apps = sorted({app for counts in app_counts.values() for app in counts})
    profiles = np.array(
        [[app_counts[id].get(app, 0) / count for app in apps] for id, count, *_ in rows]
    )
    segments = np.array([row[2] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row[3] for row in rows] == pytest.approx(
        assigned_distances.tolist(), abs=1e-12
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    assert (
        assigned_distances.sum()
        <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_distinct_profiles_get_separate_segments_up_to_cluster_count(spark, profiles):
    messages = [
        make_message(0, id=f"d{n}", app=f"app{n % profiles}") for n in range(20)
    ]
    result = segment_devices_by_usage(make_df(spark, schemas.MESSAGE, messages))
    assert result.devices.select("segment").distinct().count() == profiles
    assert_rows_equal(
        result.centres.select("app", "share"),
        [(f"app{n}", 1.0) for n in range(profiles)],
    )


def test_injected_anomalies_get_highest_scores_and_correct_reasons(spark):
    rng = Random(1)
    normal_messages = [
        make_message(
            86400 * day + rng.randrange(9000), rng.randrange(500, 2000), id=f"d{device}"
        )
        for device in range(60)
        for day in range(7)
        for _ in range(rng.randrange(8, 16))
    ]
    anomalous_messages = [
        make_message(100, 10**10, id="d1"),
        *(make_message(10 * n, 900, id="d2", antenna=f"far{n}") for n in range(9)),
        *(make_message(500 * n, 900, id="d3", app=f"probe{n}") for n in range(9)),
        *(make_message(-15 * 3600 + 400 * n, 900, id="d4") for n in range(9)),
    ]
    scores = compute_anomaly_scores(
        make_df(spark, schemas.MESSAGE, normal_messages + anomalous_messages)
    )
    top_anomalies = (
        scores.orderBy(F.desc("score"))
        .limit(4)
        .select("id", "day", "reason", "is_anomaly")
    )
    reasons = {"d1": "volume", "d2": "movement", "d3": "apps", "d4": "timing"}
    assert_rows_equal(
        top_anomalies,
        [(id, at(0).date(), reason, True) for id, reason in reasons.items()],
    )
    assert scores.filter("is_anomaly").count() == 4


def test_daily_device_measures_count_each_message_once(spark):
    messages = [
        make_message(0, 10),
        make_message(0, 10),
        make_message(60, -5, antenna="a2", app=None),
        make_message(-14 * 3600, None, antenna=None, app="MAPS"),
        make_message(0, 7, id="d2", antenna=None, app=None),
        make_message(None),
    ]
    daily_measures = aggregate_daily_device_measures(
        make_df(spark, schemas.MESSAGE, messages)
    ).select("id", *MEASURES)
    assert_rows_equal(
        daily_measures,
        [("d1", 4, 20, 2, 2, 3, 1, 2, 2, 1), ("d2", 1, 7, 0, 1, 1, 0, 0, 0, 0)],
    )


def test_every_active_device_day_is_scored(spark, data_dir):
    sql = """SELECT id, "timestamp"::DATE, count(*) FROM usage_archive
             WHERE id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL"""
    result = predictions.device_anomaly_scores(spark, data_dir).toArrow()
    assert_rows_equal(
        result.select(["id", "day", "messages"]),
        connect_duckdb(data_dir).sql(sql).fetchall(),
    )
    assert np.isfinite(result["score"].to_numpy()).all()
    assert np.mean(result["is_anomaly"].to_pylist()) < 0.05
