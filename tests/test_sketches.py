"""Validate sketch-based estimates against exact results from DuckDB."""

import pytest

from cellmeter.plans import usage
from tests.support import connect_duckdb, collect_tuples


@pytest.fixture(scope="module", params=["odd rows", "largest sample"])
def data_dir(request, odd_dir, sample_root):
    return odd_dir if request.param == "odd rows" else str(sample_root / "sf0.1")


def run_duckdb_query(data_dir, sql):
    return collect_tuples(connect_duckdb(data_dir).sql(sql).to_arrow_table())


def test_approx_active_devices_is_within_three_percent(spark, data_dir):
    exact_counts = run_duckdb_query(
        data_dir,
        """WITH uses AS (SELECT DISTINCT app, "timestamp"::DATE AS day, id FROM usage_archive
                         WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)
           SELECT d.app, d.day, count(*) FILTER (u.day = d.day), count(DISTINCT id)
           FROM (SELECT DISTINCT app, day FROM uses) AS d JOIN uses AS u
                ON u.app IS NOT DISTINCT FROM d.app AND u.day BETWEEN d.day - 6 AND d.day
           GROUP BY d.app, d.day""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(usage.approx_active_devices(spark, data_dir))
    }
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        assert estimates[row[:2]] == pytest.approx(row[2:], rel=0.03)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = "SELECT app, list_sort(list(bytes)) FROM usage_archive WHERE bytes IS NOT NULL GROUP BY 1"
    sorted_bytes_by_app = dict(run_duckdb_query(data_dir, sql))
    estimates = collect_tuples(usage.approx_usage_quantiles(spark, data_dir))
    assert len(estimates) == len(sorted_bytes_by_app)
    for app, count, min_bytes, max_bytes, *quantiles in estimates:
        values = sorted_bytes_by_app[app]
        assert (count, min_bytes, max_bytes) == (len(values), values[0], values[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            ranks = (
                rank for rank, value in enumerate(values, start=1) if value == estimate
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_approx_heavy_devices_includes_heavy_hitters_and_excludes_infrequent_devices(
    spark, data_dir
):
    exact_counts = run_duckdb_query(
        data_dir,
        """SELECT day, id, count(*), sum(count(*)) OVER (PARTITION BY day)::BIGINT
           FROM (SELECT "timestamp"::DATE AS day, id FROM usage_archive)
           WHERE id IS NOT NULL AND day IS NOT NULL GROUP BY day, id""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(usage.approx_heavy_devices(spark, data_dir))
    }
    for day, device_id, message_count, daily_total in exact_counts:
        if (day, device_id) in estimates:
            estimate, reported_total = estimates.pop((day, device_id))
            assert reported_total == daily_total
            assert message_count >= 0.001 * daily_total >= abs(estimate - message_count)
        else:
            assert message_count < 0.002 * daily_total
    assert not estimates
