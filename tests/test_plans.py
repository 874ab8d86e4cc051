"""Compare every plan that has reference SQL against DuckDB.

Each plan runs once on edge-case data and once on sample data with broadcast joins disabled, which
forces the join strategies used at scale. Jobs that read an archive in place are also tested on the
edge-case data partitioned by hour.
"""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from cellmeter.plans.catalog import discover_plans, get_reference_sql
from cellmeter.session import settings
from cellmeter.sources.archive import Archive
from cellmeter.sources.dataset import Dataset
from tests.support import NO_BROADCAST, assert_matches_sql

PLANS_WITH_SQL = [
    name for name, plan in discover_plans().items() if get_reference_sql(plan)
]


@pytest.fixture(scope="module", params=["odd_rows", "no_broadcast"])
def comparisons(request, spark, odd_dir, sample_root):
    """Run the selected plans concurrently, because one small run leaves most cores idle."""
    if request.param == "odd_rows":
        data_dir, spark_conf = odd_dir, {}
    else:
        data_dir, spark_conf = str(sample_root / "sf0.001"), NO_BROADCAST

    def assert_matches_reference(plan):
        session = spark.newSession()
        with settings(session, spark_conf):
            assert_matches_sql(
                plan(session, data_dir), get_reference_sql(plan), data_dir
            )

    selected_plans = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params.get("comparisons") == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(assert_matches_reference, discover_plans()[name])
        for name in selected_plans
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "hourly_backfill_job",
        "hourly_batch_job",
        "historical_copy",
        "serving_history_takeover",
    ],
)
def test_plan_matches_reference_sql_on_partitioned_archive(
    spark, odd_dir, tmp_path, name
):
    shutil.copytree(
        odd_dir,
        tmp_path,
        ignore=lambda *_: ["usage_archive.parquet"],
        dirs_exist_ok=True,
    )
    archive = Archive(spark, f"{tmp_path}/usage_archive.parquet")
    archive.append_once(Dataset(spark, odd_dir).messages(), "import")
    assert_matches_sql(
        discover_plans()[name](spark, str(tmp_path)),
        get_reference_sql(discover_plans()[name]),
        odd_dir,
    )
