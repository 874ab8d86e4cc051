"""End-to-end tests for typical CLI workflows."""

import pytest

from cellmeter import cli
from cellmeter.functions.times import utc_datetime
from cellmeter.session import RECOMMENDED_SETTINGS, settings
from tests.support import assert_rows_equal, at, make_df

USERS = [("0", "N", "e0", 1000), ("1", "N", "e1", 10**9), ("2", "N", "e2", 44_700)]


@pytest.fixture
def command(spark, tmp_path):
    """Yield a CLI runner that expands ``@`` to the test's temporary directory."""
    with settings(spark, RECOMMENDED_SETTINGS):
        yield lambda line: cli.main(
            [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
        )


@pytest.fixture
def save(spark, tmp_path):
    return lambda name, schema, rows: make_df(spark, schema, rows).write.parquet(
        f"{tmp_path}/{name}"
    )


def test_plans_are_listed_and_run_by_name(spark, tmp_path, command, odd_dir, capsys):
    command("list")
    assert "dashboard_top_over_quota: List the five worst" in capsys.readouterr().out
    command(f"run dashboard_top_over_quota {odd_dir} --save @worst")
    assert spark.read.parquet(f"{tmp_path}/worst").count() == 5


def test_run_accepts_plan_parameters_and_rejects_unknown_ones(
    spark, tmp_path, command, odd_dir
):
    command(
        f"run antenna_load_forecast {odd_dir} --set day=2025-01-06T00:00Z --save @forecast"
    )
    first_hour = spark.read.parquet(f"{tmp_path}/forecast").selectExpr("min(timestamp)")
    assert_rows_equal(first_hour, [(utc_datetime(2025, 1, 6),)])
    with pytest.raises(ValueError, match="takes the parameters"):
        command(f"run antenna_load_forecast {odd_dir} --set week=2")
