"""Tests that every job expressible in SQL matches its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowtide.plans import JOBS, sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def checks(request, spark, large_settings, data_root, hard_dir, tmp_path_factory):
    """Run the selected checks concurrently, since a single job on small tables leaves most cores idle."""
    large_scale_session = spark.newSession()
    for key, value in large_settings.items():
        large_scale_session.conf.set(key, value)
    setups = {
        "shared tables": (spark, str(data_root / "sf0.01"), 1),
        "hard cases with hot keys sliced": (large_scale_session, hard_dir, 1),
        "run twice": (spark, str(data_root / "sf0.001"), 2),
    }

    def check_job(name, setup, out_dir):
        session, data_dir, n_runs = setups[setup]
        for _ in range(n_runs):
            result_df = JOBS[name](
                session, data_dir, *([str(out_dir)] if n_runs > 1 else [])
            )
            assert_matches_sql(result_df, sql.load_query(name), data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["setup"]): pool.submit(
            check_job, **case, out_dir=tmp_path_factory.mktemp(case["name"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.list_sql_jobs())
@pytest.mark.parametrize("setup", ["shared tables", "hard cases with hot keys sliced"])
def test_job_matches_sql(checks, setup, name):
    checks[name, setup].result()
