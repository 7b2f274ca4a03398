"""Verify that every job with a SQL equivalent matches it on dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.jobs import get_all_jobs, plain_sql
from tests.support.compare import assert_matches_sql

JOBS, STATEMENTS = get_all_jobs(), plain_sql()
CASES = [(name, "damaged") for name in sorted(STATEMENTS)] + [
    (name, "empty") for name in sorted(JOBS)
]


def check(spark, name, data_dir):
    result_df = JOBS[name](spark.newSession(), data_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    else:
        assert all(row.asDict().get("row_count") == 0 for row in result_df.collect())


@pytest.fixture(scope="module")
def checks(request, spark, rough_dir, empty_dir):
    """Yield a future per selected case. Cases run concurrently because jobs on small tables mostly wait."""
    data_dirs = {"damaged": rough_dir, "empty": empty_dir}
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(check, spark, name, data_dirs[dataset])
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_returns_expected_result(checks, case):
    checks[case].result()
