"""Check that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tagtally.catalog import JOBS
from tests.support import assert_same_table, run_sql

STATEMENTS = {
    name: sql
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}

SESSIONS = {
    "sample_dir": "spark",
    "unruly_dir": "shuffling_spark",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module", params=SESSIONS)
def started(request):
    """Yield a dataset path and futures for the selected jobs, run concurrently to halve runtime."""
    data_dir = request.getfixturevalue(request.param)
    spark = request.getfixturevalue(SESSIONS[request.param])
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["started"] == request.param
    ]

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    executor = ThreadPoolExecutor(max_workers=4)
    yield data_dir, {name: executor.submit(run_job, name) for name in selected_jobs}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(started, name):
    data_dir, futures = started
    assert_same_table(futures[name].result(), run_sql(data_dir, STATEMENTS[name]))
