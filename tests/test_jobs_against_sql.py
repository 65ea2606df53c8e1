"""Compare every job that can be expressed in SQL with its reference query.

A job on tiny tables leaves most cores idle, so the selected cases run concurrently and each test waits on its future.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmatch.plans.registry import JOBS
from tests.support import LARGE_SCALE_SETTINGS, assert_matches_sql, get_reference_sql

# Spark session settings to use for each data fixture.
SETTINGS = {"sample_data": {}, "odd_data": LARGE_SCALE_SETTINGS, "empty_data": {}}


def check(session, job, data_dir, output):
    writes_output = "output" in inspect.signature(JOBS[job]).parameters
    result = (
        JOBS[job](session, data_dir, output)
        if writes_output
        else JOBS[job](session, data_dir)
    )
    return assert_matches_sql(result, job, data_dir)


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    sessions = {data: spark.newSession() for data in SETTINGS}
    for data, session in sessions.items():
        for key, value in SETTINGS[data].items():
            session.conf.set(key, str(value))

    def submit_check(data, job):
        output = str(tmp_path_factory.mktemp(job))
        return (data, job), pool.submit(
            check, sessions[data], job, request.getfixturevalue(data), output
        )

    pool = ThreadPoolExecutor(6)
    yield dict(
        submit_check(**item.callspec.params)
        for item in request.session.items
        if item.module is request.module
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
@pytest.mark.parametrize("data", SETTINGS)
def test_job_matches_reference_sql(checks, data, job):
    n_rows = checks[data, job].result()
    assert n_rows > 0 or data == "empty_data"
