"""Compare jobs with their reference SQL, where available, on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dockhour.jobs import all_jobs
from dockhour.sql_statements import sql_for
from tests.comparison import assert_same_table, run_sql
from tests.settings import NO_COALESCE_SETTINGS, changed_settings

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if sql_for(job)}
SPARK_CONF_BY_DATASET = {
    "medium_dir": {},
    "odd_dir": NO_COALESCE_SETTINGS,
    "empty_dir": {},
}
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def runs(request, spark):
    """Return the dataset directory and a result future for each selected job.

    Jobs run concurrently because a single small job leaves most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_job_names = [
        case["name"] for case in cases if case["runs"] == request.param
    ]

    def run_job(name):
        return JOBS_WITH_SQL[name](spark, data_dir).toArrow()

    with changed_settings(
        spark, SPARK_CONF_BY_DATASET[request.param]
    ), ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return data_dir, {
            name: pool.submit(run_job, name) for name in selected_job_names
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    assert_same_table(
        futures[name].result(), run_sql(sql_for(JOBS_WITH_SQL[name]), data_dir)
    )
