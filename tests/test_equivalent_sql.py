"""Tests that every job with a SQL equivalent returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chipledger.jobs import all_jobs, equivalent_sql
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, only_scalable_plans

JOBS = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}
CONF_BY_DATASET = {"medium_dir": {}, "awkward_dir": CLUSTER_LIKE_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, with_settings, folder):
    """Run the selected jobs' comparisons concurrently, as one small job leaves most cores idle."""
    data_dir = request.getfixturevalue(folder)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"] for params in selected_params if params["folder"] == folder
    ]

    def compare(name: str) -> int:
        return assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)

    with with_settings(
        CONF_BY_DATASET[folder]
    ), only_scalable_plans(), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_equivalent_sql(comparisons, folder, name):
    row_count = comparisons[name].result()
    assert row_count > 0 or folder == "empty_dir"
