"""Compare each job that has an exact result with its equivalent SQL query in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmart.equivalent_sql import has_equivalent_sql
from reelmart.jobs import all_jobs
from tests.support import assert_scalable, before_each_write, collect_rows

JOBS = all_jobs()
EXACT_JOBS = [name for name in JOBS if has_equivalent_sql(name)]
OTHER_JOBS = [name for name in JOBS if not has_equivalent_sql(name)]
DATA_SETS = ("small_data", "odd_data", "empty_data")
ORDERED_CHARTS = {
    "count_by_gender_genre",
    "avg_by_release_year",
    "activity_by_hour",
    "avg_by_month",
    "avg_by_genre_age",
}
# These jobs report on each table or column of a star schema, even when it is empty.
EMPTY_INPUT_ROW_COUNTS = {"star_partial_rebuild": 66, "rebuild_changes": 7}


@pytest.fixture(scope="module")
def outcome(spark, request):
    """Yield a lookup for a job's DataFrame and rows. Jobs run concurrently to use idle cores."""
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in DATA_SETS}
    job_datasets: dict[str, list[str]] = {}
    for item in request.session.items:
        if item.module is request.module:
            params = item.callspec.params
            job_datasets.setdefault(params["name"], []).append(params["data"])

    def run_job(name: str) -> dict:
        results = (
            (dataset, JOBS[name](spark, data_dirs[dataset]))
            for dataset in job_datasets[name]
        )
        return {dataset: (df, collect_rows(df)) for dataset, df in results}

    pool = ThreadPoolExecutor(max_workers=4)
    with before_each_write(assert_scalable):
        futures = {name: pool.submit(run_job, name) for name in job_datasets}
        yield lambda name, dataset: futures[name].result()[dataset]
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", OTHER_JOBS)
def test_jobs_without_equivalent_sql_handle_empty_input(outcome, name, data):
    _, rows = outcome(name, data)
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
