"""Every job expressible in SQL returns exactly the same rows as its reference query."""

from importlib.resources import files

import pytest

from houselights.cli import discover_jobs
from tests.compare import assert_matches_sql
from tests.overlap import started_together

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(
    sql_file.name.removesuffix(".sql")
    for package in ("houselights.plans", "houselights.streaming")
    for sql_file in (files(package) / "sql").iterdir()
)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_sample, odd_tables):
    dataset_dirs = {"sample": small_sample, "odd": odd_tables}

    def compare_with_sql(job, tables):
        assert_matches_sql(
            JOBS[job](spark, dataset_dirs[tables]), job, dataset_dirs[tables]
        )

    with started_together(
        request, "test_a_job_matches_its_sql", compare_with_sql
    ) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_a_job_matches_its_sql(request, comparisons, job, tables):
    comparisons[request.node.name].result()
