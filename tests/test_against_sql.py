"""Test each SQL-expressible job against its reference DuckDB query on the same input tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.statements import SQL_BY_JOB
from tests.support import as_if_huge, assert_matches_sql, assert_scalable_plan, settings

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@contextmanager
def comparing(request, spark, data_dir):
    """Submit a test class's selected comparisons to a thread pool and yield their futures by job.

    They run concurrently because a single comparison leaves most cores idle.
    """

    def check_job(job):
        result = job(spark, data_dir)
        assert_scalable_plan(result)
        assert_matches_sql(result, SQL_BY_JOB[job], data_dir)

    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {job: pool.submit(check_job, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, sample_dir):
        with comparing(request, spark, sample_dir) as futures:
            yield futures

    @parametrize_jobs
    def test_result(self, comparisons, job):
        comparisons[job].result()


class TestEdgeCaseTablesOnLargeDataCodePaths:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, awkward_dir):
        fractional_offset_tz = settings(
            spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}
        )
        with fractional_offset_tz, as_if_huge(spark), comparing(
            request, spark, awkward_dir
        ) as futures:
            yield futures

    @parametrize_jobs
    def test_result(self, comparisons, job):
        comparisons[job].result()
