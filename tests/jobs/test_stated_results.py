"""Check that every job with a reference SQL query returns the same result as that query."""

import inspect

import pytest

from stowage.jobs import discover_jobs
from stowage.parallel import run_in_parallel
from tests.support import assert_matches_sql


def collect_sql_test_cases():
    for name, job in discover_jobs().items():
        if sql := getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None):
            yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(collect_sql_test_cases()))
def test_job_matches_reference_sql_on_all_warehouses_concurrently(
    spark, warehouses, job, sql
):
    def check_warehouse(data_dir):
        assert_matches_sql(job(spark, str(data_dir)), sql, data_dir)

    run_in_parallel(spark, check_warehouse, warehouses.values())
