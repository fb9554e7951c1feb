"""Tests that every job with an SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starsmith.definitions import get_definition_sql, list_definition_names
from starsmith.jobs import discover_jobs
from starsmith.plans.warehouse import Warehouse
from tests.support import assert_matches_sql

JOBS = discover_jobs()
JOBS_WITH_DEFINITIONS = [name for name in list_definition_names() if name in JOBS]

# These jobs update existing target data. They run twice on the edge cases to check idempotency.
RERUN_JOBS = [
    "quarantine_extract_lines",
    "load_extract_files_strict",
    "merge_product_versions",
    "upsert_customers",
    "merge_sales_changes",
    "refresh_changed_months",
    "stable_customer_keys",
    "export_sorted_sales",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_source):
    """Yield futures for the selected comparisons, run concurrently as tiny jobs are latency-bound."""

    def check_job(name, source):
        rerun = name in RERUN_JOBS and source == odd_source
        for options in [{"target": Warehouse(spark).root}] * 2 if rerun else [{}]:
            assert_matches_sql(
                JOBS[name](spark, source, **options), source, get_definition_sql(name)
            )

    cases = [
        (test.callspec.params["name"], test.callspec.params["source"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(check_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["tiny_source", "odd_source", "empty_source"])
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name, source):
    comparisons[name, source].result()


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_job"):
        get_definition_sql("no_such_job")
