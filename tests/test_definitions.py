"""Compare every deterministic job with its reference SQL, and run every job on empty tables.

Query planning dominates the runtime of these jobs, so each test's selected cases run concurrently.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse import catalog
from tallyhouse.bronze.loading import EmptyCollectionError
from tallyhouse.definitions import has_sql_definition
from tallyhouse.jobs import JOBS
from tallyhouse.session import session_settings
from tests.support import LARGE_DATA_SETTINGS, InputFolder, assert_matches_reference_sql

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_sql_definition(name)]
JOBS_REQUIRING_DOCUMENTS = {
    "run_end_to_end",
    "run_bronze",
    "load_bronze_users",
    "load_bronze_entries",
    "load_bronze_activities",
}
EMPTY_INPUT_ROW_COUNTS = dict(
    land_collections=4,
    run_silver=5,
    run_financial_trends=3,
    run_debt_analysis=3,
    run_user_behavior=3,
    run_expense_patterns=3,
    publish_gold_jdbc=12,
    dq_default_rules=19,
    dq_audit_layers=11,
    data_dictionary=116,
    parse_failure_profile=9,
    declared_width_check=18,
    timestamp_consistency=4,
    activity_heatmap=168,
    stream_bronze_ingest=3,
)


def run_selected_checks(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, name)
            for name in (case.callspec.params["name"] for case in cases)
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample):
    return run_selected_checks(
        request,
        lambda name: assert_matches_reference_sql(
            JOBS[name](spark, sample), name, sample
        ),
    )


@pytest.fixture(scope="module")
def dirty_runs(request, spark, dirty):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_checks(
            request,
            lambda name: assert_matches_reference_sql(
                JOBS[name](spark, dirty), name, dirty
            ),
        )


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    empty_source = InputFolder(tmp_path_factory.mktemp("empty"))
    for table in (*catalog.INPUT_TABLES, *catalog.BRONZE_TABLES):
        empty_source.add(table, [])
    return run_selected_checks(
        request, lambda name: JOBS[name](spark, empty_source).collect()
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_reference_sql_on_sample_data(sample_runs, name):
    sample_runs[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_reference_sql_on_dirty_data_with_large_table_plans(dirty_runs, name):
    dirty_runs[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(empty_runs, name):
    if name in JOBS_REQUIRING_DOCUMENTS:
        assert isinstance(empty_runs[name].exception(), EmptyCollectionError)
    else:
        assert len(empty_runs[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
