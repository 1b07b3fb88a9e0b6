"""Tests that each query matches its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from payrisk.catalog import entry_points
from payrisk.sql_definitions import get_definition_sql, definition_files
from tests.compare import assert_same_table, run_sql

QUERIES = entry_points()
ESTIMATED = {
    "active_payers_estimate",
    "cheque_amount_quantiles",
    "bounce_risk_model",
    "repayment_days_model",
    "shop_payment_segments",
    "bounce_reason_suggestions",
}
REQUIRES_OTHER_INPUT = {
    "merge_cheque_export",
    "store_limits",
    "update_limits",
    "compare_with_production",
    "warehouse_sync",
    "stream_sheet_inbox",
}
CASES = [
    (tables, name)
    for tables in ("sample_dir", "awkward_dir", "empty_dir")
    for name in QUERIES
    # The release check fails without a legacy report; see test_release_check.
    if name in definition_files()
    and (tables, name) != ("empty_dir", "reconcile_reports")
]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Yield an (actual, expected) future per selected case. Small queries mostly wait, so they run concurrently."""

    def run_query_and_definition(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            get_definition_sql(name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query_and_definition,
            case["name"],
            request.getfixturevalue(case["tables"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_sql_definition(outcomes, tables, name):
    actual, expected = outcomes[tables, name].result()
    assert_same_table(actual, expected)
    assert actual.num_rows or tables == "empty_dir"


def test_every_exact_query_has_a_definition():
    assert set(QUERIES) - set(definition_files()) == ESTIMATED | REQUIRES_OTHER_INPUT
