"""Compare each deterministic query with its reference SQL, and run all queries on empty tables.

Planning dominates the runtime on tables this small, so each class runs its queries concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.queries.listing import all_queries
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    LOW_SKEW_THRESHOLD_SETTINGS,
    assert_same_rows,
    connect,
    get_reference_sql,
    write_tables,
)

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]

SKEW_HANDLING_QUERIES = [
    "circular_debts",
    "double_entered_expenses",
    "expense_version_history",
    "friend_circles",
    "group_payer_totals",
    "home_currency_positions",
    "ingest_income",
    "payment_calendar",
    "peer_spending_percentiles",
    "report_rows_newest_first",
    "shared_expense_conflicts",
    "sync_change_log",
    "sync_ledgers",
    "unpriced_items",
    "unusual_expenses",
]

# Rows returned even for empty input: the base currency's own rate, and the reserved category
# and subcategories.
EMPTY_INPUT_ROW_COUNTS = {"latest_rates": 1, "merge_categories": 8}


def run_selected_queries(request, func):
    """Run `func(query)` for each query selected in the requesting class; return futures by name."""
    tests = (item for item in request.session.items if item.cls is request.cls)
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(func, QUERIES[name]) for name in names}


def compare_selected_queries(request, spark, folder):
    def compare(query):
        return assert_same_rows(
            query(spark, folder), connect(folder), get_reference_sql(query)
        )

    return run_selected_queries(request, compare)


@pytest.fixture(scope="class")
def matching_odd_rows(request, spark, odd_folder):
    return compare_selected_queries(request, spark, odd_folder)


@pytest.fixture(scope="class")
def matching_sample_rows(request, spark, sample_folder):
    return compare_selected_queries(request, spark, sample_folder)


@pytest.fixture(scope="class")
def matching_split_rows(request, spark, odd_folder):
    session = spark.newSession()
    for name, value in LOW_SKEW_THRESHOLD_SETTINGS.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return compare_selected_queries(request, session, odd_folder)


@pytest.fixture(scope="class")
def rows_from_nothing(request, spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(seed=0), ())
    )
    return run_selected_queries(request, lambda query: query(spark, folder).collect())


class TestOddRows:
    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_query_matches_reference_sql(self, matching_odd_rows, name):
        assert matching_odd_rows[name].result() > 0


class TestSampleTables:
    @pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
    def test_query_matches_reference_sql(self, matching_sample_rows, name):
        assert matching_sample_rows[name].result() > 0


class TestSplitHotGroups:
    @pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
    def test_query_matches_reference_sql(self, matching_split_rows, name):
        assert matching_split_rows[name].result() > 0


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_empty_input_returns_expected_row_count(self, rows_from_nothing, name):
        assert len(rows_from_nothing[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )
