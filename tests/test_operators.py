"""Unit tests for operator rules and options that the built-in queries do not cover."""

from decimal import Decimal
from itertools import combinations

import pytest

from ledgerloom.operators import (
    feed,
    forecast,
    rates,
    reconciliation,
    repeats,
    report,
    sync,
)
from ledgerloom.operators.books import Books
from ledgerloom.operators.conversion import convert_items, price_items
from ledgerloom.sources.table_folder import TableFolder
from tests.support import day, create_df, collect_sorted_rows

LARGEST_AMOUNT = Decimal("9999999999999999.99")
RATES_SCHEMA = "currency string, rate decimal(18,8), rate_date date"
SPENDING_SCHEMA = (
    "ledger_id bigint, month date, subcategory string, amount decimal(28,2)"
)


def transaction(ledger_id, transaction_id, **overrides):
    defaults = {"txn_date": "2025-01-10", "repeat_interval": "never", "origin": "feed"}
    return (
        {"ledger_id": ledger_id, "transaction_id": transaction_id}
        | defaults
        | overrides
    )


def books(spark, transactions, items):
    return Books(
        create_df(spark, "ledger_transactions", transactions),
        create_df(spark, "ledger_items", items),
    )


def test_sync_deletes_only_feed_expenses_of_fully_pulled_ledgers(spark):
    stored_rows = [
        transaction(1, 10, description="vanished"),
        transaction(1, 11, description="deleted"),
        transaction(1, 12, description="undated"),
        transaction(1, 13, description="replaced"),
        transaction(1, -1, description="typed", origin="manual"),
        transaction(2, 10, description="partial pull"),
    ]
    before = books(
        spark,
        stored_rows,
        [(row["ledger_id"], row["transaction_id"], 0) for row in stored_rows],
    )
    updates = [
        {
            "expense_id": 11,
            "expense_date": "2025-01-10",
            "deleted_at": "2025-02-01T00:00:00Z",
        },
        {"expense_id": 12, "expense_date": "10.01.2025"},
        {
            "expense_id": 13,
            "expense_date": "2025-01-11",
            "description": "no shares",
            "users": [],
        },
        {"expense_id": 13, "expense_date": None, "description": "later, but undated"},
    ]
    feed_rows = [
        {"feed_pos": position, "ledger_id": 1} | row
        for position, row in enumerate(updates)
    ]
    after = sync.sync_books(
        before,
        sync.get_latest_live_expenses(create_df(spark, "expense_feed", feed_rows)),
        create_df(spark, "ledgers", [(1, True), (2, False)]),
        create_df(spark, "category_tree", []),
    )
    descriptions = [
        name for (name,) in collect_sorted_rows(after.transactions, "description")
    ]
    assert descriptions == ["no shares", "partial pull", "typed", "undated"]
    assert collect_sorted_rows(after.items, "ledger_id", "transaction_id") == [
        (1, -1),
        (1, 12),
        (2, 10),
    ]


def test_pages_neither_overlap_nor_skip_rows(spark):
    rows = [(position * 7, 1, position) for position in range(1500)]
    feed_df = create_df(spark, "expense_feed", rows[::-1] + rows[::3])
    pages = [
        feed.paginate_feed(feed_df, limit=600, offset=offset)
        for offset in (0, 600, 1200)
    ]
    numbered_rows = [
        row for page in pages for row in collect_sorted_rows(page, "row_no", "feed_pos")
    ]
    assert numbered_rows == [(position + 1, position * 7) for position in range(1500)]
    with pytest.raises(ValueError, match="limit"):
        feed.paginate_feed(feed_df, limit=0)


def test_day_rates_are_unchanged_when_calendar_is_too_large_to_broadcast(
    spark, odd_folder
):
    tables = TableFolder(spark, odd_folder)
    transactions_df = tables["ledger_transactions"]
    rates_df = rates.base_rates(tables["rate_docs"])
    columns = ["ledger_id", "transaction_id", "rate", "rate_date"]
    broadcast_rows = collect_sorted_rows(
        rates.with_day_rates(transactions_df, rates_df), *columns
    )
    fallback_rows = collect_sorted_rows(
        rates.with_day_rates(transactions_df, rates_df, max_calendar_rows=0), *columns
    )
    assert broadcast_rows == fallback_rows
    assert any(rate for _, _, rate, _ in broadcast_rows)


def test_duplicate_expenses_match_brute_force_pairwise_comparison(spark, odd_folder):
    stored_books = TableFolder(spark, odd_folder).books()
    expected = {}
    for earlier, later in combinations(
        sorted(repeats.get_comparable_expenses(stored_books).collect()), 2
    ):
        days_apart = (later.txn_date - earlier.txn_date).days
        if days_apart <= 3 and all(
            earlier[name] == later[name] for name in repeats.DUPLICATE_MATCH_KEY
        ):
            expected[later.ledger_id, later.transaction_id] = (
                earlier.transaction_id,
                days_apart,
            )
    actual = {
        row[:2]: row[2:4]
        for row in collect_sorted_rows(repeats.find_duplicate_expenses(stored_books))
    }
    assert actual and actual == expected


def test_documents_without_usable_rate_are_reported_once(spark):
    unusable_doc = (2, "USD", "2025-01-02", '{"rates":{"EUR":0}}')
    usable_doc = (1, "USD", "2025-01-02", '{"rates":{"EUR":"n/a","GBP":0.8}}')
    docs_df = create_df(
        spark,
        "rate_docs",
        [usable_doc, unusable_doc, unusable_doc, (3, "USD", "2025-01-03", None)],
    )
    assert collect_sorted_rows(rates.find_unusable_documents(docs_df), "doc_id") == [
        (2,),
        (3,),
    ]


def test_conversion_is_exact_and_keeps_base_amount_of_unpriceable_items(spark):
    amounts = ["0.01", "0.03", "-0.05", "1234567890123456.77", LARGEST_AMOUNT, None]
    stored_books = books(
        spark,
        [transaction(1, 1, currency="USD")],
        [(1, 1, item_seq, 1, amount, 9) for item_seq, amount in enumerate(amounts)],
    )
    rates_df = create_df(spark, RATES_SCHEMA, [("USD", "1.5", "2025-01-01")])
    base_amounts = [
        str(item[-1])
        for item in collect_sorted_rows(convert_items(stored_books, rates_df))
    ]
    assert base_amounts == [
        "0.02",
        "0.04",
        "-0.08",
        "1851851835185185.16",
        "9.00",
        "9.00",
    ]
    reasons = collect_sorted_rows(
        price_items(stored_books, rates_df).filter("reason IS NOT NULL"),
        "item_seq",
        "reason",
    )
    assert reasons == [(4, "too_large"), (5, "no_amount")]


def test_adjustments_skip_orphan_item_ids_and_overflowing_gaps(spark):
    stored_books = books(spark, [transaction(1, -2, origin="manual")], [(1, -3, 0)])
    gaps_df = create_df(
        spark,
        "ledger_id bigint, gap decimal(28,2), posted_subcategory_id bigint",
        [(1, -5, 106), (2, 0, None), (3, LARGEST_AMOUNT * 2, 99)],
    )
    gaps_with_ids_df = reconciliation.with_adjustment_id(gaps_df, stored_books)
    postings_df = reconciliation.post_adjustments(gaps_with_ids_df, day("2025-03-01"))
    assert collect_sorted_rows(
        postings_df, "ledger_id", "transaction_id", "amount"
    ) == [(1, -4, 5)]
    assert collect_sorted_rows(
        reconciliation.unpostable_gaps(gaps_df), "ledger_id"
    ) == [(3,)]


def test_forecast_from_leap_day_ends_on_last_day_of_february(spark):
    ledgers_df = create_df(
        spark, "ledgers", [(1, True, 0, 1), (2, True, 0, 4), (3, True, 0, 2**31 - 1)]
    )
    end_dates = collect_sorted_rows(
        forecast.compute_forecast_horizons(ledgers_df, day("2024-02-29")), "end_day"
    )
    assert end_dates == [
        (day("2025-02-28"),),
        (day("2028-02-29"),),
        (day("2029-02-28"),),
    ]


@pytest.mark.parametrize("years", [0, -1, 1.5])
def test_forecast_years_must_be_positive_integer(spark, years):
    with pytest.raises(ValueError, match="years"):
        forecast.with_forecast_years(create_df(spark, "ledgers", []), years)


@pytest.mark.parametrize(
    "spent, slices",
    [
        ({"Rent": 98, "Coffee": 2}, [("Coffee", 2, 2.0), ("Rent", 98, 98.0)]),
        (
            {"Rent": 79, "Others": 20, "Coffee": 1},
            [("Others", 21, 21.0), ("Rent", 79, 79.0)],
        ),
        ({"Rent": 50, None: 50}, [("Others", 50, 50.0), ("Rent", 50, 50.0)]),
        ({"Rent": 0}, [("Rent", 0, None)]),
    ],
)
def test_small_subcategories_are_collapsed_into_others(spark, spent, slices):
    spending_df = create_df(
        spark, SPENDING_SCHEMA, [(1, "2025-01-01", *entry) for entry in spent.items()]
    )
    collapsed_df = report.collapse_small_subcategories(spending_df)
    assert (
        collect_sorted_rows(collapsed_df, "slice_name", "amount", "percentage")
        == slices
    )
