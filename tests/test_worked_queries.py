"""Query tests on small inputs, with hand-calculated results for ties, nulls and boundary values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import unix_seconds

from ledgerloom.queries import (
    audit,
    conversion,
    forecast,
    friends,
    income,
    reconciliation,
    report,
    spending,
    sync,
)
from tests.support import (
    SUBCATEGORIES,
    booked,
    make_expense,
    landed,
    collect_sorted_rows,
    write_tables,
)

EARLY = "2025-01-01T00:00:00"
LATE = "2025-01-02T00:00:00"


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that converts decimals to floats and dates to strings in its results."""

    def normalize_value(value):
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    def run_query(query, *expenses, **tables):
        input_tables = {"subcategories": SUBCATEGORIES} | booked(*expenses) | tables
        result_df = query(spark, write_tables(tmp_path, **input_tables))
        epoch_columns = {
            name: unix_seconds(name)
            for name, dtype in result_df.dtypes
            if dtype == "timestamp"
        }
        return [
            tuple(map(normalize_value, row))
            for row in collect_sorted_rows(result_df.withColumns(epoch_columns))
        ]

    return run_query


def balances(*amounts):
    return [
        {"currency_code": currency, "amount": amount} for currency, amount in amounts
    ]


def test_sync_change_log(run):
    expenses = [make_expense(1, txn_id, 5) for txn_id in range(1, 6)]
    expenses += [make_expense(1, -1, origin="manual"), make_expense(2, 1)]
    feed = [
        landed(10, 1, 1, "2.505", "2.50", "lots"),
        landed(11, 1, 2, "5.01"),
        landed(12, 1, 2, "5", expense_date="2025-02-30"),
        landed(13, 1, 3, expense_date=None),
        landed(14, 1, 4, deleted_at="yes"),
        landed(15, 1, 6),
        landed(16, 1, 7, deleted_at="yes"),
    ]
    ledgers = [(1, True), (2, False)]
    assert run(sync.sync_change_log, *expenses, expense_feed=feed, ledgers=ledgers) == [
        (1, -1, "keep", None),
        (1, 1, "refresh", 10),
        (1, 2, "change", 11),
        (1, 3, "quarantine", None),
        (1, 4, "deleted", None),
        (1, 5, "vanished", None),
        (1, 6, "insert", 15),
        (2, 1, "keep", None),
    ]


def test_expense_version_history(run):
    feed = [
        landed(1, 1, 1, updated_at="1970-01-01T00:00:09Z"),
        landed(2, 1, 1, updated_at="1970-01-01T00:00:09Z", deleted_at="yes"),
        landed(3, 1, 1, updated_at="1970-01-01T00:00:05Z"),
        landed(4, 1, 1, updated_at="1970-01-01T00:00:07"),
    ]
    assert [
        row[2:7] for row in run(sync.expense_version_history, expense_feed=feed * 2)
    ] == [
        (1, 5, 9, False, 3),
        (2, 9, None, True, 2),
    ]


def test_merge_groups(run):
    feed = [
        (1, 1, 1, "Named"),
        (3, 1, 2, "Later"),
        (2, 1, 2, None),
        (4, 2, 1, " Other "),
    ]
    assert run(
        sync.merge_groups, ledger_groups=[(1, 1, None)], group_feed=feed * 2
    ) == [
        (1, 1, None, False),
        (1, 2, None, True),
        (2, 1, " Other ", True),
    ]


def test_merge_users(run):
    feed = [(1, 1, 2, "Ann", "Lee"), (3, 1, 3, "A", "B"), (2, 1, 3, None, "Kim")]
    feed += [(4, 1, 4), (5, 1, 5, "", "Oh")]
    assert run(sync.merge_users, ledger_users=[(1, 2, None)], friend_feed=feed * 2) == [
        (1, 2, None, False),
        (1, 3, "Kim", True),
        (1, 4, "", True),
        (1, 5, " Oh", True),
    ]


def test_merge_categories(run):
    def make_subcategories(*pairs):
        return [{"id": subcategory_id, "name": name} for subcategory_id, name in pairs]

    tree = [
        (2, 1, "Later", make_subcategories((2, "Later"))),
        (
            1,
            1,
            None,
            make_subcategories(
                (1, "New"), (2, "First"), (2, "Second"), (None, "X"), (101, "Pay")
            ),
        ),
    ]
    rows = run(
        sync.merge_categories, subcategories=[(1, None, None)], category_tree=tree
    )
    assert rows[:6] == [
        ("category", 1, None, None, "tree"),
        ("category", 100, "Income", None, "reserved"),
        ("subcategory", 1, None, None, "stored"),
        ("subcategory", 2, "First", 1, "tree"),
        ("subcategory", 99, "Unrecorded Expense", None, "reserved"),
        ("subcategory", 101, "Pay", 1, "tree"),
    ]
    assert [row[1] for row in rows[6:]] == [102, 103, 104, 105, 106]


def test_new_income_outlook(run):
    entries = [
        (1, 1, EARLY, "101", "10.005", "31.12.2025", "monthly"),
        (2, 1, EARLY, "gifts", "1e2", "29.2.2024", "YEARLY"),
        (3, 1, EARLY, "101", "7", "1.6.2025", "One-time"),
        (4, 1, EARLY, "101", "7", "1.3.2026", "Weekly"),
        (5, 9, EARLY, "101", "7", "1.6.2025", "Weekly"),
    ]
    assert run(
        income.new_income_outlook, ledgers=[(1, True)], income_entries=entries * 2
    ) == [
        (1, "2025-12", 1, 10, "2025-12-31"),
        (1, "2026-01", 1, 10, "2026-01-31"),
        (1, "2026-02", 2, 110, "2026-02-28"),
    ]


def test_conversion_restatement(run):
    expenses = [
        make_expense(1, 1, ("0.05", "0.02"), (10, None), (None, 7), currency="USD"),
        make_expense(1, 2, (10, 9), currency="USD", txn_date="2024-12-31"),
        make_expense(1, 3, (10, None), currency="usd"),
        make_expense(1, 4, (10, 1)),
    ]
    rate_docs = [(1, "USD", "2025-01-10", '{"rates":{"EUR":0.5}}')]
    assert run(conversion.conversion_restatement, *expenses, rate_docs=rate_docs) == [
        (1, "2024-12", "USD", 9, 9, 0, 0),
        (1, "2025-01", "USD", 7.02, 12.02, 5, 1),
        (1, "2025-01", "usd", 0, 0, 0, 0),
    ]


def test_daily_book_balance(run):
    expenses = [
        make_expense(1, 1, 100, description="Income", subcategory_id=None),
        make_expense(1, 2, 30, -5, (9, None), description="Rent"),
        make_expense(1, 3, 999, txn_date="2025-01-11"),
        make_expense(
            1, 4, 1, subcategory_id=100, txn_date="2030-01-01", repeat_interval="weekly"
        ),
    ]
    assert run(reconciliation.daily_book_balance, *expenses) == [
        (1, "2025-01-10", 100, 25, 1, 75),
        (1, "2030-01-01", 1, 0, 0, 76),
    ]


def test_friend_balance_mismatches(run):
    feed = [
        (1, 1, 2, None, None, balances(("GBP", "99"))),
        (
            2,
            1,
            2,
            None,
            None,
            balances(("EUR", "2"), ("EUR", " 3 "), ("USD", "1"), (None, "4")),
        ),
        (
            3,
            2,
            1,
            None,
            None,
            balances(("EUR", "-5.005"), ("USD", "n/a"), ("usd", "-1")),
        ),
        (4, 1, 3, None, None, balances(("EUR", "8"))),
        (5, 1, 1, None, None, balances(("EUR", "8"))),
    ]
    assert run(friends.friend_balance_mismatches, friend_feed=feed * 2) == [
        (1, 2, "USD", 1, 0, 1),
        (1, 2, "usd", 0, -1, -1),
    ]


def test_home_currency_positions(run):
    expenses = [
        make_expense(1, txn_id, currency=code)
        for txn_id, code in enumerate(["USD", "GBP", None, None])
    ]
    friend_balances = balances(
        ("GBP", "1"), ("USD", "-10"), ("CHF", "-1e8"), ("XXX", "5"), ("USD", "n/a")
    )
    rate_docs = [
        (1, "GBP", "2025-03-01", '{"rates":{"EUR":1.2,"GBP":7}}'),
        (2, "GBP", "2025-03-02", '{"rates":{"EUR":9}}'),
        (3, "USD", "2024-01-01", '{"rates":{"GBP":0.8}}'),
        (4, "USD", "2025-01-01", '{"rates":{"EUR":0.9}}'),
        (5, "CHF", "2025-01-01", '{"rates":{"EUR":0.00000003}}'),
    ]
    assert run(
        friends.home_currency_positions,
        *expenses,
        ledgers=[(1, True, 120), (2, True, None)],
        friend_feed=[
            (1, 1, 5, None, None, friend_balances),
            (2, 3, 5, None, None, friend_balances),
        ]
        * 2,
        rate_docs=rate_docs,
    ) == [(1, "GBP", 100, -1 + 8 + 2, 1), (2, "EUR", None, 0, 0)]


def test_forecast_overdrafts(run):
    expenses = [
        make_expense(1, 1, 10, txn_date="2025-03-01", repeat_interval="Monthly"),
        make_expense(
            1,
            2,
            500,
            txn_date="2025-06-03",
            repeat_interval="yearly",
            subcategory_id=None,
        ),
    ]
    ledgers = [(1, True, 10, 1), (2, True, -1, 1), (3, True, -1, 0), (4, True, 0, 1)]
    assert run(forecast.forecast_overdrafts, *expenses, ledgers=ledgers) == [
        (1, "2025-05-01", 33, -20, "2025-06-01"),
        (2, "2025-03-01", 366, -1, "2025-03-01"),
    ]


def test_daily_flow_dates_match_payment_calendar(run):
    expenses = [
        make_expense(1, 1, 0, txn_date="2025-07-01", repeat_interval="yearly"),
        make_expense(2, 1, (5, None), txn_date="2025-03-01", repeat_interval="yearly"),
    ]
    ledgers = [(ledger_id, True, 0, 1) for ledger_id in (1, 2, 3)]
    flows = run(forecast.daily_flows, *expenses, ledgers=ledgers)
    assert flows == [
        (1, "2025-07-01", 0, 0, 0),
        (2, "2025-03-01", 0, 0, 1),
        (2, "2026-03-01", 0, 0, 1),
    ]
    payments = run(forecast.payment_calendar, *expenses, ledgers=ledgers)
    assert [(row[0], row[2]) for row in payments] == [row[:2] for row in flows]


def test_committed_spending(run):
    expenses = [
        make_expense(1, 1, txn_date="2026-02-14", repeat_interval="Fortnightly"),
        make_expense(
            1, 2, txn_date="2026-03-01", repeat_interval="weekly", subcategory_id=12
        ),
        make_expense(1, 3, repeat_interval="weekly"),
    ]
    items = [
        (1, 1, 5, 1, 30, 30),
        (1, 1, 2, 2, 4, 4),
        (1, 1, 7, None, -1, -1),
        (1, 2, 0, 1, 9, 9),
    ]
    assert run(forecast.committed_spending, *expenses, ledger_items=items) == [
        (1, 11, 2, 8, 66, 60)
    ]


def test_forecast_backtest(run):
    expenses = [
        make_expense(
            1,
            1,
            100,
            txn_date="2024-02-29",
            repeat_interval="yearly",
            subcategory_id=101,
        ),
        make_expense(1, 2, 7, -2, txn_date="2024-03-01", repeat_interval="weekly"),
        make_expense(1, 3, 40, txn_date="2025-02-28", subcategory_id=101),
        make_expense(1, 4, 99, txn_date="2025-03-01"),
    ]
    first, *middle, last = run(
        forecast.forecast_backtest, *expenses, ledgers=[(1, True)]
    )
    assert (first, last) == ((1, "2024-03", 0, -7, -7), (1, "2025-02", 100, 40, -60))
    assert [row[2:] for row in middle] == [(0, 0, 0)] * 10


def test_recent_totals(run):
    dates = ["2020-01-01", "2022-05-31", "2025-01-01", "2030-12-01"]
    expenses = [
        make_expense(1, i, 10**i, txn_date=txn_date) for i, txn_date in enumerate(dates)
    ]
    assert run(report.recent_totals, *expenses) == [(1, "2022-05", "2030-12", 0, 1110)]


def test_category_rollup(run):
    expenses = [
        make_expense(1, 1, 1, 2, -9),
        make_expense(1, 2, (5, None), subcategory_id=12),
        make_expense(1, 3, 4, subcategory_id=13),
        make_expense(1, 4, 50, subcategory_id=101),
        make_expense(1, 5, 50, subcategory_id=77),
    ]
    assert [row[2:] for row in run(spending.category_rollup, *expenses)] == [
        ("category", None, None, 4, 1),
        ("category", 1, None, 3, 2),
        ("subcategory", None, 13, 4, 1),
        ("subcategory", 1, 11, 3, 1),
        ("subcategory", 1, 12, 0, 1),
        ("total", None, None, 7, 3),
    ]


def test_group_payer_totals(run):
    items = [
        (1, 1, 0, 2, 1, 1),
        (1, 1, 1, 2, 2, 2),
        (1, 1, 2, None, 1, 1),
        (1, 2, 0, 1, 5, None),
    ]
    assert run(
        spending.group_payer_totals,
        make_expense(1, 1, group_id=7),
        make_expense(1, 2),
        ledger_items=items,
        ledger_groups=[(1, 7, "Flat")],
        ledger_users=[(1, 2, "Ben"), (2, 1, "Ann")],
    ) == [
        (1, None, 1, None, None, 0, 1, None),
        (1, 7, None, "Flat", None, 1, 1, 25),
        (1, 7, 2, "Flat", "Ben", 3, 1, 75),
    ]


def test_monthly_spending_changes(run):
    amounts_by_date = {
        "2024-01-31": 1,
        "2024-11-01": 20,
        "2025-01-01": 300,
        "2025-02-28": 4000,
    }
    expenses = [
        make_expense(1, amount, amount, txn_date=txn_date)
        for txn_date, amount in amounts_by_date.items()
    ]
    assert [row[2:] for row in run(spending.monthly_spending_changes, *expenses)] == [
        ("2024-01", 1, 1, 1),
        ("2024-11", 20, 20, 20),
        ("2025-01", 300, 300, 299),
        ("2025-02", 4000, 3700, 4000),
    ]


def test_largest_expenses(run):
    expenses = [
        *(make_expense(1, txn_id, 5) for txn_id in range(1, 7)),
        make_expense(1, 7, 3, 3, -9),
        make_expense(1, 8, 99, txn_date="2020-01-01"),
        *(
            make_expense(1, year, 1, subcategory_id=101, txn_date=f"{year}-01-01")
            for year in (2021, 2030)
        ),
    ]
    ranked = [
        (row[1], row[2], row[3], row[6])
        for row in run(spending.largest_expenses, *expenses)
    ]
    assert ranked == [
        ("2025-01", 1, 7, 6),
        *(("2025-01", txn_id + 1, txn_id, 5) for txn_id in range(1, 5)),
    ]


def test_peer_spending_percentiles(run):
    expenses = [
        make_expense(ledger_id, 1, amount)
        for ledger_id, amount in enumerate([(5, None), 7, 7, 8, -1])
    ]
    rows = run(spending.peer_spending_percentiles, *expenses)
    assert [row[3:] for row in rows] == [(0, 4, 0), (7, 4, 25), (7, 4, 25), (8, 4, 75)]


DUPLICATE_EXPENSES = [
    make_expense(1, 1, 99, txn_date="2020-01-01", currency="USD"),
    make_expense(2, 1, 10, -1, None, currency=None, updated_at=LATE),
    make_expense(3, 1, 9, currency=None, updated_at=LATE, description=""),
    make_expense(4, 1, 9, currency=None, updated_at=EARLY),
    make_expense(5, 1, 1, origin="manual", updated_at=LATE),
]


def test_distinct_expense_volume(run):
    assert run(
        spending.distinct_expense_volume, *DUPLICATE_EXPENSES, make_expense(1, 2)
    ) == [
        ("2025-01", None, 1, 4, 9),
        ("2025-01", "EUR", 1, 1, 0),
    ]


def test_shared_expense_conflicts(run):
    assert run(audit.shared_expense_conflicts, *DUPLICATE_EXPENSES) == [
        (1, 1, 2, True, False, True, 90),
        (3, 1, 2, False, True, False, 0),
    ]


def test_undeclared_recurring_expenses(run):
    dates_by_description = {
        " GYM": ["2025-01-31", "2025-02-28"],
        "gym": ["2025-02-28", "2025-03-31"],
        "late": ["2025-01-01", "2025-02-01", "2025-03-05"],
        "short": ["2025-01-01", "2025-01-08", "2025-01-08"],
        " ": ["2025-01-01", "2025-01-08", "2025-01-15"],
    }
    entries = [
        (desc, txn_date)
        for desc, dates in dates_by_description.items()
        for txn_date in dates
    ]
    expenses = [
        make_expense(1, i, 20, description=desc, txn_date=txn_date)
        for i, (desc, txn_date) in enumerate(entries)
    ]
    assert run(spending.undeclared_recurring_expenses, *expenses) == [
        (1, "gym", "EUR", 20, "monthly", 3, "2025-01-31", "2025-03-31")
    ]


def test_ledger_integrity_audit(run):
    assert run(
        audit.ledger_integrity_audit,
        make_expense(1, 1, subcategory_id=None, group_id=7),
        make_expense(1, 2, subcategory_id=77),
        make_expense(2, 3, group_id=7),
        ledger_items=[
            (1, 2, 0, None),
            (1, 2, 1, 5),
            (1, 3, 0, 5),
            (2, 3, 0, 2),
            (2, 3, 1, 5),
        ],
        ledger_groups=[(2, 7)],
        ledger_users=[(2, 5)],
    ) == [
        (1, "no_items", 1, 1),
        (1, "no_subcategory", 1, 1),
        (1, "no_transaction", 1, 3),
        (1, "no_user", 1, 2),
        (1, "unknown_group", 1, 1),
        (1, "unknown_subcategory", 1, 2),
        (1, "unknown_user", 2, 2),
    ]


def test_feed_quality_report(run):
    feed = [
        *[landed(1, 1, 1, " 1e3 ", "12,50", None, category={"name": "rent"})] * 2,
        landed(2, 1, 1, expense_date="2025-02-29"),
        landed(3, 1, 2, expense_date=None, category=None, deleted_at=""),
    ]
    tree = [(1, 1, "Home", [{"id": 11, "name": "Rent"}, {"id": 12, "name": None}])]
    rows = run(audit.feed_quality_report, expense_feed=feed, category_tree=tree)
    assert rows == [(1, 4, 3, 2, 1, 1, 1, 1, 1)]


def test_classification_disagreements(run):
    expenses = [
        make_expense(1, 1, 9, description="All agree"),
        make_expense(1, 2, 5, -1, description="Income"),
        make_expense(1, 3, subcategory_id=None, repeat_interval="YEARLY"),
        make_expense(1, 4, (5, None), description="Games", subcategory_id=150),
    ]
    assert run(audit.classification_disagreements, *expenses) == [
        (1, "Expense", "Expense", "Income", 1, 0),
        (1, "Income", "Expense", "Expense", 1, 4),
        (1, "Neither", "Neither", "Income", 1, 0),
    ]


def test_unusual_expenses(run):
    amounts_by_ledger = {1: [1, 1, 2, 3, 20, "20.01", (5, None)], 2: [1, 1, 1, 500, 0]}
    expenses = [
        make_expense(ledger_id, i, amount)
        for ledger_id, amounts in amounts_by_ledger.items()
        for i, amount in enumerate(amounts)
    ]
    assert run(audit.unusual_expenses, *expenses) == [(1, 5, 11, 20.01, 2, 6)]
