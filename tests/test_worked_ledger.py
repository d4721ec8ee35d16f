"""Pipeline tests on a small synthetic ledger with hand-calculated expected values."""

from decimal import Decimal
from textwrap import dedent

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.operators import forecast
from ledgerloom.plans.conversion import run_conversion
from ledgerloom.plans.forecast import run_forecast
from ledgerloom.plans.reconciliation import run_reconciliation
from ledgerloom.plans.report import run_report
from ledgerloom.queries.report import report_documents
from tests.support import day, collect_sorted_rows, write_tables

OWNER_ID = 7
TODAY = day("2025-03-01")

# Transaction ID -> (date, subcategory ID, description, currency, repeat interval, amount per payer).
ENTRIES = {
    1: ("2024-12-31", 3, "Rent", "EUR", "monthly", [800, 0]),
    2: ("2025-01-15", 101, None, "EUR", "Monthly", [2000]),
    3: ("2025-02-08", 12, "Market", "USD", "weekly", [100, 50]),
    4: ("2025-02-10", 20, "Espresso", "EUR", "One-time", [2]),
    5: ("2025-02-11", 12, "Kiosk", "XXX", "One-time", [30]),
    6: ("2025-02-12", None, "Unknown", "EUR", "One-time", [40]),
    7: ("2024-02-29", 103, "Gifts", "EUR", "Yearly", [100]),
}
SUBCATEGORIES = [
    (3, "Rent"),
    (12, "Groceries"),
    (20, "Coffee"),
    (101, "Pay"),
    (103, "Gifts"),
]
BALANCES = [("EUR", "-50"), ("EUR", "20"), ("USD", "-100"), ("XXX", "-10")]


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    ledger_path = write_tables(
        tmp_path_factory.mktemp("worked"),
        ledgers=[
            (OWNER_ID, True, 1000, 1),
            (8, True, None, 1),
            (9, True, 0, 9),
            (10, True, 0, 0),
        ],
        ledger_transactions=[
            (OWNER_ID, txn_id, entry[0], None, *entry[1:5], None, "feed")
            for txn_id, entry in ENTRIES.items()
        ],
        ledger_items=[
            (OWNER_ID, txn_id, item_seq, OWNER_ID + item_seq, amount)
            for txn_id, entry in ENTRIES.items()
            for item_seq, amount in enumerate(entry[5])
        ],
        subcategories=SUBCATEGORIES,
        rate_docs=[
            (1, "USD", "2025-02-07", '{"rates":{"EUR":0.90}}'),
            (2, "USD", "2025-02-10", '{"rates":{"EUR":0.95}}'),
        ],
        friend_feed=[
            (
                friend_id,
                OWNER_ID,
                friend_id,
                None,
                None,
                [{"currency_code": currency, "amount": amount}],
            )
            for friend_id, (currency, amount) in enumerate(BALANCES)
        ],
    )
    return run_conversion(spark, ledger_path, ledger_path)


def test_conversion_uses_fridays_rate_on_saturday(converted):
    rows = collect_sorted_rows(
        converted["ledger_items"], "transaction_id", "item_seq", "base_amount"
    )
    assert [base_amount for _, _, base_amount in rows] == [
        800,
        0,
        2000,
        90,
        45,
        2,
        None,
        40,
        100,
    ]
    missing_rates = collect_sorted_rows(converted["missing_rates"])
    assert missing_rates == [("XXX", day("2025-02-11"), "unknown_currency", 1)]


def test_reconciliation_posts_discrepancy_as_unrecorded_expense(
    spark, converted, tmp_path
):
    ledger_path = converted.fork(str(tmp_path)).path
    ledger = run_reconciliation(spark, ledger_path, ledger_path, ledger_path, TODAY)

    assert collect_sorted_rows(ledger["reconciliation"]) == [
        (OWNER_ID, 2100, 937, 125, 1000, 288, 99),
        (9, 0, 0, 0, 0, 0, None),
        (10, 0, 0, 0, 0, 0, None),
    ]
    assert collect_sorted_rows(
        ledger["ledger_transactions"].filter("transaction_id < 0")
    ) == [
        (
            OWNER_ID,
            -1,
            TODAY,
            None,
            99,
            "Unrecorded Expense",
            "EUR",
            "One-time",
            None,
            "adjustment",
        )
    ]
    assert collect_sorted_rows(ledger["ledger_items"].filter("transaction_id < 0")) == [
        (OWNER_ID, -1, 0, OWNER_ID, 288, 288)
    ]
    assert collect_sorted_rows(
        ledger["subcategories"].filter("subcategory_id IN (99, 106)")
    ) == [
        (99, "Unrecorded Expense", None),
        (106, "Unrecorded Income", 100),
    ]
    assert collect_sorted_rows(ledger["unvalued_items"], "transaction_id") == [(5,)]
    assert collect_sorted_rows(ledger["unvalued_debts"], "currency", "amount") == [
        ("XXX", -10)
    ]


def test_report(spark, converted, tmp_path):
    report = run_report(spark, converted.path, str(tmp_path), TODAY)
    in_february = col("report_month") == "2025-02"

    assert report.path.endswith("/report/2025-03-01")
    assert collect_sorted_rows(report["statement_lines"], "line_no", "line_text") == [
        (1, "December 2024: Income: 0.00 EUR, Expenses: 800.00 EUR"),
        (2, "January 2025: Income: 2000.00 EUR, Expenses: 0.00 EUR"),
        (3, "February 2025: Income: 0.00 EUR, Expenses: 137.00 EUR"),
    ]
    assert collect_sorted_rows(report["all_time_totals"]) == [(OWNER_ID, 2100, 937)]
    assert collect_sorted_rows(
        report["slices"].filter(in_february), "slice_name", "amount"
    ) == [
        ("Groceries", 135),
        ("Others", 2),
    ]
    columns = ["share_rank", "subcategory", "amount", "percentage"]
    assert collect_sorted_rows(
        report["breakdown_lines"].filter(in_february), *columns
    ) == [
        (1, "Groceries", "135.00 EUR", "98.5%"),
        (2, "Coffee", "2.00 EUR", "1.5%"),
    ]


def test_report_document(spark, converted):
    expected = """\
        Financial report of ledger 7
        December 2024: Income: 0.00 EUR, Expenses: 800.00 EUR
        January 2025: Income: 2000.00 EUR, Expenses: 0.00 EUR
        February 2025: Income: 0.00 EUR, Expenses: 137.00 EUR
        All time: Income: 2100.00 EUR, Expenses: 937.00 EUR

        Spending in December 2024
        Rent: 800.00 EUR (100.0%)

        Spending in January 2025
        Nothing spent

        Spending in February 2025
        Groceries: 135.00 EUR (98.5%)
        Coffee: 2.00 EUR (1.5%)"""
    assert collect_sorted_rows(report_documents(spark, converted.path)) == [
        (OWNER_ID, dedent(expected))
    ]


def test_payment_calendar_counts_only_the_first_payer(converted):
    schedules_df = forecast.build_recurring_schedules(
        converted.books(), converted["subcategories"]
    )
    payments_df = forecast.payment_calendar(schedules_df, converted["ledgers"], TODAY)
    summary_df = payments_df.groupBy("transaction_id", "amount").agg(
        count("*"), F.min("due_date")
    )
    assert collect_sorted_rows(summary_df) == [
        (1, 800, 12, day("2025-03-28")),
        (2, 2000, 12, day("2025-03-15")),
        (3, 90, 53, TODAY),
        (7, 100, 1, day("2026-02-28")),
    ]


def test_forecast(spark, converted, tmp_path):
    output = run_forecast(spark, converted.path, str(tmp_path), TODAY)
    is_owner_ledger = col("ledger_id") == OWNER_ID

    forecast_by_date = {
        row[1]: row[2:]
        for row in collect_sorted_rows(output["daily_forecast"].filter(is_owner_ledger))
    }
    assert len(forecast_by_date) == 366
    assert forecast_by_date[TODAY] == (0, 90, 1000)
    assert forecast_by_date[day("2025-04-01")] == (0, 0, 1840)
    assert forecast_by_date[day("2026-03-01")] == (0, 0, 10820)

    columns = ["checkpoint", "day_text", "balance"]
    checkpoints = collect_sorted_rows(
        output["checkpoints"].filter(is_owner_ledger), *columns
    )
    assert len(checkpoints) == 15
    assert checkpoints[0] == ("end", "01.03.2026", Decimal("10820.00"))
    assert collect_sorted_rows(output["skipped_ledgers"]) == [
        (8, "no_balance"),
        (10, "no_years"),
    ]
    assert collect_sorted_rows(output["capped_ledgers"]) == [(9, 9)]
