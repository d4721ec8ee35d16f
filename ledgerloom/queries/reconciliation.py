"""Queries for reconciling book balances with actual balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import debts, reconciliation
from ledgerloom.operators.rates import base_rates, latest_rates
from ledgerloom.plans.reconciliation import run_reconciliation
from ledgerloom.queries.defaults import AS_OF, create_working_copy
from ledgerloom.sources.table_folder import TableFolder


def reconcile_ledgers(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the reconciliation job and return the discrepancies it found and posted."""
    ledger_folder = create_working_copy(spark, folder).path
    return run_reconciliation(spark, ledger_folder, folder, folder, as_of)[
        "reconciliation"
    ]


def convert_then_reconcile(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each ledger's discrepancy after reconverting its items.

    Converting first prevents items pending conversion from being reported as missing money.
    """
    tables = TableFolder(spark, folder)
    rates = base_rates(tables["rate_docs"])
    items = reconciliation.get_reconciliation_items(tables.books(), rates)
    balances = debts.convert_balances_to_base(
        tables["friend_feed"], latest_rates(rates, as_of)
    )
    return reconciliation.compute_reconciliation_gaps(
        tables["ledgers"], items, balances
    ).select(
        "ledger_id",
        reconciliation.book_net().alias("book_net"),
        "net_debt",
        "fact_balance",
        "gap",
    )


def income_expense_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's income, expenses and unpriced item count under reconciliation rules."""
    items = reconciliation.get_reconciliation_items(TableFolder(spark, folder).books())
    return reconciliation.sum_income_and_expenses(items)


def reconcile_items_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items in the reconciliation totals, to trace a discrepancy to its source rows."""
    return reconciliation.get_reconciliation_items(
        TableFolder(spark, folder).books()
    ).drop("txn_date")


def daily_book_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's running book balance, to find when it diverged from the actual balance."""
    items = reconciliation.get_reconciliation_items(TableFolder(spark, folder).books())
    return reconciliation.compute_daily_book_balance(items)
