"""Spending queries, per ledger and across ledgers."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import repeats, shared_expenses, spending
from ledgerloom.sources.table_folder import TableFolder


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each ledger's yearly spending by subcategory, by category and in total."""
    tables = TableFolder(spark, folder)
    return spending.build_category_rollup(tables.books(), tables["subcategories"])


def group_payer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each group's expenses by payer, including group and user names."""
    tables = TableFolder(spark, folder)
    return spending.group_payer_totals(
        tables.books(),
        tables["subcategories"],
        tables["ledger_groups"],
        tables["ledger_users"],
    )


def monthly_spending_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year spending changes per subcategory."""
    tables = TableFolder(spark, folder)
    return spending.monthly_changes(tables.books(), tables["subcategories"])


def largest_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest expenses in each of a ledger's last three active months."""
    tables = TableFolder(spark, folder)
    return spending.find_largest_expenses(tables.books(), tables["subcategories"])


def peer_spending_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ledger's percentile rank among all ledgers for yearly subcategory spending."""
    tables = TableFolder(spark, folder)
    return spending.compute_peer_percentiles(tables.books(), tables["subcategories"])


def distinct_expense_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate shared expenses by month and currency, deduplicated across ledgers."""
    return shared_expenses.compute_deduplicated_volume(
        TableFolder(spark, folder).books()
    )


def undeclared_recurring_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find regular payments that the forecast misses because they are not marked as recurring."""
    return repeats.find_undeclared_recurring(TableFolder(spark, folder).books())
