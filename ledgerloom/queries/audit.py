"""Data quality queries for the books and the expense feed."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import audit, repeats, shared_expenses, spending
from ledgerloom.sources.table_folder import TableFolder


def ledger_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each ledger's rows that reference a missing transaction, subcategory, group or user."""
    tables = TableFolder(spark, folder)
    return audit.find_integrity_violations(
        tables.books(),
        tables["subcategories"],
        tables["ledger_groups"],
        tables["ledger_users"],
    )


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count feed duplicates, deletions, unknown categories and invalid dates or shares by ledger."""
    tables = TableFolder(spark, folder)
    return audit.compute_feed_quality(tables["expense_feed"], tables["category_tree"])


def classification_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find classification mismatches that make reconciliation, report and forecast totals differ."""
    tables = TableFolder(spark, folder)
    return audit.find_classification_mismatches(tables.books(), tables["subcategories"])


def shared_expense_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find ledgers that hold a stale or conflicting copy of a shared expense."""
    return shared_expenses.find_conflicting_copies(TableFolder(spark, folder).books())


def double_entered_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate expenses, a common cause of reconciliation gaps."""
    return repeats.find_duplicate_expenses(TableFolder(spark, folder).books())


def unusual_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find unusually large expenses, such as amounts entered without a decimal point."""
    tables = TableFolder(spark, folder)
    return spending.unusual_expenses(tables.books(), tables["subcategories"])
