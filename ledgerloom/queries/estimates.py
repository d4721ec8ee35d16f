"""Queries based on approximate aggregations (sketches) and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import segments, spending, subcategories
from ledgerloom.operators import estimates
from ledgerloom.operators.spending import expense_rows
from ledgerloom.queries.defaults import HOLDOUT_START
from ledgerloom.sources.table_folder import TableFolder


def approx_expense_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment amounts per subcategory and year."""
    tables = TableFolder(spark, folder)
    return estimates.estimate_expense_quantiles(tables.books(), tables["subcategories"])


def approx_active_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct payers per month, per year and overall."""
    return estimates.estimate_active_payers(TableFolder(spark, folder).books())


def approx_frequent_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent expense descriptions, as candidates for category rules."""
    return estimates.find_frequent_descriptions(
        TableFolder(spark, folder)["ledger_transactions"]
    )


def suggest_subcategories(
    spark: SparkSession, folder: str, train_before: date = HOLDOUT_START
) -> DataFrame:
    """Predict each expense's subcategory from its description, to classify uncategorized ones."""
    tables = TableFolder(spark, folder)
    return subcategories.suggest_subcategories(
        tables["ledger_transactions"], tables["subcategories"], train_before
    )


def predict_monthly_spending(
    spark: SparkSession, folder: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Return six months of one-month-ahead spending predictions and actuals for each ledger."""
    tables = TableFolder(spark, folder)
    expenses = expense_rows(tables.books(), tables["subcategories"])
    return spending.predict_monthly_spending(expenses, start)


def spending_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster ledgers into five segments with similar spending distributions."""
    tables = TableFolder(spark, folder)
    expenses = expense_rows(tables.books(), tables["subcategories"])
    return segments.compute_spending_segments(expenses, tables["subcategories"])
