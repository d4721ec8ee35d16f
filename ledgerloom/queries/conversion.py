"""Queries for exchange rates and currency conversion of ledger items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.money import BASE_CURRENCY
from ledgerloom.operators import conversion, rates
from ledgerloom.plans.conversion import run_conversion
from ledgerloom.plans.loading import load_rates
from ledgerloom.queries.defaults import AS_OF, create_working_copy
from ledgerloom.session import new_scratch_path
from ledgerloom.sources.table_folder import TableFolder


def convert_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the conversion job and return the updated `ledger_items` table."""
    return run_conversion(spark, create_working_copy(spark, folder).path, folder)[
        "ledger_items"
    ]


def load_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw rate documents into a table of daily rates, with corrections applied."""
    return load_rates(spark, folder, new_scratch_path(spark))["exchange_rates"]


def latest_rates(
    spark: SparkSession, folder: str, as_of: date = AS_OF, target: str = BASE_CURRENCY
) -> DataFrame:
    """Return each currency's latest rate to `target`, used to value outstanding debts."""
    target_rates = rates.get_rates_to_target(
        TableFolder(spark, folder)["rate_docs"], target
    )
    return rates.latest_rates(target_rates, as_of, target)


def transaction_day_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the applicable rate and its age for each currency and date that needs conversion."""
    tables = TableFolder(spark, folder)
    return conversion.get_transaction_day_rates(
        tables.books(), rates.base_rates(tables["rate_docs"])
    )


def unpriced_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items that cannot be converted to the base currency, with the reason for each."""
    tables = TableFolder(spark, folder)
    return conversion.unpriced_items(
        tables.books(), rates.base_rates(tables["rate_docs"])
    )


def conversion_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much reconversion would change the booked amounts, by month and currency."""
    tables = TableFolder(spark, folder)
    return conversion.compute_restatement(
        tables.books(), rates.base_rates(tables["rate_docs"])
    )
