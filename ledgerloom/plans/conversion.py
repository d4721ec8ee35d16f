"""Conversion job: convert every item to the base currency."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from ledgerloom.operators.conversion import convert_items, missing_rates
from ledgerloom.operators.rates import base_rates
from ledgerloom.sources.table_folder import ChangeSet, TableFolder


def run_conversion(
    spark: SparkSession,
    ledger_folder: str,
    rate_folder: str,
    marks: Mapping | None = None,
) -> TableFolder:
    """Overwrite the item table and write currencies and dates with no rate to `missing_rates`."""
    ledger = TableFolder(spark, ledger_folder)
    books = ledger.books()
    rates = base_rates(TableFolder(spark, rate_folder)["rate_docs"])
    tables = {
        "ledger_items": convert_items(books, rates),
        "missing_rates": missing_rates(books.transactions, rates),
    }
    return ledger.publish(ChangeSet(replace=tables), marks)
