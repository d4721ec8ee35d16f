"""Queries that run a stream over all available input and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.queries.defaults import create_working_copy
from ledgerloom.sources.table_folder import TableFolder
from ledgerloom.streaming import bookkeeping, monitors


def stream_sync_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction table after merging the feed's inserts, updates and deletes."""
    ledger_tables = _run_stream_to_completion(
        spark, folder, partial(bookkeeping.start_sync, with_items=False)
    )
    return ledger_tables["ledger_transactions"].drop("updated_at")


def stream_sync_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item table after merging the feed into items and transactions in each batch."""
    return _run_stream_to_completion(spark, folder, bookkeeping.start_sync)[
        "ledger_items"
    ]


def stream_feed_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly income and expenses, updated as expenses are ingested and converted."""
    return _run_stream_to_completion(spark, folder, bookkeeping.start_reporting)[
        "monthly_totals"
    ].drop("row_count")


def stream_post_income(spark: SparkSession, folder: str) -> DataFrame:
    """Post each valid income entry exactly once, ignoring duplicates, and return the postings."""
    return _run_stream_to_completion(spark, folder, bookkeeping.start_income)[
        "posted_income"
    ].drop("description")


def stream_convert_pending_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base currency amount for each item that arrived without one."""
    return _run_stream_to_completion(spark, folder, bookkeeping.start_pricing)[
        "priced_items"
    ]


def stream_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest exchange rate for each currency pair."""
    return _run_stream_to_completion(spark, folder, monitors.start_rates)[
        "current_rates"
    ]


def stream_friend_debts(spark: SparkSession, folder: str) -> DataFrame:
    """Return what each owner owes and is owed per currency, based on the latest balances."""
    return _run_stream_to_completion(spark, folder, monitors.start_debts)[
        "friend_debts"
    ].drop("balance_count")


def stream_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly income and expenses from transactions and items that arrive separately."""
    return _run_stream_to_completion(spark, folder, monitors.start_monthly_totals)[
        "running_totals"
    ]


def stream_feed_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly spending per currency, adjusted for updated and deleted expenses."""
    return _run_stream_to_completion(spark, folder, monitors.start_spending)[
        "feed_spending"
    ]


def stream_edit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count changes, deletions and backdated changes per ledger and day."""
    return _run_stream_to_completion(spark, folder, monitors.start_edit_activity)[
        "edit_activity"
    ]


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    start: Callable[[SparkSession, str, str], StreamingQuery],
) -> TableFolder:
    output_folder = create_working_copy(spark, folder).path
    start(spark, folder, output_folder).awaitTermination()
    return TableFolder(spark, output_folder)
