"""Sync job: merge the landed feeds into the six stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import directories, sync
from ledgerloom.operators.books import Books
from ledgerloom.operators.feed import undated_expenses
from ledgerloom.session import materialize_as_table
from ledgerloom.sources.buckets import materialize_bucketed
from ledgerloom.sources.table_folder import (
    FACT_TABLES,
    ChangeSet,
    TableFolder,
    to_fact_tables,
)


def run_sync(
    spark: SparkSession,
    feed_folder: str,
    ledger_folder: str,
    marks: Mapping | None = None,
) -> TableFolder:
    """Upsert and delete expenses, and append new dimension rows. Missing tables are created.

    Records that fail to parse are listed in `undated_expenses` and `unreadable_shares`.
    """
    feeds = TableFolder(spark, feed_folder)
    ledger = TableFolder(spark, ledger_folder)
    books, error_tables = sync_expenses(feeds, ledger)
    new_dimension_rows = find_new_category_rows(feeds, ledger) | {
        "ledger_groups": directories.find_new_groups(
            ledger.or_empty("ledger_groups"), feeds["group_feed"]
        ),
        "ledger_users": directories.find_new_users(
            ledger.or_empty("ledger_users"), feeds["friend_feed"]
        ),
    }
    return ledger.publish(
        ChangeSet(
            replace=to_fact_tables(books) | error_tables, append=new_dimension_rows
        ),
        marks,
    )


def sync_expenses(
    feeds: TableFolder, ledger: TableFolder, bucketed_books: Books | None = None
) -> tuple[Books, dict[str, DataFrame]]:
    """Return the books synced with the expense feed, and the error tables of unparseable records.

    Given `bucketed_books` from `materialize_bucketed`, the sync preserves their bucketing. Its
    result can then be converted and diffed against them without another shuffle.
    """
    feed = feeds["expense_feed"]
    ledgers = ledger.or_empty("ledgers")
    expenses = sync.get_latest_live_expenses(feed)
    if bucketed_books:
        materialize_fn = materialize_bucketed
        live_expenses = materialize_bucketed(expenses, is_grouped=True)
    else:
        materialize_fn = materialize_as_table
        live_expenses = materialize_as_table(expenses)
    stored = bucketed_books or Books(*map(ledger.or_empty, FACT_TABLES))
    error_tables = {
        "undated_expenses": undated_expenses(feed),
        "unreadable_shares": sync.unreadable_shares(
            sync.filter_dated_expenses(live_expenses)
        ),
    }
    books = sync.sync_books(
        stored, live_expenses, ledgers, feeds["category_tree"], materialize_fn
    )
    return books, error_tables


def find_new_category_rows(
    feeds: TableFolder, ledger: TableFolder
) -> dict[str, DataFrame]:
    """Return the new category tree rows to append to `categories` and `subcategories`."""
    category_tree = feeds["category_tree"]
    return {
        "categories": directories.find_new_categories(
            ledger.or_empty("categories"), category_tree
        ),
        "subcategories": directories.find_new_subcategories(
            ledger.or_empty("subcategories"), category_tree
        ),
    }
