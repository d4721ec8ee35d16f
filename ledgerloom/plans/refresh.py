"""Refresh job: incrementally update the fact tables and monthly totals from the expense feed."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.operators import report
from ledgerloom.operators.books import ITEM_KEY, TRANSACTION_KEY, Books
from ledgerloom.operators.conversion import convert_items
from ledgerloom.operators.keyed import apply_upserts, diff_tables, upserts_between
from ledgerloom.operators.rates import base_rates
from ledgerloom.plans.sync import find_new_category_rows, sync_expenses
from ledgerloom.session import materialize, materialize_as_table, run_concurrently
from ledgerloom.sources.buckets import joining_within_buckets, materialize_bucketed
from ledgerloom.sources.catalog import TABLES
from ledgerloom.sources.table_folder import (
    FACT_TABLES,
    ChangeSet,
    TableFolder,
    to_fact_tables,
)

_FACT_KEYS = (TRANSACTION_KEY, ITEM_KEY)
_MONTH_KEY = TABLES["monthly_totals"].key


def run_refresh(
    spark: SparkSession, feed_folder: str, rate_folder: str, ledger_folder: str
) -> TableFolder:
    """Sync and convert the expenses and update `monthly_totals`, all in one snapshot.

    The feed is a full extract and a corrected rate can affect any item, so all rows are compared.
    Only changed rows are written, and only their transactions are re-aggregated.

    The books and the feed are shuffled once, into the same buckets by transaction key. The sync,
    conversion and diff all run within those buckets.
    """
    feeds = TableFolder(spark, feed_folder)
    ledger = TableFolder(spark, ledger_folder)
    bucketing_tasks = (
        partial(materialize_bucketed, table) for table in _load_books(ledger)
    )
    stored = Books(*run_concurrently(spark, bucketing_tasks))
    synced, error_tables = sync_expenses(feeds, ledger, stored)
    rates = base_rates(TableFolder(spark, rate_folder)["rate_docs"])
    converted = Books(synced.transactions, convert_items(synced, rates))
    diffs = map(upserts_between, stored, converted, _FACT_KEYS)
    with joining_within_buckets(spark):
        upserts = run_concurrently(
            spark, (partial(materialize_as_table, d) for d in diffs)
        )
    changes = build_ledger_changes(
        ledger, Books(*upserts), find_new_category_rows(feeds, ledger), stored
    )
    return ledger.publish(changes | ChangeSet(replace=error_tables))


def update_monthly_totals(spark: SparkSession, ledger_folder: str) -> TableFolder:
    """Recompute all monthly totals, upsert the changed months and delete those now empty."""
    ledger = TableFolder(spark, ledger_folder)
    new_totals = _totals(ledger.books(), ledger["subcategories"])
    return ledger.publish(
        _build_monthly_changes(ledger.or_empty("monthly_totals"), new_totals)
    )


def build_ledger_changes(
    ledger: TableFolder,
    upserts: Books,
    new_category_rows: Mapping[str, DataFrame],
    bucketed_books: Books | None = None,
) -> ChangeSet:
    """Build the changes that apply `upserts`, add `new_category_rows` and update `monthly_totals`.

    Totals are updated incrementally by subtracting the affected transactions' old contribution and
    adding their new one. They are fully recomputed only if another job has changed the books since
    the totals were written. With `bucketed_books`, any number of transactions can be looked up
    without shuffling the books.
    """
    stored_subcategories = ledger.or_empty("subcategories")
    new_subcategories = materialize(new_category_rows["subcategories"])
    all_subcategories = stored_subcategories.unionByName(new_subcategories)
    if ledger.is_current("monthly_totals", *FACT_TABLES, "subcategories"):
        affected_keys = _get_affected_keys(ledger, upserts, new_subcategories)
        before = (
            _filter_books_by_keys(bucketed_books, affected_keys)
            if bucketed_books
            else ledger.lookup_books(affected_keys)
        )
        totals_after = _totals(_apply_book_upserts(before, upserts), all_subcategories)
        totals_before = _totals(before, stored_subcategories)
        delta = materialize(_merge_totals(totals_after, totals_before, sign=-1))
        stored = ledger.lookup("monthly_totals", delta)
        new_totals = _merge_totals(stored, delta, sign=1).filter(col("row_count") > 0)
    else:
        stored = ledger.or_empty("monthly_totals")
        new_totals = _totals(
            _apply_book_upserts(_load_books(ledger), upserts), all_subcategories
        )
    return _build_monthly_changes(stored, new_totals) | ChangeSet(
        upsert=to_fact_tables(upserts), append=new_category_rows
    )


def _load_books(ledger: TableFolder) -> Books:
    return Books(*map(ledger.or_empty, FACT_TABLES))


def _filter_books_by_keys(books: Books, keys: DataFrame) -> Books:
    return Books(*(table.join(keys, TRANSACTION_KEY, "left_semi") for table in books))


def _apply_book_upserts(books: Books, upserts: Books) -> Books:
    return Books(*map(apply_upserts, books, upserts, _FACT_KEYS))


def _get_affected_keys(
    ledger: TableFolder, upserts: Books, new_subcategories: DataFrame
) -> DataFrame:
    """Return the keys of transactions that changed or that reference a newly added subcategory."""
    keys = upserts.transactions.select(TRANSACTION_KEY).union(
        upserts.items.select(TRANSACTION_KEY)
    )
    if not new_subcategories.isEmpty():
        transactions = ledger.or_empty("ledger_transactions")
        newly_matched = transactions.join(
            new_subcategories, "subcategory_id", "left_semi"
        )
        keys = keys.union(newly_matched.select(TRANSACTION_KEY))
    return materialize(keys.distinct())


def _totals(books: Books, subcategories: DataFrame) -> DataFrame:
    return report.build_monthly_totals_table(report.report_rows(books, subcategories))


def _merge_totals(totals: DataFrame, other_totals: DataFrame, sign: int) -> DataFrame:
    measures = {name: dtype for name, dtype in totals.dtypes if name not in _MONTH_KEY}
    signed = other_totals.withColumns({name: col(name) * sign for name in measures})
    sums = (F.sum(name).cast(dtype).alias(name) for name, dtype in measures.items())
    return totals.unionByName(signed).groupBy(*_MONTH_KEY).agg(*sums)


def _build_monthly_changes(stored: DataFrame, new_totals: DataFrame) -> ChangeSet:
    """Upsert the totals and list changed months in `monthly_changes` so their reports get sent."""
    new_totals = materialize(new_totals)
    changed_months = diff_tables(
        stored.drop("row_count"), new_totals.drop("row_count"), _MONTH_KEY
    )
    upserts = upserts_between(stored, new_totals, _MONTH_KEY)
    return ChangeSet(
        upsert={"monthly_totals": upserts}, replace={"monthly_changes": changed_months}
    )
