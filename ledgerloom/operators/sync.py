"""Sync the expense feed into the stored transaction and item tables.

An expense in the feed fully replaces its stored version. An expense no longer in the feed is
deleted, but only from ledgers marked `synced`, whose extract is known to be complete, and only if
it originated from the feed: manually entered income and adjustments are never deleted by a sync.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ledgerloom.functions.money import MONEY
from ledgerloom.operators.books import (
    FEED,
    ITEM_COLUMNS,
    ITEM_KEY,
    TRANSACTION_KEY,
    Books,
    is_from_feed,
    with_item_total,
)
from ledgerloom.operators.directories import build_subcategory_lookup
from ledgerloom.operators.feed import (
    explode_shares,
    filter_live_expenses,
    normalize_expenses,
    sum_paid_shares,
)
from ledgerloom.operators.hot_groups import skew_join
from ledgerloom.operators.keyed import get_latest_rows, anti_join
from ledgerloom.session import materialize_as_table


def get_latest_live_expenses(feed: DataFrame) -> DataFrame:
    """Return the latest normalized row for each live expense, preferring rows with a valid date.

    An expense with no valid date is still returned, with a null `txn_date`. It cannot be posted,
    but it prevents its stored version from being deleted.
    """
    expenses = normalize_expenses(filter_live_expenses(feed)).drop("is_deleted")
    return get_latest_rows(
        expenses, TRANSACTION_KEY, col("txn_date").isNotNull(), "feed_pos"
    )


def filter_dated_expenses(live_expenses: DataFrame) -> DataFrame:
    """Return the expenses with a non-null `txn_date`."""
    return live_expenses.filter(col("txn_date").isNotNull())


def resolve_subcategory(expenses: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Look up `subcategory_id` by exact subcategory name; null if there is no match."""
    return expenses.join(build_subcategory_lookup(category_tree), "subcategory", "left")


def expenses_to_transactions(
    expenses: DataFrame, category_tree: DataFrame
) -> DataFrame:
    """Map normalized expenses to the transaction table schema."""
    return resolve_subcategory(expenses, category_tree).select(
        *TRANSACTION_KEY,
        "txn_date",
        "group_id",
        "subcategory_id",
        "description",
        "currency",
        "repeat_interval",
        "updated_at",
        lit(FEED).alias("origin"),
    )


def expenses_to_items(expenses: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode normalized expenses into one item row per share, with a null `base_amount`.

    `extra_columns` are passed through from each expense to its items.
    """
    shares = explode_shares(expenses).withColumn("base_amount", lit(None).cast(MONEY))
    return shares.select(*ITEM_COLUMNS, *extra_columns)


def unreadable_shares(expenses: DataFrame) -> DataFrame:
    """Return the shares whose parsed amount is null, along with their raw `paid_share` text."""
    invalid_shares = explode_shares(expenses).filter(col("amount").isNull())
    return invalid_shares.select(*ITEM_KEY, "user_id", "paid_share")


def find_unreplaced_transactions(
    transactions: DataFrame, live_expenses: DataFrame, ledgers: DataFrame
) -> DataFrame:
    """Return the stored transactions that the feed does not replace, with an `is_deleted` flag."""
    is_replaced = col("is_replaced")
    flags = live_expenses.select(
        *TRANSACTION_KEY, col("txn_date").isNotNull().alias("is_replaced")
    )
    unreplaced = transactions.join(flags, TRANSACTION_KEY, "left").filter(
        ~is_replaced.eqNullSafe(True)
    )
    is_deleted = is_from_feed() & is_replaced.isNull() & col("synced").eqNullSafe(True)
    with_status = _with_sync_status(unreplaced, ledgers, census=transactions)
    return with_status.select(*transactions.columns, is_deleted.alias("is_deleted"))


def find_deleted_transactions(unreplaced: DataFrame) -> DataFrame:
    """Return the stored expenses that are no longer live in a complete feed extract."""
    return unreplaced.filter("is_deleted").drop("is_deleted")


def upsert_transactions(
    unreplaced: DataFrame, live_expenses: DataFrame, category_tree: DataFrame
) -> DataFrame:
    """Return the transaction table with the feed's upserts and deletes applied."""
    retained = unreplaced.filter(~col("is_deleted")).drop("is_deleted")
    return retained.unionByName(
        expenses_to_transactions(filter_dated_expenses(live_expenses), category_tree)
    )


def replace_items(
    items: DataFrame, live_expenses: DataFrame, unreplaced: DataFrame
) -> DataFrame:
    """Return the synced item table. An expense redelivered without shares loses its items."""
    dated = filter_dated_expenses(live_expenses)
    deleted = find_deleted_transactions(unreplaced)
    stale_keys = dated.select(*TRANSACTION_KEY).union(deleted.select(*TRANSACTION_KEY))
    return anti_join(items, stale_keys, TRANSACTION_KEY).unionByName(
        expenses_to_items(dated)
    )


def sync_books(
    books: Books,
    live_expenses: DataFrame,
    ledgers: DataFrame,
    category_tree: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize_as_table,
) -> Books:
    """Sync both fact tables with the output of `get_latest_live_expenses`.

    Both depend on the unreplaced transactions, so `materialize_fn` is used to compute them once.
    """
    unreplaced = materialize_fn(
        find_unreplaced_transactions(books.transactions, live_expenses, ledgers)
    )
    return Books(
        upsert_transactions(unreplaced, live_expenses, category_tree),
        replace_items(books.items, live_expenses, unreplaced),
    )


def build_change_log(books: Books, feed: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Dry-run a sync and return the outcome for each transaction.

    `insert`, `change` and `refresh` upsert a feed row; `refresh` means the date, description,
    currency and total paid are unchanged. `quarantine` marks an expense without a valid date.
    `deleted` and `vanished` remove a transaction that the feed reports as deleted or omits.
    Everything else is `keep`.
    """
    compared_fields = struct("txn_date", "description", "currency", "paid")
    stored = with_item_total(books.transactions, books.items, "amount", "paid").select(
        *TRANSACTION_KEY,
        is_from_feed().alias("is_mirrored"),
        compared_fields.alias("stored"),
    )
    versions = (
        normalize_expenses(feed)
        .withColumns({"paid": sum_paid_shares(), "is_live": ~col("is_deleted")})
        .select(*TRANSACTION_KEY, "feed_pos", "is_live", compared_fields.alias("sent"))
    )
    is_live = col("is_live")
    is_dated = col("sent.txn_date").isNotNull()
    latest_versions = get_latest_rows(
        versions, TRANSACTION_KEY, is_live, is_dated, "feed_pos"
    )

    upsert_outcome = (
        when(col("stored").isNull(), "insert")
        .when(col("stored").eqNullSafe(col("sent")), "refresh")
        .otherwise("change")
    )
    delete_outcome = when(is_live.isNull(), "vanished").otherwise("deleted")
    compared = (
        stored.join(latest_versions, TRANSACTION_KEY, "full")
        .filter(col("stored").isNotNull() | is_live)
        .select(
            *TRANSACTION_KEY,
            when(is_live & is_dated, upsert_outcome)
            .when(is_live, "quarantine")
            .alias("if_live"),
            when(col("is_mirrored"), delete_outcome).alias("if_synced"),
            when(is_live & is_dated, col("feed_pos")).alias("feed_pos"),
        )
    )
    outcome = coalesce("if_live", when(col("synced"), col("if_synced")), lit("keep"))
    ledger_ids = books.transactions.select("ledger_id").union(feed.select("ledger_id"))
    return _with_sync_status(compared, ledgers, ledger_ids).select(
        *TRANSACTION_KEY, outcome.alias("outcome"), "feed_pos"
    )


def _with_sync_status(
    df: DataFrame, ledgers: DataFrame, census: DataFrame
) -> DataFrame:
    sync_status = ledgers.select("ledger_id", "synced")
    return skew_join(df, sync_status, ["ledger_id"], "left", ["transaction_id"], census)
