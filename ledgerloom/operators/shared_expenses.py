"""Deduplicate and compare shared expenses, which are copied to every participant's ledger.

Copies have the same `transaction_id`, but some may be stale. The most recently updated copy is
canonical; the lowest `ledger_id` breaks ties.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, max_by, struct

from ledgerloom.functions.dates import month_start, report_month
from ledgerloom.functions.money import TOTAL, total
from ledgerloom.operators.books import (
    TRANSACTION_KEY,
    Books,
    is_from_feed,
    with_item_total,
)
from ledgerloom.operators.hot_groups import SkewSplit


def compute_deduplicated_volume(books: Books) -> DataFrame:
    """Aggregate expenses across all ledgers by month and currency, counting each expense once."""
    expenses = (
        _copies(books)
        .groupBy("transaction_id")
        .agg(
            _latest_copy("txn_date", "currency", "paid").alias("newest"),
            count("*").alias("n"),
        )
    )
    return (
        expenses.groupBy(
            month_start("newest.txn_date").alias("month"), "newest.currency"
        )
        .agg(
            count("*").alias("expense_count"),
            F.sum("n").alias("copy_count"),
            total("newest.paid").alias("paid"),
        )
        .select(report_month(), "currency", "expense_count", "copy_count", "paid")
    )


def find_conflicting_copies(books: Books) -> DataFrame:
    """Return the copies that differ from the latest copy, indicating which fields differ."""

    def differs(field: str) -> Column:
        return ~col(field).eqNullSafe(col("newest")[field])

    latest_copy = _latest_copy(
        "ledger_id", "txn_date", "description", "currency", "paid"
    )
    feed_transactions = books.transactions.filter(is_from_feed())
    return (
        SkewSplit.of(_copies(books), ["transaction_id"], feed_transactions)
        .with_totals(newest=latest_copy)
        .rows()
        .filter(
            differs("txn_date")
            | differs("description")
            | differs("currency")
            | differs("paid")
        )
        .select(
            *TRANSACTION_KEY,
            col("newest.ledger_id").alias("newest_ledger_id"),
            differs("txn_date").alias("date_differs"),
            differs("description").alias("description_differs"),
            differs("currency").alias("currency_differs"),
            (col("paid") - col("newest.paid")).cast(TOTAL).alias("paid_difference"),
        )
    )


def _copies(books: Books) -> DataFrame:
    return with_item_total(
        books.transactions.filter(is_from_feed()), books.items, "amount", "paid"
    )


def _latest_copy(*fields: str) -> Column:
    return max_by(struct(*fields), struct("updated_at", bitwise_not("ledger_id")))
