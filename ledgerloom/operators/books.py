"""The two fact tables of a ledger, and the common joins between them.

A transaction has one item per participant. An item's `amount` is what that participant paid in
the transaction's currency, and `base_amount` is its value in the base currency once known.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.money import zero_if_null, total

TRANSACTION_KEY = ["ledger_id", "transaction_id"]
ITEM_KEY = [*TRANSACTION_KEY, "item_seq"]
ITEM_COLUMNS = [*ITEM_KEY, "user_id", "amount", "base_amount"]

# Transaction `origin` values: the expense-sharing service, manual income entry, or reconciliation.
FEED = "feed"
MANUAL = "manual"
ADJUSTMENT = "adjustment"

ONE_TIME = "One-time"


class Books(NamedTuple):
    """Transactions together with their items."""

    transactions: DataFrame
    items: DataFrame


def is_from_feed() -> Column:
    """Return true for transactions synced from the expense-sharing service."""
    return col("origin") == FEED


def filter_positive_items(items: DataFrame) -> DataFrame:
    """Keep items with a positive amount, which excludes non-paying participants and refunds."""
    return items.filter(col("amount") > 0)


def join_items_to_transactions(
    items: DataFrame, transactions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each item to its transaction. A `left` join keeps orphaned items."""
    return items.join(transactions, TRANSACTION_KEY, how)


def with_item_total(
    transactions: DataFrame, items: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`: the sum of `value_col` over the transaction's items, or 0 if it has none."""
    totals = items.groupBy(*TRANSACTION_KEY).agg(total(value_col).alias(output_col))
    return transactions.join(totals, TRANSACTION_KEY, "left").withColumn(
        output_col, zero_if_null(output_col)
    )


def with_listed_subcategory_id(
    transactions: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Add `listed_id`: the subcategory id if it exists in `subcategories`, otherwise null."""
    known_ids = subcategories.select(col("subcategory_id").alias("listed_id"))
    return transactions.join(
        known_ids, col("subcategory_id") == col("listed_id"), "left"
    )
