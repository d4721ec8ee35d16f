"""Build postings that do not come from the feed: manually entered income and adjustments.

These postings use negative transaction ids, so a feed expense can never overwrite one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit

from ledgerloom.functions.kinds import reserved_subcategory_name
from ledgerloom.functions.money import BASE_CURRENCY, zero_if_null
from ledgerloom.operators.books import TRANSACTION_KEY, Books
from ledgerloom.operators.hot_groups import SkewSplit, mergeable_sum


def get_lowest_local_ids(books: Books) -> DataFrame:
    """Return the `lowest_id` of each ledger that has a negative `transaction_id`.

    Ids of orphaned items are included, since a posting reusing one would be joined to those items.
    """
    keys = books.transactions.select(*TRANSACTION_KEY).union(
        books.items.select(*TRANSACTION_KEY)
    )
    local_keys = keys.filter(col("transaction_id") < 0)
    return local_keys.groupBy("ledger_id").agg(
        F.min("transaction_id").alias("lowest_id")
    )


def with_next_id(postings: DataFrame, books: Books) -> DataFrame:
    """Assign the next negative id below those in `books`. Expects one posting per ledger."""
    return (
        postings.join(get_lowest_local_ids(books), "ledger_id", "left")
        .withColumn("transaction_id", zero_if_null("lowest_id") - 1)
        .drop("lowest_id")
    )


def with_next_ids(postings: DataFrame, books: Books, order_col: str) -> DataFrame:
    """Assign consecutive negative ids below those in `books`, per ledger and in `order_col` order.

    Each ledger's lowest id is unioned in as the seed row of a running sum. This avoids a join on
    `ledger_id`, which would shuffle all rows of a large ledger into one task.
    """
    seeded = postings.unionByName(get_lowest_local_ids(books), allowMissingColumns=True)
    numbered = SkewSplit.of(seeded, ["ledger_id"], census=postings).with_preceding(
        [asc_nulls_first(order_col)],
        previous_id=mergeable_sum(coalesce("lowest_id", lit(-1))),
    )
    return (
        numbered.rows()
        .filter(col("lowest_id").isNull())
        .select(*postings.columns, (col("previous_id") - 1).alias("transaction_id"))
    )


def postings_to_books(postings: DataFrame, origin: str) -> Books:
    """Convert each posting to a base-currency transaction with one item, paid by the owner."""
    transactions = postings.select(
        *TRANSACTION_KEY,
        "txn_date",
        lit(None).cast("bigint").alias("group_id"),
        "subcategory_id",
        reserved_subcategory_name(col("subcategory_id")).alias("description"),
        lit(BASE_CURRENCY).alias("currency"),
        "repeat_interval",
        "updated_at",
        lit(origin).alias("origin"),
    )
    items = postings.select(
        *TRANSACTION_KEY,
        lit(0).alias("item_seq"),
        col("ledger_id").alias("user_id"),
        "amount",
        col("amount").alias("base_amount"),
    )
    return Books(transactions, items)
