"""Import books from the single-user schema into the shared tables.

That schema does not record a transaction's origin, and it assigns manually entered income the next
free id, which can collide with a later feed expense. The origin is therefore inferred from the
subcategory, and local postings are remapped to negative ids, which a sync never updates or deletes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, row_number, when

from ledgerloom.functions.kinds import ADJUSTMENTS, INCOME_SOURCES
from ledgerloom.functions.money import TOTAL, zero_if_null
from ledgerloom.operators.books import (
    ADJUSTMENT,
    FEED,
    MANUAL,
    ONE_TIME,
    TRANSACTION_KEY,
    Books,
    is_from_feed,
)
from ledgerloom.operators.posting import with_next_ids
from ledgerloom.session import materialize_as_table

DUMP_KEY = ["ledger_id", "old_id"]


def infer_origin(subcategory_id: Column) -> Column:
    """Infer the origin from the subcategory. Adjustments and manual income use reserved ids."""
    return (
        when(subcategory_id.isin(*ADJUSTMENTS), ADJUSTMENT)
        .when(subcategory_id.isin(*INCOME_SOURCES), MANUAL)
        .otherwise(FEED)
    )


def import_transactions(
    dump_transactions: DataFrame, dump_keys: DataFrame, stored: Books
) -> DataFrame:
    """Assign an `origin` and a new `transaction_id` to each transaction in the dump.

    Feed transactions keep their `old_id`, or get null if it already exists in the stored books.
    The others get descending ids in `old_id` order, starting below 0 and below all of the ledger's
    `dump_keys` and stored ids. A null interval is treated as non-recurring.
    """
    classified = dump_transactions.withColumns(
        {
            "repeat_interval": coalesce("repeat_interval", lit(ONE_TIME)),
            "origin": infer_origin(col("subcategory_id")),
            "dumped_version": col("updated_at"),
        }
    )
    stored_keys = stored.transactions.select(TRANSACTION_KEY).union(
        stored.items.select(TRANSACTION_KEY)
    )
    in_use_flags = (
        stored_keys.distinct().toDF(*DUMP_KEY).withColumn("is_in_use", lit(True))
    )
    id_if_unused = when(col("is_in_use").isNull(), col("old_id")).alias(
        "transaction_id"
    )
    flagged = classified.filter(is_from_feed()).join(in_use_flags, DUMP_KEY, "left")
    feed_transactions = flagged.select(*classified.columns, id_if_unused)
    reserved_ids = Books(
        stored_keys, dump_keys.select(DUMP_KEY).dropna().toDF(*TRANSACTION_KEY)
    )
    # Id assignment reads the postings more than once, so materialize them to avoid rescanning the dump.
    postings = materialize_as_table(classified.filter(~is_from_feed()))
    return feed_transactions.unionByName(
        with_next_ids(postings, reserved_ids, "old_id")
    )


def import_items(dump_items: DataFrame, transactions: DataFrame) -> DataFrame:
    """Map dump items to their new transaction ids and number them from 0 in `item_id` order.

    Orphaned items, whose transaction was not imported, get a null `transaction_id`. The window sort
    also clusters the orphans together, so a scan for them can skip all other items.
    """
    remapped = dump_items.join(
        transactions.select(*DUMP_KEY, "transaction_id"), DUMP_KEY, "left"
    )
    return _with_item_seq(remapped, [col("transaction_id").isNull(), *DUMP_KEY])


def find_late_arriving_items(
    dump_items: DataFrame, imported: Books, stored: Books
) -> DataFrame:
    """Return the dump items of previously imported transactions, with their `transaction_id`.

    `imported` records what earlier imports loaded. A transaction is excluded once a sync has
    deleted it or changed its update timestamp or item count.
    """
    versions = stored.transactions.select(*TRANSACTION_KEY, "updated_at")
    late_items = dump_items.join(imported.transactions, DUMP_KEY).join(
        versions, TRANSACTION_KEY
    )
    for count_col, books in {
        "imported_count": imported,
        "stored_count": stored,
    }.items():
        counts = books.items.groupBy(*TRANSACTION_KEY).agg(count("*").alias(count_col))
        late_items = late_items.join(counts, TRANSACTION_KEY, "left")
    unchanged = late_items.filter(
        "updated_at <=> dumped_version AND stored_count <=> imported_count"
    )
    return unchanged.select(*dump_items.columns, "transaction_id")


def merge_late_items(
    late_items: DataFrame, imported: Books, stored: Books
) -> DataFrame:
    """Merge late-arriving items with their transactions' stored items and renumber by `item_id`."""
    imported_items = _with_item_seq(
        imported.items.join(late_items, TRANSACTION_KEY, "left_semi"), TRANSACTION_KEY
    )
    existing_items = imported_items.join(
        stored.items, [*TRANSACTION_KEY, "item_seq"]
    ).drop("item_seq")
    return _with_item_seq(
        existing_items.unionByName(late_items.select(*existing_items.columns)),
        TRANSACTION_KEY,
    )


def summarize_import(imported: DataFrame, books: Books) -> DataFrame:
    """Return the stored row for each imported transaction, with its `old_id` and item totals."""
    totals = books.items.groupBy(*TRANSACTION_KEY).agg(
        count("*").alias("item_count"),
        min_by("amount", "item_seq").alias("first_amount"),
        F.sum("base_amount").alias("base_total"),
    )
    stored = imported.join(books.transactions, TRANSACTION_KEY)
    return stored.join(totals, TRANSACTION_KEY, "left").select(
        *DUMP_KEY,
        *books.transactions.drop("ledger_id").columns,
        zero_if_null("item_count").alias("item_count"),
        "first_amount",
        zero_if_null("base_total").cast(TOTAL).alias("base_total"),
    )


def _with_item_seq(items: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    window = Window.partitionBy(*key).orderBy("item_id")
    return items.withColumn("item_seq", row_number().over(window) - 1)
