"""Streaming jobs that ingest expenses and manually entered income, and price pending items."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import income, sync
from ledgerloom.operators.books import ITEM_COLUMNS, ITEM_KEY, TRANSACTION_KEY, Books
from ledgerloom.operators.conversion import RATE_PROBLEMS, price_items
from ledgerloom.operators.feed import filter_valid_changes, undated_expenses
from ledgerloom.operators.keyed import with_tombstones, anti_join
from ledgerloom.operators.rates import base_rates, with_day_rates
from ledgerloom.plans.income import build_income_appends
from ledgerloom.plans.refresh import build_ledger_changes
from ledgerloom.plans.sync import find_new_category_rows
from ledgerloom.session import materialize
from ledgerloom.sources.table_folder import FACT_TABLES, ChangeSet, TableFolder
from ledgerloom.streaming.batches import (
    CATCH_UP,
    StreamSettings,
    publish_batches,
    read_stream,
)
from ledgerloom.streaming.increments import get_newer_records

# Marker key storing the rates revision used in the last attempt to price the open items.
_RATES_TRIED = "rates of open_items"


def start_sync(
    spark: SparkSession,
    feed_folder: str,
    ledger_folder: str,
    pace: StreamSettings = CATCH_UP,
    with_items: bool = True,
) -> StreamingQuery:
    """Start a stream that merges expense inserts, updates and deletes into the ledger tables.

    `applied_positions` tracks the latest `feed_pos` of every expense, including deleted ones, so an
    out-of-order row cannot overwrite or restore a record. Non-deleted rows without a parseable date
    are quarantined in `undated_expenses`. If `with_items` is false, the item table is not updated.
    """

    def build_changes(batch: DataFrame, ledger: TableFolder) -> ChangeSet:
        valid_changes = (
            filter_valid_changes(batch)
            if with_items
            else filter_valid_changes(batch).drop("users")
        )
        new_changes = get_newer_records(valid_changes, ledger, "applied_positions")
        active_expenses = new_changes.filter(~col("is_deleted"))
        transactions = sync.expenses_to_transactions(
            active_expenses, TableFolder(spark, feed_folder)["category_tree"]
        )
        upserts = {
            "ledger_transactions": _build_transaction_upserts(transactions, new_changes)
        }
        if with_items:
            existing_items = ledger.lookup("ledger_items", new_changes, TRANSACTION_KEY)
            upserts["ledger_items"] = _build_item_upserts(
                existing_items, sync.expenses_to_items(active_expenses)
            )
        return ChangeSet(upsert=upserts) | _build_feed_progress_changes(
            batch, new_changes, ledger
        )

    feed = read_stream(spark, feed_folder, "expense_feed", pace)
    return publish_batches(feed, "sync", ledger_folder, build_changes, pace)


def start_reporting(
    spark: SparkSession,
    feed_folder: str,
    ledger_folder: str,
    pace: StreamSettings = CATCH_UP,
) -> StreamingQuery:
    """Start a stream that ingests and prices expenses and maintains `monthly_totals`.

    Run it instead of the sync stream. Each batch updates the ledger tables and totals in a single
    snapshot, and `open_items` lists the items that could not be priced, with the reason. The first
    batch, and any batch after another job has written items, also backfills stored items that have
    no base amount. An item whose exchange rate arrives late is priced in the next batch.
    """
    read_rates = _make_cached_rate_reader()

    def build_changes(batch: DataFrame, ledger: TableFolder) -> ChangeSet:
        feed_tables = TableFolder(spark, feed_folder)
        new_changes = get_newer_records(
            filter_valid_changes(batch), ledger, "applied_positions"
        )
        revision, rates = read_rates(feed_tables)
        incoming = _build_batch_books(new_changes, feed_tables)
        stored = Books(*map(ledger.or_empty, FACT_TABLES))
        if not ledger.is_current("open_items", "ledger_items"):
            previous_open_items = ledger.or_empty("open_items")
            pending = _filter_to_unconverted_items(stored, new_changes)
        elif ledger.mark(_RATES_TRIED) != revision:
            newly_rated_keys = _newly_rated(ledger, rates)
            affected_keys = newly_rated_keys.union(new_changes.select(*TRANSACTION_KEY))
            previous_open_items = ledger.lookup(
                "open_items", affected_keys, TRANSACTION_KEY
            )
            pending = _filter_to_unconverted_items(
                ledger.lookup_books(newly_rated_keys), new_changes
            )
        else:
            previous_open_items = ledger.lookup(
                "open_items", new_changes, TRANSACTION_KEY
            )
            pending = Books(*(table.limit(0) for table in stored))

        priced = materialize(
            price_items(pending, rates, incoming.items)
            .withColumn("base_amount", col("converted"))
            .select(*ITEM_COLUMNS, "reason")
        )
        upserts = Books(
            _build_transaction_upserts(incoming.transactions, new_changes),
            with_tombstones(
                priced.drop("reason"),
                materialize(_find_stale_item_keys(ledger, new_changes)),
            ),
        )
        open_items = priced.dropna(subset="reason").select(
            *ITEM_KEY, "amount", "reason"
        )
        return (
            build_ledger_changes(
                ledger, upserts, find_new_category_rows(feed_tables, ledger)
            )
            | ChangeSet(
                upsert={
                    "open_items": _build_item_upserts(previous_open_items, open_items)
                }
            )
            | ChangeSet(marks={_RATES_TRIED: revision})
            | _build_feed_progress_changes(batch, new_changes, ledger)
        )

    feed = read_stream(spark, feed_folder, "expense_feed", pace)
    return publish_batches(feed, "reporting", ledger_folder, build_changes, pace)


def start_income(
    spark: SparkSession,
    entry_folder: str,
    ledger_folder: str,
    pace: StreamSettings = CATCH_UP,
) -> StreamingQuery:
    """Post valid income entries idempotently and quarantine invalid ones in `rejected_income`."""

    def build_changes(batch: DataFrame, ledger: TableFolder) -> ChangeSet:
        ledger_ids = materialize(batch.select("ledger_id").distinct())
        ledgers = ledger.lookup("ledgers", ledger_ids)
        books = ledger.lookup_books(ledger_ids)
        validated = materialize(income.validate_income_entries(batch, ledgers))
        rejected = income.get_rejected_entries(validated)
        return ChangeSet(
            append=build_income_appends(validated, ledger, books, current_timestamp())
            | _build_quarantine_append(rejected, ledger, "rejected_income", "entry_id")
        )

    entries = read_stream(spark, entry_folder, "income_entries", pace)
    return publish_batches(entries, "income", ledger_folder, build_changes, pace)


def start_pricing(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    pace: StreamSettings = CATCH_UP,
) -> StreamingQuery:
    """Append each incoming item without a base amount to `priced_items` or `unpriced_items`.

    Intended for items that another system delivers as files. Each batch uses the transactions and
    rates currently in the input folder. Use `start_reporting` to price items from the expense feed.
    """
    read_rates = _make_cached_rate_reader()

    def build_changes(batch: DataFrame, _output: TableFolder) -> ChangeSet:
        inputs = TableFolder(spark, input_folder)
        books = Books(inputs.lookup("ledger_transactions", batch), batch)
        _, rates = read_rates(inputs)
        items = materialize(price_items(books, rates))
        priced = items.filter(col("reason").isNull()).select(
            *ITEM_KEY, "amount", col("converted").alias("base_amount"), "rate_date"
        )
        unpriced = items.filter(col("reason").isNotNull()).select(
            *ITEM_KEY, "amount", "reason"
        )
        return ChangeSet(append={"priced_items": priced, "unpriced_items": unpriced})

    items = read_stream(spark, input_folder, "ledger_items", pace)
    pending = items.filter(col("base_amount").isNull())
    return publish_batches(pending, "pricing", output_folder, build_changes, pace)


def _make_cached_rate_reader() -> Callable[[TableFolder], tuple[str, DataFrame]]:
    """Return a reader for a folder's rates revision and base rates, cached per revision."""
    revision = rates = None

    def read_rates(folder: TableFolder) -> tuple[str, DataFrame]:
        nonlocal revision, rates
        if (latest_revision := folder.revision("rate_docs")) != revision:
            revision, rates = latest_revision, base_rates(folder["rate_docs"])
        return revision, rates

    return read_rates


def _build_batch_books(new_changes: DataFrame, feed_tables: TableFolder) -> Books:
    """Build the batch's transactions and items. Items with non-null keys get date and currency."""
    active_expenses = new_changes.filter(~col("is_deleted"))
    has_key = col("ledger_id").isNotNull() & col("transaction_id").isNotNull()
    extra_cols = (
        when(has_key, col(name)).alias(name) for name in ("txn_date", "currency")
    )
    return Books(
        sync.expenses_to_transactions(active_expenses, feed_tables["category_tree"]),
        sync.expenses_to_items(active_expenses, *extra_cols),
    )


def _filter_to_unconverted_items(stored: Books, new_changes: DataFrame) -> Books:
    """Return the stored books with only the unconverted items that the batch does not affect."""
    unconverted = stored.items.filter(col("base_amount").isNull())
    return Books(
        stored.transactions,
        materialize(anti_join(unconverted, new_changes, TRANSACTION_KEY)),
    )


def _find_stale_item_keys(ledger: TableFolder, new_changes: DataFrame) -> DataFrame:
    """Return the keys of stored items that no longer exist in the batch's expenses.

    Shares are zero-indexed, so the share count determines which stored items are overwritten.
    """
    share_count = when(~col("is_deleted"), array_size("users")).alias("share_count")
    share_counts = new_changes.select(*TRANSACTION_KEY, share_count)
    is_overwritten = col("item_seq").between(0, col("share_count") - 1).eqNullSafe(True)
    return ledger.lookup(
        "ledger_items", share_counts, TRANSACTION_KEY, ~is_overwritten
    ).select(*ITEM_KEY)


def _newly_rated(ledger: TableFolder, rates: DataFrame) -> DataFrame:
    """Return the keys of transactions with open items whose exchange rate is now available."""
    awaiting_rate = ledger["open_items"].filter(col("reason").isin(*RATE_PROBLEMS))
    keys = materialize(awaiting_rate.select(*TRANSACTION_KEY).distinct())
    transactions = with_day_rates(ledger.lookup("ledger_transactions", keys), rates)
    return materialize(transactions.dropna(subset="rate").select(*TRANSACTION_KEY))


def _build_transaction_upserts(
    transactions: DataFrame, new_changes: DataFrame
) -> DataFrame:
    return with_tombstones(
        transactions, new_changes.filter("is_deleted").select(*TRANSACTION_KEY)
    )


def _build_item_upserts(existing_items: DataFrame, new_items: DataFrame) -> DataFrame:
    return with_tombstones(
        new_items, anti_join(existing_items.select(*ITEM_KEY), new_items, ITEM_KEY)
    )


def _build_feed_progress_changes(
    batch: DataFrame, new_changes: DataFrame, ledger: TableFolder
) -> ChangeSet:
    return ChangeSet(
        upsert={"applied_positions": new_changes.select(*TRANSACTION_KEY, "feed_pos")},
        append=_build_quarantine_append(
            undated_expenses(batch), ledger, "undated_expenses", "feed_pos"
        ),
    )


def _build_quarantine_append(
    rows: DataFrame, ledger: TableFolder, name: str, key: str
) -> dict[str, DataFrame]:
    """Build an append to table `name`, skipping rows whose `key` is already in the table."""
    if name in ledger:
        rows = materialize(rows)
        rows = anti_join(rows, ledger.lookup(name, rows, [key]), [key])
    return {name: rows}
