"""Streams produce the same final tables regardless of row order, batching or restarts."""

import shutil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.operators.books import ITEM_KEY, TRANSACTION_KEY
from ledgerloom.operators.keyed import anti_join
from ledgerloom.queries import income_sql, streams_sql
from ledgerloom.queries.defaults import create_working_copy
from ledgerloom.sources.table_folder import TableFolder
from ledgerloom.sources.validation import check_rows
from ledgerloom.streaming import bookkeeping, monitors
from ledgerloom.streaming.batches import StreamSettings
from tests.support import assert_same_rows, connect, collect_sorted_rows

NUM_INPUT_PARTS = 3


@pytest.fixture
def run_roughly(spark, odd_folder, tmp_path, monkeypatch):
    """Run a stream over randomly ordered input, with a crash and restart after its first commit."""
    input_dir = tmp_path / "inputs"
    output_dir = str(tmp_path / "output")
    original_publish = TableFolder.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise InterruptedError

    def write_input_part(table_names, part):
        for name in table_names:
            table = pq.read_table(Path(odd_folder, f"{name}.parquet"))
            shuffled_indices = Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            landing_dir = input_dir / f"{name}.parquet"
            landing_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.take(shuffled_indices[part::NUM_INPUT_PARTS]),
                landing_dir / f"{part}.parquet",
            )

    def run_stream(start_stream, *table_names):
        ignore_streamed = shutil.ignore_patterns(
            *(f"{name}.parquet" for name in table_names)
        )
        shutil.copytree(odd_folder, input_dir, ignore=ignore_streamed)
        TableFolder(spark, odd_folder).fork(output_dir)
        write_input_part(table_names, 0)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableFolder, "publish", publish_and_crash)
            start_stream(spark, str(input_dir), output_dir).awaitTermination()
        for part in range(1, NUM_INPUT_PARTS):
            write_input_part(table_names, part)
        start_stream(
            spark, str(input_dir), output_dir, StreamSettings(max_files_per_batch=1)
        ).awaitTermination()
        tables = TableFolder(spark, output_dir)
        assert tables.version == 1 + NUM_INPUT_PARTS
        return tables

    return run_stream


@pytest.fixture
def check(odd_folder):
    return lambda df, sql: assert_same_rows(df, connect(odd_folder), sql)


def test_sync(run_roughly, check):
    ledger = run_roughly(bookkeeping.start_sync, "expense_feed")
    check(
        ledger["ledger_transactions"].drop("updated_at"),
        streams_sql.STREAM_SYNC_TRANSACTIONS,
    )
    check(ledger["ledger_items"], streams_sql.STREAM_SYNC_ITEMS)
    undated_positions = collect_sorted_rows(ledger["undated_expenses"], "feed_pos")
    assert undated_positions and len(set(undated_positions)) == len(undated_positions)


def test_reporting(run_roughly, check):
    ledger = run_roughly(bookkeeping.start_reporting, "expense_feed")
    check(ledger["monthly_totals"].drop("row_count"), streams_sql.STREAM_FEED_TO_REPORT)
    check(
        ledger["ledger_transactions"].drop("updated_at"),
        streams_sql.STREAM_SYNC_TRANSACTIONS,
    )
    unpriced_keys = collect_sorted_rows(
        ledger["ledger_items"].filter("base_amount IS NULL"), *ITEM_KEY
    )
    assert (
        unpriced_keys
        and collect_sorted_rows(ledger["open_items"], *ITEM_KEY) == unpriced_keys
    )


def test_income(spark, odd_folder, run_roughly, check):
    ledger = run_roughly(bookkeeping.start_income, "income_entries")
    posted_df = ledger["posted_income"]
    expected_sql = (
        f"SELECT * EXCLUDE (transaction_id) FROM ({income_sql.INGEST_INCOME})"
    )
    posted_count = check(posted_df.drop("transaction_id"), expected_sql)
    check(ledger["rejected_income"], income_sql.REJECTED_INCOME_ENTRIES)
    assert posted_df.filter("transaction_id >= 0").isEmpty()
    for name in ("ledger_transactions", "ledger_items"):
        check_rows(name, ledger[name])
        assert (
            ledger[name].count()
            == TableFolder(spark, odd_folder)[name].count() + posted_count
        )


def test_concurrent_streams_on_same_ledger_do_not_lose_updates(
    spark, odd_folder, check
):
    folder = create_working_copy(spark, odd_folder).path
    start_funcs = (bookkeeping.start_sync, bookkeeping.start_income)
    for stream in [
        start_stream(spark, odd_folder, folder) for start_stream in start_funcs
    ]:
        stream.awaitTermination()

    ledger = TableFolder(spark, folder)
    transactions_df = ledger["ledger_transactions"].drop("updated_at")
    posted_df = ledger["posted_income"]
    posted_count = check(posted_df, income_sql.INGEST_INCOME)
    synced_df = anti_join(transactions_df, posted_df, TRANSACTION_KEY)
    synced_count = check(synced_df, streams_sql.STREAM_SYNC_TRANSACTIONS)
    assert transactions_df.count() == synced_count + posted_count
    assert ledger.mark("stream income") == f"{stream.id}/0"


def test_pricing(run_roughly, check):
    output = run_roughly(bookkeeping.start_pricing, "ledger_items")
    priced_count = check(
        output["priced_items"], streams_sql.STREAM_CONVERT_PENDING_ITEMS
    )
    pending_count = output["ledger_items"].filter("base_amount IS NULL").count()
    unpriced_count = output["unpriced_items"].filter("reason IS NOT NULL").count()
    assert priced_count + unpriced_count == pending_count


def test_rates(run_roughly, check):
    output = run_roughly(monitors.start_rates, "rate_docs")
    check(output["current_rates"], streams_sql.STREAM_LATEST_RATES)


def test_stream_with_trigger_interval_stays_active(spark, odd_folder, tmp_path, check):
    stream = monitors.start_rates(
        spark, odd_folder, str(tmp_path), StreamSettings(interval="1 second")
    )
    try:
        stream.processAllAvailable()
        assert stream.isActive
    finally:
        stream.stop()
    check(
        TableFolder(spark, str(tmp_path))["current_rates"],
        streams_sql.STREAM_LATEST_RATES,
    )


def test_debts(run_roughly, check):
    output = run_roughly(monitors.start_debts, "friend_feed")
    check(output["friend_debts"].drop("balance_count"), streams_sql.STREAM_FRIEND_DEBTS)


def test_spending(run_roughly, check):
    output = run_roughly(monitors.start_spending, "expense_feed")
    check(output["feed_spending"], streams_sql.STREAM_FEED_SPENDING)


def test_edit_activity(run_roughly, check):
    output = run_roughly(monitors.start_edit_activity, "expense_feed")
    check(output["edit_activity"], streams_sql.STREAM_EDIT_ACTIVITY)


def test_monthly_totals(run_roughly, check):
    output = run_roughly(
        monitors.start_monthly_totals, "ledger_transactions", "ledger_items"
    )
    check(output["running_totals"], streams_sql.STREAM_MONTHLY_TOTALS)
    orphans_sql = """SELECT DISTINCT ledger_id, transaction_id FROM ledger_items
                 ANTI JOIN ledger_transactions USING (ledger_id, transaction_id) WHERE amount > 0"""
    check(output["waiting_payments"].select("ledger_id", "transaction_id"), orphans_sql)
