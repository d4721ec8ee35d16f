"""Incremental processing tests: how much data refreshes, streams and postings read and write."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.plans import refresh
from ledgerloom.plans.income import run_income
from ledgerloom.queries.defaults import RUN_TIME
from ledgerloom.queries.income import income_then_report
from ledgerloom.queries.report import refresh_changed_reports
from ledgerloom.sources import table_folder
from ledgerloom.sources.catalog import TABLES
from ledgerloom.sources.table_folder import ChangeSet, TableFolder
from ledgerloom.sources.validation import check_rows
from ledgerloom.streaming import batches, bookkeeping, monitors
from tests.support import (
    SUBCATEGORIES,
    create_arrow_table,
    assert_same_rows,
    booked,
    connect,
    make_expense,
    create_df,
    landed,
    collect_sorted_rows,
    get_reference_sql,
    write_tables,
)

CATEGORY_TREE = [(1, 1, "Home", [{"id": 11, "name": "Rent"}])]
RATE_DOCUMENT = (1, "USD", "2020-01-01", '{"rates":{"EUR":0.5}}')


def count_rows_written(folder, table, version=""):
    files = Path(folder).glob(f"data/{table}/*{version}-*/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def write_landing_file(folder, table, part, rows):
    landing_dir = folder / f"{table}.parquet"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(TABLES[table].columns, rows), landing_dir / f"{part}.parquet"
    )


@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_equal_sized_batches_write_at_most_n_log_n_rows(
    spark, tmp_path, monkeypatch, mode
):
    monkeypatch.setattr(table_folder, "MAX_ADDED_FOLDERS", 3)
    tables = TableFolder(spark, str(tmp_path))
    num_batches = 48
    batch_size = 10
    for batch_id in range(num_batches):
        batch_df = create_df(
            spark, "ledger_groups", [(batch_id, n) for n in range(batch_size)]
        ).coalesce(1)
        tables.publish(ChangeSet(**{mode: {"ledger_groups": batch_df}}))
    assert tables["ledger_groups"].distinct().count() == num_batches * batch_size
    assert count_rows_written(
        tmp_path, "ledger_groups"
    ) <= num_batches * batch_size * math.log2(num_batches)
    data_dirs = {
        Path(file_path).parent for file_path in tables["ledger_groups"].inputFiles()
    }
    assert len(data_dirs) <= 3 + math.log2(num_batches)


def test_lookup_pushes_down_separate_range_for_outlier_key(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "9999"})
    folder = write_tables(tmp_path, counted_positions=[(n,) for n in range(100_000)])
    keys_df = create_df(spark, "counted_positions", [(3,), (99_990,), (99_991,)])
    matched_df = TableFolder(spark, folder).lookup("counted_positions", keys_df)
    matched_df.explain()
    plan = capsys.readouterr().out
    assert (
        "LessThanOrEqual(feed_pos,3)" in plan
        and "GreaterThanOrEqual(feed_pos,99990)" in plan
    )
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(keys_df)


def test_refresh_aggregates_and_writes_only_changed_rows(spark, tmp_path, monkeypatch):
    feed = [
        landed(n, 1, n, "10", expense_date=f"2024-{1 + n % 9:02}-05") for n in range(90)
    ]
    feed += [
        landed(90, 1, 90, "10", expense_date="2024-10-05"),
        landed(91, 1, 91, "10", expense_date="2024-11-05", currency_code="USD"),
    ]
    unknown_subcategory_expense = make_expense(
        1, -1, 3, origin="manual", subcategory_id=14, txn_date="2023-01-01"
    )
    folder = write_tables(
        tmp_path, ledgers=[(1, True)], **booked(unknown_subcategory_expense)
    )

    def write_inputs_and_refresh(run_name, **inputs):
        landing_dir = write_tables(tmp_path / run_name, **inputs)
        return refresh.run_refresh(spark, landing_dir, landing_dir, folder)

    write_inputs_and_refresh(
        "first",
        expense_feed=feed,
        category_tree=CATEGORY_TREE,
        rate_docs=[RATE_DOCUMENT],
    )
    aggregated_ids = set()
    original_totals = refresh._totals

    def spy_on_totals(books, subcategories):
        aggregated_ids.update(collect_sorted_rows(books.transactions, "transaction_id"))
        return original_totals(books, subcategories)

    monkeypatch.setattr(refresh, "_totals", spy_on_totals)
    ledger = write_inputs_and_refresh(
        "second",
        expense_feed=[
            *feed[:90],
            feed[91],
            landed(92, 1, 0, "10", expense_date="2024-12-05"),
        ],
        category_tree=[*CATEGORY_TREE, (2, 1, "Home", [{"id": 14, "name": "New"}])],
        rate_docs=[RATE_DOCUMENT, (2, "USD", "2020-01-01", '{"rates":{"EUR":0.7}}')],
    )
    assert ledger.version == 2 and aggregated_ids == {(-1,), (0,), (90,), (91,)}
    assert [
        count_rows_written(folder, name, "02") for name in table_folder.FACT_TABLES
    ] == [2, 2]
    assert collect_sorted_rows(
        ledger["monthly_changes"], "report_month", "expenses", "change"
    ) == [
        ("2023-01", 3, "insert"),
        ("2024-01", 90, "update"),
        ("2024-10", None, "remove"),
        ("2024-11", 7, "update"),
        ("2024-12", 10, "insert"),
    ]
    recomputed_df = original_totals(ledger.books(), ledger["subcategories"])
    assert collect_sorted_rows(ledger["monthly_totals"]) == collect_sorted_rows(
        recomputed_df
    )


def test_refresh_diffs_fact_tables_without_extra_shuffle(
    spark, odd_folder, monkeypatch, capsys
):
    original_materialize = refresh.materialize_as_table
    config_key = "spark.sql.requireAllClusterKeysForCoPartition"
    monkeypatch.setattr(
        refresh,
        "materialize_as_table",
        lambda df: df.explain() or original_materialize(df),
    )
    refresh_changed_reports(spark, odd_folder)
    plans = capsys.readouterr().out
    assert (
        plans.count("FullOuter") == 2
        and "Exchange hashpartitioning(ledger_id" not in plans
    )
    assert spark.conf.get(config_key) == "true"


def test_refresh_matches_reference_sql_without_auto_broadcast(
    spark, odd_folder, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    changes_df = refresh_changed_reports(spark, odd_folder)
    assert (
        assert_same_rows(
            changes_df, connect(odd_folder), get_reference_sql(refresh_changed_reports)
        )
        > 0
    )


def test_foreign_currency_expense_updates_items_and_monthly_totals(
    spark, tmp_path, monkeypatch
):
    existing_tables = booked(
        make_expense(1, 1, (8, None), currency="USD", txn_date="2024-01-01")
    )
    folder = write_tables(
        tmp_path,
        category_tree=CATEGORY_TREE,
        rate_docs=[RATE_DOCUMENT],
        **existing_tables,
    )
    parse_calls = []
    original_base_rates = bookkeeping.base_rates
    monkeypatch.setattr(
        bookkeeping,
        "base_rates",
        lambda docs_df: parse_calls.append(1) or original_base_rates(docs_df),
    )
    write_landing_file(
        tmp_path, "expense_feed", 0, [landed(1, 1, 2, "5", currency_code="XXX")]
    )
    corrected_expense = landed(2, 1, 2, "30", currency_code="USD")
    write_landing_file(
        tmp_path, "expense_feed", 1, [corrected_expense, landed(3, 1, 3, "?")]
    )

    stream_settings = batches.StreamSettings(max_files_per_batch=1)
    bookkeeping.start_reporting(
        spark, folder, folder, stream_settings
    ).awaitTermination()

    ledger = TableFolder(spark, folder)
    items_df = ledger["ledger_items"]
    totals_df = ledger["monthly_totals"]
    assert collect_sorted_rows(items_df, "transaction_id", "base_amount") == [
        (1, 4),
        (2, 15),
        (3, None),
    ]
    assert collect_sorted_rows(totals_df, "report_month", "expenses") == [
        ("2024-01", 4),
        ("2025-01", 15),
    ]
    assert collect_sorted_rows(ledger["open_items"], "transaction_id", "reason") == [
        (3, "no_amount")
    ]
    assert (ledger.version, len(parse_calls)) == (2, 1)


def test_late_arriving_rate_prices_only_matching_open_items(
    spark, tmp_path, monkeypatch
):
    folder = write_tables(tmp_path, category_tree=CATEGORY_TREE)
    retry_calls = []
    original_newly_rated = bookkeeping._newly_rated
    monkeypatch.setattr(
        bookkeeping,
        "_newly_rated",
        lambda *args: retry_calls.append(1) or original_newly_rated(*args),
    )

    def process_expense_batch(part, *expenses):
        write_landing_file(tmp_path, "expense_feed", part, expenses)
        bookkeeping.start_reporting(spark, folder, folder).awaitTermination()
        return TableFolder(spark, folder)

    write_landing_file(tmp_path, "rate_docs", 0, [RATE_DOCUMENT])
    currencies = {1: "GBP", 2: "GBP", 3: "XXX"}
    process_expense_batch(
        0,
        *(landed(n, 1, n, "10", currency_code=code) for n, code in currencies.items()),
    )
    write_landing_file(
        tmp_path, "rate_docs", 1, [(2, "GBP", "2020-01-01", '{"rates":{"EUR":2}}')]
    )
    process_expense_batch(1, landed(4, 1, 2, "30", currency_code="GBP"))
    ledger = process_expense_batch(2, landed(5, 1, 4, "8", currency_code="USD"))

    base_amounts = collect_sorted_rows(
        ledger["ledger_items"], "transaction_id", "base_amount"
    )
    assert base_amounts == [(1, 20), (2, 60), (3, None), (4, 4)]
    assert collect_sorted_rows(
        ledger["monthly_totals"], "report_month", "expenses"
    ) == [("2025-01", 84)]
    assert collect_sorted_rows(ledger["open_items"], "transaction_id", "reason") == [
        (3, "unknown_currency")
    ]
    assert (count_rows_written(folder, "ledger_items", "02"), len(retry_calls)) == (
        2,
        1,
    )


def test_incoming_expense_shares_are_priced_without_shuffle(
    spark, tmp_path, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feed = [landed(n, 1, n, "10", "4", currency_code="USD") for n in range(20)]
    folder = write_tables(
        tmp_path,
        category_tree=CATEGORY_TREE,
        rate_docs=[RATE_DOCUMENT],
        expense_feed=feed,
    )
    original_price_items = bookkeeping.price_items

    def price_and_explain(*args):
        priced_df = original_price_items(*args)
        priced_df.explain()
        return priced_df

    monkeypatch.setattr(bookkeeping, "price_items", price_and_explain)
    bookkeeping.start_reporting(spark, folder, folder).awaitTermination()
    plan = capsys.readouterr().out
    assert "posexplode" in plan and "SortMergeJoin" not in plan
    assert "hashpartitioning(ledger_id" not in plan
    assert collect_sorted_rows(
        TableFolder(spark, folder)["monthly_totals"], "expenses"
    ) == [(140,)]


def test_reporting_deletes_stale_items_when_expense_changes(spark, tmp_path):
    existing_tables = booked(
        *(make_expense(1, n, 1, 2) for n in (None, 1, 2, 3, 4)),
        make_expense(1, 5, (9, None)),
    )
    existing_tables["ledger_items"] += [
        (1, 1, invalid_seq, 1, 50, 50) for invalid_seq in (None, -1, 7, 7)
    ]
    folder = write_tables(
        tmp_path,
        category_tree=CATEGORY_TREE,
        rate_docs=[RATE_DOCUMENT],
        **existing_tables,
    )

    def process_expense_batch(part, *expenses):
        write_landing_file(tmp_path, "expense_feed", part, expenses)
        bookkeeping.start_reporting(spark, folder, folder).awaitTermination()
        return TableFolder(spark, folder)

    ledger = process_expense_batch(
        0,
        *[landed(1, 1, 1, "10")] * 2,
        landed(2, 1, 2, "10", deleted_at="2025-01-11"),
        landed(3, 1, 3),
        landed(4, 1, 4, users=None),
        landed(5, 1, None, "10"),
        landed(6, 1, 6, "3", "4"),
    )
    items = collect_sorted_rows(
        ledger["ledger_items"], "transaction_id", "item_seq", "base_amount"
    )
    assert items == [(None, 0, None), (1, 0, 10), (5, 0, 9), (6, 0, 3), (6, 1, 4)]
    assert collect_sorted_rows(ledger["open_items"], "transaction_id", "reason") == [
        (None, "no_transaction")
    ]
    assert collect_sorted_rows(ledger["monthly_totals"], "expenses") == [(26,)]

    ledger = process_expense_batch(1, landed(7, 1, 6, "5"))
    assert collect_sorted_rows(
        ledger["ledger_items"].filter("transaction_id = 6"), "base_amount"
    ) == [(5,)]
    assert collect_sorted_rows(ledger["monthly_totals"], "expenses") == [(24,)]


def test_pending_payments_are_not_rewritten(spark, tmp_path):
    folder = write_tables(tmp_path, subcategories=SUBCATEGORIES)
    orphan_items_batch = booked(*(make_expense(1, n, 5) for n in range(100))) | {
        "ledger_transactions": []
    }
    incremental_batch = booked(make_expense(1, 7)) | {
        "ledger_items": [(1, 100, 0, 1, 5, 5)]
    }
    for part, tables in enumerate([orphan_items_batch, incremental_batch]):
        for name, rows in tables.items():
            write_landing_file(tmp_path, name, part, rows)
        monitors.start_monthly_totals(spark, folder, folder).awaitTermination()
    assert count_rows_written(folder, "waiting_payments") == 100 + 2
    assert TableFolder(spark, folder)["waiting_payments"].count() == 100


def test_stream_backs_off_then_fails_on_repeated_commit_conflicts(
    spark, tmp_path, monkeypatch
):
    def raise_commit_conflict(*_):
        raise FileExistsError("overtaken")

    retry_delays = []
    folder = write_tables(tmp_path, rate_docs=[RATE_DOCUMENT])
    monkeypatch.setattr(TableFolder, "publish", raise_commit_conflict)
    monkeypatch.setattr(batches, "sleep", retry_delays.append)
    with pytest.raises(StreamingQueryException, match="overtaken"):
        monitors.start_rates(spark, folder, folder).awaitTermination()
    assert (
        len(retry_delays) == batches.MAX_ATTEMPTS - 1
        and retry_delays[-1] > 10 * retry_delays[0]
    )


@pytest.mark.parametrize("is_streamed", [False, True])
def test_income_posting_avoids_orphan_item_id_and_is_reported_once(
    spark, tmp_path, is_streamed
):
    folder = write_tables(
        tmp_path,
        ledgers=[(1, True)],
        subcategories=SUBCATEGORIES,
        ledger_transactions=[],
        ledger_items=[(1, -1, 0, 1, 70, 70)],
        income_entries=[(1, 1, "2025-01-01", "Salary", "100", "1.1.2025", "One-time")],
    )
    report_before = collect_sorted_rows(
        income_then_report(spark, folder), "stored_income", "new_income", "income"
    )
    if is_streamed:
        bookkeeping.start_income(spark, folder, folder).awaitTermination()
    else:
        run_income(spark, folder, folder, RUN_TIME)
    items_df = TableFolder(spark, folder)["ledger_items"]
    check_rows("ledger_items", items_df)
    assert collect_sorted_rows(items_df, "transaction_id", "amount") == [
        (-2, 100),
        (-1, 70),
    ]
    report_after = collect_sorted_rows(
        income_then_report(spark, folder), "stored_income", "new_income", "income"
    )
    assert (report_before, report_after) == ([(0, 100, 100)], [(100, 0, 100)])
