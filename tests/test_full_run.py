"""Test that interrupting, resuming and rerunning the six jobs never creates duplicate postings."""

from datetime import timedelta

import pytest

from ledgerloom.operators.conversion import join_items_with_base_amounts
from ledgerloom.plans import full_run
from ledgerloom.plans.loading import copy_ledger
from ledgerloom.plans.onboarding import run_onboarding
from ledgerloom.plans.refresh import run_refresh, update_monthly_totals
from ledgerloom.plans.report import get_report_folder
from ledgerloom.plans.sync import run_sync
from ledgerloom.queries.defaults import AS_OF, RUN_TIME, create_working_copy
from ledgerloom.queries.income_sql import INGEST_INCOME
from ledgerloom.queries.report import run_all_jobs
from ledgerloom.sources.catalog import LEDGER_TABLES
from ledgerloom.sources.table_folder import ChangeSet, TableFolder
from ledgerloom.sources.validation import check_rows
from tests.support import connect, collect_sorted_rows

SYNCED_TABLES = [
    "ledger_transactions",
    "ledger_items",
    "ledger_groups",
    "ledger_users",
    "categories",
    "subcategories",
]


def collect_tables(spark, folder, table_names=(*SYNCED_TABLES, "posted_income")):
    tables = TableFolder(spark, folder)
    return {name: collect_sorted_rows(tables[name]) for name in table_names}


@pytest.fixture(scope="module")
def resumed(spark, odd_folder, tmp_path_factory):
    """Interrupt a run after conversion, resume it, and return its folders and resumed stages."""

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    ledger_folder = create_working_copy(spark, odd_folder).path
    output_folder = str(tmp_path_factory.mktemp("output"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "run_reconciliation", raise_interrupted)
        full_run.run_all(spark, odd_folder, ledger_folder, output_folder, RUN_TIME)
    stages = full_run.run_all(spark, odd_folder, ledger_folder, output_folder, RUN_TIME)
    return ledger_folder, output_folder, stages


def test_resumed_run_matches_uninterrupted_run(spark, odd_folder, resumed):
    ledger_folder, output_folder, stages = resumed
    assert stages == ["reconciliation", "forecast", "report"]
    summary_df = full_run.build_run_summary(spark, ledger_folder, output_folder, AS_OF)
    assert collect_sorted_rows(summary_df) == collect_sorted_rows(
        run_all_jobs(spark, odd_folder)
    )
    assert (
        full_run.run_all(spark, odd_folder, ledger_folder, output_folder, RUN_TIME)
        == []
    )


def test_run_writes_valid_tables_and_posts_or_rejects_every_income_entry(
    spark, odd_folder, resumed
):
    ledger = TableFolder(spark, resumed[0])
    for name in LEDGER_TABLES:
        check_rows(name, ledger.or_empty(name))

    valid_count = len(connect(odd_folder).sql(INGEST_INCOME).fetchall())
    entry_count = ledger["income_entries"].distinct().count()
    assert ledger["rejected_income"].count() == entry_count - valid_count
    posted_df = (
        ledger["posted_income"]
        .join(ledger["ledger_items"], ["ledger_id", "transaction_id", "amount"])
        .join(
            ledger["ledger_transactions"],
            ["ledger_id", "transaction_id", "subcategory_id"],
        )
        .join(ledger["subcategories"], "subcategory_id")
        .filter("base_amount = amount AND user_id = ledger_id AND group_id IS NULL")
        .filter("currency = 'EUR' AND origin = 'manual'")
    )
    assert posted_df.count() == valid_count
    assert (100, "Income") in collect_sorted_rows(ledger["categories"])


def test_rerun_on_same_inputs_is_idempotent(spark, odd_folder, resumed, tmp_path):
    original_folder, output_folder, _ = resumed
    rerun_folder = TableFolder(spark, original_folder).fork(str(tmp_path)).path
    statement_rows = collect_sorted_rows(
        TableFolder(spark, get_report_folder(output_folder, AS_OF))["statement"]
    )

    stages = full_run.run_all(
        spark, odd_folder, rerun_folder, output_folder, RUN_TIME + timedelta(hours=1)
    )

    assert len(stages) == 6
    assert collect_tables(spark, rerun_folder) == collect_tables(spark, original_folder)
    assert set(
        collect_sorted_rows(TableFolder(spark, rerun_folder)["reconciliation"], "gap")
    ) == {(0,)}
    assert (
        collect_sorted_rows(
            TableFolder(spark, get_report_folder(output_folder, AS_OF))["statement"]
        )
        == statement_rows
    )


def test_bucketed_tables_give_same_results_and_join_without_shuffle(
    spark, odd_folder, resumed, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ledger_folder = copy_ledger(
        spark, odd_folder, f"{tmp_path}/Ada's books", buckets=3
    ).path
    full_run.run_all(spark, odd_folder, ledger_folder, str(tmp_path), RUN_TIME)

    assert collect_tables(spark, ledger_folder) == collect_tables(spark, resumed[0])
    assert collect_sorted_rows(
        full_run.build_run_summary(spark, ledger_folder, str(tmp_path), AS_OF)
    ) == collect_sorted_rows(full_run.build_run_summary(spark, *resumed[:2], AS_OF))
    join_items_with_base_amounts(TableFolder(spark, ledger_folder).books()).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert spark.catalog.listTables() == []


def test_initial_sync_creates_all_tables(spark, odd_folder, tmp_path):
    ledger = run_sync(spark, odd_folder, str(tmp_path))
    assert all(collect_tables(spark, ledger.path, SYNCED_TABLES).values())
    undated_rows = collect_sorted_rows(
        ledger["undated_expenses"], "feed_pos", "deleted_at"
    )
    assert undated_rows and len(set(undated_rows)) == len(undated_rows)
    assert {deleted_at for _, deleted_at in undated_rows} == {None}
    key_columns = ["ledger_id", "transaction_id", "item_seq"]
    null_amount_df = ledger["ledger_items"].filter("amount IS NULL")
    assert collect_sorted_rows(
        ledger["unreadable_shares"], *key_columns
    ) == collect_sorted_rows(null_amount_df, *key_columns)


def test_refresh_after_onboarding_is_noop(spark, odd_folder, tmp_path):
    table_names = [
        "ledger_transactions",
        "ledger_items",
        "subcategories",
        "monthly_totals",
    ]
    folder = run_onboarding(spark, odd_folder, odd_folder, str(tmp_path)).path
    onboarded_tables = collect_tables(spark, folder, table_names)
    assert run_refresh(spark, odd_folder, odd_folder, folder)[
        "monthly_changes"
    ].isEmpty()
    assert collect_tables(spark, folder, table_names) == onboarded_tables
    with pytest.raises(FileExistsError):
        run_onboarding(spark, odd_folder, odd_folder, folder)


def test_monthly_totals_update_removes_empty_months(spark, odd_folder):
    ledger = update_monthly_totals(spark, create_working_copy(spark, odd_folder).path)
    original_totals = collect_sorted_rows(ledger["monthly_totals"])
    remaining_items_df = ledger["ledger_items"].filter("ledger_id <> 1")
    ledger.publish(ChangeSet(replace={"ledger_items": remaining_items_df}))

    updated_ledger = update_monthly_totals(spark, ledger.path)

    assert collect_sorted_rows(updated_ledger["monthly_totals"]) == [
        row for row in original_totals if row[0] != 1
    ]
    assert set(
        collect_sorted_rows(updated_ledger["monthly_changes"], "ledger_id", "change")
    ) == {(1, "remove")}
