"""Tests for importing ledger CSV dumps. The dumps and their data quality issues are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from ledgerloom.plans.importing import run_import
from ledgerloom.plans.sync import run_sync
from ledgerloom.sources import owner_dumps
from ledgerloom.sources.owner_dumps import LAYOUT, read_dump
from ledgerloom.sources.snapshots import Snapshot
from ledgerloom.sources.table_folder import ChangeSet, TableFolder
from tests.support import (
    SUBCATEGORIES,
    booked,
    make_expense,
    landed,
    count_scanned_rows,
    collect_sorted_rows,
    write_tables,
)

TABLES = ("ledger_transactions", "ledger_items", "ledger_groups", "ledger_users")

DUMPS = {
    "transactions": [
        '1,10,05.01.2025,7,11," two\r\nlines, ""quoted"" ",EUR,never,2025-01-05T10:00:00Z',
        '1,11,6.1.2025,,101,"",EUR,Monthly,2025-01-06 08:30:00.25',
        "1,12,07.01.2025,,99,,EUR,,07.01.2025",
        "1,12,07.01.2025,,99,,EUR,,07.01.2025",
        "1,13,31.02.2025,,102,impossible day,EUR,One-time,",
        "1,x4,08.01.2025,,11,unreadable id,EUR,never,",
        "1,15,08.01.2025,,11,too short",
        "1,16,08.01.2025,,11,one version,EUR,never,",
        "1,16,08.01.2025,,11,another version,EUR,never,",
        "1,20,09.01.2025,,11,synced meanwhile,EUR,never,",
        "2,5,10.01.2025,,106,,EUR,One-time,",
        "2,6,10.01.2025,,,no subcategory,EUR,never,",
    ],
    "items": [
        "1,9,10,2,0.0,",
        "1,3,10,1,12.5,12.5",
        "1,4,11,1,1e3,1000",
        "1,5,12,1,2.675,2.675",
        "1,6,13,1,50,50",
        '1,7,10,3,"12,50",',
        "1,8,20,1,1,1",
        "2,1,-7,2,3,3",
    ],
    "groups": ["1,7,Flat", "1,8,Renamed", ",9,No ledger"],
    "users": ["1,2, Ann ", '1,3,""'],
}


def write_dumps(folder, dumps, line_end="\n"):
    for table, lines in dumps.items():
        (folder / table).mkdir(parents=True)
        header = ",".join(field.header for field in LAYOUT[table])
        for part in range(2):
            content = line_end.join([header, *lines[part::2], ""])
            (folder / table / f"{part}.csv").write_bytes(content.encode())
    return str(folder)


def write_existing_ledger(folder):
    ledger_tables = booked(
        make_expense(1, 20, "9"),
        make_expense(1, -3, "4", subcategory_id=101, origin="manual"),
    )
    reference_tables = {
        "ledgers": [(1, True), (2, False)],
        "subcategories": SUBCATEGORIES,
    }
    return write_tables(
        folder,
        **ledger_tables,
        **reference_tables,
        ledger_groups=[(1, 8, "Trip")],
        ledger_users=[],
    )


def collect_tables(ledger):
    return {name: collect_sorted_rows(ledger[name]) for name in TABLES}


@pytest.fixture(scope="module")
def dump_folder(tmp_path_factory):
    return write_dumps(tmp_path_factory.mktemp("dumps"), DUMPS)


@pytest.fixture(scope="module")
def imported(spark, dump_folder, tmp_path_factory):
    return run_import(
        spark, dump_folder, write_existing_ledger(tmp_path_factory.mktemp("ledger"))
    )


def test_local_posting_ids_are_remapped_below_all_dump_and_existing_ids(imported):
    remapped_df = imported["imported_transactions"].join(
        imported["ledger_transactions"], ["ledger_id", "transaction_id"]
    )

    def to_epoch_seconds(*datetime_parts):
        return datetime(*datetime_parts, tzinfo=UTC).timestamp()

    columns = "old_id", "transaction_id", "origin", "description", "repeat_interval"
    assert collect_sorted_rows(
        remapped_df, *columns, col("updated_at").cast("double")
    ) == [
        (5, -8, "adjustment", None, "One-time", None),
        (6, 6, "feed", "no subcategory", "never", None),
        (
            10,
            10,
            "feed",
            ' two\r\nlines, "quoted" ',
            "never",
            to_epoch_seconds(2025, 1, 5, 10),
        ),
        (
            11,
            -4,
            "manual",
            "",
            "Monthly",
            to_epoch_seconds(2025, 1, 6, 8, 30, 0, 250_000),
        ),
        (12, -5, "adjustment", None, "One-time", to_epoch_seconds(2025, 1, 7)),
    ]


def test_items_use_remapped_transaction_ids_and_existing_rows_are_preserved(imported):
    assert collect_sorted_rows(
        imported["ledger_items"], "transaction_id", "item_seq", "amount"
    ) == [
        (-5, 0, Decimal("2.68")),
        (-4, 0, 1000),
        (-3, 0, 4),
        (10, 0, Decimal("12.5")),
        (10, 1, 0),
        (20, 0, 9),
    ]
    assert collect_sorted_rows(imported["ledger_groups"]) == [
        (1, 7, "Flat"),
        (1, 8, "Trip"),
    ]
    assert collect_sorted_rows(imported["ledger_users"]) == [
        (1, 2, " Ann "),
        (1, 3, ""),
    ]


def test_quarantined_and_skipped_rows_are_reported(imported):
    assert collect_sorted_rows(
        imported["quarantined_dump_rows"], "dump_table", "reason"
    ) == [
        ("groups", "bad_ledger_id"),
        ("items", "bad_amount"),
        ("transactions", "bad_date"),
        ("transactions", "bad_transactionID"),
        ("transactions", "conflict"),
        ("transactions", "conflict"),
        ("transactions", "malformed"),
    ]
    assert collect_sorted_rows(imported["superseded_transactions"], "old_id") == [(20,)]
    assert collect_sorted_rows(imported["set_aside_items"], "old_id") == [
        (-7,),
        (13,),
        (20,),
    ]


def test_sync_preserves_local_postings_and_reimport_adds_only_missing_rows(
    spark, imported, tmp_path
):
    folder = imported.fork(str(tmp_path / "ledger")).path
    empty_feeds = dict.fromkeys(("group_feed", "friend_feed", "category_tree"), [])
    feed_rows = [landed(1, 1, 11, "7")]
    feed_folder = write_tables(
        tmp_path / "feeds", expense_feed=feed_rows, ledgers=[(1, True)], **empty_feeds
    )
    run_sync(spark, feed_folder, folder)

    corrected_lines = [line.replace("31.02", "28.02") for line in DUMPS["transactions"]]
    dump_path = write_dumps(
        tmp_path / "dumps", DUMPS | {"transactions": corrected_lines}, line_end="\r\n"
    )
    ledger = run_import(spark, dump_path, folder, line_end="\r\n")
    assert collect_sorted_rows(ledger["ledger_items"], "transaction_id", "amount") == [
        (-6, 50),
        (-5, Decimal("2.68")),
        (-4, 1000),
        (-3, 4),
        (11, 7),
    ]


def test_corrected_item_is_backfilled_unless_sync_changed_its_transaction(
    spark, tmp_path
):
    def write_dump_with_amount(folder_name, amount):
        """Write five transactions whose first item has this amount. The last is manual income."""
        updated_at = "2025-01-05T10:00:00Z"
        transaction_lines = [
            f"1,{n},05.01.2025,,11,shared,EUR,never,{updated_at}" for n in range(1, 5)
        ]
        tables = {
            "transactions": [
                *transaction_lines,
                "1,5,05.01.2025,,101,typed,EUR,One-time,",
            ],
            "items": [
                *(f"1,{10 * n},{n},1,{amount}," for n in range(1, 6)),
                *(f"1,{10 * n + 1},{n},2,2," for n in range(1, 5)),
            ],
        }
        return write_dumps(tmp_path / folder_name, DUMPS | tables)

    folder = write_existing_ledger(tmp_path / "ledger")
    ledger = run_import(spark, write_dump_with_amount("broken", '"1,50"'), folder)
    # Simulate a sync that deletes expense 2, updates expense 3 and supplies all items of expense 4.
    transactions_df, items_df = ledger.books()
    transaction_updates_df = transactions_df.filter(
        "transaction_id IN (2, 3)"
    ).withColumns(
        {
            "removed": col("transaction_id") == 2,
            "updated_at": timestamp_seconds(lit(2e9)),
        }
    )
    item_updates_df = items_df.filter("transaction_id IN (2, 4)").withColumns(
        {
            "removed": expr("transaction_id = 2"),
            "item_seq": expr("int(transaction_id = 4)"),
        }
    )
    ledger.publish(
        ChangeSet(
            upsert={
                "ledger_transactions": transaction_updates_df,
                "ledger_items": item_updates_df,
            }
        )
    )

    corrected_dump_path = write_dump_with_amount("repaired", "1.50")
    for _ in range(2):
        ledger = run_import(spark, corrected_dump_path, folder)
        assert collect_sorted_rows(
            ledger["ledger_items"], "transaction_id", "item_seq", "amount"
        ) == [
            (-4, 0, Decimal("1.5")),
            (-3, 0, 4),
            (1, 0, Decimal("1.5")),
            (1, 1, 2),
            (3, 0, 2),
            (4, 0, 2),
            (4, 1, 2),
            (20, 0, 9),
        ]
        assert collect_sorted_rows(ledger["set_aside_items"], "old_id") == [
            (2,),
            (3,),
            (4,),
        ]


def test_import_is_atomic_and_idempotent(
    spark, imported, dump_folder, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    folder = write_existing_ledger(tmp_path)
    original_tables = collect_tables(TableFolder(spark, folder))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "commit", raise_interrupted)
        run_import(spark, dump_folder, folder)
    assert collect_tables(TableFolder(spark, folder)) == original_tables
    for _ in range(2):
        assert collect_tables(run_import(spark, dump_folder, folder)) == collect_tables(
            imported
        )


@pytest.mark.parametrize(("broadcast_limit", "copies"), [("10m", 1), ("-1", 2)])
def test_conflict_detection_compares_only_rows_with_duplicate_keys(
    spark, tmp_path, monkeypatch, configure, broadcast_limit, copies
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    lines = [*(f"1,{n},Name" for n in range(500)), "1,1,Name", "1,0,Other name"]
    materialized_dfs = []
    original_materialize = owner_dumps.materialize_as_table

    def materialize_and_record(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(owner_dumps, "materialize_as_table", materialize_and_record)
    dump = read_dump(spark, write_dumps(tmp_path, {"users": lines}), "users")
    assert collect_sorted_rows(dump.rows) == [(1, n, "Name") for n in range(1, 500)]
    assert collect_sorted_rows(dump.quarantined, "file_name", "reason") == [
        ("0.csv", "conflict"),
        ("1.csv", "conflict"),
    ]
    assert sum(df.count() for df in materialized_dfs) <= copies * len(lines) + 6


def test_reporting_skipped_items_needs_no_extra_join(
    spark, dump_folder, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(TableFolder, "publish", lambda _, changes: changes)
    skipped_items_df = run_import(spark, dump_folder, str(tmp_path)).replace[
        "set_aside_items"
    ]
    skipped_items_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert collect_sorted_rows(skipped_items_df) == [
        (1, 13, 6, 1, 50, 50),
        (2, -7, 1, 2, 3, 3),
    ]


def test_reporting_skipped_rows_avoids_full_rescan(spark, tmp_path, monkeypatch):
    row_count = 60_000
    transaction_lines = [
        f"1,{n},05.01.2025,,11,,EUR,never," for n in range(row_count) if n % 5000
    ]
    item_lines = [f"1,{n},{n},1,1," for n in range(row_count)]
    dump_path = write_dumps(
        tmp_path / "dumps",
        DUMPS | {"transactions": transaction_lines, "items": item_lines},
    )
    monkeypatch.setattr(TableFolder, "publish", lambda _, changes: changes)
    changes = run_import(spark, dump_path, str(tmp_path / "ledger"))
    skipped_items_df = changes.replace["set_aside_items"]
    assert count_scanned_rows(skipped_items_df) < row_count / 2
    assert collect_sorted_rows(skipped_items_df, "old_id") == [
        (n,) for n in range(0, row_count, 5000)
    ]
    assert count_scanned_rows(changes.append["superseded_transactions"]) == 0


def test_id_collision_check_includes_orphan_items_and_ignores_null_keys(
    spark, tmp_path
):
    ledger_folder = write_tables(
        tmp_path / "ledger",
        ledger_transactions=[(None, 1), (1, None), (1, 2), (1, 2)],
        ledger_items=[(1, 2, 0), (1, 3, 0), (1, 3, 1), (2, 4, 0)],
    )
    tables = {
        "transactions": [f"1,{n},05.01.2025,,11,,EUR,never," for n in range(1, 5)],
        "items": [f"1,{n},{n},1,1," for n in range(1, 5)],
        "groups": [],
        "users": [],
    }
    ledger = run_import(spark, write_dumps(tmp_path / "dumps", tables), ledger_folder)
    assert collect_sorted_rows(
        ledger["imported_transactions"], "old_id", "transaction_id"
    ) == [(1, 1), (4, 4)]
    assert collect_sorted_rows(ledger["superseded_transactions"]) == [(1, 2), (1, 3)]
    assert collect_sorted_rows(ledger["set_aside_items"], "old_id") == [(2,), (3,)]
    assert ledger["quarantined_dump_rows"].isEmpty()


def test_read_dump_parses_fields_once_and_skips_join_without_duplicates(
    spark, tmp_path, monkeypatch, capsys
):
    original_materialize = owner_dumps.materialize_as_table

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(owner_dumps, "materialize_as_table", explain_and_materialize)
    dump = read_dump(
        spark, write_dumps(tmp_path, {"users": ["1,2,Ann", "1,x,", "1,3,"]}), "users"
    )
    dump.rows.explain()
    query_plans = capsys.readouterr().out
    assert query_plans.count("RLIKE(userID") == 1 and "Join" not in query_plans
    assert collect_sorted_rows(dump.rows) == [(1, 2, "Ann"), (1, 3, None)]
    assert collect_sorted_rows(dump.quarantined, "reason", "record") == [
        ("bad_userID", '{"ledger_id":"1","userID":"x"}')
    ]


def test_read_dump_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "users").mkdir()
    (tmp_path / "users" / "swapped.csv").write_text("userID,ledger_id,name\n2,1,Ann\n")
    with pytest.raises(Exception, match="header"):
        read_dump(spark, str(tmp_path), "users")
