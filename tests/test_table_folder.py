"""Tests that TableFolder snapshots are published atomically and preserve existing data."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from ledgerloom.operators.keyed import REMOVED
from ledgerloom.plans.loading import copy_ledger, write_ledger
from ledgerloom.sources import table_folder
from ledgerloom.sources.table_folder import ChangeSet, TableFolder
from ledgerloom.sources.validation import InvalidTableError
from tests.support import create_df, collect_sorted_rows, write_tables


@pytest.fixture
def folder(spark, tmp_path):
    tables = {"ledger_groups": [(1, 1, "Flat")], "ledger_users": [(1, 2, "Ben")]}
    return TableFolder(spark, write_tables(tmp_path / "a ledger", **tables))


def groups(spark, *rows):
    return {"ledger_groups": create_df(spark, "ledger_groups", rows)}


def reopen_folder(folder):
    return TableFolder(folder.spark, folder.path)


def test_publish_preserves_unchanged_tables(spark, folder):
    folder.publish(ChangeSet(replace=groups(spark, (1, 2, "Trip"))), {"step": "first"})
    folder.publish(ChangeSet(append=groups(spark, (1, 3, None))))
    current = reopen_folder(folder)
    assert collect_sorted_rows(current["ledger_groups"]) == [
        (1, 2, "Trip"),
        (1, 3, None),
    ]
    assert collect_sorted_rows(current["ledger_users"]) == [(1, 2, "Ben")]
    assert (current.version, current.mark("step"), current.mark("other")) == (
        2,
        "first",
        None,
    )


def test_failed_write_publishes_no_tables(spark, folder):
    failing_df = folder["ledger_users"].withColumn(
        "user_name", raise_error("lost").cast("string")
    )
    changes = ChangeSet(
        replace=groups(spark, (9, 9, "New")) | {"ledger_users": failing_df}
    )
    with pytest.raises(PySparkException, match="lost"):
        folder.publish(changes, {"step": "done"})
    current = reopen_folder(folder)
    assert collect_sorted_rows(current["ledger_groups"]) == [(1, 1, "Flat")]
    assert current.mark("step") is None


def test_stale_reader_keeps_its_snapshot_and_cannot_publish(spark, folder):
    reopen_folder(folder).publish(ChangeSet(replace=groups(spark, (2, 2, "Winner"))))
    assert collect_sorted_rows(folder["ledger_groups"]) == [(1, 1, "Flat")]
    with pytest.raises(FileExistsError):
        folder.publish(ChangeSet(replace=groups(spark, (3, 3, "Loser"))))
    assert collect_sorted_rows(reopen_folder(folder)["ledger_groups"]) == [
        (2, 2, "Winner")
    ]


@pytest.mark.parametrize("max_folders", [32, 2, 1])
def test_upserts_and_appends_apply_in_order(spark, folder, monkeypatch, max_folders):
    monkeypatch.setattr(table_folder, "MAX_ADDED_FOLDERS", max_folders)
    tombstones_df = create_df(spark, "ledger_groups", [(1, 1), (1, 2)]).withColumn(
        REMOVED, lit(True)
    )
    folder.publish(ChangeSet(append=groups(spark, (1, 2, "Trip"))))
    folder.publish(ChangeSet(append=groups(spark, (1, 3, "Club"))))
    folder.publish(ChangeSet(upsert=groups(spark, (1, 3, "Choir"), (1, 4, "Work"))))
    folder.publish(ChangeSet(upsert={"ledger_groups": tombstones_df}))
    folder.publish(ChangeSet(append=groups(spark, (1, 1, "Back"))))
    assert collect_sorted_rows(folder["ledger_groups"]) == [
        (1, 1, "Back"),
        (1, 3, "Choir"),
        (1, 4, "Work"),
    ]
    keys_df = create_df(spark, "ledger_groups", [(1, 2), (1, 3), (7, 7)])
    assert collect_sorted_rows(folder.lookup("ledger_groups", keys_df)) == [
        (1, 3, "Choir")
    ]
    assert collect_sorted_rows(folder.lookup("ledger_groups", keys_df.limit(0))) == []
    added_dirs = {
        Path(path).parent
        for path in folder["ledger_groups"].inputFiles()
        if "/data/" in path
    }
    assert len(added_dirs) <= 2 * max_folders


def test_upsert_matches_null_keys(spark, folder):
    for amount_owed in (1, 2):
        debts_df = create_df(spark, "friend_debts", [(1, None, amount_owed)])
        folder.publish(ChangeSet(upsert={"friend_debts": debts_df}))
    assert collect_sorted_rows(folder["friend_debts"], "currency", "owes") == [
        (None, 2)
    ]


def test_fork_does_not_modify_source(spark, folder, tmp_path):
    folder.publish(ChangeSet(append=groups(spark, (1, 2, "Trip"))))
    files_before = sorted(Path(tmp_path, "a ledger").rglob("*"))
    fork = folder.fork(str(tmp_path / "fork")).publish(
        ChangeSet(append=groups(spark, (1, 3, "Own")))
    )
    assert collect_sorted_rows(reopen_folder(fork)["ledger_groups"], "group_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(reopen_folder(fork)["ledger_users"]) == [(1, 2, "Ben")]
    assert sorted(Path(tmp_path, "a ledger").rglob("*")) == files_before


def test_superseded_folders_are_listed_as_unused_but_not_deleted(spark, folder):
    superseded_df = folder.publish(ChangeSet(replace=groups(spark, (1, 2, "Old"))))[
        "ledger_groups"
    ]
    folder.publish(ChangeSet(replace=groups(spark, (1, 2, "New"))))
    (unused_path,) = folder.unused_folders()
    assert (
        collect_sorted_rows(spark.read.parquet(unused_path))
        == collect_sorted_rows(superseded_df)
        == [(1, 2, "Old")]
    )


def test_copied_folder_reads_from_new_location(spark, folder, tmp_path):
    folder.publish(ChangeSet(append=groups(spark, (1, 2, "Trip"))))
    copy = TableFolder(
        spark, str(shutil.copytree(tmp_path / "a ledger", tmp_path / "copy"))
    )
    assert all("/copy/" in path for path in copy["ledger_groups"].inputFiles())
    assert copy["ledger_groups"].count() == 2


def test_export_preserves_nulls_whitespace_and_special_characters(spark, folder):
    rows = list(
        enumerate([None, "", " padded ", 'a "quote", a comma', "two\nlines", "back\\"])
    )
    folder.publish(
        ChangeSet(export={"lines": create_df(spark, "number int, text string", rows)})
    )
    assert collect_sorted_rows(folder["lines"]) == rows


def test_missing_table_raises_unless_read_with_or_empty(folder):
    assert "categories" not in folder
    assert collect_sorted_rows(folder.or_empty("categories")) == []
    with pytest.raises(KeyError, match="categories"):
        folder["categories"]


def test_rejects_multiple_write_modes_for_one_table(spark, folder):
    with pytest.raises(ValueError, match="one way"):
        folder.publish(ChangeSet(replace=groups(spark), append=groups(spark)))


@pytest.mark.parametrize(
    "columns, rows",
    [
        ("ledger_groups", [(1, 1, "Flat"), (1, 1, "Twice")]),
        ("ledger_groups", [(1, None, "No id")]),
        ("ledger_id bigint, group_id string, group_name string", [(1, "1", "Text id")]),
        ("ledger_id bigint, group_id bigint", [(1, 1)]),
    ],
)
def test_write_ledger_rejects_schema_and_key_violations(spark, folder, columns, rows):
    with pytest.raises(InvalidTableError):
        write_ledger(
            spark, {"ledger_groups": create_df(spark, columns, rows)}, folder.path
        )
    assert reopen_folder(folder).version == 0


def test_copy_ledger_rejects_missing_column_instead_of_filling_nulls(
    spark, folder, tmp_path
):
    folder["ledger_users"].drop("user_name").write.parquet(
        f"{tmp_path}/old/ledger_users.parquet"
    )
    with pytest.raises(InvalidTableError, match="user_name"):
        copy_ledger(spark, f"{tmp_path}/old", f"{tmp_path}/new")
