"""Import job: load dumps of owners' standalone books into the shared tables."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.books import Books
from ledgerloom.operators.importing import (
    DUMP_KEY,
    merge_late_items,
    import_items,
    import_transactions,
    find_late_arriving_items,
)
from ledgerloom.operators.keyed import anti_join
from ledgerloom.session import materialize_as_table, run_concurrently
from ledgerloom.sources.catalog import TABLES
from ledgerloom.sources.owner_dumps import LAYOUT, read_dump
from ledgerloom.sources.table_folder import FACT_TABLES, ChangeSet, TableFolder


def run_import(
    spark: SparkSession, dump_folder: str, ledger_folder: str, line_end: str = "\n"
) -> TableFolder:
    """Atomically import dumped transactions, items, groups and users into the ledger.

    Stored rows take precedence: a dumped expense whose ID already exists is only recorded in
    `superseded_transactions`. That table, `imported_transactions` and `imported_items` are
    published with the books, so a rerun never duplicates a row or restores one that a sync has
    since deleted, and a corrected dump can simply be reimported. A corrected item is then merged
    into its transaction's items, unless a sync has changed that transaction in the meantime.

    Two tables hold the rows the latest run excluded: `quarantined_dump_rows` for malformed rows,
    and `set_aside_items` for orphan items with no transaction to be imported with.
    """
    ledger = TableFolder(spark, ledger_folder)
    readers = (
        partial(read_dump, spark, dump_folder, table, line_end) for table in LAYOUT
    )
    dumps = dict(zip(LAYOUT, run_concurrently(spark, readers), strict=True))

    def find_new_rows(dump_table: str, target_table: str) -> DataFrame:
        return anti_join(
            dumps[dump_table].rows,
            ledger.or_empty(target_table),
            TABLES[target_table].key,
        )

    new_transactions = find_new_rows("transactions", "imported_transactions")
    candidates = anti_join(
        new_transactions, ledger.or_empty("superseded_transactions"), DUMP_KEY
    )
    candidate_items = find_new_rows("items", "imported_items")
    dump_keys = (
        dumps[table].every_row.select(DUMP_KEY) for table in ("transactions", "items")
    )
    stored = Books(*map(ledger.or_empty, FACT_TABLES))
    mapped_transactions = materialize_as_table(
        import_transactions(candidates, reduce(DataFrame.union, dump_keys), stored)
    )
    transactions = mapped_transactions.filter("transaction_id IS NOT NULL")
    mapped_items = materialize_as_table(import_items(candidate_items, transactions))
    items = mapped_items.filter("transaction_id IS NOT NULL")
    orphan_items = mapped_items.filter("transaction_id IS NULL").drop(
        "transaction_id", "item_seq"
    )
    new_rows = {
        "ledger_transactions": transactions,
        "imported_transactions": transactions,
        "superseded_transactions": mapped_transactions.filter("transaction_id IS NULL"),
        "ledger_items": items,
        "imported_items": items,
        "ledger_groups": find_new_rows("groups", "ledger_groups"),
        "ledger_users": find_new_rows("users", "ledger_users"),
    }
    error_tables = {
        "quarantined_dump_rows": reduce(
            DataFrame.union, (d.quarantined for d in dumps.values())
        ),
        "set_aside_items": orphan_items,
    }
    appends = {
        name: df.select(TABLES[name].schema.names) for name, df in new_rows.items()
    }
    changes = ChangeSet(append=appends, replace=error_tables)
    if "imported_transactions" in ledger:
        changes = _with_late_items(changes, ledger)
    return ledger.publish(changes)


def _with_late_items(changes: ChangeSet, ledger: TableFolder) -> ChangeSet:
    """Add the orphan items whose transactions were imported by an earlier run to the change set."""
    imported = Books(ledger["imported_transactions"], ledger.or_empty("imported_items"))
    stored = Books(*map(ledger.or_empty, FACT_TABLES))
    orphan_items = changes.replace["set_aside_items"]
    late_items = materialize_as_table(
        find_late_arriving_items(orphan_items, imported, stored)
    )
    if late_items.isEmpty():
        return changes

    def union_with_appends(name: str, df: DataFrame) -> DataFrame:
        return changes.append[name].union(df.select(TABLES[name].schema.names))

    # Merging late items may renumber stored ones, so `ledger_items` needs an upsert, not an append.
    appends = {
        name: df for name, df in changes.append.items() if name != "ledger_items"
    }
    return replace(changes, append=appends) | ChangeSet(
        append={"imported_items": union_with_appends("imported_items", late_items)},
        upsert={
            "ledger_items": union_with_appends(
                "ledger_items", merge_late_items(late_items, imported, stored)
            )
        },
        replace={
            "set_aside_items": anti_join(
                orphan_items, late_items, TABLES["imported_items"].key
            )
        },
    )
