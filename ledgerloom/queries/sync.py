"""Queries for the raw feeds and the results of syncing them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgerloom.functions.money import zero_if_null
from ledgerloom.operators import audit, directories, feed, sync
from ledgerloom.operators.books import TRANSACTION_KEY
from ledgerloom.plans.loading import copy_ledger
from ledgerloom.plans.sync import find_new_category_rows, run_sync
from ledgerloom.queries.defaults import create_working_copy
from ledgerloom.session import materialize, new_scratch_path
from ledgerloom.sources.table_folder import ChangeSet, TableFolder


def sync_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sync job and return the resulting transactions with their item counts."""
    transactions, items = run_sync(
        spark, folder, create_working_copy(spark, folder).path
    ).books()
    item_counts = items.groupBy(*TRANSACTION_KEY).agg(count("*").alias("item_count"))
    joined = transactions.drop("updated_at").join(item_counts, TRANSACTION_KEY, "left")
    return joined.withColumn("item_count", zero_if_null("item_count"))


def replace_synced_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the item table from the feed's shares, without syncing transactions."""
    tables = create_working_copy(spark, folder)
    live_expenses = materialize(sync.get_latest_live_expenses(tables["expense_feed"]))
    retained_transactions = _get_retained_transactions(tables, live_expenses)
    results = {
        "ledger_items": sync.replace_items(
            tables["ledger_items"], live_expenses, retained_transactions
        ),
        "unreadable_shares": sync.unreadable_shares(
            sync.filter_dated_expenses(live_expenses)
        ),
    }
    return tables.publish(ChangeSet(replace=results))["ledger_items"]


def sync_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Preview whether a sync would insert, update, delete or keep each transaction."""
    tables = TableFolder(spark, folder)
    return sync.build_change_log(
        tables.books(), tables["expense_feed"], tables["ledgers"]
    )


def incoming_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Convert live feed expenses with valid dates to deduplicated, categorized transactions."""
    tables = TableFolder(spark, folder)
    expenses = sync.filter_dated_expenses(
        sync.get_latest_live_expenses(tables["expense_feed"])
    )
    return sync.expenses_to_transactions(expenses, tables["category_tree"])


def deleted_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored transactions that a sync would delete, with all columns for archiving."""
    tables = TableFolder(spark, folder)
    live_expenses = feed.normalize_expenses(
        feed.filter_live_expenses(tables["expense_feed"])
    )
    return sync.find_deleted_transactions(
        _get_retained_transactions(tables, live_expenses)
    )


def merge_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Append new groups from the feed and return the group table with an `is_new` flag."""
    tables = create_working_copy(spark, folder)
    new_groups = directories.find_new_groups(
        tables["ledger_groups"], tables["group_feed"]
    )
    return _append_and_flag(tables, "ledger_groups", new_groups)


def merge_users(spark: SparkSession, folder: str) -> DataFrame:
    """Append new friends from the feed and return the user table with an `is_new` flag."""
    tables = create_working_copy(spark, folder)
    new_users = directories.find_new_users(
        tables["ledger_users"], tables["friend_feed"]
    )
    return _append_and_flag(tables, "ledger_users", new_users)


def _append_and_flag(tables: TableFolder, name: str, new_rows: DataFrame) -> DataFrame:
    existing_rows = tables[name]
    new_rows = materialize(new_rows)
    tables.publish(ChangeSet(append={name: new_rows}))
    return existing_rows.withColumn("is_new", lit(False)).union(
        new_rows.withColumn("is_new", lit(True))
    )


def merge_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Append new tree and reserved rows to both category tables; return each node's source."""
    tables = create_working_copy(spark, folder)
    tiers = [
        ("category", "categories", directories.new_reserved_categories),
        ("subcategory", "subcategories", directories.new_reserved_subcategories),
    ]
    tree_rows_by_table = find_new_category_rows(tables, tables)
    appends, node_dfs = {}, []
    for tier, name, find_new_reserved in tiers:
        existing_rows = tables.or_empty(name)
        tree_rows = materialize(tree_rows_by_table[name])
        reserved_rows = find_new_reserved(existing_rows.union(tree_rows))
        appends[name] = tree_rows.union(reserved_rows)
        rows_by_source = {
            "stored": existing_rows,
            "tree": tree_rows,
            "reserved": reserved_rows,
        }
        node_dfs += [
            _to_category_nodes(rows, tier, source)
            for source, rows in rows_by_source.items()
        ]
    tables.publish(ChangeSet(append=appends))
    return reduce(DataFrame.union, node_dfs)


def _to_category_nodes(rows: DataFrame, tier: str, source: str) -> DataFrame:
    parent_id = (
        col("category_id") if tier == "subcategory" else lit(None).cast("bigint")
    )
    return rows.select(
        lit(tier).alias("tier"),
        col(f"{tier}_id").alias("node_id"),
        col(tier).alias("node_name"),
        parent_id.alias("parent_id"),
        lit(source).alias("taken_from"),
    )


def feed_page(
    spark: SparkSession, folder: str, limit: int = 50, offset: int = 0
) -> DataFrame:
    """Return one page of each ledger's expense feed, in arrival order."""
    return feed.paginate_feed(TableFolder(spark, folder)["expense_feed"], limit, offset)


def expense_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each expense's version history, which a sync overwrites, with validity intervals."""
    tables = create_working_copy(spark, folder)
    history = feed.build_version_history(tables["expense_feed"])
    return tables.publish(ChangeSet(replace={"expense_versions": history}))[
        "expense_versions"
    ]


def publish_ledger_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stored tables, write a new snapshot and compute control totals from it."""
    snapshot = copy_ledger(spark, folder, new_scratch_path(spark))
    return audit.compute_control_totals(
        snapshot.books(), snapshot["ledger_groups"], snapshot["ledger_users"]
    )


def _get_retained_transactions(
    tables: TableFolder, live_expenses: DataFrame
) -> DataFrame:
    return sync.find_unreplaced_transactions(
        tables["ledger_transactions"], live_expenses, tables["ledgers"]
    )
