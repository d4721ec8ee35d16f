"""Dimension tables: groups, users, categories and subcategories.

The tables are append-only. The first name seen for an id is kept, so old reports keep their labels.
The `find_new_*` and `new_*` operators return the rows to append. They are idempotent: once those
rows are stored, a rerun returns none.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, posexplode, when

from ledgerloom.functions.kinds import (
    INCOME,
    INCOME_CATEGORY_ID,
    RESERVED_SUBCATEGORIES,
    UNRECORDED_EXPENSE_ID,
)
from ledgerloom.functions.literals import literal_map
from ledgerloom.operators.keyed import get_earliest_rows, get_latest_rows, anti_join


def find_new_groups(groups: DataFrame, group_feed: DataFrame) -> DataFrame:
    """Return the groups in each ledger's feed that are not stored yet."""
    return _find_new_rows(groups, group_feed, ["ledger_id", "group_id"], "feed_pos")


def find_new_users(users: DataFrame, friend_feed: DataFrame) -> DataFrame:
    """Return the friends not stored yet, building `user_name` from the non-null name parts."""
    incoming = friend_feed.select(
        "feed_pos",
        "ledger_id",
        col("friend_id").alias("user_id"),
        concat_ws(" ", "first_name", "last_name").alias("user_name"),
    )
    return _find_new_rows(users, incoming, ["ledger_id", "user_id"], "feed_pos")


def find_new_categories(categories: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Return the top-level categories of the tree that are not stored yet."""
    incoming = category_tree.drop("subcategories")
    return _find_new_rows(categories, incoming, ["category_id"], "feed_pos")


def find_new_subcategories(
    subcategories: DataFrame, category_tree: DataFrame
) -> DataFrame:
    """Return the subcategories of the tree that are not stored yet."""
    incoming = _explode_subcategories(category_tree).filter(
        col("subcategory_id").isNotNull()
    )
    return _find_new_rows(
        subcategories, incoming, ["subcategory_id"], "feed_pos", "list_pos"
    )


def new_reserved_categories(categories: DataFrame) -> DataFrame:
    """Return the reserved category for manually entered income, unless its id already exists."""
    reserved = _create_id_name_df(
        categories.sparkSession, "category", {INCOME_CATEGORY_ID: INCOME}
    )
    return anti_join(reserved, categories, ["category_id"])


def new_reserved_subcategories(
    subcategories: DataFrame, ids: Iterable[int] = tuple(RESERVED_SUBCATEGORIES)
) -> DataFrame:
    """Return the reserved subcategories with the given ids, skipping ids that already exist."""
    names_by_id = {
        subcategory_id: RESERVED_SUBCATEGORIES[subcategory_id] for subcategory_id in ids
    }
    parent_id = when(col("subcategory_id") != UNRECORDED_EXPENSE_ID, INCOME_CATEGORY_ID)
    id_name_df = _create_id_name_df(
        subcategories.sparkSession, "subcategory", names_by_id
    )
    reserved = id_name_df.withColumn("category_id", parent_id.cast("bigint"))
    return anti_join(reserved, subcategories, ["subcategory_id"])


def build_subcategory_lookup(category_tree: DataFrame) -> DataFrame:
    """Map each subcategory name to its id. For duplicate names, keep the id listed last."""
    named_subcategories = _explode_subcategories(category_tree).filter(
        col("subcategory").isNotNull()
    )
    latest = get_latest_rows(
        named_subcategories, ["subcategory"], "feed_pos", "list_pos"
    )
    return latest.select("subcategory", "subcategory_id")


def _explode_subcategories(category_tree: DataFrame) -> DataFrame:
    exploded = category_tree.select(
        "*", posexplode("subcategories").alias("list_pos", "leaf")
    )
    return exploded.select(
        "feed_pos",
        "list_pos",
        col("leaf.id").alias("subcategory_id"),
        col("leaf.name").alias("subcategory"),
        "category_id",
    )


def _find_new_rows(
    existing: DataFrame, incoming: DataFrame, key: list[str], *order_by: str
) -> DataFrame:
    return anti_join(get_earliest_rows(incoming, key, *order_by), existing, key).select(
        *existing.columns
    )


def _create_id_name_df(
    spark: SparkSession, entity: str, names_by_id: dict[int, str]
) -> DataFrame:
    entries = spark.tvf.explode(literal_map(names_by_id))
    return entries.selectExpr(f"bigint(key) AS {entity}_id", f"value AS {entity}")
