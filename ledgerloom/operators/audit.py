"""Data quality checks on the stored tables and the landed feed, aggregated per ledger."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    greatest,
    least,
    lit,
    when,
)

from ledgerloom.functions.kinds import forecast_kind, reconciliation_kind, report_kind
from ledgerloom.functions.money import zero_if_null, parse_money, total
from ledgerloom.operators.books import (
    TRANSACTION_KEY,
    Books,
    with_item_total,
    with_listed_subcategory_id,
)
from ledgerloom.operators.directories import build_subcategory_lookup
from ledgerloom.operators.feed import EXPENSE_KEY, parse_expense_date, is_deleted
from ledgerloom.operators.keyed import anti_join


def find_integrity_violations(
    books: Books, subcategories: DataFrame, groups: DataFrame, users: DataFrame
) -> DataFrame:
    """Count referential integrity violations per ledger and `problem`.

    Owners are not in their own friend list and a transaction's group is optional, so neither case
    counts as a violation.
    """
    transactions, items = books
    group_transactions = transactions.filter(col("group_id").isNotNull())
    friend_items = items.filter(~col("user_id").eqNullSafe(col("ledger_id")))
    violations = [
        _find_unmatched_transaction_keys(books),
        _find_dangling_references(
            transactions, subcategories, ["subcategory_id"], "subcategory"
        ),
        _find_dangling_references(
            group_transactions, groups, ["ledger_id", "group_id"], "group"
        ),
        _find_dangling_references(
            friend_items, users, ["ledger_id", "user_id"], "user"
        ),
    ]
    return (
        reduce(DataFrame.unionByName, violations)
        .groupBy("ledger_id", "problem")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("transaction_id").alias("first_transaction_id"),
        )
    )


def _find_unmatched_transaction_keys(books: Books) -> DataFrame:
    transaction_keys = books.transactions.select(
        *TRANSACTION_KEY, lit(1).alias("transaction_count")
    )
    item_counts = books.items.groupBy(*TRANSACTION_KEY).agg(
        count("*").alias("item_count")
    )
    problem = when(col("item_count").isNull(), "no_items").when(
        col("transaction_count").isNull(), "no_transaction"
    )
    row_count = coalesce("item_count", "transaction_count")
    return (
        transaction_keys.join(item_counts, TRANSACTION_KEY, "full")
        .select(
            *TRANSACTION_KEY, problem.alias("problem"), row_count.alias("row_count")
        )
        .filter(col("problem").isNotNull())
    )


def _find_dangling_references(
    facts: DataFrame, dimension: DataFrame, join_key: list[str], entity: str
) -> DataFrame:
    """Find null or unknown foreign keys, pre-aggregating so each id is joined once per ledger."""
    foreign_key = col(f"{entity}_id")
    reference_counts = facts.groupBy("ledger_id", foreign_key).agg(
        count("*").alias("row_count"), F.min("transaction_id").alias("transaction_id")
    )
    problem = when(foreign_key.isNull(), f"no_{entity}").otherwise(f"unknown_{entity}")
    return anti_join(reference_counts, dimension, join_key).select(
        *TRANSACTION_KEY, problem.alias("problem"), "row_count"
    )


def compute_feed_quality(feed: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Count each ledger's delivered, distinct, deleted and invalid (but not deleted) feed rows."""

    def has_invalid_share(user: Column) -> Column:
        return parse_money(user["paid_share"]).isNull()

    error_conditions = {
        "bad_date_rows": parse_expense_date().isNull(),
        "unknown_category_rows": col("subcategory").isNull(),
        "no_share_rows": zero_if_null(array_size("users")) == 0,
        "bad_share_rows": exists("users", has_invalid_share),
    }
    flags = {"deleted_rows": is_deleted()} | {
        name: ~is_deleted() & condition for name, condition in error_conditions.items()
    }
    subcategory_names = build_subcategory_lookup(category_tree).select("subcategory")
    delivery_counts = (
        feed.join(subcategory_names, col("category.name") == col("subcategory"), "left")
        .withColumns(flags)
        .groupBy(*EXPENSE_KEY, "feed_pos", *flags)
        .count()
    )
    return delivery_counts.groupBy("ledger_id").agg(
        F.sum("count").alias("delivered_rows"),
        count("*").alias("distinct_rows"),
        count_distinct("expense_id").alias("expense_count"),
        *(count_if(name).alias(name) for name in flags),
    )


def find_classification_mismatches(books: Books, subcategories: DataFrame) -> DataFrame:
    """Summarize transactions that reconciliation, report and forecast classify differently."""
    rules = {
        "reconcile_kind": reconciliation_kind(
            col("description"), col("subcategory_id")
        ),
        "report_kind": report_kind(col("listed_id")),
        "forecast_kind": forecast_kind(col("listed_id"), col("repeat_interval")),
    }
    mismatches = (
        with_listed_subcategory_id(books.transactions, subcategories)
        .withColumns(
            {name: coalesce(kind, lit("Neither")) for name, kind in rules.items()}
        )
        .filter(least(*rules) != greatest(*rules))
    )
    return (
        with_item_total(mismatches, books.items, "base_amount", "base_total")
        .groupBy("ledger_id", *rules)
        .agg(
            count("*").alias("transaction_count"),
            total("base_total").alias("base_total"),
        )
    )


def compute_control_totals(
    books: Books, groups: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute counts, sums and the date range per ledger, to compare two copies of the tables."""
    tagged_tables = [
        books.transactions.select("ledger_id", "txn_date", lit(1).alias("transaction")),
        books.items.select("ledger_id", "amount", "base_amount", lit(1).alias("item")),
        groups.select("ledger_id", lit(1).alias("group")),
        users.select("ledger_id", lit(1).alias("user")),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_tables,
    )
    return combined.groupBy("ledger_id").agg(
        *(
            count(entity).alias(f"{entity}_count")
            for entity in ("transaction", "item", "group", "user")
        ),
        total("amount").alias("amount_total"),
        total("base_amount").alias("base_total"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
