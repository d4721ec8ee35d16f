"""Parse and normalize the expense feed from the expense-sharing service.

The feed is raw: dates and amounts are strings, rows may be duplicated, and an expense may arrive
in several versions. `feed_pos` is the ingestion order and identifies a row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    dense_rank,
    desc,
    greatest,
    lit,
    posexplode,
    when,
)

from ledgerloom.functions.dates import leading_date, parse_utc_timestamp
from ledgerloom.functions.money import TOTAL, zero_if_null, parse_money
from ledgerloom.operators.books import ONE_TIME
from ledgerloom.operators.hot_groups import (
    SkewSplit,
    mergeable_min,
    with_row_number,
    row_count,
)
from ledgerloom.operators.keyed import get_latest_rows

EXPENSE_KEY = ["ledger_id", "expense_id"]

# Up to this rank, Spark applies a rank filter before the shuffle (window group limit).
_MAX_PREFILTERED_RANK = 1000


def is_deleted() -> Column:
    """Return true for feed rows that represent a deletion."""
    return col("deleted_at").isNotNull()


def parse_expense_date() -> Column:
    """Parse a feed row's expense date, returning null if it is invalid."""
    return leading_date(col("expense_date"))


def sum_paid_shares(positive_only: bool = False) -> Column:
    """Sum a feed row's parseable shares, optionally excluding refunds; 0 if there are none."""

    def add_share(subtotal: Column, user: Column) -> Column:
        share = parse_money(user["paid_share"])
        amount = greatest(share, lit(0)) if positive_only else zero_if_null(share)
        return (subtotal + amount).cast(TOTAL)

    return zero_if_null(aggregate("users", lit(0).cast(TOTAL), add_share))


def filter_live_expenses(feed: DataFrame) -> DataFrame:
    """Filter out feed rows that represent a deletion."""
    return feed.filter(~is_deleted())


def undated_expenses(feed: DataFrame) -> DataFrame:
    """Return the deduplicated live rows that cannot be posted because their date is invalid."""
    return (
        filter_live_expenses(feed)
        .filter(parse_expense_date().isNull())
        .dropDuplicates(["feed_pos"])
    )


def normalize_expenses(feed: DataFrame) -> DataFrame:
    """Map feed rows to the ledger's column names and types. Invalid dates become null."""
    interval = col("repeat_interval")
    return feed.select(
        "feed_pos",
        is_deleted().alias("is_deleted"),
        "ledger_id",
        col("expense_id").alias("transaction_id"),
        parse_expense_date().alias("txn_date"),
        "group_id",
        col("category.name").alias("subcategory"),
        "description",
        col("currency_code").alias("currency"),
        when(interval != "", interval).otherwise(ONE_TIME).alias("repeat_interval"),
        parse_utc_timestamp(col("updated_at")).alias("updated_at"),
        "users",
    )


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """Normalize the feed and keep only deletions and live rows with a valid date."""
    return normalize_expenses(feed).filter(
        col("is_deleted") | col("txn_date").isNotNull()
    )


def explode_shares(expenses: DataFrame) -> DataFrame:
    """Explode normalized expenses into one row per user, parsing `paid_share` into `amount`."""
    shares = expenses.select("*", posexplode("users").alias("item_seq", "user"))
    return shares.select(
        *(name for name in expenses.columns if name != "users"),
        "item_seq",
        col("user.id").alias("user_id"),
        "user.paid_share",
        parse_money(col("user.paid_share")).alias("amount"),
    )


def paginate_feed(feed: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """Return one page of each ledger's feed, numbered by `row_no` in ingestion order."""
    if limit < 1 or offset < 0:
        raise ValueError("limit must be positive, and offset must not be negative")
    last_row = offset + limit
    is_on_page = col("row_no").between(offset + 1, last_row)
    output_cols = [
        "feed_pos",
        "expense_id",
        "expense_date",
        "description",
        "is_deleted",
    ]
    rows = feed.withColumn("is_deleted", is_deleted()).select("ledger_id", *output_cols)
    if last_row <= _MAX_PREFILTERED_RANK:
        window = Window.partitionBy("ledger_id").orderBy("feed_pos")
        page = (
            rows.withColumn("row_no", dense_rank().over(window))
            .filter(is_on_page)
            .distinct()
        )
    else:
        page = with_row_number(
            rows.distinct(), ["ledger_id"], ["feed_pos"], feed
        ).filter(is_on_page)
    return page.select("ledger_id", col("row_no").cast("bigint"), *output_cols)


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each expense, with `valid_from` and `valid_to`.

    Versions are ordered by update time rather than ingestion order. Among rows updated in the
    same second, the last one ingested is kept. Rows without a valid timestamp are dropped.
    """
    value_cols = [
        "is_deleted",
        "feed_pos",
        "expense_date",
        "description",
        "currency_code",
    ]
    updates = (
        feed.withColumn("is_deleted", is_deleted())
        .select(
            *EXPENSE_KEY,
            parse_utc_timestamp(col("updated_at")).alias("valid_from"),
            *value_cols,
        )
        .filter(col("valid_from").isNotNull())
    )
    versions = get_latest_rows(updates, [*EXPENSE_KEY, "valid_from"], "feed_pos")
    history = (
        SkewSplit.of(versions, EXPENSE_KEY, census=feed)
        .with_preceding(
            [desc("valid_from")],
            newer_count=row_count(),
            valid_to=mergeable_min(col("valid_from")),
        )
        .with_totals(version_count=count("*"))
        .rows()
    )
    version_no = (
        (col("version_count") - col("newer_count")).cast("int").alias("version_no")
    )
    return history.select(
        *EXPENSE_KEY, version_no, "valid_from", "valid_to", *value_cols
    )
