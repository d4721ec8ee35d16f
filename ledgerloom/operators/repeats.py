"""Detect duplicate expenses and undeclared recurring payments within a ledger.

Two expenses match if their normalized description (`wording`), currency and total paid are equal.
Each is compared only with the previous match in date order, which avoids pairwise comparison.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lag, struct, when

from ledgerloom.functions.money import total
from ledgerloom.functions.text import wording
from ledgerloom.operators.books import TRANSACTION_KEY, Books, is_from_feed
from ledgerloom.operators.hot_groups import SkewSplit, mergeable_max
from ledgerloom.operators.recurrence import is_recurring

DUPLICATE_MATCH_KEY = ["ledger_id", "wording", "currency", "paid"]

# Minimum and maximum number of days between consecutive payments for each interval.
INTERVAL_DAY_RANGES = {
    "weekly": (7, 7),
    "fortnightly": (14, 14),
    "monthly": (28, 31),
    "yearly": (365, 366),
}


def get_comparable_expenses(books: Books) -> DataFrame:
    """Return feed expenses with a non-empty `wording`, a currency and a positive total `paid`."""
    paid_totals = books.items.groupBy(*TRANSACTION_KEY).agg(
        total("amount").alias("paid")
    )
    return (
        books.transactions.withColumn("wording", wording("description"))
        .filter(is_from_feed() & (col("wording") != "") & col("currency").isNotNull())
        .join(paid_totals.filter(col("paid") > 0), TRANSACTION_KEY)
        .select(*DUPLICATE_MATCH_KEY, "txn_date", "transaction_id")
    )


def find_duplicate_expenses(books: Books, max_days_apart: int = 3) -> DataFrame:
    """Return the expenses dated at most `max_days_apart` days after a matching expense."""
    order_cols = ["txn_date", "transaction_id"]
    return (
        SkewSplit.of(get_comparable_expenses(books), DUPLICATE_MATCH_KEY)
        .with_preceding(order_cols, previous=mergeable_max(struct(*order_cols)))
        .rows()
        .select(
            *TRANSACTION_KEY,
            col("previous.transaction_id").alias("previous_transaction_id"),
            datediff("txn_date", "previous.txn_date").alias("days_apart"),
            "currency",
            "paid",
        )
        .filter(col("days_apart") <= max_days_apart)
    )


def find_undeclared_recurring(books: Books, min_dates: int = 3) -> DataFrame:
    """Find series of matching expenses that repeat regularly but are not marked as recurring.

    Each series is deduplicated by date first, so a window partition has at most one row per day.
    """
    non_recurring = Books(
        books.transactions.filter(~is_recurring("repeat_interval")), books.items
    )
    dates = get_comparable_expenses(non_recurring).drop("transaction_id").distinct()
    previous_date = lag("txn_date").over(
        Window.partitionBy(*DUPLICATE_MATCH_KEY).orderBy("txn_date")
    )
    interval_matches = (
        when((F.min("gap") >= min_days) & (F.max("gap") <= max_days), interval)
        for interval, (min_days, max_days) in INTERVAL_DAY_RANGES.items()
    )
    return (
        dates.withColumn("gap", datediff("txn_date", previous_date))
        .groupBy(*DUPLICATE_MATCH_KEY)
        .agg(
            coalesce(*interval_matches).alias("rhythm"),
            count("*").alias("date_count"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
        .filter(col("rhythm").isNotNull() & (col("date_count") >= min_dates))
    )
