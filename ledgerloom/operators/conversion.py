"""Conversion of items to the base currency at the exchange rate as of the transaction date.

`rates` is always the result of `operators.rates.base_rates`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    when,
)

from ledgerloom.functions.dates import month_start, report_month
from ledgerloom.functions.money import (
    BASE_CURRENCY,
    TOTAL,
    round_rate,
    multiply_by_rate,
    round_to_cents,
    total,
)
from ledgerloom.operators.books import (
    ITEM_COLUMNS,
    ITEM_KEY,
    TRANSACTION_KEY,
    Books,
    join_items_to_transactions,
)
from ledgerloom.operators.hot_groups import skew_join
from ledgerloom.operators.rates import (
    has_small_calendar,
    join_rates_as_of,
    is_foreign,
    with_day_rates,
)

# Reason codes for unpriced items that loading more rates can resolve.
UNKNOWN_CURRENCY, BEFORE_FIRST_RATE = RATE_PROBLEMS = (
    "unknown_currency",
    "before_first_rate",
)


def converted_amount() -> Column:
    """Convert `amount` to the base currency using `currency` and `rate`; null if not possible."""
    amount = col("amount")
    return when(col("currency") == BASE_CURRENCY, amount).otherwise(
        round_to_cents(multiply_by_rate(amount, col("rate")))
    )


def restated_amount() -> Column:
    """Return the converted amount, falling back to the existing `base_amount` if it is null."""
    return coalesce(converted_amount(), "base_amount")


def join_items_with_base_amounts(
    books: Books, rates: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Join items to their transactions, restating `base_amount` if `rates` is given.

    Converting within this join lets a report use fresh values without joining the two fact
    tables a second time.
    """
    if rates is None:
        return join_items_to_transactions(books.items, books.transactions, how)
    return _join_items_with_rates(books, rates, how).withColumn(
        "base_amount", restated_amount()
    )


def convert_items(books: Books, rates: DataFrame) -> DataFrame:
    """Return all rows of the item table with `base_amount` restated."""
    return join_items_with_base_amounts(books, rates, "left").select(*ITEM_COLUMNS)


def find_required_rates(books: Books) -> DataFrame:
    """Return each foreign currency and date that has items, with its `item_count`."""
    foreign_items = join_items_to_transactions(
        books.items, books.transactions.filter(is_foreign())
    )
    return foreign_items.groupBy("currency", "txn_date").agg(
        count("*").alias("item_count")
    )


def get_transaction_day_rates(books: Books, rates: DataFrame) -> DataFrame:
    """Return the rate applied for each currency and transaction date, and its age in days."""
    applied_rates = join_rates_as_of(find_required_rates(books), rates)
    return applied_rates.withColumns(
        {"rate": round_rate("rate"), "age_days": datediff("txn_date", "rate_date")}
    )


def missing_rates(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the currencies and dates without a rate, with the `reason` and transaction count."""
    by_currency_date = transactions.filter(is_foreign()).groupBy("currency", "txn_date")
    return (
        by_currency_date.agg(count("*").alias("transaction_count"))
        .join(_get_first_rate_dates(rates), "currency", "left")
        .select(
            "currency",
            "txn_date",
            _missing_rate_reason().alias("reason"),
            "transaction_count",
        )
        .filter(col("reason").isNotNull())
    )


def price_items(
    books: Books, rates: DataFrame, dated_items: DataFrame | None = None
) -> DataFrame:
    """Return every item with its `converted` amount, or the first `reason` the conversion failed.

    `dated_items` are priced as well. They already have `txn_date` and `currency`, so they are not
    joined to transactions.
    """
    transactions = _with_first_rate_date(books.transactions, rates)
    items_with_rates = _join_items_with_rates(
        Books(transactions, books.items), rates, "left"
    )
    if dated_items is not None:
        dated_items_with_rates = with_day_rates(
            _with_first_rate_date(dated_items, rates), rates
        )
        items_with_rates = items_with_rates.unionByName(
            dated_items_with_rates, allowMissingColumns=True
        )
    overflow_reason = when(col("converted").isNull(), "too_large")
    return items_with_rates.withColumn("converted", converted_amount()).withColumn(
        "reason", coalesce(_unpriced_reason(), overflow_reason)
    )


def unpriced_items(books: Books, rates: DataFrame) -> DataFrame:
    """Return items missing a transaction, amount, currency or rate, with the `reason`."""
    transactions = _with_first_rate_date(books.transactions, rates)
    return (
        join_items_to_transactions(books.items, transactions, "left")
        .withColumn("reason", _unpriced_reason())
        .filter(col("reason").isNotNull())
        .select(*ITEM_KEY, "currency", "txn_date", "amount", "base_amount", "reason")
    )


def compute_restatement(books: Books, rates: DataFrame) -> DataFrame:
    """Compare booked and restated base amounts by ledger, month and foreign currency."""
    foreign_books = Books(books.transactions.filter(is_foreign()), books.items)
    return (
        _join_items_with_rates(foreign_books, rates, "inner")
        .withColumns({"new_value": restated_amount(), "month": month_start("txn_date")})
        .groupBy("ledger_id", "month", "currency")
        .agg(
            total("base_amount").alias("booked"),
            total("new_value").alias("restated"),
            count_if(~col("new_value").eqNullSafe(col("base_amount"))).alias(
                "changed_items"
            ),
        )
        .select(
            "ledger_id",
            report_month(),
            "currency",
            "booked",
            "restated",
            (col("restated") - col("booked")).cast(TOTAL).alias("difference"),
            "changed_items",
        )
    )


def _join_items_with_rates(books: Books, rates: DataFrame, how: str) -> DataFrame:
    return join_items_to_transactions(
        books.items, with_day_rates(books.transactions, rates), how
    )


def _get_first_rate_dates(rates: DataFrame) -> DataFrame:
    return rates.groupBy("currency").agg(F.min("rate_date").alias("first_rate_date"))


def _with_first_rate_date(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    first_dates = _get_first_rate_dates(rates)
    if has_small_calendar(rates):
        return transactions.join(broadcast(first_dates), "currency", "left")
    return skew_join(transactions, first_dates, ["currency"], "left", TRANSACTION_KEY)


def _missing_rate_reason() -> Column:
    first_rate_date = col("first_rate_date")
    return when(is_foreign() & first_rate_date.isNull(), UNKNOWN_CURRENCY).when(
        first_rate_date > col("txn_date"), BEFORE_FIRST_RATE
    )


def _unpriced_reason() -> Column:
    return (
        when(col("txn_date").isNull(), "no_transaction")
        .when(col("amount").isNull(), "no_amount")
        .when(col("currency").isNull(), "no_currency")
        .otherwise(_missing_rate_reason())
    )
