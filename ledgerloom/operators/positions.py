"""Compute each owner's balance and net debt in their home (most frequently used) currency."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from ledgerloom.functions.money import (
    BASE_CURRENCY,
    TOTAL,
    zero_if_null,
    round_to_cents,
)
from ledgerloom.operators.books import is_from_feed
from ledgerloom.operators.debts import (
    FRIEND_KEY,
    current_friends,
    explode_friend_balances,
)
from ledgerloom.operators.hot_groups import skew_join
from ledgerloom.operators.rates import pair_rates
from ledgerloom.session import materialize_as_table

_CURRENCY_PAIR_KEY = ["currency", "target_currency"]


def infer_home_currencies(transactions: DataFrame) -> DataFrame:
    """Return each ledger's most frequent shared-expense currency, breaking ties alphabetically."""
    shared_expenses = transactions.filter(is_from_feed() & col("currency").isNotNull())
    most_frequent = min_by("currency", struct(-col("count"), "currency"))
    counts = shared_expenses.groupBy("ledger_id", "currency").count()
    return counts.groupBy("ledger_id").agg(most_frequent.alias("home_currency"))


def compute_home_currency_positions(
    ledgers: DataFrame,
    transactions: DataFrame,
    friend_feed: DataFrame,
    rate_documents: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return each owner's `real_balance` and `net_debt` in their home currency at the latest rates.

    Ledgers without shared expenses default to the base currency. `unpriced_count` is the number of
    debts excluded from the total because they have no exchange rate.
    """
    debts = explode_friend_balances(current_friends(friend_feed)).dropna(
        subset="amount"
    )
    owner_balances = ledgers.select(
        "ledger_id",
        lit(BASE_CURRENCY).alias("currency"),
        col("fact_balance").alias("amount"),
    )
    holdings = owner_balances.unionByName(
        debts.drop("amount_text"), allowMissingColumns=True
    )
    home_currencies = infer_home_currencies(transactions)
    holdings_with_target = materialize_as_table(
        skew_join(
            holdings,
            home_currencies,
            ["ledger_id"],
            "left",
            ["friend_id"],
            census=friend_feed,
        )
        .withColumn("target_currency", coalesce("home_currency", lit(BASE_CURRENCY)))
        .drop("home_currency")
    )
    rates = pair_rates(
        holdings_with_target.select(*_CURRENCY_PAIR_KEY).distinct(),
        rate_documents,
        as_of,
    )

    is_debt = col("friend_id").isNotNull()
    converted_amount = col("amount") * col("rate")
    return (
        skew_join(holdings_with_target, rates, _CURRENCY_PAIR_KEY, "left", FRIEND_KEY)
        .groupBy("ledger_id", col("target_currency").alias("home_currency"))
        .agg(
            round_to_cents(F.max(when(~is_debt, converted_amount)), TOTAL).alias(
                "real_balance"
            ),
            round_to_cents(
                -zero_if_null(F.sum(when(is_debt, converted_amount))), TOTAL
            ).alias("net_debt"),
            count_if(is_debt & col("rate").isNull()).alias("unpriced_count"),
            bool_or(~is_debt).alias("is_listed"),
        )
        .filter("is_listed")
        .drop("is_listed")
    )
