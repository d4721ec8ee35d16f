"""Outstanding balances between ledger owners and their friends.

A balance is positive if the friend owes the owner. Each friend feed row is a full snapshot of that
friend's balances, so a newer row supersedes all older ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    least,
    size,
    struct,
    when,
)

from ledgerloom.functions.money import (
    TOTAL,
    zero_if_null,
    parse_money,
    round_to_cents,
    total,
)
from ledgerloom.operators.keyed import get_latest_rows

FRIEND_KEY = ["ledger_id", "friend_id"]

_PAIR_KEY = ["low_id", "high_id"]


def current_friends(friend_feed: DataFrame) -> DataFrame:
    """Return the latest balance snapshot for each ledger and friend."""
    snapshots = friend_feed.select(*FRIEND_KEY, "feed_pos", "balances")
    return get_latest_rows(snapshots, FRIEND_KEY, "feed_pos")


def explode_friend_balances(friends: DataFrame) -> DataFrame:
    """Return one row per balance. `amount` is null if `amount_text` cannot be parsed."""
    return friends.select(*FRIEND_KEY, explode("balances").alias("balance")).select(
        *FRIEND_KEY,
        col("balance.currency_code").alias("currency"),
        col("balance.amount").alias("amount_text"),
        parse_money(col("balance.amount")).alias("amount"),
    )


def convert_balances_to_base(
    friend_feed: DataFrame, latest_rates: DataFrame
) -> DataFrame:
    """Return current balances with an unrounded `base_value`, null if amount or rate is missing."""
    balances = explode_friend_balances(current_friends(friend_feed))
    balances_with_rates = balances.join(latest_rates, "currency", "left")
    return balances_with_rates.select(
        *balances.columns, (col("amount") * col("rate")).alias("base_value")
    )


def aggregate_debt_by_currency(balances: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum what each owner `owes` and is `owed` per currency, and the resulting `net_debt`."""
    amount = col("amount")
    return (
        balances.filter(amount.isNotNull())
        .groupBy("ledger_id", "currency")
        .agg(
            total(-amount, where=amount < 0).alias("owes"),
            total(amount, where=amount > 0).alias("owed"),
            total(-amount).alias("net_debt"),
            *extra_aggs,
        )
    )


def aggregate_converted_debt_by_currency(converted_balances: DataFrame) -> DataFrame:
    """Extend `aggregate_debt_by_currency` with the base-currency net debt, null without a rate."""
    return aggregate_debt_by_currency(
        converted_balances, _net_debt_in_base().alias("net_debt_eur")
    )


def compute_total_net_debt(converted_balances: DataFrame) -> DataFrame:
    """Sum each owner's net debt across currencies, and count balances with a null `base_value`."""
    return converted_balances.groupBy("ledger_id").agg(
        zero_if_null(_net_debt_in_base()).alias("net_debt"),
        count_if(col("base_value").isNull()).alias("unvalued_count"),
    )


def _net_debt_in_base() -> Column:
    """Aggregate the net debt, rounding only after summing so rounding errors do not accumulate."""
    return -round_to_cents(F.sum("base_value"), TOTAL)


def find_balance_mismatches(friend_feed: DataFrame) -> DataFrame:
    """Find the currencies in which two owners who list each other report conflicting balances."""
    friends = _with_pair_key(current_friends(friend_feed))
    is_low_side = col("ledger_id") == col("low_id")
    mutual_friends = (
        friends.groupBy(*_PAIR_KEY)
        .agg(collect_list(struct("ledger_id", "balances")).alias("both_sides"))
        .filter(size("both_sides") == 2)
        .select(*_PAIR_KEY, inline("both_sides"))
    )
    return (
        mutual_friends.select(*_PAIR_KEY, "ledger_id", inline("balances"))
        .filter(col("currency_code").isNotNull())
        .withColumn("amount", parse_money(col("amount")))
        .groupBy(*_PAIR_KEY, col("currency_code").alias("currency"))
        .agg(
            total("amount", where=is_low_side).alias("low_amount"),
            total("amount", where=~is_low_side).alias("high_amount"),
            total("amount").alias("difference"),
        )
        .filter(col("difference") != 0)
    )


def compute_pairwise_debts(friend_feed: DataFrame) -> DataFrame:
    """Return the positive `amount` owed for each debtor, creditor and currency.

    If both users have a ledger, the more recent snapshot takes precedence.
    """
    snapshots = _with_pair_key(friend_feed.select(*FRIEND_KEY, "feed_pos", "balances"))
    owner = col("ledger_id")
    friend = col("friend_id")
    balance = col("balance")
    return (
        explode_friend_balances(get_latest_rows(snapshots, _PAIR_KEY, "feed_pos"))
        .filter(col("currency").isNotNull())
        .groupBy(*FRIEND_KEY, "currency")
        .agg(total("amount").alias("balance"))
        .filter(balance != 0)
        .select(
            "currency",
            when(balance > 0, friend).otherwise(owner).alias("debtor_id"),
            when(balance > 0, owner).otherwise(friend).alias("creditor_id"),
            F.abs(balance).alias("amount"),
        )
    )


def _with_pair_key(friends: DataFrame) -> DataFrame:
    non_self_pairs = friends.filter(col("ledger_id") != col("friend_id"))
    return non_self_pairs.withColumns(
        {"low_id": least(*FRIEND_KEY), "high_id": greatest(*FRIEND_KEY)}
    )
