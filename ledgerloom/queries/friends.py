"""Queries for the friendship graph and debts between friends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import circles, debts, positions
from ledgerloom.operators.rates import latest_rates, get_rates_to_target
from ledgerloom.queries.defaults import AS_OF
from ledgerloom.sources.table_folder import TableFolder


def debts_by_currency(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each owner's payables and receivables per currency, with net debt at the latest rate."""
    return debts.aggregate_converted_debt_by_currency(
        _load_converted_balances(spark, folder, as_of)
    )


def net_debt_total(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each owner's net debt in the base currency and the count of unconvertible balances."""
    return debts.compute_total_net_debt(_load_converted_balances(spark, folder, as_of))


def home_currency_positions(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each owner's actual balance and net debt in their most frequently used currency."""
    tables = TableFolder(spark, folder)
    table_names = ("ledgers", "ledger_transactions", "friend_feed", "rate_docs")
    return positions.compute_home_currency_positions(
        *(tables[name] for name in table_names), as_of
    )


def friend_balance_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of owners whose ledgers record inconsistent balances with each other."""
    return debts.find_balance_mismatches(TableFolder(spark, folder)["friend_feed"])


def friend_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the friendship graph's connected components, whose ledgers can be checked together."""
    tables = TableFolder(spark, folder)
    return circles.friend_circles(tables["ledger_users"], tables["friend_feed"])


def circular_debts(spark: SparkSession, folder: str) -> DataFrame:
    """Find users in debt cycles, whose debts could be partially netted without any payment."""
    return circles.find_debt_cycles(
        debts.compute_pairwise_debts(TableFolder(spark, folder)["friend_feed"])
    )


def settle_up_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a small set of transfers that settles all outstanding debts."""
    return circles.compute_settlement_transfers(
        debts.compute_pairwise_debts(TableFolder(spark, folder)["friend_feed"])
    )


def _load_converted_balances(
    spark: SparkSession, folder: str, as_of: date
) -> DataFrame:
    tables = TableFolder(spark, folder)
    rates = latest_rates(get_rates_to_target(tables["rate_docs"]), as_of)
    return debts.convert_balances_to_base(tables["friend_feed"], rates)
