"""Queries for recurring payments and balance forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.operators import forecast
from ledgerloom.operators.rates import base_rates
from ledgerloom.operators.recurrence import with_next_due
from ledgerloom.plans.forecast import get_forecast_folder, run_forecast
from ledgerloom.queries.defaults import AS_OF, BACKTEST_START
from ledgerloom.session import new_scratch_path
from ledgerloom.sources.table_folder import ChangeSet, TableFolder


def forecast_balances(
    spark: SparkSession, folder: str, start: date = AS_OF
) -> DataFrame:
    """Run the forecast job and return each ledger's daily balance over its forecast horizon."""
    return run_forecast(spark, folder, new_scratch_path(spark), start)["daily_forecast"]


def recurring_schedules(
    spark: SparkSession, folder: str, start: date = AS_OF
) -> DataFrame:
    """Return each recurring income and expense with its amount and next due date."""
    return with_next_due(_build_schedules(TableFolder(spark, folder)), lit(start)).drop(
        "is_unpriced"
    )


def payment_calendar(
    spark: SparkSession, folder: str, start: date = AS_OF
) -> DataFrame:
    """Return one row per scheduled payment within each ledger's forecast horizon."""
    tables = TableFolder(spark, folder)
    return forecast.payment_calendar(_build_schedules(tables), tables["ledgers"], start)


def daily_flows(spark: SparkSession, folder: str, start: date = AS_OF) -> DataFrame:
    """Return forecast cash flows and unpriced payment counts for each day with payments due."""
    tables = TableFolder(spark, folder)
    flows = forecast.compute_daily_flows(
        _build_schedules(tables), tables["ledgers"], start
    )
    payment_days = flows.filter(col("payment_count") > 0)
    return payment_days.select(
        "ledger_id", "due_date", "incomes", "expenses", "unpriced_count"
    )


def forecast_checkpoints(
    spark: SparkSession, folder: str, start: date = AS_OF
) -> DataFrame:
    """Export the forecast balances for the start date, the first of each month and the end date."""
    checkpoints = forecast.get_forecast_checkpoints(
        _build_balance_intervals(TableFolder(spark, folder), start)
    )
    output = TableFolder(spark, get_forecast_folder(new_scratch_path(spark), start))
    return output.publish(ChangeSet(export={"checkpoints": checkpoints}))["checkpoints"]


def forecast_overdrafts(
    spark: SparkSession, folder: str, start: date = AS_OF
) -> DataFrame:
    """Return the first overdraft date, days overdrawn and lowest balance per overdrawn ledger."""
    return forecast.find_overdrafts(
        _build_balance_intervals(TableFolder(spark, folder), start)
    )


def committed_spending(
    spark: SparkSession, folder: str, start: date = AS_OF
) -> DataFrame:
    """Total the coming year's recurring expenses by subcategory, showing what the forecast omits."""
    tables = TableFolder(spark, folder)
    return forecast.compute_committed_spending(
        tables.books(), tables["subcategories"], start
    )


def forecast_backtest(
    spark: SparkSession, folder: str, start: date = BACKTEST_START
) -> DataFrame:
    """Backtest the monthly net cash flow forecast against a past year's actuals."""
    tables = TableFolder(spark, folder)
    return forecast.backtest_forecast(
        tables.books(), tables["subcategories"], tables["ledgers"], start
    )


def convert_then_forecast(
    spark: SparkSession, folder: str, start: date = AS_OF, years: int = 3
) -> DataFrame:
    """Forecast daily balances over the same horizon for all ledgers.

    Amounts are reconverted first so that items pending conversion are included.
    """
    tables = TableFolder(spark, folder)
    schedules = _build_schedules(tables, base_rates(tables["rate_docs"]))
    ledgers = forecast.with_forecast_years(tables["ledgers"], years)
    daily_balances = forecast.daily_forecast(
        forecast.compute_balance_intervals(schedules, ledgers, start)
    )
    return daily_balances.select("ledger_id", "forecast_day", "balance")


def _build_schedules(tables: TableFolder, rates: DataFrame | None = None) -> DataFrame:
    return forecast.build_recurring_schedules(
        tables.books(), tables["subcategories"], rates
    )


def _build_balance_intervals(tables: TableFolder, start: date) -> DataFrame:
    return forecast.compute_balance_intervals(
        _build_schedules(tables), tables["ledgers"], start
    )
