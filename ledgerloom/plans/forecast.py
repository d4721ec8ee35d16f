"""Forecast job: project every ledger's balance from a start date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import SparkSession

from ledgerloom.operators import forecast
from ledgerloom.session import materialize
from ledgerloom.sources.table_folder import ChangeSet, TableFolder


def get_forecast_folder(output_folder: str, start: date) -> str:
    """Return the output path of the forecast for the given start date."""
    return f"{output_folder}/forecast/{start.isoformat()}"


def run_forecast(
    spark: SparkSession,
    ledger_folder: str,
    output_folder: str,
    start: date,
    marks: Mapping | None = None,
) -> TableFolder:
    """Publish `daily_forecast` and its `checkpoints`, overwriting any earlier run for that date.

    `skipped_ledgers` and `capped_ledgers` list the ledgers whose forecast was skipped or truncated.
    """
    ledger = TableFolder(spark, ledger_folder)
    ledgers = ledger["ledgers"]
    schedules = forecast.build_recurring_schedules(
        ledger.books(), ledger["subcategories"]
    )
    intervals = materialize(
        forecast.compute_balance_intervals(schedules, ledgers, start)
    )
    changes = ChangeSet(
        replace={
            "daily_forecast": forecast.daily_forecast(intervals),
            "skipped_ledgers": forecast.skipped_ledgers(ledgers),
            "capped_ledgers": forecast.capped_ledgers(ledgers),
        },
        export={"checkpoints": forecast.get_forecast_checkpoints(intervals)},
    )
    return TableFolder(spark, get_forecast_folder(output_folder, start)).publish(
        changes, marks
    )
