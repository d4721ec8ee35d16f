"""Run all six jobs in dependency order."""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgerloom.plans.conversion import run_conversion
from ledgerloom.plans.forecast import get_forecast_folder, run_forecast
from ledgerloom.plans.income import run_income
from ledgerloom.plans.reconciliation import run_reconciliation
from ledgerloom.plans.report import get_report_folder, run_report
from ledgerloom.plans.sync import run_sync
from ledgerloom.sources.table_folder import TableFolder

logger = logging.getLogger(__name__)


def run_all(
    spark: SparkSession,
    input_folder: str,
    ledger_folder: str,
    output_folder: str,
    run_time: datetime,
) -> list[str]:
    """Run sync, income, conversion, reconciliation, forecast and report; return the stages run.

    `run_time` is the run ID, which each stage publishes with its results as a completion marker.
    Rerunning with the same `run_time` resumes at the first stage that has not published.
    """
    day = run_time.date()
    run_id = run_time.isoformat()
    stages = {
        "sync": partial(run_sync, spark, input_folder, ledger_folder),
        "income": partial(run_income, spark, input_folder, ledger_folder, run_time),
        "conversion": partial(run_conversion, spark, ledger_folder, input_folder),
        "reconciliation": partial(
            run_reconciliation, spark, ledger_folder, input_folder, input_folder, day
        ),
        "forecast": partial(run_forecast, spark, ledger_folder, output_folder, day),
        "report": partial(run_report, spark, ledger_folder, output_folder, day),
    }
    dated_folders = {
        "forecast": get_forecast_folder(output_folder, day),
        "report": get_report_folder(output_folder, day),
    }
    executed_stages = []
    for stage, job in stages.items():
        if (
            TableFolder(spark, dated_folders.get(stage, ledger_folder)).mark(stage)
            == run_id
        ):
            logger.info("%s was already published by run %s", stage, run_id)
            continue
        logger.info("running %s", stage)
        job(marks={stage: run_id})
        executed_stages.append(stage)
    return executed_stages


def build_run_summary(
    spark: SparkSession, ledger_folder: str, output_folder: str, day: date
) -> DataFrame:
    """Summarize the published outputs of a day's run, with one row per ledger."""
    tables = TableFolder(spark, ledger_folder)
    checkpoints = TableFolder(spark, get_forecast_folder(output_folder, day))[
        "checkpoints"
    ]
    totals = TableFolder(spark, get_report_folder(output_folder, day))[
        "all_time_totals"
    ]
    count_sources = {
        "transaction_count": "ledger_transactions",
        "posted_income_count": "posted_income",
        "unvalued_item_count": "unvalued_items",
    }
    metric_dfs = [
        *(
            tables[table].groupBy("ledger_id").agg(count("*").alias(name))
            for name, table in count_sources.items()
        ),
        tables["reconciliation"].select("ledger_id", "gap"),
        checkpoints.filter(col("checkpoint") == "end").select(
            "ledger_id", col("balance").alias("forecast_end_balance")
        ),
        totals,
    ]
    summary = tables["ledgers"].select("ledger_id")
    for metric_df in metric_dfs:
        summary = summary.join(metric_df, "ledger_id", "left")
    return summary.fillna(0, list(count_sources))
