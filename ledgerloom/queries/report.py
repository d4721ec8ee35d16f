"""Queries for the monthly report and the pipelines that produce it."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import display, report
from ledgerloom.operators.rates import base_rates
from ledgerloom.plans.full_run import run_all, build_run_summary
from ledgerloom.plans.onboarding import run_onboarding
from ledgerloom.plans.refresh import run_refresh, update_monthly_totals
from ledgerloom.plans.report import get_report_folder, run_report
from ledgerloom.queries.defaults import AS_OF, RUN_TIME, create_working_copy
from ledgerloom.session import materialize, new_scratch_path
from ledgerloom.sources.table_folder import ChangeSet, TableFolder


def monthly_report(
    spark: SparkSession, folder: str, report_date: date = AS_OF
) -> DataFrame:
    """Run the report job and return each ledger's statement for its last three active months."""
    return run_report(spark, folder, new_scratch_path(spark), report_date)["statement"]


def monthly_income_expense(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's full history of monthly income and expenses, with running totals."""
    return report.with_cumulative_totals(report.monthly_totals(_rows(spark, folder)))


def expense_breakdown(
    spark: SparkSession, folder: str, report_date: date = AS_OF
) -> DataFrame:
    """Rank and export spending by subcategory for each ledger's last three active months."""
    breakdown = materialize(
        report.rank_expense_breakdown(_load_subcategory_expenses(spark, folder))
    )
    _export(spark, report_date, "breakdown_lines", display.breakdown_lines(breakdown))
    return breakdown


def expense_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's spending chart slices, grouping those under 2% into a single slice."""
    return report.collapse_small_subcategories(
        _load_subcategory_expenses(spark, folder)
    )


def report_rows_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payments included in each ledger's report, numbered from newest to oldest."""
    tables = TableFolder(spark, folder)
    return report.number_rows_newest_first(tables.books(), tables["subcategories"])


def export_report_lines(
    spark: SparkSession, folder: str, report_date: date = AS_OF
) -> DataFrame:
    """Export each ledger's statement as lines of text that can be sent to its owner."""
    statement = report.build_monthly_statement(
        report.monthly_totals(_rows(spark, folder))
    )
    return _export(
        spark, report_date, "statement_lines", display.statement_lines(statement)
    )


def report_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Render one text report per ledger with its statement, totals and monthly breakdowns."""
    aggregated = materialize(
        report.collapse_old_months(report.aggregate_report_rows(_rows(spark, folder)))
    )
    statement = report.build_monthly_statement(report.monthly_totals(aggregated))
    breakdown = report.rank_expense_breakdown(
        report.sum_expenses_by_subcategory(aggregated)
    )
    return display.render_report_documents(statement, breakdown)


def recent_totals(
    spark: SparkSession, folder: str, months: int = report.REPORT_MONTHS
) -> DataFrame:
    """Sum each ledger's income and expenses over the months shown in its report."""
    return report.compute_recent_totals(
        report.monthly_totals(_rows(spark, folder)), months
    )


def totals_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each ledger's all-time income and expenses, using the same rules as the report."""
    return report.sum_by_kind(_rows(spark, folder))


def convert_then_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return income and expenses at daily rates for each ledger's last three active months."""
    tables = TableFolder(spark, folder)
    rates = base_rates(tables["rate_docs"])
    monthly_totals = report.monthly_totals(
        report.report_rows(tables.books(), tables["subcategories"], rates)
    )
    return report.with_month_text(report.filter_last_n_months(monthly_totals)).drop(
        "recency"
    )


def feed_to_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Onboard ledgers from only the feed and exchange rates, and return their monthly totals."""
    ledger_tables = run_onboarding(spark, folder, folder, new_scratch_path(spark))
    return ledger_tables["monthly_totals"].drop("row_count")


def refresh_changed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly totals from stored data, refresh from the feed and return changed months."""
    ledger_folder = create_working_copy(spark, folder).path
    update_monthly_totals(spark, ledger_folder)
    return run_refresh(spark, folder, folder, ledger_folder)["monthly_changes"]


def run_all_jobs(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all six jobs in order and return a summary of each ledger's final state."""
    ledger_folder = create_working_copy(spark, folder).path
    output_folder = new_scratch_path(spark)
    run_all(spark, folder, ledger_folder, output_folder, run_time)
    return build_run_summary(spark, ledger_folder, output_folder, run_time.date())


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return report.report_rows(tables.books(), tables["subcategories"])


def _load_subcategory_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return report.sum_expenses_by_subcategory(
        report.aggregate_report_rows(_rows(spark, folder))
    )


def _export(
    spark: SparkSession, report_date: date, name: str, lines: DataFrame
) -> DataFrame:
    output_tables = TableFolder(
        spark, get_report_folder(new_scratch_path(spark), report_date)
    )
    return output_tables.publish(ChangeSet(export={name: lines}))[name]
