"""Report job: build every ledger's statement, totals and spending by subcategory."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import SparkSession

from ledgerloom.operators import display, report
from ledgerloom.session import materialize
from ledgerloom.sources.table_folder import ChangeSet, TableFolder


def get_report_folder(output_folder: str, report_date: date) -> str:
    """Return the output path of the report for the given date."""
    return f"{output_folder}/report/{report_date.isoformat()}"


def run_report(
    spark: SparkSession,
    ledger_folder: str,
    output_folder: str,
    report_date: date,
    marks: Mapping | None = None,
) -> TableFolder:
    """Publish the report tables and their text exports, overwriting any earlier run for that date.

    The fact tables are joined once, and every output is derived from that pass's aggregates.
    """
    ledger = TableFolder(spark, ledger_folder)
    report_rows = report.report_rows(ledger.books(), ledger["subcategories"])
    aggregates = materialize(
        report.collapse_old_months(report.aggregate_report_rows(report_rows))
    )
    statement = report.build_monthly_statement(report.monthly_totals(aggregates))
    spending = report.sum_expenses_by_subcategory(aggregates)
    breakdown = report.rank_expense_breakdown(spending)
    changes = ChangeSet(
        replace={
            "statement": statement,
            "all_time_totals": report.sum_by_kind(aggregates),
            "slices": report.collapse_small_subcategories(spending),
            "breakdown": breakdown,
        },
        export={
            "statement_lines": display.statement_lines(statement),
            "breakdown_lines": display.breakdown_lines(breakdown),
        },
    )
    return TableFolder(spark, get_report_folder(output_folder, report_date)).publish(
        changes, marks
    )
