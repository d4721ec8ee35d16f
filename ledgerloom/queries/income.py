"""Queries for manually entered income."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.kinds import INCOME_SOURCES
from ledgerloom.operators import income
from ledgerloom.operators.directories import new_reserved_subcategories
from ledgerloom.operators.keyed import anti_join
from ledgerloom.operators.report import report_rows
from ledgerloom.plans.income import run_income
from ledgerloom.queries.defaults import AS_OF, RUN_TIME, create_working_copy
from ledgerloom.sources.table_folder import ChangeSet, TableFolder


def ingest_income(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the income job and return the transaction posted for each valid entry."""
    return run_income(spark, folder, create_working_copy(spark, folder).path, run_time)[
        "posted_income"
    ]


def rejected_income_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid income entries and return each with its first failed validation check."""
    tables = create_working_copy(spark, folder)
    validated_entries = income.validate_income_entries(
        tables["income_entries"], tables["ledgers"]
    )
    tables.publish(
        ChangeSet(
            replace={"rejected_income": income.get_rejected_entries(validated_entries)}
        )
    )
    return tables["rejected_income"]


def new_income_outlook(
    spark: SparkSession, folder: str, start: date = AS_OF
) -> DataFrame:
    """Project each ledger's income from new recurring entries over the next twelve months."""
    tables = TableFolder(spark, folder)
    return income.project_recurring_income(
        tables["income_entries"], tables["ledgers"], start
    )


def income_then_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly income by source, split into existing income and unposted new entries."""
    tables = TableFolder(spark, folder)
    existing_subcategories = tables["subcategories"]
    subcategories = existing_subcategories.union(
        new_reserved_subcategories(existing_subcategories, INCOME_SOURCES)
    )
    report_df = report_rows(tables.books(), subcategories)
    unposted_entries = anti_join(
        tables["income_entries"], tables.or_empty("posted_income"), ["entry_id"]
    )
    return income.aggregate_income_by_source(
        report_df, unposted_entries, tables["ledgers"]
    )
