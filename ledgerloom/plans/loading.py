"""Ingestion jobs that load JSON feeds, exchange rates and full ledger tables into a folder."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.rates import exchange_rates, find_unusable_documents
from ledgerloom.session import run_concurrently
from ledgerloom.sources.catalog import LEDGER_TABLES
from ledgerloom.sources.json_lines import read_json_lines
from ledgerloom.sources.table_folder import ChangeSet, TableFolder
from ledgerloom.sources.validation import check_rows, conform_to_schema


def load_json_feed(
    spark: SparkSession, path: str, name: str, feed_folder: str
) -> TableFolder:
    """Publish raw JSON files as the input table `name`, and malformed lines as `broken_<name>`."""
    parsed = read_json_lines(spark, path, name)
    changes = ChangeSet(replace={name: parsed.rows, f"broken_{name}": parsed.broken})
    return TableFolder(spark, feed_folder).publish(changes)


def load_rates(
    spark: SparkSession, rate_folder: str, output_folder: str
) -> TableFolder:
    """Publish parsed `exchange_rates`, and documents with no valid rate as `unusable_rate_docs`."""
    documents = TableFolder(spark, rate_folder)["rate_docs"]
    tables = {
        "exchange_rates": exchange_rates(documents),
        "unusable_rate_docs": find_unusable_documents(documents),
    }
    return TableFolder(spark, output_folder).publish(ChangeSet(replace=tables))


def copy_ledger(
    spark: SparkSession, source_folder: str, ledger_folder: str, buckets: int = 0
) -> TableFolder:
    """Copy the ledger tables in `source_folder` to `ledger_folder` as a self-contained snapshot.

    With `buckets`, transactions and items are bucketed so that they join without a shuffle. Later
    jobs preserve the bucketing. Choose a count that gives item buckets of a few hundred megabytes.
    """
    source = TableFolder(spark, source_folder)
    names = [name for name in LEDGER_TABLES if name in source]
    tables = run_concurrently(
        spark, (partial(source.as_written, name) for name in names)
    )
    return write_ledger(
        spark, dict(zip(names, tables, strict=True)), ledger_folder, buckets
    )


def write_ledger(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    ledger_folder: str,
    buckets: int = 0,
) -> TableFolder:
    """Validate the schema and key of each external table, then publish them all as one snapshot."""
    checks = [
        partial(check_rows, name, conform_to_schema(name, df))
        for name, df in tables.items()
    ]
    run_concurrently(spark, checks)
    return TableFolder(spark, ledger_folder).publish(
        ChangeSet(replace=tables, buckets=buckets)
    )
