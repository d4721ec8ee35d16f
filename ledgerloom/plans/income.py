"""Income job: post valid manual income entries and reject the rest."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.functions.kinds import INCOME_SOURCES
from ledgerloom.operators import directories, income
from ledgerloom.operators.books import MANUAL, Books
from ledgerloom.operators.keyed import anti_join
from ledgerloom.operators.posting import postings_to_books
from ledgerloom.session import materialize
from ledgerloom.sources.table_folder import ChangeSet, TableFolder, to_fact_tables


def run_income(
    spark: SparkSession,
    entry_folder: str,
    ledger_folder: str,
    run_time: datetime,
    marks: Mapping | None = None,
) -> TableFolder:
    """Append a transaction and an item per valid entry; write the rest to `rejected_income`."""
    ledger = TableFolder(spark, ledger_folder)
    entries = TableFolder(spark, entry_folder)["income_entries"]
    validated_entries = materialize(
        income.validate_income_entries(entries, ledger["ledgers"])
    )
    changes = ChangeSet(
        append=build_income_appends(
            validated_entries, ledger, ledger.books(), lit(run_time)
        ),
        replace={"rejected_income": income.get_rejected_entries(validated_entries)},
    )
    return ledger.publish(changes, marks)


def build_income_appends(
    validated_entries: DataFrame, ledger: TableFolder, books: Books, posted_at: Column
) -> dict[str, DataFrame]:
    """Return the rows to append to each table when posting the validated entries.

    `posted_income` maps each entry to its transaction. It is published atomically with the books,
    so any entry it contains has already been posted and is skipped. `books` must cover every
    ledger that the entries belong to.
    """
    valid = income.valid_entries(validated_entries)
    unposted = anti_join(valid, ledger.lookup("posted_income", valid), ["entry_id"])
    postings = materialize(income.post_income(unposted, books))
    return to_fact_tables(
        postings_to_books(postings.withColumn("updated_at", posted_at), MANUAL)
    ) | {
        "posted_income": postings,
        "categories": directories.new_reserved_categories(
            ledger.or_empty("categories")
        ),
        "subcategories": directories.new_reserved_subcategories(
            ledger.or_empty("subcategories"), INCOME_SOURCES
        ),
    }
