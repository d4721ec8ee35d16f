"""Reconciliation job: compute each ledger's balance gap and post it as an adjustment."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.kinds import ADJUSTMENTS
from ledgerloom.operators import debts, reconciliation
from ledgerloom.operators.books import ADJUSTMENT
from ledgerloom.operators.directories import new_reserved_subcategories
from ledgerloom.operators.posting import postings_to_books
from ledgerloom.operators.rates import latest_rates, get_rates_to_target
from ledgerloom.session import materialize
from ledgerloom.sources.table_folder import ChangeSet, TableFolder, to_fact_tables


def run_reconciliation(
    spark: SparkSession,
    ledger_folder: str,
    feed_folder: str,
    rate_folder: str,
    as_of: date,
    marks: Mapping | None = None,
) -> TableFolder:
    """Post every gap as unrecorded income or expense, so that a rerun finds no gaps.

    `reconciliation` holds the gaps before adjustment. `unvalued_items` and `unvalued_debts` list
    the rows with no base-currency value, which may be the root cause of a gap.
    """
    ledger = TableFolder(spark, ledger_folder)
    books = ledger.books()
    items = reconciliation.get_reconciliation_items(books)
    rates = latest_rates(
        get_rates_to_target(TableFolder(spark, rate_folder)["rate_docs"]), as_of
    )
    friends = TableFolder(spark, feed_folder)["friend_feed"]
    balances = materialize(debts.convert_balances_to_base(friends, rates))
    gaps = reconciliation.compute_reconciliation_gaps(
        ledger["ledgers"], items, balances
    )
    gaps_with_ids = materialize(reconciliation.with_adjustment_id(gaps, books))
    adjustments = postings_to_books(
        reconciliation.post_adjustments(gaps_with_ids, as_of), ADJUSTMENT
    )
    new_subcategories = new_reserved_subcategories(
        ledger.or_empty("subcategories"), ADJUSTMENTS
    )
    changes = ChangeSet(
        append=to_fact_tables(adjustments) | {"subcategories": new_subcategories},
        replace={
            "reconciliation": gaps_with_ids.select(*gaps.columns),
            "unpostable_gaps": reconciliation.unpostable_gaps(gaps_with_ids).select(
                *gaps.columns
            ),
            "unvalued_items": books.items.filter(col("base_amount").isNull()),
            "unvalued_debts": balances.filter(col("base_value").isNull()).drop(
                "base_value"
            ),
        },
    )
    return ledger.publish(changes, marks)
