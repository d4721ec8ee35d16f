"""Onboarding job: bootstrap new ledgers from the expense feed and exchange rates alone."""

from pyspark.sql import SparkSession

from ledgerloom.operators import report, sync
from ledgerloom.operators.books import ITEM_COLUMNS, filter_positive_items
from ledgerloom.operators.conversion import converted_amount
from ledgerloom.operators.feed import explode_shares, undated_expenses
from ledgerloom.operators.rates import base_rates, with_day_rates
from ledgerloom.plans.sync import find_new_category_rows
from ledgerloom.session import materialize
from ledgerloom.sources.table_folder import ChangeSet, TableFolder


def run_onboarding(
    spark: SparkSession, feed_folder: str, rate_folder: str, ledger_folder: str
) -> TableFolder:
    """Create the currency-converted fact tables and their `monthly_totals` in a new folder.

    There is no stored data to merge, so each expense is joined to its subcategory and rates before
    its shares are exploded. Items and totals then need no join between the fact tables.
    """
    feeds = TableFolder(spark, feed_folder)
    ledger = TableFolder(spark, ledger_folder)
    if "ledger_transactions" in ledger:
        raise FileExistsError(
            f"{ledger.path} already has transactions; refresh it instead"
        )
    feed = feeds["expense_feed"]
    category_tree = feeds["category_tree"]
    rates = base_rates(TableFolder(spark, rate_folder)["rate_docs"])
    new_category_rows = find_new_category_rows(feeds, ledger)
    subcategories = ledger.or_empty("subcategories").union(
        new_category_rows["subcategories"]
    )

    expenses = materialize(
        sync.filter_dated_expenses(sync.get_latest_live_expenses(feed))
    )
    enriched_expenses = with_day_rates(
        sync.resolve_subcategory(expenses, category_tree), rates
    )
    shares = explode_shares(enriched_expenses).withColumn(
        "base_amount", converted_amount()
    )
    report_rows = report.with_amount_eur(
        report.classify_for_report(filter_positive_items(shares), subcategories)
    )
    tables = {
        "ledger_transactions": sync.expenses_to_transactions(expenses, category_tree),
        "ledger_items": shares.select(*ITEM_COLUMNS),
        "monthly_totals": report.build_monthly_totals_table(report_rows),
        "undated_expenses": undated_expenses(feed),
    }
    return ledger.publish(ChangeSet(replace=tables, append=new_category_rows))
