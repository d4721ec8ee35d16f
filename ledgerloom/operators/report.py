"""Build the monthly report: a statement of income and expenses, and spending by subcategory.

Every operator aggregates by ledger and month before ranking or computing running totals, so a
window partition has at most one row per month and subcategory regardless of ledger size.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from ledgerloom.functions.dates import month_label, month_start, report_month
from ledgerloom.functions.kinds import is_expense, is_income, report_kind
from ledgerloom.functions.money import TOTAL, zero_if_null, percent_of, total
from ledgerloom.operators.books import Books, filter_positive_items
from ledgerloom.operators.conversion import join_items_with_base_amounts
from ledgerloom.operators.hot_groups import with_row_number

REPORT_MONTHS = 3

# Subcategories below this share of a month's expenses are grouped into one chart slice.
MIN_SLICE_SHARE = Decimal("0.02")
OTHERS_LABEL = "Others"


def classify_for_report(transactions: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Inner join transactions to their subcategories, and add `month` and `kind`."""
    return transactions.join(subcategories, "subcategory_id").withColumns(
        {"month": month_start("txn_date"), "kind": report_kind(col("subcategory_id"))}
    )


def report_rows(
    books: Books, subcategories: DataFrame, rates: DataFrame | None = None
) -> DataFrame:
    """Return reportable payments at their stored base amounts, or revalued if `rates` is given."""
    reportable = Books(
        classify_for_report(books.transactions, subcategories),
        filter_positive_items(books.items),
    )
    return with_amount_eur(join_items_with_base_amounts(reportable, rates))


def with_amount_eur(payments: DataFrame) -> DataFrame:
    """Add `amount_eur` and `unpriced_count`, which are 0 and 1 where `base_amount` is null."""
    is_unpriced = col("base_amount").isNull()
    return payments.withColumns(
        {
            "amount_eur": zero_if_null("base_amount"),
            "unpriced_count": is_unpriced.cast("int"),
        }
    )


def aggregate_report_rows(rows: DataFrame) -> DataFrame:
    """Sum report rows by ledger, month, kind and subcategory name, the report's finest grain."""
    return rows.groupBy("ledger_id", "month", "kind", "subcategory").agg(
        total("amount_eur").alias("amount_eur"),
        F.sum("unpriced_count").alias("unpriced_count"),
    )


def collapse_old_months(
    aggregates: DataFrame, months: int = REPORT_MONTHS
) -> DataFrame:
    """Roll up older months, which only contribute to all-time totals, into a single null month."""
    is_recent = col("recency") <= months
    detail_cols = {
        name: when(is_recent, col(name)) for name in ("month", "subcategory")
    }
    return aggregate_report_rows(_with_recency(aggregates).withColumns(detail_cols))


def monthly_totals(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum `income` and `expenses` per ledger for every `month` that has report rows."""
    return rows.groupBy("ledger_id", "month").agg(
        total("amount_eur", where=is_income()).alias("income"),
        total("amount_eur", where=is_expense()).alias("expenses"),
        F.sum("unpriced_count").alias("unpriced_count"),
        *extra_aggs,
    )


def build_monthly_totals_table(rows: DataFrame) -> DataFrame:
    """Return `monthly_totals` in its table schema. `row_count` shows when a month becomes empty."""
    return with_month_text(monthly_totals(rows, count("*").alias("row_count")))


def with_month_text(df: DataFrame) -> DataFrame:
    """Replace the date column `month` with the string column `report_month`."""
    return df.select(
        *(report_month() if name == "month" else name for name in df.columns)
    )


def with_cumulative_totals(monthly: DataFrame) -> DataFrame:
    """Add running totals of income and expenses to `monthly_totals`."""
    running_window = Window.partitionBy("ledger_id").orderBy("month")
    return monthly.select(
        "ledger_id",
        report_month(),
        "income",
        "expenses",
        F.sum("income").over(running_window).cast(TOTAL).alias("income_to_date"),
        F.sum("expenses").over(running_window).cast(TOTAL).alias("expenses_to_date"),
        "unpriced_count",
    )


def sum_by_kind(rows: DataFrame) -> DataFrame:
    """Sum each ledger's income and expenses over all its report rows."""
    return rows.groupBy("ledger_id").agg(
        total("amount_eur", where=is_income()).alias("all_time_income"),
        total("amount_eur", where=is_expense()).alias("all_time_expenses"),
    )


def filter_last_n_months(
    aggregates: DataFrame, months: int = REPORT_MONTHS
) -> DataFrame:
    """Keep each ledger's latest active months, consecutive or not; `recency` 1 is the latest."""
    return _with_recency(aggregates).filter(col("recency") <= months)


def compute_recent_totals(monthly: DataFrame, months: int = REPORT_MONTHS) -> DataFrame:
    """Sum each ledger's latest `monthly_totals` and include the first and last month covered."""
    latest = with_month_text(filter_last_n_months(monthly, months))
    return latest.groupBy("ledger_id").agg(
        F.min("report_month").alias("first_month"),
        F.max("report_month").alias("last_month"),
        total("income").alias("income"),
        total("expenses").alias("expenses"),
    )


def build_monthly_statement(
    monthly: DataFrame, months: int = REPORT_MONTHS
) -> DataFrame:
    """Return the latest `monthly_totals` with the ledger's all-time totals on each row."""
    ledger_window = Window.partitionBy("ledger_id")
    all_time_cols = {
        f"all_time_{kind}": F.sum(kind).over(ledger_window).cast(TOTAL)
        for kind in ("income", "expenses")
    }
    return filter_last_n_months(monthly.withColumns(all_time_cols), months).select(
        "ledger_id",
        report_month(),
        month_label("month").alias("month_label"),
        "recency",
        "income",
        "expenses",
        *all_time_cols,
    )


def sum_expenses_by_subcategory(
    aggregates: DataFrame, months: int = REPORT_MONTHS
) -> DataFrame:
    """Return the `amount` spent per subcategory name in each of the latest active months."""
    expenses = filter_last_n_months(aggregates, months).filter(is_expense())
    return expenses.select(
        "ledger_id", "month", "subcategory", col("amount_eur").alias("amount")
    )


def expense_share() -> Column:
    """Return `amount` as a percentage of the ledger's expenses in that month."""
    return percent_of(col("amount"), _month_total()).alias("percentage")


def rank_expense_breakdown(spending: DataFrame) -> DataFrame:
    """Add each row's monthly share and rank (largest first) to `sum_expenses_by_subcategory`."""
    rank_window = Window.partitionBy("ledger_id", "month").orderBy(
        desc("amount"), asc_nulls_last("subcategory")
    )
    return spending.select(
        "ledger_id",
        report_month(),
        "subcategory",
        "amount",
        expense_share(),
        row_number().over(rank_window).alias("share_rank"),
    )


def collapse_small_subcategories(
    spending: DataFrame, threshold: Decimal = MIN_SLICE_SHARE
) -> DataFrame:
    """Return each month's chart slices, which sum to the month's expenses.

    Subcategories below `threshold` or with a null name are grouped into `Others`, together with any
    actual subcategory of that name.
    """
    meets_threshold = col("amount") >= _month_total() * lit(threshold)
    slice_name = coalesce(when(meets_threshold, col("subcategory")), lit(OTHERS_LABEL))
    return (
        spending.withColumn("slice_name", slice_name)
        .groupBy("ledger_id", "month", "slice_name")
        .agg(total("amount").alias("amount"))
        .select("ledger_id", report_month(), "slice_name", "amount", expense_share())
    )


def number_rows_newest_first(books: Books, subcategories: DataFrame) -> DataFrame:
    """Return all report rows, numbered within each ledger from newest to oldest."""
    output_cols = [
        "transaction_id",
        "item_seq",
        "txn_date",
        "month",
        "subcategory",
        "kind",
        "amount_eur",
    ]
    numbered = with_row_number(
        report_rows(books, subcategories).select("ledger_id", *output_cols),
        ["ledger_id"],
        [desc("txn_date"), "transaction_id", "item_seq"],
        census=books.items,
    )
    return with_month_text(numbered.select("ledger_id", "row_no", *output_cols))


def _with_recency(aggregates: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("ledger_id").orderBy(desc_nulls_last("month"))
    return aggregates.withColumn("recency", dense_rank().over(recency_window))


def _month_total() -> Column:
    return F.sum("amount").over(Window.partitionBy("ledger_id", "month")).cast(TOTAL)
