"""Spending analytics beyond the monthly report, all based on the report's expense rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    grouping,
    row_number,
    when,
    year,
)

from ledgerloom.functions.dates import month_index, report_month
from ledgerloom.functions.kinds import is_expense
from ledgerloom.functions.money import TOTAL, zero_if_null, percent_of, total
from ledgerloom.operators.books import TRANSACTION_KEY, Books, filter_positive_items
from ledgerloom.operators.hot_groups import SkewSplit, row_count
from ledgerloom.operators.report import (
    REPORT_MONTHS,
    classify_for_report,
    filter_last_n_months,
    report_rows,
)


def expense_rows(books: Books, subcategories: DataFrame) -> DataFrame:
    """Return the report rows that are expenses."""
    return report_rows(books, subcategories).filter(is_expense())


def get_reported_transactions(books: Books, subcategories: DataFrame) -> DataFrame:
    """Return the transactions that have report rows, with those rows summed as `amount_eur`."""
    grouped_items = filter_positive_items(books.items).groupBy(*TRANSACTION_KEY)
    amounts = grouped_items.agg(total("base_amount").alias("amount_eur"))
    return classify_for_report(books.transactions, subcategories).join(
        amounts, TRANSACTION_KEY
    )


def report_year() -> Column:
    """Return the year of `txn_date` as `report_year`."""
    return year("txn_date").alias("report_year")


def build_category_rollup(books: Books, subcategories: DataFrame) -> DataFrame:
    """Roll up yearly spending per ledger at three tiers: `subcategory`, `category` and `total`."""
    group_cols = ["ledger_id", "report_year", "category_id", "subcategory_id"]
    subcategory_totals = (
        get_reported_transactions(books, subcategories)
        .filter(is_expense())
        .withColumn("report_year", report_year())
        .groupBy(*group_cols)
        .agg(total("amount_eur").alias("amount"), count("*").alias("transaction_count"))
    )
    tier = (
        when(grouping("category_id") == 1, "total")
        .when(grouping("subcategory_id") == 1, "category")
        .otherwise("subcategory")
    )
    return (
        subcategory_totals.groupingSets(
            [group_cols, group_cols[:3], group_cols[:2]], *group_cols
        )
        .agg(
            tier.alias("tier"),
            total("amount").alias("amount"),
            F.sum("transaction_count").alias("transaction_count"),
        )
        .select(*group_cols[:2], "tier", *group_cols[2:], "amount", "transaction_count")
    )


def group_payer_totals(
    books: Books, subcategories: DataFrame, groups: DataFrame, users: DataFrame
) -> DataFrame:
    """Sum each group's expenses by payer, keeping rows with no matching group or user name."""
    group_key = ["ledger_id", "group_id"]
    payer_totals = (
        expense_rows(books, subcategories)
        .groupBy(*group_key, "user_id")
        .agg(
            total("amount_eur").alias("paid"),
            count_distinct("transaction_id").alias("transaction_count"),
        )
    )
    return (
        SkewSplit.of(payer_totals, group_key)
        .with_totals(group_total=F.sum("paid"))
        .rows()
        .join(groups, group_key, "left")
        .join(users, ["ledger_id", "user_id"], "left")
        .select(
            *group_key,
            "user_id",
            "group_name",
            "user_name",
            "paid",
            "transaction_count",
            percent_of(col("paid"), col("group_total")).alias("percentage"),
        )
    )


def monthly_changes(books: Books, subcategories: DataFrame) -> DataFrame:
    """Return monthly spending per subcategory with month-over-month and year-over-year changes."""
    month_window = Window.partitionBy("ledger_id", "subcategory_id").orderBy("month_no")

    def change_since(months_ago: int) -> Column:
        prior_amount = F.max("amount").over(
            month_window.rangeBetween(-months_ago, -months_ago)
        )
        return (col("amount") - zero_if_null(prior_amount)).cast(TOTAL)

    return (
        expense_rows(books, subcategories)
        .groupBy("ledger_id", "subcategory_id", "month")
        .agg(total("amount_eur").alias("amount"))
        .withColumn("month_no", month_index("month"))
        .select(
            "ledger_id",
            "subcategory_id",
            report_month(),
            "amount",
            change_since(1).alias("month_change"),
            change_since(12).alias("year_change"),
        )
    )


def find_largest_expenses(
    books: Books, subcategories: DataFrame, top_n: int = 5, months: int = REPORT_MONTHS
) -> DataFrame:
    """Return each ledger's `top_n` largest expenses in each of its latest active months.

    Each task shuffles only its local top rows per month. Income is also ranked and is filtered out
    last, because an income-only month still counts as active.
    """
    rank_window = Window.partitionBy("ledger_id", "month", "kind").orderBy(
        desc("amount_eur"), "transaction_id"
    )
    largest = (
        get_reported_transactions(books, subcategories)
        .withColumn("size_rank", row_number().over(rank_window))
        .filter(col("size_rank") <= top_n)
    )
    output_cols = [
        "size_rank",
        "transaction_id",
        "txn_date",
        "description",
        "amount_eur",
    ]
    recent = filter_last_n_months(largest, months).filter(is_expense())
    return recent.select("ledger_id", report_month(), *output_cols)


def compute_peer_percentiles(books: Books, subcategories: DataFrame) -> DataFrame:
    """Return yearly spending by ledger and subcategory, and the percent of peers spending less."""
    peer_key = ["report_year", "subcategory_id"]
    yearly_totals = (
        expense_rows(books, subcategories)
        .groupBy("ledger_id", report_year(), "subcategory_id")
        .agg(total("amount_eur").alias("amount"))
    )
    peers = SkewSplit.of(yearly_totals, peer_key)
    numbered = peers.with_preceding(
        ["amount", "ledger_id"], place=row_count()
    ).with_totals(peer_count=count("*"))
    ties = SkewSplit.of(numbered.rows(), [*peer_key, "amount"], census=peers.rows())
    percent_below = percent_of(col("below_count"), col("peer_count")).alias(
        "percent_below"
    )
    ranked = ties.with_totals(below_count=F.min("place")).rows()
    return ranked.select(*yearly_totals.columns, "peer_count", percent_below)


def unusual_expenses(
    books: Books, subcategories: DataFrame, factor: int = 10, min_peers: int = 5
) -> DataFrame:
    """Return expenses above `factor` times the lower median for their ledger and subcategory."""
    amount = col("amount_eur")
    peer_count = col("peer_count")
    expenses = (
        get_reported_transactions(books, subcategories)
        .filter(is_expense() & (amount > 0))
        .select(*TRANSACTION_KEY, "subcategory_id", amount)
    )
    is_median = col("place") == floor((peer_count - 1) / 2)
    return (
        SkewSplit.of(
            expenses, ["ledger_id", "subcategory_id"], census=books.transactions
        )
        .with_preceding([amount, "transaction_id"], place=row_count())
        .with_totals(peer_count=count("*"))
        .with_totals(typical_amount=F.max(when(is_median, amount)))
        .rows()
        .filter((peer_count >= min_peers) & (amount > col("typical_amount") * factor))
        .select(*expenses.columns, "typical_amount", peer_count)
    )
