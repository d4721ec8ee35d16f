"""Reconcile the books against each owner's actual balance.

The expected balance is income minus expenses plus net debt. Any difference from the actual balance
is treated as unrecorded income or an unrecorded expense.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from ledgerloom.functions.kinds import (
    UNRECORDED_EXPENSE_ID,
    UNRECORDED_INCOME_ID,
    is_expense,
    is_income,
    reconciliation_kind,
)
from ledgerloom.functions.money import MONEY, TOTAL, zero_if_null, total
from ledgerloom.operators.books import ITEM_COLUMNS, ONE_TIME, TRANSACTION_KEY, Books
from ledgerloom.operators.conversion import join_items_with_base_amounts
from ledgerloom.operators.debts import compute_total_net_debt
from ledgerloom.operators.posting import with_next_id


def classify_for_reconciliation(transactions: DataFrame) -> DataFrame:
    """Add `kind`, which is null for transactions excluded from reconciliation."""
    kind = reconciliation_kind(col("description"), col("subcategory_id"))
    return transactions.withColumn("kind", kind)


def get_reconciliation_items(books: Books, rates: DataFrame | None = None) -> DataFrame:
    """Return the items included in reconciliation, regardless of payer and including refunds."""
    included = classify_for_reconciliation(books.transactions).filter(
        col("kind").isNotNull()
    )
    items = join_items_with_base_amounts(Books(included, books.items), rates)
    return items.select(*ITEM_COLUMNS, "kind", "txn_date")


def sum_income_and_expenses(items: DataFrame, *group_cols: str) -> DataFrame:
    """Sum `get_reconciliation_items` by ledger and `group_cols`, and count the unpriced items."""
    return items.groupBy("ledger_id", *group_cols).agg(
        total("base_amount", where=is_income()).alias("income"),
        total("base_amount", where=is_expense()).alias("expenses"),
        count_if(col("base_amount").isNull()).alias("unpriced_count"),
    )


def compute_daily_book_balance(items: DataFrame) -> DataFrame:
    """Return the totals and end-of-day `book_balance` for each day that has items."""
    running_window = Window.partitionBy("ledger_id").orderBy("txn_date")
    balance = F.sum(book_net()).over(running_window).cast(TOTAL)
    return sum_income_and_expenses(items, "txn_date").withColumn(
        "book_balance", balance
    )


def book_net() -> Column:
    """Return `income` minus `expenses`."""
    return (col("income") - col("expenses")).cast(TOTAL)


def compute_reconciliation_gaps(
    ledgers: DataFrame, items: DataFrame, balances: DataFrame
) -> DataFrame:
    """Compute the `gap` and its components for each ledger with a known actual balance.

    `items` comes from `get_reconciliation_items`, and `balances` from
    `operators.debts.convert_balances_to_base`. A positive gap means the expected balance exceeds
    the actual balance, which indicates an unrecorded expense.
    """
    components = (
        ledgers.filter(col("fact_balance").isNotNull())
        .join(sum_income_and_expenses(items), "ledger_id", "left")
        .join(compute_total_net_debt(balances), "ledger_id", "left")
        .select(
            "ledger_id",
            *(
                zero_if_null(name).alias(name)
                for name in ("income", "expenses", "net_debt")
            ),
            "fact_balance",
        )
    )
    gap = (book_net() + col("net_debt") - col("fact_balance")).cast(TOTAL)
    subcategory = when(gap > 0, UNRECORDED_EXPENSE_ID).when(
        gap < 0, UNRECORDED_INCOME_ID
    )
    return components.withColumns(
        {"gap": gap, "posted_subcategory_id": subcategory.cast("bigint")}
    )


def with_adjustment_id(gaps: DataFrame, books: Books) -> DataFrame:
    """Add the `transaction_id` to use for each gap's adjustment posting."""
    return with_next_id(gaps, books)


def post_adjustments(gaps: DataFrame, as_of: date) -> DataFrame:
    """Build an adjustment posting for each nonzero gap, using the ids from `with_adjustment_id`."""
    return gaps.filter((col("gap") != 0) & _absolute_gap().isNotNull()).select(
        *TRANSACTION_KEY,
        lit(as_of).alias("txn_date"),
        col("posted_subcategory_id").alias("subcategory_id"),
        lit(ONE_TIME).alias("repeat_interval"),
        lit(None).cast("timestamp").alias("updated_at"),
        _absolute_gap().alias("amount"),
    )


def unpostable_gaps(gaps: DataFrame) -> DataFrame:
    """Return the gaps that overflow the item amount type. They are left open for manual review."""
    return gaps.filter(_absolute_gap().isNull())


def _absolute_gap() -> Column:
    return F.abs("gap").try_cast(MONEY)
