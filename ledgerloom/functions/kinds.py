"""Classification of transactions as income or expense.

The kind is derived from the subcategory, never from the sign of the amount. Reconciliation,
reporting and forecasting each have their own rule, and the rules intentionally differ in edge
cases. `operators.audit.find_classification_mismatches` reports those differences.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when

from ledgerloom.functions.literals import map_lookup

INCOME = "Income"
EXPENSE = "Expense"

# Category and subcategory ids reserved for postings that do not come from the feed.
INCOME_CATEGORY_ID = 100
INCOME_SOURCES = {
    101: "Salary",
    102: "Business",
    103: "Gifts",
    104: "Grants",
    105: "Other",
}
UNRECORDED_EXPENSE_ID = 99
UNRECORDED_INCOME_ID = 106
ADJUSTMENTS = {
    UNRECORDED_EXPENSE_ID: "Unrecorded Expense",
    UNRECORDED_INCOME_ID: "Unrecorded Income",
}
RESERVED_SUBCATEGORIES = INCOME_SOURCES | ADJUSTMENTS


def reserved_subcategory_name(subcategory_id: Column) -> Column:
    """Look up the name of a reserved subcategory, or return null for any other id."""
    return map_lookup(subcategory_id, RESERVED_SUBCATEGORIES)


def reconciliation_kind(description: Column, subcategory_id: Column) -> Column:
    """Classify ids 100-106 or the description `Income` as income, and the rest as expense.

    Returns null if a null input leaves the condition undetermined.
    """
    is_income = (description == "Income") | subcategory_id.between(100, 106)
    return when(is_income, INCOME).when(~is_income, EXPENSE)


def report_kind(listed_id: Column) -> Column:
    """Classify ids 101-106 as income and other ids as expense.

    Returns null for an unlisted subcategory (null id).
    """
    return when(listed_id.between(101, 106), INCOME).when(
        listed_id.isNotNull(), EXPENSE
    )


def forecast_kind(listed_id: Column, repeat_interval: Column) -> Column:
    """Classify listed ids 1-99 as expense and 100-200 as income.

    Any other transaction is income if it repeats yearly, and null otherwise.
    """
    return (
        when(listed_id.between(1, 99), EXPENSE)
        .when(listed_id.between(100, 200), INCOME)
        .when(lower(repeat_interval) == "yearly", INCOME)
    )


def is_income() -> Column:
    """Return a predicate matching rows whose `kind` is income."""
    return col("kind") == INCOME


def is_expense() -> Column:
    """Return a predicate matching rows whose `kind` is expense."""
    return col("kind") == EXPENSE
