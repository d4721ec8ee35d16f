"""Plain-text rendering of reports for ledger owners."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    any_value,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
)

from ledgerloom.functions.money import money_text


def statement_lines(statement: DataFrame) -> DataFrame:
    """Format the statement as numbered lines, oldest month first."""
    oldest_first = Window.partitionBy("ledger_id").orderBy(desc("recency"))
    return statement.select(
        "ledger_id",
        row_number().over(oldest_first).alias("line_no"),
        _format_totals_line(col("month_label"), "income", "expenses").alias(
            "line_text"
        ),
    )


def breakdown_lines(breakdown: DataFrame) -> DataFrame:
    """Format the breakdown with amounts like `135.00 EUR` and percentages like `98.5%`."""
    percentage_text = bround("percentage", 1).cast("decimal(38,1)").cast("string")
    return breakdown.withColumns(
        {
            "amount": money_text(col("amount")),
            "percentage": concat(percentage_text, lit("%")),
        }
    )


def render_report_documents(statement: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Render one `document` per ledger, with at most one line per report month and subcategory."""
    month_key = ["ledger_id", "report_month"]
    subcategory_name = coalesce("subcategory", lit("Unnamed"))
    detail_line = format_string("%s: %s (%s)", subcategory_name, "amount", "percentage")
    details_by_month = breakdown_lines(breakdown).groupBy(*month_key)
    monthly_rows = statement.join(
        details_by_month.agg(
            _concat_ordered_lines(detail_line, by="share_rank").alias("details")
        ),
        month_key,
        "left",
    )
    month_line = _format_totals_line(col("month_label"), "income", "expenses")
    month_section = format_string(
        "\nSpending in %s\n%s", "month_label", coalesce("details", lit("Nothing spent"))
    )
    document = concat_ws(
        "\n",
        format_string("Financial report of ledger %d", "ledger_id"),
        _concat_ordered_lines(month_line, by="report_month"),
        any_value(
            _format_totals_line(lit("All time"), "all_time_income", "all_time_expenses")
        ),
        _concat_ordered_lines(month_section, by="report_month"),
    )
    return monthly_rows.groupBy("ledger_id").agg(document.alias("document"))


def _format_totals_line(period: Column, income_col: str, expenses_col: str) -> Column:
    formatted_totals = (money_text(col(name)) for name in (income_col, expenses_col))
    return format_string("%s: Income: %s, Expenses: %s", period, *formatted_totals)


def _concat_ordered_lines(line: Column, by: str) -> Column:
    """Aggregate a group's lines into one newline-separated string, sorted on the `by` column."""
    return concat_ws(
        "\n", sort_array(collect_list(struct(by, line.alias("line"))))["line"]
    )
