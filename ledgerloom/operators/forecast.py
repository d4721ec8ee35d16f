"""Forecast daily balances from recurring income and expenses.

A balance only changes on payment days, so it is computed as intervals between those days. The
daily series, checkpoints and overdraft warnings are all derived from these balance intervals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    least,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    when,
)

from ledgerloom.functions.dates import (
    day_text,
    last_day_of_period,
    month_start,
    report_month,
)
from ledgerloom.functions.kinds import forecast_kind, is_expense, is_income
from ledgerloom.functions.money import TOTAL, zero_if_null, total
from ledgerloom.operators.books import (
    TRANSACTION_KEY,
    Books,
    with_listed_subcategory_id,
)
from ledgerloom.operators.conversion import join_items_with_base_amounts
from ledgerloom.operators.hot_groups import skew_join
from ledgerloom.operators.recurrence import (
    expand_schedules,
    is_recurring,
    with_next_due,
    with_occurrence_count,
)
from ledgerloom.operators.report import report_rows
from ledgerloom.session import materialize, get_shuffle_partitions

MAX_FORECAST_YEARS = 5


def compute_forecast_horizons(ledgers: DataFrame, start: date) -> DataFrame:
    """Return `start_day` and `end_day` for each ledger with a balance and a requested forecast."""
    months = 12 * least("forecast_years", lit(MAX_FORECAST_YEARS))
    return ledgers.filter(_skip_reason().isNull()).select(
        "ledger_id",
        "fact_balance",
        lit(start).alias("start_day"),
        add_months(lit(start), months).alias("end_day"),
    )


def with_forecast_years(ledgers: DataFrame, years: int) -> DataFrame:
    """Set `forecast_years` for every ledger, overriding the owner's setting."""
    if not isinstance(years, int) or years < 1:
        raise ValueError(f"years must be a positive whole number, not {years!r}")
    return ledgers.withColumn("forecast_years", lit(years))


def skipped_ledgers(ledgers: DataFrame) -> DataFrame:
    """Return the ledgers excluded from the forecast, with the `reason`."""
    reasons = ledgers.select("ledger_id", _skip_reason().alias("reason"))
    return reasons.filter(col("reason").isNotNull())


def capped_ledgers(ledgers: DataFrame) -> DataFrame:
    """Return the ledgers whose requested horizon is capped at `MAX_FORECAST_YEARS`."""
    is_capped = _skip_reason().isNull() & (col("forecast_years") > MAX_FORECAST_YEARS)
    return ledgers.filter(is_capped).select("ledger_id", "forecast_years")


def _skip_reason() -> Column:
    return when(col("fact_balance").isNull(), "no_balance").when(
        zero_if_null("forecast_years") < 1, "no_years"
    )


def classify_for_forecast(
    transactions: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Convert recurring transactions to schedules. `kind` is null for those to be ignored."""
    recurring = with_listed_subcategory_id(
        transactions.filter(is_recurring("repeat_interval")), subcategories
    )
    return recurring.withColumns(
        {
            "kind": forecast_kind(col("listed_id"), col("repeat_interval")),
            "repeat_interval": lower("repeat_interval"),
            "anchor_date": col("txn_date"),
        }
    )


def get_first_item_per_transaction(
    items: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each transaction's first item amounts, plus `passthrough_cols` shared by its items."""
    first_amounts = (
        min_by(name, "item_seq").alias(name) for name in ("amount", "base_amount")
    )
    return items.groupBy(*TRANSACTION_KEY, *passthrough_cols).agg(*first_amounts)


def build_recurring_schedules(
    books: Books, subcategories: DataFrame, rates: DataFrame | None = None
) -> DataFrame:
    """Return each recurring transaction that has items, with its `amount` per occurrence.

    The amount comes from the first item only, which understates expenses with several payers;
    `compute_committed_spending` shows the difference. A null base amount is treated as 0.
    """
    recurring = classify_for_forecast(books.transactions, subcategories)
    items = join_items_with_base_amounts(Books(recurring, books.items), rates)
    schedule_cols = ["kind", "repeat_interval", "anchor_date"]
    return get_first_item_per_transaction(items, *schedule_cols).select(
        *TRANSACTION_KEY,
        *schedule_cols,
        zero_if_null("base_amount").alias("amount"),
        col("base_amount").isNull().alias("is_unpriced"),
    )


def payment_calendar(
    schedules: DataFrame, ledgers: DataFrame, start: date
) -> DataFrame:
    """Return every income and expense payment due within its ledger's forecast horizon."""
    classified = materialize(_filter_classified(schedules))
    horizons = compute_forecast_horizons(ledgers, start)
    classified = skew_join(
        classified, horizons, ["ledger_id"], "inner", ["transaction_id"]
    )
    payments = expand_schedules(
        _repartition_for_explode(classified, *TRANSACTION_KEY),
        lit(start),
        col("end_day"),
    )
    return payments.select(*TRANSACTION_KEY, "due_date", "kind", "amount")


def compute_daily_flows(
    schedules: DataFrame, ledgers: DataFrame, start: date
) -> DataFrame:
    """Aggregate each ledger's `incomes` and `expenses` for its start day and every payment day.

    Schedules with the same due dates are pre-aggregated before expansion. The remaining row count
    per ledger is bounded by the calendar, so a single task can process even the largest ledger.
    """
    horizons = compute_forecast_horizons(ledgers, start)
    aggregated = (
        with_next_due(_filter_classified(schedules), lit(start))
        .groupBy("ledger_id", "repeat_interval", col("next_due").alias("anchor_date"))
        .agg(
            total("amount", where=is_income()).alias("incomes"),
            total("amount", where=is_expense()).alias("expenses"),
            count_if("is_unpriced").alias("unpriced_count"),
            F.count("*").alias("payment_count"),
        )
    )
    # A placeholder schedule with no interval or amount gives every ledger a row on its start day.
    start_rows = horizons.select("ledger_id", col("start_day").alias("anchor_date"))
    partitioned = _repartition_for_explode(
        aggregated.unionByName(start_rows, allowMissingColumns=True), "ledger_id"
    )
    return (
        expand_schedules(
            partitioned.join(horizons, "ledger_id"), lit(start), col("end_day")
        )
        .groupBy(*horizons.columns, "due_date")
        .agg(
            total("incomes").alias("incomes"),
            total("expenses").alias("expenses"),
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("unpriced_count", "payment_count")
            ),
        )
    )


def compute_balance_intervals(
    schedules: DataFrame, ledgers: DataFrame, start: date
) -> DataFrame:
    """Extend `compute_daily_flows` with the `balance` valid from `due_date` through `last_day`.

    Payments on the start day are excluded because the actual balance already includes them.
    """
    window = Window.partitionBy("ledger_id").orderBy("due_date")
    net_flow = when(col("due_date") > start, col("incomes") - col("expenses")).cast(
        TOTAL
    )
    running_total = F.sum(net_flow).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return compute_daily_flows(schedules, ledgers, start).withColumns(
        {
            "balance": (col("fact_balance") + zero_if_null(running_total)).cast(TOTAL),
            "last_day": coalesce(date_sub(lead("due_date").over(window), 1), "end_day"),
        }
    )


def daily_forecast(balance_intervals: DataFrame) -> DataFrame:
    """Expand balance intervals to one row per ledger and day, without a shuffle."""
    days = balance_intervals.withColumn(
        "forecast_day", explode(sequence("due_date", "last_day"))
    )
    is_due = col("forecast_day") == col("due_date")
    flows = {
        name: when(is_due, col(name)).otherwise(0) for name in ("incomes", "expenses")
    }
    return days.withColumns(flows).select(
        "ledger_id", "forecast_day", *flows, "balance"
    )


def get_forecast_checkpoints(balance_intervals: DataFrame) -> DataFrame:
    """Return the balance at the `start`, on the first of each `month`, and at the `end`.

    A day that matches two checkpoint types produces one row for each.
    """
    day = col("forecast_day")
    checkpoint_conditions = {
        "start": day == col("start_day"),
        "month": F.day(day) == 1,
        "end": day == col("end_day"),
    }
    labels = [
        when(condition, label) for label, condition in checkpoint_conditions.items()
    ]
    return (
        balance_intervals.withColumn(
            "forecast_day", explode(sequence("due_date", "last_day"))
        )
        .filter(coalesce(*labels).isNotNull())
        .withColumn("checkpoint", explode(array(*labels)))
        .filter(col("checkpoint").isNotNull())
        .select(
            "ledger_id", "checkpoint", day, day_text(day).alias("day_text"), "balance"
        )
    )


def find_overdrafts(balance_intervals: DataFrame) -> DataFrame:
    """Return each overdrawn ledger's first overdraft date, days overdrawn and lowest balance."""
    interval_days = datediff("last_day", "due_date") + 1
    lowest = F.min(struct("balance", "due_date"))
    return (
        balance_intervals.filter(col("balance") < 0)
        .groupBy("ledger_id")
        .agg(
            F.min("due_date").alias("first_overdraft"),
            F.sum(interval_days).alias("overdrawn_days"),
            lowest["balance"].alias("lowest_balance"),
            lowest["due_date"].alias("lowest_day"),
        )
    )


def compute_committed_spending(
    books: Books, subcategories: DataFrame, start: date, months: int = 12
) -> DataFrame:
    """Aggregate upcoming recurring expenses per ledger and subcategory into three totals.

    `first_item_total` is the amount the forecast uses, `all_items_total` the amount paid by all
    users, and `owner_total` the amount paid by the ledger's owner.
    """
    per_occurrence_aggs = {
        "first_item_total": min_by("base_amount", "item_seq"),
        "all_items_total": total("base_amount"),
        "owner_total": total("base_amount", where=col("user_id") == col("ledger_id")),
    }
    amounts = (
        _filter_recurring_items(books)
        .groupBy(*TRANSACTION_KEY)
        .agg(*(amount.alias(name) for name, amount in per_occurrence_aggs.items()))
    )
    expenses = classify_for_forecast(books.transactions, subcategories).filter(
        is_expense()
    )
    count = col("occurrence_count")
    return (
        with_occurrence_count(expenses, lit(start), last_day_of_period(start, months))
        .join(amounts, TRANSACTION_KEY)
        .groupBy("ledger_id", "subcategory_id")
        .agg(
            F.sum(count).alias("occurrence_count"),
            *(total(col(name) * count).alias(name) for name in per_occurrence_aggs),
        )
        .filter(count > 0)
    )


def backtest_forecast(
    books: Books,
    subcategories: DataFrame,
    ledgers: DataFrame,
    start: date,
    months: int = 12,
) -> DataFrame:
    """Compare the monthly net flow forecast as of `start` with the booked actuals.

    `start` must be the first day of a month.
    """
    if start.day != 1:
        raise ValueError(
            f"a backtest starts on the first day of a month, not on {start}"
        )
    last_day = last_day_of_period(start, months)

    def signed_amount(amount_col: str) -> Column:
        return when(is_income(), col(amount_col)).otherwise(-col(amount_col))

    historical_books = Books(
        books.transactions.filter(col("txn_date") < start), books.items
    )
    schedules = _filter_classified(
        build_recurring_schedules(historical_books, subcategories)
    )
    predicted = expand_schedules(schedules, lit(start), last_day).select(
        "ledger_id",
        month_start("due_date").alias("month"),
        signed_amount("amount").alias("predicted"),
    )
    holdout_books = Books(
        books.transactions.filter(col("txn_date").between(start, last_day)), books.items
    )
    booked = report_rows(holdout_books, subcategories).select(
        "ledger_id", "month", signed_amount("amount_eur").alias("booked")
    )
    flows = (
        predicted.unionByName(booked, allowMissingColumns=True)
        .groupBy("ledger_id", "month")
        .agg(total("predicted").alias("predicted"), total("booked").alias("booked"))
    )
    month_spine = explode(sequence(lit(start), last_day, expr("interval 1 month")))
    return (
        ledgers.select("ledger_id", month_spine.alias("month"))
        .join(flows, ["ledger_id", "month"], "left")
        .select(
            "ledger_id",
            report_month(),
            zero_if_null("predicted").alias("predicted_net"),
            zero_if_null("booked").alias("booked_net"),
            (zero_if_null("booked") - zero_if_null("predicted"))
            .cast(TOTAL)
            .alias("miss"),
        )
    )


def _filter_recurring_items(books: Books) -> DataFrame:
    """Keep the items of recurring transactions. Few recur, so filter before aggregating."""
    recurring = books.transactions.filter(is_recurring("repeat_interval"))
    return books.items.join(recurring, TRANSACTION_KEY, "left_semi")


def _filter_classified(schedules: DataFrame) -> DataFrame:
    return schedules.filter(col("kind").isNotNull())


def _repartition_for_explode(df: DataFrame, *key: str) -> DataFrame:
    """Repartition before an explode, as Spark would coalesce partitions by pre-explode size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key)
