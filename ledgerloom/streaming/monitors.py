"""Streaming jobs that maintain summary tables: rates, debts, spending, totals and edit activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.dates import (
    leading_date,
    month_start,
    report_month,
    parse_utc_timestamp,
)
from ledgerloom.functions.kinds import is_expense, is_income, report_kind
from ledgerloom.functions.money import total
from ledgerloom.operators.books import (
    TRANSACTION_KEY,
    filter_positive_items,
    with_listed_subcategory_id,
)
from ledgerloom.operators.debts import (
    FRIEND_KEY,
    aggregate_debt_by_currency,
    explode_friend_balances,
)
from ledgerloom.operators.feed import (
    filter_valid_changes,
    parse_expense_date,
    is_deleted,
    sum_paid_shares,
)
from ledgerloom.operators.keyed import get_latest_rows, upserts_between, anti_join
from ledgerloom.operators.rates import parse_rate_quotes
from ledgerloom.operators.report import with_month_text
from ledgerloom.session import materialize
from ledgerloom.sources.table_folder import ChangeSet, TableFolder
from ledgerloom.streaming.batches import (
    CATCH_UP,
    StreamSettings,
    publish_batches,
    read_stream,
)
from ledgerloom.streaming.increments import (
    build_totals_upserts,
    update_totals_incrementally,
)


def start_rates(
    spark: SparkSession,
    rate_folder: str,
    output_folder: str,
    pace: StreamSettings = CATCH_UP,
) -> StreamingQuery:
    """Maintain the latest exchange rate for each currency pair in `current_rates`.

    A late-arriving correction for an earlier date never overwrites the rate for a later date.
    """

    def get_latest_rates(quotes: DataFrame) -> DataFrame:
        return get_latest_rows(
            quotes, ["currency", "target_currency"], "rate_date", "doc_id"
        )

    def build_changes(batch: DataFrame, output: TableFolder) -> ChangeSet:
        stored_rates = output.or_empty("current_rates")
        latest_rates = get_latest_rates(batch.unionByName(stored_rates)).select(
            *stored_rates.columns
        )
        return ChangeSet(upsert={"current_rates": latest_rates.subtract(stored_rates)})

    quotes = parse_rate_quotes(read_stream(spark, rate_folder, "rate_docs", pace)).drop(
        "exact_rate"
    )
    return publish_batches(quotes, "rates", output_folder, build_changes, pace)


def start_debts(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    pace: StreamSettings = CATCH_UP,
) -> StreamingQuery:
    """Maintain the amounts each owner owes and is owed, per currency, in `friend_debts`."""

    def summarize(friends: DataFrame) -> DataFrame:
        balances = explode_friend_balances(friends)
        return aggregate_debt_by_currency(balances, count("*").alias("balance_count"))

    def build_changes(batch: DataFrame, output: TableFolder) -> ChangeSet:
        return update_totals_incrementally(
            batch,
            output,
            versions="current_friends",
            totals="friend_debts",
            summarize=summarize,
            count="balance_count",
        )

    feed = read_stream(spark, feed_folder, "friend_feed", pace)
    friend_updates = feed.select(*FRIEND_KEY, "feed_pos", "balances")
    return publish_batches(friend_updates, "debts", output_folder, build_changes, pace)


def start_spending(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    pace: StreamSettings = CATCH_UP,
) -> StreamingQuery:
    """Maintain monthly spending per currency in `feed_spending`, directly from the expense feed.

    An update can move an expense to another month or currency; a delete removes it from the totals.
    """

    def summarize(expenses: DataFrame) -> DataFrame:
        grouped = expenses.filter(~col("is_deleted")).groupBy(
            "ledger_id", "month", "currency"
        )
        return with_month_text(
            grouped.agg(count("*").alias("expense_count"), total("paid").alias("paid"))
        )

    def build_changes(batch: DataFrame, output: TableFolder) -> ChangeSet:
        return update_totals_incrementally(
            batch,
            output,
            versions="current_expenses",
            totals="feed_spending",
            summarize=summarize,
            count="expense_count",
        )

    expenses = filter_valid_changes(
        read_stream(spark, feed_folder, "expense_feed", pace)
    ).select(
        *TRANSACTION_KEY,
        "feed_pos",
        "is_deleted",
        month_start("txn_date").alias("month"),
        "currency",
        sum_paid_shares(positive_only=True).alias("paid"),
    )
    return publish_batches(expenses, "spending", output_folder, build_changes, pace)


def start_edit_activity(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    pace: StreamSettings = CATCH_UP,
) -> StreamingQuery:
    """Count each ledger's changes, deletions and backdated changes per UTC day in `edit_activity`.

    A change is backdated if its expense is dated in an earlier month, altering that month's report.
    `counted_positions` tracks the rows already counted, so redelivered rows are not double-counted.
    """

    def build_changes(batch: DataFrame, output: TableFolder) -> ChangeSet:
        edits = materialize(batch.distinct())
        new_edits = anti_join(
            edits, output.lookup("counted_positions", edits), ["feed_pos"]
        )
        counts = new_edits.groupBy("ledger_id", "edit_day").agg(
            count("*").alias("change_count"),
            count_if("is_deleted").alias("deletion_count"),
            count_if("is_backdated").alias("backdated_count"),
        )
        activity_upserts = build_totals_upserts(
            counts, output, "edit_activity", "change_count"
        )
        return ChangeSet(
            append={"counted_positions": new_edits.select("feed_pos")},
            upsert={"edit_activity": activity_upserts},
        )

    feed = read_stream(spark, feed_folder, "expense_feed", pace)
    edit_day = leading_date(col("updated_at"))
    timestamped_edits = feed.filter(
        parse_utc_timestamp(col("updated_at")).isNotNull()
    ).select(
        "feed_pos",
        "ledger_id",
        edit_day.alias("edit_day"),
        is_deleted().alias("is_deleted"),
        (parse_expense_date() < month_start(edit_day)).alias("is_backdated"),
    )
    return publish_batches(
        timestamped_edits, "edit_activity", output_folder, build_changes, pace
    )


def start_monthly_totals(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    pace: StreamSettings = CATCH_UP,
) -> StreamingQuery:
    """Maintain monthly income and expenses in `running_totals` from transaction and item streams.

    The streams arrive independently and are joined through state tables. `arrived_transactions`
    stores the month and kind of every transaction, and `waiting_payments` buffers payments only
    until their transaction arrives. A stream-stream join without a watermark would also retain
    every item indefinitely.
    """

    def build_changes(batch: DataFrame, output: TableFolder) -> ChangeSet:
        subcategories = TableFolder(spark, input_folder)["subcategories"]
        is_transaction = col("txn_date").isNotNull()
        new_transactions = with_listed_subcategory_id(
            batch.filter(is_transaction), subcategories
        ).select(
            *TRANSACTION_KEY,
            month_start("txn_date").alias("month"),
            report_kind(col("listed_id")).alias("kind"),
        )
        buffered_payments = materialize(output.lookup("waiting_payments", batch))
        payments = buffered_payments.unionByName(
            batch.filter(~is_transaction).select(*buffered_payments.columns)
        )
        joined = _join_payments_to_transactions(payments, new_transactions, output)
        deltas = (
            joined.filter(col("kind").isNotNull())
            .groupBy("ledger_id", report_month())
            .agg(
                total("amount_eur", where=is_income()).alias("income"),
                total("amount_eur", where=is_expense()).alias("expenses"),
                F.sum("row_count").alias("row_count"),
            )
        )
        unmatched_payments = joined.filter(col("month").isNull()).drop("month", "kind")
        totals_upserts = build_totals_upserts(
            deltas, output, "running_totals", "row_count"
        )
        return ChangeSet(
            append={"arrived_transactions": new_transactions},
            upsert={
                "running_totals": totals_upserts,
                "waiting_payments": upserts_between(
                    buffered_payments, unmatched_payments, TRANSACTION_KEY
                ),
            },
        )

    transactions = read_stream(spark, input_folder, "ledger_transactions", pace).select(
        *TRANSACTION_KEY, "txn_date", "subcategory_id"
    )
    payments = filter_positive_items(
        read_stream(spark, input_folder, "ledger_items", pace)
    ).select(
        *TRANSACTION_KEY,
        col("base_amount").alias("amount_eur"),
        lit(1).alias("row_count"),
    )
    combined_stream = transactions.unionByName(payments, allowMissingColumns=True)
    return publish_batches(
        combined_stream, "monthly_totals", output_folder, build_changes, pace
    )


def _join_payments_to_transactions(
    payments: DataFrame, new_transactions: DataFrame, output: TableFolder
) -> DataFrame:
    """Sum payments per transaction and left join the transaction's `month` and `kind`."""
    sum_exprs = total("amount_eur").alias("amount_eur"), F.sum("row_count").alias(
        "row_count"
    )
    payment_totals = materialize(payments.groupBy(*TRANSACTION_KEY).agg(*sum_exprs))
    transactions = new_transactions.unionByName(
        output.lookup("arrived_transactions", payment_totals)
    )
    return materialize(payment_totals.join(transactions, TRANSACTION_KEY, "left"))
