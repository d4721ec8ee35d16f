"""Validate manually entered income and compute its effect on each ledger."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from ledgerloom.functions.dates import (
    last_day_of_period,
    month_start,
    report_month,
    typed_date,
)
from ledgerloom.functions.kinds import (
    INCOME_SOURCES,
    is_income,
    reserved_subcategory_name,
)
from ledgerloom.functions.literals import map_lookup
from ledgerloom.functions.money import TOTAL, parse_money, total
from ledgerloom.functions.text import trim_whitespace
from ledgerloom.operators.books import ONE_TIME, TRANSACTION_KEY, Books
from ledgerloom.operators.hot_groups import skew_join
from ledgerloom.operators.posting import with_next_ids
from ledgerloom.operators.recurrence import expand_schedules

# Canonical stored labels for the intervals an owner can choose.
INTERVAL_LABELS = (ONE_TIME, "Weekly", "Fortnightly", "Monthly", "Yearly")

_RAW_INPUT_FIELDS = ["category", "amount", "entry_date", "repeat_interval"]


def resolve_income_category(raw_category: Column) -> Column:
    """Resolve an income source's number or case-insensitive name to its id."""
    normalized = lower(trim_whitespace(raw_category))
    number = regexp_replace(normalized, "^0+", "")
    by_number = map_lookup(
        number, {str(source_id): source_id for source_id in INCOME_SOURCES}
    )
    by_name = map_lookup(
        normalized,
        {name.lower(): source_id for source_id, name in INCOME_SOURCES.items()},
    )
    return coalesce(by_number, by_name).cast("bigint")


def resolve_interval(raw_interval: Column) -> Column:
    """Resolve a case-insensitive interval name to its canonical label."""
    return map_lookup(
        lower(raw_interval), {label.lower(): label for label in INTERVAL_LABELS}
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries, parse their fields and set `reason` to the first field that fails."""
    parsed_fields = {
        "category": resolve_income_category(col("category")),
        "amount": parse_money(col("amount")),
        "date": typed_date(col("entry_date")),
        "interval": resolve_interval(col("repeat_interval")),
    }
    failures = (when(col(f"read_{field}").isNull(), field) for field in parsed_fields)
    # Filters are not pushed down through `inline`, so they do not re-evaluate the parsing expressions.
    parsed_struct = struct(
        *(value.alias(f"read_{field}") for field, value in parsed_fields.items())
    )
    return (
        entries.select("entry_id", "ledger_id", *_RAW_INPUT_FIELDS)
        .distinct()
        .select("*", inline(array(parsed_struct)))
        .withColumn("reason", coalesce(*failures))
    )


def validate_income_entries(entries: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Apply `parse_entries` and reject unknown ledgers, which overrides any other `reason`."""
    known_ledgers = ledgers.select("ledger_id", lit(True).alias("is_known"))
    return (
        skew_join(
            parse_entries(entries),
            known_ledgers,
            ["ledger_id"],
            "left",
            ["entry_id"],
            entries,
        )
        .withColumn("reason", when(col("is_known"), col("reason")).otherwise("ledger"))
        .drop("is_known")
    )


def get_rejected_entries(validated: DataFrame) -> DataFrame:
    """Return the entries that failed validation, with their raw input values."""
    rejected = validated.filter(col("reason").isNotNull())
    return rejected.select("entry_id", "ledger_id", *_RAW_INPUT_FIELDS, "reason")


def valid_entries(validated: DataFrame) -> DataFrame:
    """Return the entries that passed validation, with their parsed values."""
    return validated.filter(col("reason").isNull()).select(
        "entry_id",
        "ledger_id",
        col("read_date").alias("txn_date"),
        col("read_category").alias("subcategory_id"),
        col("read_interval").alias("repeat_interval"),
        col("read_amount").alias("amount"),
    )


def post_income(valid_df: DataFrame, books: Books) -> DataFrame:
    """Build a posting for each valid entry, assigning transaction ids in `entry_id` order."""
    return with_next_ids(valid_df, books, "entry_id").select(
        "entry_id",
        *TRANSACTION_KEY,
        "txn_date",
        "subcategory_id",
        reserved_subcategory_name(col("subcategory_id")).alias("description"),
        "repeat_interval",
        "amount",
    )


def project_recurring_income(
    entries: DataFrame, ledgers: DataFrame, start: date, months: int = 12
) -> DataFrame:
    """Project each ledger's monthly income from valid recurring entries, beginning at `start`."""
    schedules = (
        valid_entries(parse_entries(entries))
        .filter(col("repeat_interval") != ONE_TIME)
        .withColumnRenamed("txn_date", "anchor_date")
        .withColumn("repeat_interval", lower("repeat_interval"))
    )
    monthly_totals = (
        expand_schedules(schedules, lit(start), last_day_of_period(start, months))
        .groupBy("ledger_id", month_start("due_date").alias("month"))
        .agg(
            count("*").alias("payment_count"),
            total("amount").alias("added_income"),
            F.min("due_date").alias("first_due"),
        )
    )
    return _filter_known_ledgers(monthly_totals, ledgers).select(
        "ledger_id", report_month(), "payment_count", "added_income", "first_due"
    )


def aggregate_income_by_source(
    report_rows: DataFrame, entries: DataFrame, ledgers: DataFrame
) -> DataFrame:
    """Aggregate monthly income per subcategory from the existing report and the new entries."""
    key = ["ledger_id", "month", "subcategory_id"]
    entry_totals = (
        valid_entries(parse_entries(entries))
        .filter(col("amount") > 0)
        .withColumn("month", month_start("txn_date"))
        .groupBy(*key)
        .agg(total("amount").alias("typed"))
    )
    return (
        report_rows.filter(is_income())
        .select(*key, "amount_eur")
        .unionByName(
            _filter_known_ledgers(entry_totals, ledgers), allowMissingColumns=True
        )
        .groupBy(*key)
        .agg(
            total("amount_eur").alias("stored_income"),
            total("typed").alias("new_income"),
        )
        .select(
            "ledger_id",
            report_month(),
            "subcategory_id",
            "stored_income",
            "new_income",
            (col("stored_income") + col("new_income")).cast(TOTAL).alias("income"),
        )
    )


def _filter_known_ledgers(totals: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Keep only known ledgers. Applied after aggregation, when even large ledgers have few rows."""
    return totals.join(ledgers, "ledger_id", "left_semi")
