"""Compute due dates for recurring payments.

A schedule is a row with an `anchor_date` and a lowercase `repeat_interval`. It is first due on its
anchor date and has no end date. A monthly schedule is permanently clamped to the 28th from the
first month too short for its anchor day. A yearly schedule anchored on 29 February is always due
on the 28th. A schedule with a non-recurring interval is due only on its anchor date.

The n-th due date has a closed form, so no operator iterates over past occurrences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, expr, lower

RECURRING_INTERVALS = ["weekly", "fortnightly", "monthly", "yearly"]

_MONTHS_TO_FEBRUARY = "(12 - pmod(month(anchor_date) - 2, 12))"

# `_settles_at` is the zero-based index of the first occurrence clamped to the 28th. The 31st is
# missing in the next month, except after July and December. The 30th is missing in the next
# February, and so is the 29th, unless that February is in a leap year.
_RECURRENCE_EXPRESSIONS = {
    "_step_days": "CASE repeat_interval WHEN 'weekly' THEN 7 WHEN 'fortnightly' THEN 14 ELSE 0 END",
    "_step_months": "CASE repeat_interval WHEN 'monthly' THEN 1 WHEN 'yearly' THEN 12 ELSE 0 END",
    "_settles_at": f"""CASE
        WHEN day(anchor_date) <= 28 THEN NULL
        WHEN repeat_interval = 'yearly' AND month(anchor_date) = 2 THEN 0
        WHEN repeat_interval = 'monthly' THEN CASE
            WHEN day(anchor_date) = 31 THEN if(month(anchor_date) IN (7, 12), 2, 1)
            WHEN day(add_months(anchor_date, {_MONTHS_TO_FEBRUARY})) < day(anchor_date)
                THEN {_MONTHS_TO_FEBRUARY}
            ELSE {_MONTHS_TO_FEBRUARY} + 12 END
        END""",
}


def is_recurring(repeat_interval: Column | str) -> Column:
    """Return true for recurring intervals (case-insensitive)."""
    return lower(repeat_interval).isin(RECURRING_INTERVALS)


def with_next_due(schedules: DataFrame, day: Column) -> DataFrame:
    """Add `next_due`, the first due date on or after `day`.

    Re-anchoring the schedule on `next_due` yields the same due dates from that point on.
    """
    with_counts = _with_counts_before(schedules, _past=day)
    return with_counts.selectExpr(
        *schedules.columns, f"{_due_date_sql('_past')} AS next_due"
    )


def with_occurrence_count(
    schedules: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Add `occurrence_count`, the number of due dates from `first_day` through `last_day`."""
    with_counts = _with_counts_before(
        schedules, _start=first_day, _stop=date_add(last_day, 1)
    )
    return with_counts.selectExpr(
        *schedules.columns, "greatest(_stop - _start, 0) AS occurrence_count"
    )


def expand_schedules(
    schedules: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Explode each schedule into one row per `due_date` from `first_day` through `last_day`."""
    return (
        _with_counts_before(schedules, _start=first_day, _stop=date_add(last_day, 1))
        .selectExpr(
            "*",
            "explode(if(_start < _stop, sequence(_start, _stop - 1), NULL)) AS _nth",
        )
        .selectExpr(*schedules.columns, f"{_due_date_sql('_nth')} AS due_date")
    )


def _due_date_sql(occurrence: str) -> str:
    base_date = f"if({occurrence} >= _settles_at, trunc(anchor_date, 'month') + 27, anchor_date)"
    return f"add_months({base_date}, {occurrence} * _step_months) + {occurrence} * _step_days"


def _steps_until_sql(day: str) -> str:
    """Return SQL for the index of the last occurrence on or before `day`.

    Monthly and yearly schedules are compared at month granularity.
    """
    months = (
        f"12 * (year({day}) - year(anchor_date)) + month({day}) - month(anchor_date)"
    )
    return f"""greatest(0, int(CASE
        WHEN _step_days > 0 THEN datediff({day}, anchor_date) div _step_days
        WHEN _step_months > 0 THEN ({months}) div _step_months END))"""


def _with_counts_before(schedules: DataFrame, **cutoffs: Column) -> DataFrame:
    """Add one column per keyword in `cutoffs` with the number of due dates before that cutoff."""
    recurrence_cols = {name: expr(sql) for name, sql in _RECURRENCE_EXPRESSIONS.items()}
    index_cols = {name: expr(_steps_until_sql(f"{name}_day")) for name in cutoffs}
    count_cols = {
        name: expr(f"{name} + int({_due_date_sql(name)} < {name}_day)")
        for name in cutoffs
    }
    with_cutoffs = schedules.withColumns(
        recurrence_cols | {f"{name}_day": day for name, day in cutoffs.items()}
    )
    return with_cutoffs.withColumns(index_cols).withColumns(count_cols)
