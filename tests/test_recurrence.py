"""Compare the closed-form due date calculation with an iterative reference implementation."""

from calendar import monthrange
from collections import Counter
from datetime import date, timedelta
from itertools import dropwhile, product, takewhile

import pytest
from pyspark.sql.functions import lit

from ledgerloom.operators import recurrence
from tests.support import day, create_df, collect_sorted_rows

SCHEDULE_SCHEMA = "repeat_interval string, anchor_date date"


def generate_schedules(start):
    """Return all (interval, anchor date) pairs from four years before `start` to one year after."""
    anchors = [start + timedelta(days) for days in range(-4 * 366, 366)]
    return list(product(recurrence.RECURRING_INTERVALS, anchors))


def iter_due_dates(interval, due_date):
    if interval == "yearly" and (due_date.month, due_date.day) == (2, 29):
        due_date -= timedelta(1)
    while True:
        yield due_date
        if interval == "yearly":
            due_date = date(due_date.year + 1, due_date.month, due_date.day)
        elif interval == "monthly":
            year, month = divmod(due_date.year * 12 + due_date.month, 12)
            is_valid_day = due_date.day <= monthrange(year, month + 1)[1]
            due_date = date(year, month + 1, due_date.day if is_valid_day else 28)
        else:
            due_date += timedelta(7 if interval == "weekly" else 14)


def iter_due_dates_from(schedule, start):
    return dropwhile(lambda due_date: due_date < start, iter_due_dates(*schedule))


@pytest.mark.parametrize(
    "first, last",
    [
        ("2024-02-29", "2025-03-30"),
        ("2025-03-31", "2025-03-31"),
        ("2100-01-29", "2100-04-28"),
    ],
)
def test_due_dates_and_counts_match_iterative_reference(spark, first, last):
    first, last = day(first), day(last)
    rows = generate_schedules(first)
    schedules_df = create_df(spark, SCHEDULE_SCHEMA, rows)
    expected = sorted(
        (*schedule, due_date)
        for schedule in rows
        for due_date in takewhile(
            lambda due_date: due_date <= last, iter_due_dates_from(schedule, first)
        )
    )
    assert (
        collect_sorted_rows(
            recurrence.expand_schedules(schedules_df, lit(first), lit(last))
        )
        == expected
    )

    expected_counts = Counter(payment[:2] for payment in expected)
    counts_df = recurrence.with_occurrence_count(schedules_df, lit(first), lit(last))
    assert collect_sorted_rows(counts_df) == sorted(
        (*schedule, expected_counts[schedule]) for schedule in rows
    )


def test_next_due_is_first_occurrence_on_or_after_start(spark):
    start = day("2024-02-29")
    rows = generate_schedules(start)
    expected = sorted(
        (*schedule, next(iter_due_dates_from(schedule, start))) for schedule in rows
    )
    schedules_df = create_df(spark, SCHEDULE_SCHEMA, rows)
    assert (
        collect_sorted_rows(recurrence.with_next_due(schedules_df, lit(start)))
        == expected
    )


@pytest.mark.parametrize(
    "interval, anchor, last, expected",
    [
        (
            "monthly",
            "2025-03-31",
            "2025-05-31",
            ["2025-03-31", "2025-04-28", "2025-05-28"],
        ),
        (
            "monthly",
            "2024-01-30",
            "2024-03-31",
            ["2024-01-30", "2024-02-28", "2024-03-28"],
        ),
        ("yearly", "2024-02-29", "2025-12-31", ["2024-02-28", "2025-02-28"]),
        ("one-time", "2024-05-31", "2025-12-31", ["2024-05-31"]),
        ("weekly", "2026-01-01", "2025-12-31", []),
    ],
)
def test_expand_schedules_returns_expected_due_dates(
    spark, interval, anchor, last, expected
):
    schedules_df = create_df(spark, SCHEDULE_SCHEMA, [(interval, anchor)])
    payments_df = recurrence.expand_schedules(
        schedules_df, lit(day("2024-01-01")), lit(day(last))
    )
    assert collect_sorted_rows(payments_df, "due_date") == [
        (day(due_date),) for due_date in expected
    ]
