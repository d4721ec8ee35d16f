"""Tests for physical query plans, simulating fact tables that are too large to broadcast."""

import re

import pytest

from ledgerloom.queries import (
    audit,
    conversion,
    forecast,
    reconciliation,
    report,
    spending,
    sync,
)


@pytest.fixture
def plan_of(spark, odd_folder, configure, capsys):
    # This threshold allows broadcasting the subcategories, but neither of the fact tables.
    configure({"spark.sql.autoBroadcastJoinThreshold": "1500"})
    configure({"spark.sql.maxMetadataStringLength": "999"})

    def explain(query):
        query(spark, odd_folder).explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def extract_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        audit.feed_quality_report,
        audit.ledger_integrity_audit,
        conversion.conversion_restatement,
        conversion.transaction_day_rates,
        forecast.convert_then_forecast,
        forecast.forecast_backtest,
        reconciliation.convert_then_reconcile,
        report.expense_slices,
        sync.sync_change_log,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, query):
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_of(query))


def test_convert_then_report_joins_fact_tables_once_and_broadcasts_rates(plan_of):
    plan = plan_of(report.convert_then_report)
    assert extract_shuffle_keys(plan).count("ledger_id, transaction_id") == 2
    assert re.search(r"BroadcastHashJoin \[currency, _day\]", plan)


def test_report_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(report.monthly_income_expense)
    assert "GreaterThan(amount,0.00)" in plan
    assert "description" not in plan and "user_id" not in plan


@pytest.mark.parametrize("query", [sync.feed_page, spending.largest_expenses])
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


def test_forecast_has_no_shuffle_after_schedule_expansion(plan_of):
    after_last_shuffle = plan_of(forecast.convert_then_forecast).partition("Exchange")[
        0
    ]
    assert after_last_shuffle.count("Generate explode") == 2


def test_forecast_scans_transactions_once(plan_of):
    assert (
        plan_of(forecast.convert_then_forecast).count("ledger_transactions.parquet")
        == 1
    )
