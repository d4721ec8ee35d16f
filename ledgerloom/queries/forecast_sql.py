"""DuckDB SQL equivalents of the queries in `queries.forecast`."""

from ledgerloom.queries.common_sql import (
    FORECAST_KIND,
    IS_RECURRING,
    converted,
    month,
    build_recurrence_ctes,
    build_report_ctes,
    total,
)

_START_DATE = "DATE '2025-03-01'"


def _build_schedule_ctes(items: str = "ledger_items") -> str:
    return f"""
schedules AS (
    SELECT ledger_id, transaction_id, subcategory_id, {FORECAST_KIND} AS kind,
           lower(repeat_interval) AS repeat_interval, txn_date AS anchor_date,
           coalesce(base_amount, 0) AS amount, base_amount
    FROM ledger_transactions JOIN {items} USING (ledger_id, transaction_id)
    WHERE {IS_RECURRING}
    QUALIFY item_seq = min(item_seq) OVER (PARTITION BY ledger_id, transaction_id))"""


def _build_forecast_ctes(
    items: str = "ledger_items", years: str = "forecast_years"
) -> str:
    return f"""{_build_schedule_ctes(items)},
horizons AS (
    SELECT ledger_id, fact_balance,
           CAST({_START_DATE} + to_years(least({years}, 5)) AS DATE) AS end_day
    FROM ledgers WHERE fact_balance IS NOT NULL AND {years} > 0),
{build_recurrence_ctes("schedules JOIN horizons USING (ledger_id)", "end_day")},
payments AS (
    SELECT ledger_id, transaction_id, due_date, kind, amount FROM occurrences
    WHERE kind IS NOT NULL AND due_date BETWEEN {_START_DATE} AND end_day),
days AS (
    SELECT *, CAST(unnest(generate_series({_START_DATE}, end_day, INTERVAL 1 DAY)) AS DATE) AS due_date
    FROM horizons),
flows AS (
    SELECT ledger_id, due_date AS forecast_day, fact_balance,
           {total("amount", "kind = 'Income'")} AS incomes,
           {total("amount", "kind = 'Expense'")} AS expenses
    FROM days LEFT JOIN payments USING (ledger_id, due_date) GROUP BY ALL),
forecast AS (
    SELECT * EXCLUDE (fact_balance),
           CAST(fact_balance + sum(if(forecast_day = {_START_DATE}, 0, incomes - expenses))
                OVER (PARTITION BY ledger_id ORDER BY forecast_day) AS DECIMAL(28,2)) AS balance
    FROM flows)"""


FORECAST_BALANCES = f"WITH RECURSIVE {_build_forecast_ctes()} SELECT * FROM forecast"

RECURRING_SCHEDULES = f"""
WITH RECURSIVE {_build_schedule_ctes()}, {build_recurrence_ctes("schedules", _START_DATE)}
SELECT * EXCLUDE (subcategory_id, base_amount, due_date), min(due_date) AS next_due
FROM occurrences WHERE due_date >= {_START_DATE} GROUP BY ALL"""

PAYMENT_CALENDAR = f"WITH RECURSIVE {_build_forecast_ctes()} SELECT * FROM payments"

DAILY_FLOWS = f"""
WITH RECURSIVE {_build_forecast_ctes()}
SELECT ledger_id, due_date, {total("amount", "kind = 'Income'")} AS incomes,
       {total("amount", "kind = 'Expense'")} AS expenses,
       count(kind) FILTER (WHERE base_amount IS NULL) AS unpriced_count
FROM days LEFT JOIN occurrences USING (ledger_id, due_date)
GROUP BY ledger_id, due_date HAVING count(kind) > 0"""

FORECAST_CHECKPOINTS = f"""
WITH RECURSIVE {_build_forecast_ctes()}
SELECT ledger_id, "checkpoint", forecast_day, strftime(forecast_day, '%d.%m.%Y') AS day_text,
       balance
FROM (SELECT 'start' AS "checkpoint", * FROM forecast WHERE forecast_day = {_START_DATE}
      UNION ALL SELECT 'month', * FROM forecast WHERE day(forecast_day) = 1
      UNION ALL SELECT 'end', forecast.* FROM forecast JOIN horizons USING (ledger_id)
      WHERE forecast_day = end_day)"""

FORECAST_OVERDRAFTS = f"""
WITH RECURSIVE {_build_forecast_ctes()}
SELECT ledger_id, min(forecast_day) AS first_overdraft, count(*) AS overdrawn_days,
       min(balance) AS lowest_balance,
       first(forecast_day ORDER BY balance, forecast_day) AS lowest_day
FROM forecast WHERE balance < 0 GROUP BY ledger_id"""

COMMITTED_SPENDING = f"""
WITH RECURSIVE {_build_schedule_ctes()}, {build_recurrence_ctes("schedules", "DATE '2026-02-28'")},
item_totals AS (
    SELECT ledger_id, transaction_id, sum(base_amount) AS by_all,
           sum(base_amount) FILTER (WHERE user_id = ledger_id) AS by_owner
    FROM ledger_items GROUP BY ALL)
SELECT ledger_id, subcategory_id, count(*) AS occurrence_count,
       {total("amount")} AS first_item_total, {total("by_all")} AS all_items_total,
       {total("by_owner")} AS owner_total
FROM occurrences JOIN item_totals USING (ledger_id, transaction_id)
WHERE kind = 'Expense' AND due_date BETWEEN {_START_DATE} AND DATE '2026-02-28'
GROUP BY ALL"""

FORECAST_BACKTEST = f"""
WITH RECURSIVE {_build_schedule_ctes()}, {build_recurrence_ctes("schedules", _START_DATE)}, {build_report_ctes()},
predicted AS (
    SELECT ledger_id, {month("due_date")} AS report_month,
           {total("if(kind = 'Income', amount, -amount)")} AS net
    FROM occurrences WHERE kind IS NOT NULL AND anchor_date < DATE '2024-03-01' GROUP BY ALL),
months AS (
    SELECT ledger_id, {month("DATE '2024-03-01' + to_months(unnest(range(12)))")} AS report_month
    FROM ledgers)
SELECT ledger_id, report_month, coalesce(net, 0) AS predicted_net,
       CAST(coalesce(income - expenses, 0) AS DECIMAL(28,2)) AS booked_net,
       CAST(booked_net - predicted_net AS DECIMAL(28,2)) AS miss
FROM months
LEFT JOIN predicted USING (ledger_id, report_month)
LEFT JOIN monthly USING (ledger_id, report_month)"""

CONVERT_THEN_FORECAST = f"""
WITH RECURSIVE {converted()}, {_build_forecast_ctes("converted_items", "3")}
SELECT ledger_id, forecast_day, balance FROM forecast"""
