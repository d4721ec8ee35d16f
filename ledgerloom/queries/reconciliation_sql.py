"""DuckDB SQL equivalents of the queries in `queries.reconciliation`."""

from ledgerloom.queries.common_sql import (
    BALANCE_CTES,
    RATE_CTES,
    RECONCILIATION_KIND,
    round_to_cents,
    converted,
    total,
)

_INCOME_SUM = total("base_amount", "kind = 'Income'")
_EXPENSES_SUM = total("base_amount", "kind = 'Expense'")


def _build_classified_cte(items: str) -> str:
    return f"""
classified AS (
    SELECT i.*, txn_date, {RECONCILIATION_KIND} AS kind
    FROM {items} i JOIN ledger_transactions USING (ledger_id, transaction_id)
    WHERE kind IS NOT NULL)"""


def _build_discrepancy_ctes(items: str) -> str:
    return f"""{BALANCE_CTES}, {_build_classified_cte(items)},
booked AS (
    SELECT ledger_id, fact_balance, {_INCOME_SUM} AS income, {_EXPENSES_SUM} AS expenses
    FROM ledgers LEFT JOIN classified USING (ledger_id)
    WHERE fact_balance IS NOT NULL GROUP BY ALL),
borrowed AS (
    SELECT ledger_id, sum(-CAST(amount AS DECIMAL(28,2)) * rate) AS exact_debt
    FROM balances JOIN newest_rates USING (currency) GROUP BY ALL),
gaps AS (
    SELECT ledger_id, income, expenses, coalesce({round_to_cents("exact_debt")}, 0) AS net_debt,
           fact_balance, CAST(income - expenses + net_debt - fact_balance AS DECIMAL(28,2)) AS gap
    FROM booked LEFT JOIN borrowed USING (ledger_id))"""


RECONCILE_LEDGERS = f"""
WITH {RATE_CTES}, {_build_discrepancy_ctes("ledger_items")}
SELECT *, CAST(CASE WHEN gap > 0 THEN 99 WHEN gap < 0 THEN 106 END AS BIGINT)
          AS posted_subcategory_id
FROM gaps"""

CONVERT_THEN_RECONCILE = f"""
WITH {converted()}, {_build_discrepancy_ctes("converted_items")}
SELECT ledger_id, CAST(income - expenses AS DECIMAL(28,2)) AS book_net, net_debt, fact_balance, gap
FROM gaps"""

INCOME_EXPENSE_TOTALS = f"""
WITH {_build_classified_cte("ledger_items")}
SELECT ledger_id, {_INCOME_SUM} AS income, {_EXPENSES_SUM} AS expenses,
       count(*) - count(base_amount) AS unpriced_count
FROM classified GROUP BY ALL"""

RECONCILE_ITEMS_BY_KIND = f"""
WITH {_build_classified_cte("ledger_items")}
SELECT * EXCLUDE (txn_date) FROM classified"""

DAILY_BOOK_BALANCE = f"""
WITH {_build_classified_cte("ledger_items")},
days AS (
    SELECT ledger_id, txn_date, {_INCOME_SUM} AS income, {_EXPENSES_SUM} AS expenses,
           count(*) - count(base_amount) AS unpriced_count
    FROM classified GROUP BY ALL)
SELECT *, CAST(sum(income - expenses) OVER (PARTITION BY ledger_id ORDER BY txn_date)
               AS DECIMAL(28,2)) AS book_balance
FROM days"""
