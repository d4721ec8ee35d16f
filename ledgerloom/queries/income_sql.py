"""DuckDB SQL equivalents of the queries in `queries.income`."""

from ledgerloom.queries.common_sql import (
    INCOME_ENTRY_CTES,
    IS_LISTED,
    month,
    build_recurrence_ctes,
    total,
)

INGEST_INCOME = f"""
WITH {INCOME_ENTRY_CTES},
lowest AS (
    SELECT ledger_id, min(transaction_id) AS id
    FROM (FROM ledger_transactions UNION ALL BY NAME FROM ledger_items) GROUP BY ALL)
SELECT entry_id, ledger_id,
       least(0, id) - row_number() OVER (PARTITION BY ledger_id ORDER BY entry_id)
           AS transaction_id,
       txn_date, subcategory_id,
       ['Salary', 'Business', 'Gifts', 'Grants', 'Other'][subcategory_id - 100] AS description,
       repeat_interval, amount
FROM valid_entries LEFT JOIN lowest USING (ledger_id)"""

REJECTED_INCOME_ENTRIES = f"""
WITH {INCOME_ENTRY_CTES}
SELECT entry_id, ledger_id, category, amount, entry_date, repeat_interval, reason
FROM checked WHERE reason IS NOT NULL"""

NEW_INCOME_OUTLOOK = f"""
WITH RECURSIVE {INCOME_ENTRY_CTES},
schedules AS (
    SELECT ledger_id, amount, txn_date AS anchor_date, lower(repeat_interval) AS repeat_interval
    FROM valid_entries WHERE valid_entries.repeat_interval <> 'One-time'),
{build_recurrence_ctes("schedules", "DATE '2026-02-28'")}
SELECT ledger_id, {month("due_date")} AS report_month, count(*) AS payment_count,
       {total("amount")} AS added_income, min(due_date) AS first_due
FROM occurrences WHERE due_date BETWEEN DATE '2025-03-01' AND DATE '2026-02-28'
GROUP BY ALL"""

INCOME_THEN_REPORT = f"""
WITH {INCOME_ENTRY_CTES}
SELECT ledger_id, {month("txn_date")} AS report_month, subcategory_id,
       {total("worth", "NOT is_new")} AS stored_income, {total("worth", "is_new")} AS new_income,
       {total("worth")} AS income
FROM (SELECT ledger_id, txn_date, subcategory_id, amount AS worth, true AS is_new
      FROM valid_entries WHERE amount > 0
      UNION ALL
      SELECT ledger_id, txn_date, subcategory_id, base_amount, false
      FROM ledger_items JOIN ledger_transactions USING (ledger_id, transaction_id)
      WHERE amount > 0
        AND (subcategory_id BETWEEN 101 AND 105 OR subcategory_id = 106 AND {IS_LISTED}))
GROUP BY ALL"""
