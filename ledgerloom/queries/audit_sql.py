"""DuckDB SQL reference implementations of `queries.audit`."""

from ledgerloom.queries.common_sql import (
    FEED_CTES,
    FORECAST_KIND,
    IS_LISTED,
    PAID_EXPENSES_CTE,
    RECONCILIATION_KIND,
    CATEGORY_TREE_CTES,
    build_report_ctes,
    total,
)

LEDGER_INTEGRITY_AUDIT = """
WITH offenders(problem, ledger_id, transaction_id) AS (
    SELECT 'no_items', ledger_id, transaction_id
    FROM ledger_transactions ANTI JOIN ledger_items USING (ledger_id, transaction_id)
    UNION ALL SELECT 'no_subcategory', ledger_id, transaction_id
    FROM ledger_transactions WHERE subcategory_id IS NULL
    UNION ALL SELECT 'unknown_subcategory', ledger_id, transaction_id
    FROM ledger_transactions ANTI JOIN subcategories USING (subcategory_id)
    WHERE subcategory_id IS NOT NULL
    UNION ALL SELECT 'unknown_group', ledger_id, transaction_id
    FROM ledger_transactions ANTI JOIN ledger_groups USING (ledger_id, group_id)
    WHERE group_id IS NOT NULL
    UNION ALL SELECT 'no_transaction', ledger_id, transaction_id
    FROM ledger_items ANTI JOIN ledger_transactions USING (ledger_id, transaction_id)
    UNION ALL SELECT 'no_user', ledger_id, transaction_id FROM ledger_items WHERE user_id IS NULL
    UNION ALL SELECT 'unknown_user', ledger_id, transaction_id
    FROM ledger_items ANTI JOIN ledger_users USING (ledger_id, user_id) WHERE user_id <> ledger_id)
SELECT ledger_id, problem, count(*) AS row_count, min(transaction_id) AS first_transaction_id
FROM offenders GROUP BY ALL"""

FEED_QUALITY_REPORT = f"""
WITH {FEED_CTES}, {CATEGORY_TREE_CTES},
inspected AS (
    SELECT *, deleted_at IS NULL AS is_live,
           EXISTS (FROM names WHERE names.name = feed.category.name) AS is_known,
           feed_pos IN (SELECT feed_pos FROM shares) AS has_shares,
           feed_pos IN (SELECT feed_pos FROM shares WHERE amount IS NULL) AS has_bad_share
    FROM feed)
SELECT ledger_id, delivered_rows, count(*) AS distinct_rows,
       count(DISTINCT expense_id) AS expense_count, count(deleted_at) AS deleted_rows,
       count(*) FILTER (WHERE is_live AND txn_date IS NULL) AS bad_date_rows,
       count(*) FILTER (WHERE is_live AND NOT is_known) AS unknown_category_rows,
       count(*) FILTER (WHERE is_live AND NOT has_shares) AS no_share_rows,
       count(*) FILTER (WHERE is_live AND has_bad_share) AS bad_share_rows
FROM inspected
JOIN (SELECT ledger_id, count(*) AS delivered_rows FROM expense_feed GROUP BY ALL) USING (ledger_id)
GROUP BY ALL"""

CLASSIFICATION_DISAGREEMENTS = f"""
WITH kinds AS (
    SELECT ledger_id, transaction_id,
           coalesce({RECONCILIATION_KIND}, 'Neither') AS reconcile_kind,
           CASE WHEN {IS_LISTED} AND subcategory_id BETWEEN 101 AND 106 THEN 'Income'
                WHEN {IS_LISTED} THEN 'Expense' ELSE 'Neither' END AS report_kind,
           coalesce({FORECAST_KIND}, 'Neither') AS forecast_kind
    FROM ledger_transactions)
SELECT ledger_id, reconcile_kind, report_kind, forecast_kind,
       count(DISTINCT transaction_id) AS transaction_count, {total("base_amount")} AS base_total
FROM kinds LEFT JOIN ledger_items USING (ledger_id, transaction_id)
WHERE reconcile_kind <> report_kind OR report_kind <> forecast_kind
GROUP BY ALL"""

SHARED_EXPENSE_CONFLICTS = f"""
WITH {PAID_EXPENSES_CTE}
SELECT held.ledger_id, transaction_id, newest.ledger_id AS newest_ledger_id,
       held.txn_date <> newest.txn_date AS date_differs,
       held.description IS DISTINCT FROM newest.description AS description_differs,
       held.currency IS DISTINCT FROM newest.currency AS currency_differs,
       CAST(held.paid - newest.paid AS DECIMAL(28,2)) AS paid_difference
FROM paid_expenses held JOIN newest_copies newest USING (transaction_id)
WHERE date_differs OR description_differs OR currency_differs OR paid_difference <> 0"""

DOUBLE_ENTERED_EXPENSES = f"""
WITH {PAID_EXPENSES_CTE}
SELECT ledger_id, transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id,
       CAST(txn_date - lag(txn_date) OVER alike AS INTEGER) AS days_apart, currency, paid
FROM comparable
WINDOW alike AS (PARTITION BY ledger_id, wording, currency, paid ORDER BY txn_date, transaction_id)
QUALIFY days_apart <= 3"""

UNUSUAL_EXPENSES = f"""
WITH {build_report_ctes()},
expenses AS (
    SELECT ledger_id, transaction_id, subcategory_id, {total("worth")} AS amount_eur
    FROM expense_rows GROUP BY ALL HAVING sum(worth) > 0),
peers AS (
    SELECT ledger_id, subcategory_id,
           list(amount_eur ORDER BY amount_eur)[(count(*) + 1) // 2] AS typical_amount,
           count(*) AS peer_count
    FROM expenses GROUP BY ledger_id, subcategory_id)
SELECT * FROM expenses JOIN peers USING (ledger_id, subcategory_id)
WHERE peer_count >= 5 AND amount_eur > 10 * typical_amount"""
