"""DuckDB SQL equivalents of the queries in `queries.spending`."""

from ledgerloom.queries.common_sql import (
    IS_RECURRING,
    PAID_EXPENSES_CTE,
    month,
    build_report_ctes,
    total,
)

CATEGORY_ROLLUP = f"""
WITH {build_report_ctes()},
tiered AS (SELECT *, unnest(['subcategory', 'category', 'total']) AS tier FROM expense_rows)
SELECT ledger_id, report_year, tier, if(tier = 'total', NULL, category_id) AS category_id,
       if(tier = 'subcategory', subcategory_id, NULL) AS subcategory_id,
       {total("worth")} AS amount, count(DISTINCT transaction_id) AS transaction_count
FROM tiered GROUP BY ALL"""

GROUP_PAYER_TOTALS = f"""
WITH {build_report_ctes()},
payers AS (
    SELECT ledger_id, group_id, user_id, group_name, user_name, {total("worth")} AS paid,
           count(DISTINCT transaction_id) AS transaction_count
    FROM expense_rows
    LEFT JOIN ledger_groups USING (ledger_id, group_id)
    LEFT JOIN ledger_users USING (ledger_id, user_id)
    GROUP BY ALL)
SELECT *, 100 * CAST(paid AS DOUBLE) / nullif(sum(paid) OVER (PARTITION BY ledger_id, group_id), 0)
          AS percentage
FROM payers"""

MONTHLY_SPENDING_CHANGES = f"""
WITH {build_report_ctes()},
spent AS (
    SELECT ledger_id, subcategory_id, report_month, year(txn_date) * 12 + month(txn_date) AS n,
           {total("worth")} AS amount
    FROM expense_rows GROUP BY ALL)
SELECT ledger_id, subcategory_id, report_month, amount,
       CAST(amount - coalesce(month_before, 0) AS DECIMAL(28,2)) AS month_change,
       CAST(amount - coalesce(year_before, 0) AS DECIMAL(28,2)) AS year_change
FROM spent
LEFT JOIN (SELECT ledger_id, subcategory_id, n + 1 AS n, amount AS month_before FROM spent)
    USING (ledger_id, subcategory_id, n)
LEFT JOIN (SELECT ledger_id, subcategory_id, n + 12 AS n, amount AS year_before FROM spent)
    USING (ledger_id, subcategory_id, n)"""

LARGEST_EXPENSES = f"""
WITH {build_report_ctes()}
SELECT ledger_id, report_month,
       CAST(row_number() OVER (PARTITION BY ledger_id, report_month
                               ORDER BY amount_eur DESC, transaction_id) AS INTEGER) AS size_rank,
       transaction_id, txn_date, description, amount_eur
FROM (SELECT ledger_id, report_month, transaction_id, txn_date, description,
             {total("worth")} AS amount_eur
      FROM recent_expenses GROUP BY ALL)
QUALIFY size_rank <= 5"""

PEER_SPENDING_PERCENTILES = f"""
WITH {build_report_ctes()}
SELECT *, count(*) OVER peers AS peer_count,
       100 * CAST(rank() OVER (peers ORDER BY amount) - 1 AS DOUBLE) / count(*) OVER peers
           AS percent_below
FROM (SELECT ledger_id, report_year, subcategory_id, {total("worth")} AS amount
      FROM expense_rows GROUP BY ALL)
WINDOW peers AS (PARTITION BY report_year, subcategory_id)"""

DISTINCT_EXPENSE_VOLUME = f"""
WITH {PAID_EXPENSES_CTE}
SELECT {month("txn_date")} AS report_month, currency, count(*) AS expense_count,
       CAST(sum(copy_count) AS BIGINT) AS copy_count, {total("paid")} AS paid
FROM newest_copies GROUP BY ALL"""

UNDECLARED_RECURRING_EXPENSES = f"""
WITH {PAID_EXPENSES_CTE},
gaps AS (
    SELECT *, txn_date - lag(txn_date) OVER (
        PARTITION BY ledger_id, wording, currency, paid ORDER BY txn_date) AS gap
    FROM (SELECT DISTINCT ledger_id, wording, currency, paid, txn_date
          FROM comparable WHERE NOT {IS_RECURRING}))
SELECT ledger_id, wording, currency, paid,
       CASE WHEN bool_and(gap = 7) THEN 'weekly' WHEN bool_and(gap = 14) THEN 'fortnightly'
            WHEN bool_and(gap BETWEEN 28 AND 31) THEN 'monthly'
            WHEN bool_and(gap BETWEEN 365 AND 366) THEN 'yearly' END AS rhythm,
       count(*) AS date_count, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM gaps GROUP BY ledger_id, wording, currency, paid
HAVING date_count >= 3 AND rhythm IS NOT NULL"""
