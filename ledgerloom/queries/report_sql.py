"""DuckDB SQL equivalents of the queries in `queries.report`."""

from ledgerloom.queries.common_sql import (
    FEED_CTES,
    SYNC_CTES,
    CATEGORY_TREE_CTES,
    converted,
    month,
    build_report_ctes,
    total,
)

_MONTH_LABEL = "strftime(CAST(report_month || '-01' AS DATE), '%B %Y')"

_PERCENTAGE = """100 * CAST(amount AS DOUBLE)
    / nullif(sum(amount) OVER (PARTITION BY ledger_id, report_month), 0) AS percentage"""


def _build_converted_totals_sql(transactions_table: str) -> str:
    return f"""
    SELECT ledger_id, {month("txn_date")} AS report_month,
           {total("base_amount", "subcategory_id BETWEEN 101 AND 106")} AS income,
           {total("base_amount", "subcategory_id NOT BETWEEN 101 AND 106")} AS expenses,
           count(*) - count(base_amount) AS unpriced_count
    FROM converted_items JOIN {transactions_table} USING (ledger_id, transaction_id)
    WHERE amount > 0 GROUP BY ALL"""


MONTHLY_REPORT = f"""
WITH {build_report_ctes()}
SELECT ledger_id, report_month, {_MONTH_LABEL} AS month_label,
       CAST(recency AS INTEGER) AS recency, income, expenses, all_time_income, all_time_expenses
FROM monthly
JOIN (SELECT ledger_id, {total("income")} AS all_time_income,
             {total("expenses")} AS all_time_expenses
      FROM monthly GROUP BY ALL) USING (ledger_id)
WHERE recency <= 3"""

MONTHLY_INCOME_EXPENSE = f"""
WITH {build_report_ctes()}
SELECT ledger_id, report_month, income, expenses,
       CAST(sum(income) OVER so_far AS DECIMAL(28,2)) AS income_to_date,
       CAST(sum(expenses) OVER so_far AS DECIMAL(28,2)) AS expenses_to_date, unpriced_count
FROM monthly
WINDOW so_far AS (PARTITION BY ledger_id ORDER BY report_month)"""

EXPENSE_BREAKDOWN = f"""
WITH {build_report_ctes()}
SELECT *, {_PERCENTAGE},
       CAST(row_number() OVER (PARTITION BY ledger_id, report_month
                               ORDER BY amount DESC, subcategory NULLS LAST) AS INTEGER)
           AS share_rank
FROM (SELECT ledger_id, report_month, subcategory, {total("worth")} AS amount
      FROM recent_expenses GROUP BY ALL)"""

EXPENSE_SLICES = f"""
WITH {build_report_ctes()},
named AS (
    SELECT ledger_id, report_month, coalesce(subcategory, 'Others') AS name, sum(worth) AS spent
    FROM recent_expenses GROUP BY ALL),
folded AS (
    SELECT *, if(spent * 50 < sum(spent) OVER (PARTITION BY ledger_id, report_month),
                 'Others', name) AS slice_name
    FROM named)
SELECT *, {_PERCENTAGE}
FROM (SELECT ledger_id, report_month, slice_name, {total("spent")} AS amount
      FROM folded GROUP BY ALL)"""

REPORT_ROWS_NEWEST_FIRST = f"""
WITH {build_report_ctes()}
SELECT ledger_id,
       row_number() OVER (PARTITION BY ledger_id ORDER BY txn_date DESC, transaction_id, item_seq)
           AS row_no,
       transaction_id, item_seq, txn_date, report_month, subcategory, kind, worth AS amount_eur
FROM report_rows"""

EXPORT_REPORT_LINES = f"""
WITH {build_report_ctes()}
SELECT ledger_id,
       CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY report_month) AS INTEGER) AS line_no,
       {_MONTH_LABEL} || ': Income: ' || income || ' EUR, Expenses: ' || expenses || ' EUR'
           AS line_text
FROM monthly WHERE recency <= 3"""

RECENT_TOTALS = f"""
WITH {build_report_ctes()}
SELECT ledger_id, min(report_month) AS first_month, max(report_month) AS last_month,
       {total("income")} AS income, {total("expenses")} AS expenses
FROM monthly WHERE recency <= 3 GROUP BY ALL"""

TOTALS_BY_KIND = f"""
WITH {build_report_ctes()}
SELECT ledger_id, {total("income")} AS all_time_income, {total("expenses")} AS all_time_expenses
FROM monthly GROUP BY ALL"""

CONVERT_THEN_REPORT = f"""
WITH {converted()}, {build_report_ctes(items="converted_items")}
SELECT ledger_id, report_month, income, expenses, unpriced_count FROM monthly WHERE recency <= 3"""

FEED_TO_MONTHLY_TOTALS = f"""
WITH {FEED_CTES}, {CATEGORY_TREE_CTES},
new_transactions AS (
    SELECT ledger_id, expense_id AS transaction_id, txn_date, currency_code AS currency,
           subcategory_id
    FROM incoming JOIN names ON names.name = incoming.category.name
    WHERE subcategory_id IS NOT NULL),
new_items AS (
    SELECT ledger_id, expense_id AS transaction_id, item_seq, user_id, amount,
           CAST(NULL AS DECIMAL(18,2)) AS base_amount
    FROM incoming JOIN shares USING (feed_pos)),
{converted("new_transactions", "new_items")}
{_build_converted_totals_sql("new_transactions")}"""

REFRESH_CHANGED_REPORTS = f"""
WITH {SYNC_CTES}, {converted("synced_transactions", "synced_items")}, {build_report_ctes()},
categorized AS (
    SELECT * FROM synced_transactions WHERE subcategory_id IN (
        SELECT subcategory_id FROM subcategories UNION SELECT leaf.id FROM leaves)),
fresh AS ({_build_converted_totals_sql("categorized")})
SELECT ledger_id, report_month, fresh.income, fresh.expenses, fresh.unpriced_count,
       CASE WHEN monthly.income IS NULL THEN 'insert' WHEN fresh.income IS NULL THEN 'remove'
            WHEN fresh.income <> monthly.income OR fresh.expenses <> monthly.expenses
                 OR fresh.unpriced_count <> monthly.unpriced_count THEN 'update' END AS change
FROM fresh FULL JOIN monthly USING (ledger_id, report_month)
WHERE change IS NOT NULL"""
