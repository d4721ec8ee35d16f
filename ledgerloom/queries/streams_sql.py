"""DuckDB SQL equivalents of the queries in `queries.streams`, run over all available input."""

from ledgerloom.queries.common_sql import (
    BALANCE_CTES,
    FEED_CTES,
    RATE_CTES,
    CATEGORY_TREE_CTES,
    converted,
    month,
    build_report_ctes,
    total,
)
from ledgerloom.queries.income_sql import INGEST_INCOME

_LATEST_CHANGES_CTES = f"""{FEED_CTES},
deciding AS (
    SELECT *, expense_id AS transaction_id FROM feed
    WHERE deleted_at IS NOT NULL OR txn_date IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY ledger_id, expense_id))"""

STREAM_SYNC_TRANSACTIONS = f"""
WITH {_LATEST_CHANGES_CTES}, {CATEGORY_TREE_CTES}
SELECT * EXCLUDE (updated_at) FROM ledger_transactions
ANTI JOIN deciding USING (ledger_id, transaction_id)
UNION ALL
SELECT ledger_id, transaction_id, txn_date, group_id, subcategory_id, description, currency_code,
       coalesce(nullif(repeat_interval, ''), 'One-time'), 'feed'
FROM deciding LEFT JOIN names ON names.name = deciding.category.name
WHERE deleted_at IS NULL"""

STREAM_SYNC_ITEMS = f"""
WITH {_LATEST_CHANGES_CTES}
SELECT * FROM ledger_items ANTI JOIN deciding USING (ledger_id, transaction_id)
UNION ALL
SELECT ledger_id, transaction_id, item_seq, user_id, amount, NULL
FROM deciding JOIN shares USING (feed_pos) WHERE deleted_at IS NULL"""

STREAM_FEED_TO_REPORT = f"""
WITH booked AS ({STREAM_SYNC_TRANSACTIONS}), shared AS ({STREAM_SYNC_ITEMS}), {CATEGORY_TREE_CTES},
{converted("booked", "shared")},
valued AS (SELECT *, coalesce(base_amount, price) AS worth FROM priced_items WHERE amount > 0)
SELECT ledger_id, {month("booked.txn_date")} AS report_month,
       {total("worth", "subcategory_id BETWEEN 101 AND 106")} AS income,
       {total("worth", "subcategory_id NOT BETWEEN 101 AND 106")} AS expenses,
       count(*) - count(worth) AS unpriced_count
FROM valued JOIN booked USING (ledger_id, transaction_id)
WHERE subcategory_id IN (SELECT subcategory_id FROM subcategories UNION SELECT leaf.id FROM leaves)
GROUP BY ALL"""

# Transaction IDs match the stream's as long as all entries arrive in a single micro-batch.
STREAM_POST_INCOME = f"SELECT * EXCLUDE (description) FROM ({INGEST_INCOME})"

STREAM_CONVERT_PENDING_ITEMS = f"""
WITH {converted()}
SELECT ledger_id, transaction_id, item_seq, amount, price AS base_amount, rate_date
FROM priced_items WHERE priced_items.base_amount IS NULL AND price IS NOT NULL"""

STREAM_LATEST_RATES = f"""
WITH {RATE_CTES}
SELECT currency, target_currency, rate, rate_date, doc_id FROM pair_rates
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY currency, target_currency)"""

STREAM_FRIEND_DEBTS = f"WITH {BALANCE_CTES} SELECT * FROM debts"

STREAM_MONTHLY_TOTALS = f"""
WITH {build_report_ctes()}
SELECT ledger_id, report_month, income, expenses, row_count FROM monthly"""

STREAM_FEED_SPENDING = f"""
WITH {_LATEST_CHANGES_CTES}
SELECT ledger_id, {month("txn_date")} AS report_month, currency_code AS currency,
       count(DISTINCT expense_id) AS expense_count, {total("amount", "amount > 0")} AS paid
FROM deciding LEFT JOIN shares USING (feed_pos)
WHERE deleted_at IS NULL GROUP BY ALL"""

STREAM_EDIT_ACTIVITY = f"""
WITH {FEED_CTES}
SELECT ledger_id, CAST(edited_at AS DATE) AS edit_day, count(*) AS change_count,
       count(deleted_at) AS deletion_count,
       count(*) FILTER (WHERE {month("txn_date")} < {month("edited_at")}) AS backdated_count
FROM feed WHERE edited_at IS NOT NULL GROUP BY ALL"""
