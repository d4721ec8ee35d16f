"""DuckDB SQL equivalents of the queries in `queries.conversion`."""

from ledgerloom.queries.common_sql import RATE_CTES, converted, month, total

CONVERT_LEDGERS = f"WITH {converted()} SELECT * FROM converted_items"

LOAD_EXCHANGE_RATES = f"WITH {RATE_CTES} SELECT * FROM pair_rates"

LATEST_RATES = f"WITH {RATE_CTES} SELECT * FROM newest_rates"

TRANSACTION_DAY_RATES = f"""
WITH {RATE_CTES},
needed AS (
    SELECT currency, txn_date, count(*) AS item_count
    FROM ledger_items JOIN ledger_transactions USING (ledger_id, transaction_id)
    WHERE currency <> 'EUR' GROUP BY ALL)
SELECT needed.*, rate, rate_date, CAST(txn_date - rate_date AS INTEGER) AS age_days
FROM needed ASOF LEFT JOIN rates ON rates.currency = needed.currency AND txn_date >= rate_date"""

UNPRICED_ITEMS = f"""
WITH {converted()}
SELECT ledger_id, transaction_id, item_seq, currency, txn_date, amount, base_amount,
       CASE WHEN txn_date IS NULL THEN 'no_transaction' WHEN amount IS NULL THEN 'no_amount'
            WHEN currency IS NULL THEN 'no_currency'
            WHEN currency = 'EUR' OR rate_date IS NOT NULL THEN NULL
            WHEN currency IN (SELECT currency FROM rates) THEN 'before_first_rate'
            ELSE 'unknown_currency' END AS reason
FROM priced_items WHERE reason IS NOT NULL"""

CONVERSION_RESTATEMENT = f"""
WITH {converted()}
SELECT ledger_id, {month("txn_date")} AS report_month, currency,
       {total("base_amount")} AS booked, {total("coalesce(price, base_amount)")} AS restated,
       {total("price - coalesce(base_amount, 0)")} AS difference,
       count(price) FILTER (WHERE price IS DISTINCT FROM base_amount) AS changed_items
FROM priced_items WHERE currency <> 'EUR' GROUP BY ALL"""
