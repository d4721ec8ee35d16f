"""Shared DuckDB SQL fragments used by multiple queries.

The functions build SQL expressions or common table expressions (CTEs). CTE lists go after `WITH`
(`WITH RECURSIVE` for the recurrence CTEs).
"""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def round_to_cents(value: str) -> str:
    """Return SQL that rounds a decimal to the nearest cent using half-even rounding."""
    return (
        f"CAST(CASE WHEN abs({value}) % 0.02 = 0.005 THEN ({value}) - sign({value}) * 0.005"
        f" ELSE {value} END AS DECIMAL(28,2))"
    )


def parse_money(text: str) -> str:
    """Return SQL that parses a string as a monetary amount, yielding null if it is invalid."""
    trimmed = f"trim({text}, {WHITE_SPACE})"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    rounded = round_to_cents(f"TRY_CAST({trimmed} AS DECIMAL(36,18))")
    return f"if(regexp_full_match({trimmed}, '{pattern}'), TRY_CAST({rounded} AS DECIMAL(18,2)), NULL)"


def total(value: str, where: str = "true") -> str:
    """Return SQL that sums monetary amounts over the rows matching `where`, defaulting to 0."""
    return f"CAST(coalesce(sum({value}) FILTER (WHERE {where}), 0) AS DECIMAL(28,2))"


def parse_leading_date(text: str) -> str:
    """Return SQL that parses a string's `YYYY-MM-DD` prefix, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" AND {text} NOT LIKE '0000%' THEN TRY_CAST(left({text}, 10) AS DATE) END"
    )


def parse_utc_timestamp(text: str) -> str:
    """The time written like `2024-09-06T10:48:17Z`, or null."""
    return (
        f"CASE WHEN regexp_full_match({text}, '.{{10}}T([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}Z')"
        f" THEN {parse_leading_date(text)} + TRY_CAST(substr({text}, 12, 8) AS TIME) END"
    )


def month(date_expr: str) -> str:
    """Return SQL that formats a date as `YYYY-MM`, e.g. `2025-03`."""
    return f"strftime({date_expr}, '%Y-%m')"


FEED_CTES = f"""
feed AS (
    SELECT *, {parse_leading_date("expense_date")} AS txn_date, {parse_utc_timestamp("updated_at")} AS edited_at
    FROM (SELECT DISTINCT * FROM expense_feed)),
shares AS (
    SELECT feed_pos, item_seq, person.id AS user_id, {parse_money("person.paid_share")} AS amount
    FROM (SELECT feed_pos, unnest(users) AS person,
                 CAST(generate_subscripts(users, 1) - 1 AS INTEGER) AS item_seq FROM feed)),
incoming AS (
    SELECT * FROM feed WHERE deleted_at IS NULL AND txn_date IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY ledger_id, expense_id))"""

CATEGORY_TREE_CTES = """
leaves AS (
    SELECT feed_pos, category_id, unnest(subcategories) AS leaf,
           generate_subscripts(subcategories, 1) AS list_pos
    FROM category_tree),
names AS (
    SELECT leaf.name AS name, leaf.id AS subcategory_id FROM leaves
    QUALIFY row_number() OVER (PARTITION BY leaf.name ORDER BY feed_pos DESC, list_pos DESC) = 1)"""

SYNC_CTES = f"""{FEED_CTES}, {CATEGORY_TREE_CTES},
outdated AS (
    SELECT ledger_id, expense_id AS transaction_id FROM incoming
    UNION
    (SELECT ledger_id, transaction_id FROM ledger_transactions JOIN ledgers USING (ledger_id)
     WHERE synced AND origin = 'feed'
     EXCEPT SELECT ledger_id, expense_id FROM feed WHERE deleted_at IS NULL)),
synced_transactions AS (
    SELECT * EXCLUDE (updated_at) FROM ledger_transactions
    ANTI JOIN outdated USING (ledger_id, transaction_id)
    UNION ALL
    SELECT ledger_id, expense_id, txn_date, group_id, subcategory_id, description, currency_code,
           coalesce(nullif(repeat_interval, ''), 'One-time'), 'feed'
    FROM incoming LEFT JOIN names ON names.name = incoming.category.name),
synced_items AS (
    SELECT * FROM ledger_items ANTI JOIN outdated USING (ledger_id, transaction_id)
    UNION ALL
    SELECT ledger_id, expense_id, item_seq, user_id, amount, NULL
    FROM incoming JOIN shares USING (feed_pos))"""

RATE_CTES = """
members AS (
    SELECT doc_id, currency, rate_date, member.key AS target_currency,
           TRY_CAST(CAST(member.value AS VARCHAR) AS DECIMAL(36,24)) AS number
    FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.rates') AS offered
          FROM rate_docs),
         json_each(offered) AS member
    WHERE json_type(offered) = 'OBJECT' AND member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')),
offers AS (
    SELECT currency, target_currency, rate_date,
           TRY_CAST(CASE WHEN abs(number) % 0.00000002 = 0.000000005
                         THEN number - sign(number) * 0.000000005 ELSE number END
                    AS DECIMAL(18,8)) AS rate,
           doc_id
    FROM members WHERE number <> 0),
pair_rates AS (
    SELECT * FROM offers WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY currency, target_currency, rate_date ORDER BY doc_id DESC) = 1),
rates AS (
    SELECT currency, rate, rate_date FROM pair_rates
    WHERE target_currency = 'EUR' AND currency <> 'EUR'),
newest_rates AS (
    SELECT * FROM rates WHERE rate_date <= DATE '2025-03-01'
    QUALIFY rate_date = max(rate_date) OVER (PARTITION BY currency)
    UNION ALL SELECT 'EUR', CAST(1 AS DECIMAL(18,8)), DATE '2025-03-01')"""


def converted(
    transactions: str = "ledger_transactions", items: str = "ledger_items"
) -> str:
    """Build the `priced_items` and `converted_items` CTEs using rates as of the transaction date."""
    converted_amount = round_to_cents("CAST(amount AS DECIMAL(28,2)) * rate")
    return f"""{RATE_CTES},
priced_items AS (
    SELECT i.*, t.currency, t.txn_date, t.rate_date,
           CASE WHEN t.currency = 'EUR' THEN amount
                ELSE TRY_CAST({converted_amount} AS DECIMAL(18,2)) END AS price
    FROM {items} i
    LEFT JOIN (SELECT t.*, rate, rate_date FROM {transactions} t
               ASOF LEFT JOIN rates r ON r.currency = t.currency AND t.txn_date >= r.rate_date) t
    USING (ledger_id, transaction_id)),
converted_items AS (
    SELECT ledger_id, transaction_id, item_seq, user_id, amount,
           coalesce(price, base_amount) AS base_amount
    FROM priced_items)"""


def build_report_ctes(
    transactions: str = "ledger_transactions", items: str = "ledger_items"
) -> str:
    """Build the `report_rows` CTE, its `monthly` aggregates and its expense subsets."""
    return f"""
report_rows AS (
    SELECT *, {month("txn_date")} AS report_month, CAST(year(txn_date) AS INTEGER) AS report_year,
           CASE WHEN subcategory_id BETWEEN 101 AND 106 THEN 'Income' ELSE 'Expense' END AS kind,
           coalesce(base_amount, 0) AS worth
    FROM {items} JOIN {transactions} USING (ledger_id, transaction_id)
    JOIN subcategories USING (subcategory_id)
    WHERE amount > 0),
expense_rows AS (SELECT * FROM report_rows WHERE kind = 'Expense'),
monthly AS (
    SELECT ledger_id, report_month,
           {total("worth", "kind = 'Income'")} AS income,
           {total("worth", "kind = 'Expense'")} AS expenses,
           count(*) - count(base_amount) AS unpriced_count, count(*) AS row_count,
           row_number() OVER (PARTITION BY ledger_id ORDER BY report_month DESC) AS recency
    FROM report_rows GROUP BY ledger_id, report_month),
recent_expenses AS (
    SELECT * FROM expense_rows
    SEMI JOIN (SELECT * FROM monthly WHERE recency <= 3) USING (ledger_id, report_month))"""


def build_recurrence_ctes(schedules: str, end_date: str) -> str:
    """Build the recursive `occurrences` CTE, which expands schedules into due dates.

    Each schedule is expanded up to and including its first occurrence after `end_date`.
    """
    return f"""
occurrences AS (
    SELECT *, CASE WHEN repeat_interval = 'yearly' AND strftime(anchor_date, '%m-%d') = '02-29'
                   THEN anchor_date - 1 ELSE anchor_date END AS due_date
    FROM {schedules}
    UNION ALL
    SELECT * REPLACE (CAST(CASE
        WHEN repeat_interval = 'weekly' THEN due_date + 7
        WHEN repeat_interval = 'fortnightly' THEN due_date + 14
        WHEN repeat_interval = 'yearly' THEN due_date + INTERVAL 1 YEAR
        WHEN day(due_date + INTERVAL 1 MONTH) = day(due_date) THEN due_date + INTERVAL 1 MONTH
        ELSE last_day(due_date) + 28 END AS DATE) AS due_date)
    FROM occurrences WHERE due_date <= {end_date})"""


INCOME_ENTRY_CTES = f"""
typed AS (
    SELECT *, lower(trim(category, {WHITE_SPACE})) AS choice
    FROM (SELECT DISTINCT * FROM income_entries)),
parsed AS (
    SELECT *,
           CAST(CASE WHEN regexp_full_match(choice, '0*10[1-5]')
                     THEN TRY_CAST(right(choice, 3) AS INTEGER)
                     ELSE 100 + list_position(
                         ['salary', 'business', 'gifts', 'grants', 'other'], choice) END
                AS BIGINT) AS subcategory_id,
           {parse_money("amount")} AS euros,
           CASE WHEN regexp_full_match(entry_date, '[0-9][0-9]?[.][0-9][0-9]?[.][0-9]{{4}}')
                     AND entry_date NOT LIKE '%.0000'
                THEN CAST(try_strptime(entry_date, '%d.%m.%Y') AS DATE) END AS txn_date,
           CASE lower(repeat_interval) WHEN 'one-time' THEN 'One-time' WHEN 'weekly' THEN 'Weekly'
                WHEN 'fortnightly' THEN 'Fortnightly' WHEN 'monthly' THEN 'Monthly'
                WHEN 'yearly' THEN 'Yearly' END AS interval_label
    FROM typed),
checked AS (
    SELECT *, CASE WHEN ledger_id NOT IN (SELECT ledger_id FROM ledgers) THEN 'ledger'
                   WHEN subcategory_id IS NULL THEN 'category' WHEN euros IS NULL THEN 'amount'
                   WHEN txn_date IS NULL THEN 'date'
                   WHEN interval_label IS NULL THEN 'interval' END AS reason
    FROM parsed),
valid_entries AS (
    SELECT entry_id, ledger_id, txn_date, subcategory_id, interval_label AS repeat_interval,
           euros AS amount
    FROM checked WHERE reason IS NULL)"""

BALANCE_CTES = f"""
friends AS (
    SELECT * FROM friend_feed
    QUALIFY row_number() OVER (PARTITION BY ledger_id, friend_id ORDER BY feed_pos DESC) = 1),
balances AS (
    SELECT * FROM (
        SELECT feed_pos, ledger_id, friend_id, balance.currency_code AS currency,
               {parse_money("balance.amount")} AS amount
        FROM (SELECT *, unnest(balances) AS balance FROM friends))
    WHERE amount IS NOT NULL),
debts AS (
    SELECT ledger_id, currency, {total("-amount", "amount < 0")} AS owes,
           {total("amount", "amount >= 0")} AS owed, {total("-amount")} AS net_debt
    FROM balances GROUP BY ledger_id, currency)"""

PAID_EXPENSES_CTE = f"""
paid_expenses AS (
    SELECT t.*, lower(trim(description, ' ')) AS wording, coalesce(paid, 0) AS paid
    FROM ledger_transactions t
    LEFT JOIN (SELECT ledger_id, transaction_id, {total("amount")} AS paid
               FROM ledger_items GROUP BY ALL) USING (ledger_id, transaction_id)
    WHERE origin = 'feed'),
comparable AS (
    SELECT * FROM paid_expenses WHERE wording <> '' AND currency IS NOT NULL AND paid > 0),
newest_copies AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copy_count FROM paid_expenses
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, ledger_id) = 1)"""

IS_RECURRING = (
    "lower(repeat_interval) IN ('weekly', 'fortnightly', 'monthly', 'yearly')"
)

IS_LISTED = "subcategory_id IN (SELECT subcategory_id FROM subcategories)"

RECONCILIATION_KIND = """CASE
    WHEN description = 'Income' OR subcategory_id BETWEEN 100 AND 106 THEN 'Income'
    WHEN description IS NOT NULL AND subcategory_id IS NOT NULL THEN 'Expense' END"""

FORECAST_KIND = f"""CASE
    WHEN {IS_LISTED} AND subcategory_id BETWEEN 1 AND 99 THEN 'Expense'
    WHEN {IS_LISTED} AND subcategory_id BETWEEN 100 AND 200 THEN 'Income'
    WHEN lower(repeat_interval) = 'yearly' THEN 'Income' END"""
