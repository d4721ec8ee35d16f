"""DuckDB SQL equivalents of the queries in `queries.sync`."""

from ledgerloom.queries.common_sql import (
    FEED_CTES,
    SYNC_CTES,
    CATEGORY_TREE_CTES,
    total,
)

SYNC_LEDGERS = f"""
WITH {SYNC_CTES}
SELECT t.*, count(item_seq) AS item_count
FROM synced_transactions t LEFT JOIN synced_items USING (ledger_id, transaction_id)
GROUP BY ALL"""

REPLACE_SYNCED_ITEMS = f"WITH {SYNC_CTES} SELECT * FROM synced_items"

SYNC_CHANGE_LOG = f"""
WITH {FEED_CTES},
stored AS (
    SELECT t.*, {total("amount")} AS paid
    FROM ledger_transactions t LEFT JOIN ledger_items USING (ledger_id, transaction_id)
    GROUP BY ALL),
sent AS (
    SELECT ledger_id, expense_id AS transaction_id, feed_pos, txn_date, description, currency_code,
           {total("amount")} AS paid
    FROM incoming LEFT JOIN shares USING (feed_pos) GROUP BY ALL),
listed AS (
    SELECT ledger_id, expense_id AS transaction_id, bool_or(deleted_at IS NULL) AS is_live
    FROM feed GROUP BY ALL),
keys AS (
    SELECT ledger_id, transaction_id FROM stored
    UNION SELECT ledger_id, transaction_id FROM listed WHERE is_live)
SELECT ledger_id, transaction_id,
       CASE WHEN feed_pos IS NOT NULL AND origin IS NULL THEN 'insert'
            WHEN sent.txn_date = stored.txn_date AND sent.paid = stored.paid
                 AND sent.description IS NOT DISTINCT FROM stored.description
                 AND currency_code IS NOT DISTINCT FROM currency THEN 'refresh'
            WHEN feed_pos IS NOT NULL THEN 'change'
            WHEN is_live THEN 'quarantine'
            WHEN origin = 'feed' AND synced AND NOT is_live THEN 'deleted'
            WHEN origin = 'feed' AND synced THEN 'vanished'
            ELSE 'keep' END AS outcome,
       feed_pos
FROM keys
LEFT JOIN stored USING (ledger_id, transaction_id)
LEFT JOIN sent USING (ledger_id, transaction_id)
LEFT JOIN listed USING (ledger_id, transaction_id)
LEFT JOIN ledgers USING (ledger_id)"""

INCOMING_TRANSACTIONS = f"""
WITH {FEED_CTES}, {CATEGORY_TREE_CTES}
SELECT ledger_id, expense_id AS transaction_id, txn_date, group_id, subcategory_id, description,
       currency_code AS currency,
       coalesce(nullif(repeat_interval, ''), 'One-time') AS repeat_interval,
       edited_at AS updated_at, 'feed' AS origin
FROM incoming LEFT JOIN names ON names.name = incoming.category.name"""

DELETED_TRANSACTIONS = """
SELECT t.* REPLACE (timezone('UTC', updated_at) AS updated_at)
FROM ledger_transactions t JOIN ledgers USING (ledger_id)
WHERE synced AND origin = 'feed' AND NOT EXISTS (
    FROM expense_feed f
    WHERE f.ledger_id = t.ledger_id AND expense_id = transaction_id AND deleted_at IS NULL)"""

MERGE_GROUPS = """
SELECT ledger_id, group_id, group_name, is_new
FROM (SELECT *, false AS is_new FROM ledger_groups
      UNION ALL BY NAME SELECT *, true AS is_new FROM group_feed)
QUALIFY row_number() OVER (PARTITION BY ledger_id, group_id ORDER BY is_new, feed_pos) = 1"""

MERGE_USERS = """
SELECT ledger_id, user_id, user_name, is_new
FROM (SELECT *, false AS is_new FROM ledger_users
      UNION ALL BY NAME
      SELECT feed_pos, ledger_id, friend_id AS user_id, true AS is_new,
             coalesce(first_name || ' ' || last_name, first_name, last_name, '') AS user_name
      FROM friend_feed)
QUALIFY row_number() OVER (PARTITION BY ledger_id, user_id ORDER BY is_new, feed_pos) = 1"""

MERGE_CATEGORIES = f"""
WITH {CATEGORY_TREE_CTES},
candidates(tier, node_id, node_name, parent_id, taken_from, precedence) AS (
    SELECT 'subcategory', subcategory_id, subcategory, category_id, 'stored', [1]
    FROM subcategories
    UNION ALL SELECT 'category', category_id, category, NULL, 'tree', [2, feed_pos]
    FROM category_tree
    UNION ALL SELECT 'subcategory', leaf.id, leaf.name, category_id, 'tree', [2, feed_pos, list_pos]
    FROM leaves WHERE leaf.id IS NOT NULL
    UNION ALL SELECT *, 'reserved', [3] FROM (VALUES
        ('category', 100, 'Income', NULL), ('subcategory', 99, 'Unrecorded Expense', NULL),
        ('subcategory', 101, 'Salary', 100), ('subcategory', 102, 'Business', 100),
        ('subcategory', 103, 'Gifts', 100), ('subcategory', 104, 'Grants', 100),
        ('subcategory', 105, 'Other', 100), ('subcategory', 106, 'Unrecorded Income', 100)))
SELECT * EXCLUDE (precedence) FROM candidates
QUALIFY row_number() OVER (PARTITION BY tier, node_id ORDER BY precedence) = 1"""

FEED_PAGE = """
SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY feed_pos) AS row_no,
       feed_pos, expense_id, expense_date, description, deleted_at IS NOT NULL AS is_deleted
FROM (SELECT DISTINCT * FROM expense_feed)
QUALIFY row_no <= 50"""

EXPENSE_VERSION_HISTORY = f"""
WITH {FEED_CTES},
versions AS (
    SELECT * FROM feed WHERE edited_at IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY ledger_id, expense_id, edited_at))
SELECT ledger_id, expense_id, CAST(row_number() OVER by_time AS INTEGER) AS version_no,
       edited_at AS valid_from, lead(edited_at) OVER by_time AS valid_to,
       deleted_at IS NOT NULL AS is_deleted, feed_pos, expense_date, description, currency_code
FROM versions
WINDOW by_time AS (PARTITION BY ledger_id, expense_id ORDER BY edited_at)"""

PUBLISH_LEDGER_SNAPSHOT = f"""
SELECT ledger_id, count(origin) AS transaction_count, count(item_seq) AS item_count,
       count(stored_group) AS group_count, count(stored_user) AS user_count,
       {total("amount")} AS amount_total, {total("base_amount")} AS base_total,
       min(txn_date) AS first_date, max(txn_date) AS last_date
FROM (SELECT * FROM ledger_transactions
      UNION ALL BY NAME SELECT * FROM ledger_items
      UNION ALL BY NAME SELECT ledger_id, group_id AS stored_group FROM ledger_groups
      UNION ALL BY NAME SELECT ledger_id, user_id AS stored_user FROM ledger_users)
GROUP BY ledger_id"""
