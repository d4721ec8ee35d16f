"""DuckDB SQL equivalents of the queries in `queries.friends` that have a unique correct result."""

from ledgerloom.queries.common_sql import BALANCE_CTES, RATE_CTES, round_to_cents, total

_PAIRWISE_DEBTS_CTES = f"""{BALANCE_CTES},
deciding AS (
    SELECT max(feed_pos) AS feed_pos FROM friends WHERE ledger_id <> friend_id
    GROUP BY least(ledger_id, friend_id), greatest(ledger_id, friend_id)),
owing AS (
    SELECT currency, if(balance > 0, friend_id, ledger_id) AS debtor_id,
           if(balance > 0, ledger_id, friend_id) AS creditor_id, abs(balance) AS amount
    FROM (SELECT ledger_id, friend_id, currency, {total("amount")} AS balance
          FROM balances JOIN deciding USING (feed_pos) WHERE currency IS NOT NULL GROUP BY ALL)
    WHERE balance <> 0)"""

PAIRWISE_DEBTS = f"WITH {_PAIRWISE_DEBTS_CTES} SELECT * FROM owing"

DEBTS_BY_CURRENCY = f"""
WITH {RATE_CTES}, {BALANCE_CTES}
SELECT debts.*, {round_to_cents("net_debt * rate")} AS net_debt_eur
FROM debts LEFT JOIN newest_rates USING (currency)"""

NET_DEBT_TOTAL = f"""
WITH {RATE_CTES}, {BALANCE_CTES},
listed AS (SELECT ledger_id, sum(len(balances)) AS listed_count FROM friends GROUP BY ALL),
valued AS (
    SELECT ledger_id, sum(-CAST(amount AS DECIMAL(28,2)) * rate) AS exact_debt,
           count(*) AS valued_count
    FROM balances JOIN newest_rates USING (currency) GROUP BY ALL)
SELECT ledger_id, coalesce({round_to_cents("exact_debt")}, 0) AS net_debt,
       CAST(listed_count - coalesce(valued_count, 0) AS BIGINT) AS unvalued_count
FROM listed LEFT JOIN valued USING (ledger_id) WHERE listed_count > 0"""

FRIEND_BALANCE_MISMATCHES = f"""
WITH {BALANCE_CTES}
SELECT least(ledger_id, friend_id) AS low_id, greatest(ledger_id, friend_id) AS high_id, currency,
       {total("amount", "ledger_id < friend_id")} AS low_amount,
       {total("amount", "ledger_id > friend_id")} AS high_amount, {total("amount")} AS difference
FROM balances b
WHERE currency IS NOT NULL AND ledger_id <> friend_id
  AND EXISTS (FROM friends f WHERE f.ledger_id = b.friend_id AND f.friend_id = b.ledger_id)
GROUP BY ALL HAVING sum(amount) <> 0"""

FRIEND_CIRCLES = """
WITH RECURSIVE
listed AS (
    SELECT ledger_id, user_id FROM ledger_users UNION SELECT ledger_id, friend_id FROM friend_feed),
links(here, there) AS (SELECT * FROM listed UNION SELECT user_id, ledger_id FROM listed),
reached(origin, person) AS (
    SELECT here, here FROM links GROUP BY here HAVING here <= min(there)
    UNION SELECT origin, there FROM reached JOIN links ON here = person WHERE origin < there),
circles AS (SELECT person AS user_id, min(origin) AS circle_id FROM reached GROUP BY ALL)
SELECT user_id, circle_id, count(*) OVER circle AS circle_size,
       count(ledger_id) OVER circle AS owner_count
FROM circles LEFT JOIN (SELECT DISTINCT ledger_id FROM listed) ON ledger_id = user_id
WINDOW circle AS (PARTITION BY circle_id)"""

CIRCULAR_DEBTS = f"""
WITH RECURSIVE {_PAIRWISE_DEBTS_CTES},
reached(currency, origin, person) AS (
    SELECT currency, debtor_id, creditor_id FROM owing
    UNION
    SELECT r.currency, origin, creditor_id
    FROM reached r JOIN owing o ON o.currency = r.currency AND debtor_id = person),
rings AS (
    SELECT currency, origin AS user_id, min(person) AS ring_id, count(*) AS ring_size
    FROM (SELECT * FROM reached INTERSECT SELECT currency, person, origin FROM reached)
    GROUP BY ALL)
SELECT debtor.*, {total("amount")} AS owes_in_ring
FROM owing
JOIN rings debtor ON debtor.currency = owing.currency AND debtor.user_id = debtor_id
JOIN rings creditor ON creditor.currency = owing.currency AND creditor.user_id = creditor_id
WHERE debtor.ring_id = creditor.ring_id
GROUP BY ALL"""

HOME_CURRENCY_POSITIONS = f"""
WITH {BALANCE_CTES}, {RATE_CTES},
homes AS (
    SELECT ledger_id, fact_balance, coalesce(currency, 'EUR') AS home
    FROM ledgers LEFT JOIN (
        SELECT ledger_id, currency FROM ledger_transactions
        WHERE origin = 'feed' AND currency IS NOT NULL GROUP BY ledger_id, currency
        QUALIFY row_number() OVER (PARTITION BY ledger_id ORDER BY count(*) DESC, currency) = 1
    ) USING (ledger_id)),
quotes AS (
    SELECT currency, target_currency,
           CAST(CAST(number AS DECIMAL(22,12)) * CAST(1e12 AS DECIMAL(13,0)) AS HUGEINT) AS units
    FROM members WHERE number <> 0 AND abs(number) < 1e10 AND currency <> target_currency
      AND rate_date <= DATE '2025-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY currency, target_currency ORDER BY rate_date DESC, doc_id DESC) = 1
    UNION SELECT home, home, 1000000000000 FROM (SELECT home FROM homes UNION SELECT 'EUR')),
fractions AS (
    SELECT * FROM (
        SELECT currency, target_currency AS home, units * 100000000 AS above,
               1000000000000 AS below, 0 AS detours FROM quotes
        UNION ALL
        SELECT a.currency, b.currency, a.units * 100000000, b.units, 1 FROM quotes a, quotes b
        WHERE a.target_currency = 'EUR' AND b.target_currency = 'EUR')
    QUALIFY detours = min(detours) OVER (PARTITION BY currency, home)),
home_rates AS (
    SELECT currency, home, 0.00000001 * TRY_CAST(
        above // below + CAST(2 * (above % below) + above // below % 2 > below AS INTEGER)
        AS DECIMAL(18,0)) AS rate
    FROM fractions)
SELECT ledger_id, homes.home AS home_currency,
       {round_to_cents("any_value(CAST(fact_balance AS DECIMAL(28,2)) * euro.rate)")} AS real_balance,
       {round_to_cents("-coalesce(sum(CAST(amount AS DECIMAL(28,2)) * debt.rate), 0)")} AS net_debt,
       count(amount) - count(debt.rate) AS unpriced_count
FROM homes LEFT JOIN balances USING (ledger_id)
LEFT JOIN home_rates euro ON euro.currency = 'EUR' AND euro.home = homes.home
LEFT JOIN home_rates debt ON debt.currency = balances.currency AND debt.home = homes.home
GROUP BY ledger_id, homes.home"""
