"""Generate small random tables with as much dirty data as the declared schemas allow.

All names, amounts and malformed strings are synthetic. Values are drawn from short lists to
produce duplicate keys, conflicting record versions and ties.
"""

from datetime import date, timedelta
from random import Random

USER_IDS = [-7, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 2**62]
OWNER_IDS = [1] * 6 + USER_IDS[:9]

AMOUNTS = [
    None,
    "0",
    "0",
    "-4.10",
    "0.01",
    "0.05",
    "2.50",
    "12",
    "12",
    "12",
    "99.99",
    "7500",
]
AMOUNT_TEXTS = [
    *(
        "0",
        "12",
        "12.00",
        "-4.1",
        "-12",
        "75.",
        ".5",
        "+3",
        "1e3",
        " 8.25\t",
        "2.675",
        "2.665",
    ),
    *("0.004", "-0.005", "0.015", "123456789012.34"),
    *(None, "", "n/a", "12,50", "nan", "inf", "1e30", "1 200", "5d", "٣"),
]
CURRENCIES = ["EUR"] * 6 + ["USD"] * 3 + ["IDR", "GBP", "XXX", "eur", "USD ", None]
DESCRIPTIONS = [
    *("Rent", "rent ", " RENT", "Café", "CAFÉ", "Такси", "Income", "income", "Income "),
    *(None, "", "  ", "\tRent", 'a "b", c\nd' * 40),
]
SUBCATEGORY_IDS = [
    11,
    11,
    11,
    12,
    13,
    14,
    15,
    0,
    77,
    99,
    100,
    101,
    103,
    104,
    106,
    150,
    230,
    None,
]
INTERVALS = [
    *("One-time", "One-time", "never", "never", "never", " weekly", "weekly", "WEEKLY"),
    *("Fortnightly", "monthly", "Monthly", "yearly", "Yearly"),
]
BOUNDARY_DATES = [
    *(
        "2020-02-29",
        "2023-03-29",
        "2024-01-30",
        "2024-02-29",
        "2024-03-01",
        "2024-07-31",
    ),
    *(
        "2024-12-31",
        "2025-01-31",
        "2025-02-28",
        "2025-03-01",
        "2025-03-31",
        "2031-05-30",
    ),
]
INVALID_DATES = [
    None,
    "",
    "2024-02-30T10:00:00Z",
    "0000-00-00T00:00:00Z",
    "2024-3-7",
    "14.03.2024",
]
EDIT_TIMES = [
    *("2024-12-31T23:59:59Z", "2025-01-01T00:00:00Z", "2025-02-10T12:00:00Z"),
    *("2025-02-10T12:00:00Z", "2025-02-28T23:30:00Z", "2025-03-01T08:00:00Z"),
    *(
        None,
        "",
        "unknown",
        "2025-02-30T10:00:00Z",
        "2025-02-10T24:00:00Z",
        "2025-02-10T12:00:00",
    ),
]
RATE_BODIES = [
    '{"rates":{"EUR":0.9,"GBP":0.75}}',
    '{"base":"ZZZ","date":"1999-01-01","rates":{"EUR":0.5}}',
    '{"rates":{"EUR":6.257e-05,"USD":7}}',
    '{"rates":{"EUR":1.23456785,"eur":2,"CHF":0.000000025}}',
    ' {"rates": {"EUR": 1.1}}\n',
    '{"rates":{"EUR":"0.8","USD":1.1,"GBP":true,"CHF":[1],"JPY":1e12}}',
    '{"rates":{"EUR":0,"USD":null}}',
    '{"rates":{"EUR":0.7}} and more',
    '{"rates":{"EUR":0.7}',
    "{'rates':{'EUR':0.7}}",
    '[{"rates":{"EUR":0.7}}]',
    '{"rates":[0.7]}',
    '{"error":"busy"}',
    "",
    None,
]
NAMES = ["Ada", "Ben", " Cy ", "", None]
USER_ENTERED_INTERVALS = ["ONE-TIME", "weekly", "Fortnightly", "mONTHLY", "Yearly"]

LEDGERS = [
    *(
        (-7, True, "-20", 1),
        (1, True, "1000", 9),
        (2, False, "0", 2),
        (3, True, None, 1),
    ),
    *(
        (4, True, "55.55", 0),
        (5, False, "9000", None),
        (6, True, "3", 1),
        (40, True, "1", 1),
    ),
]
USERS = [(1, 2, "Ben"), (1, 3, None), (2, 1, "Ada None"), (60, 60, ""), (61, 62, "")]
SUBCATEGORIES = [
    *(
        (0, "Zero", 1),
        (11, "Rent", 1),
        (12, "Other", 1),
        (13, "Other", 2),
        (14, "Others", 2),
    ),
    *((15, None, None), (100, "Odd", 100), (101, "Salary", 100), (103, "Rent", 100)),
    *((150, 'Games "and", more', 8), (230, "Émigré", 8)),
]
CATEGORY_TREE = [
    (1, 1, "Home", [{"id": 11, "name": "Rent"}, {"id": 12, "name": "Other"}, None]),
    (2, 2, None, [{"id": 13, "name": "Other"}, {"id": 41, "name": "Café"}]),
    (3, 1, "House", [{"id": 43, "name": "Pets"}, {"id": 42, "name": "Pets"}]),
    (3, 1, "House", [{"id": 43, "name": "Pets"}, {"id": 42, "name": "Pets"}]),
    (4, 3, "Odd", [{"id": 44, "name": None}, {"id": None, "name": "Nameless"}]),
    (5, 4, "Pay", [{"id": 102, "name": "Fees"}, {"id": 41, "name": "Coffee"}]),
    (6, 5, "Empty", []),
    (7, 6, "Unset", None),
]
CATEGORY_NAMES = [
    "Rent",
    "Other",
    "Café",
    "Pets",
    "Fees",
    "Nameless",
    "rent",
    "Café",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return rows for every stored table and input, keyed by table name."""
    rng = Random(seed)
    transactions, items = _generate_transactions_and_items(rng)
    return {
        "ledgers": LEDGERS,
        "ledger_transactions": transactions,
        "ledger_items": items,
        "ledger_groups": [
            (owner_id, 1, rng.choice(NAMES)) for owner_id in (1, 2, 3, 50)
        ],
        "ledger_users": USERS,
        "subcategories": SUBCATEGORIES,
        "category_tree": CATEGORY_TREE,
        "expense_feed": _simulate_delivery(
            rng, [_generate_expense(rng) for _ in range(500)]
        ),
        "group_feed": _simulate_delivery(
            rng, [_generate_group(rng) for _ in range(40)]
        ),
        "friend_feed": _simulate_delivery(
            rng, [_generate_friend(rng) for _ in range(150)]
        ),
        "income_entries": _simulate_delivery(
            rng, [_generate_income_entry(rng) for _ in range(500)]
        ),
        "rate_docs": _simulate_delivery(
            rng, [_generate_rate_document(rng) for _ in range(150)]
        ),
    }


def _simulate_delivery(rng: Random, records: list[tuple]) -> list[tuple]:
    """Assign feed positions, then simulate at-least-once, out-of-order delivery."""
    rows = [(position * 3, *record) for position, record in enumerate(records)]
    rows += rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _day(rng: Random) -> str:
    if rng.random() < 0.25:
        return rng.choice(BOUNDARY_DATES)
    return str(date(2025, 3, 5) - timedelta(rng.randrange(rng.choice([8, 90, 500]))))


def _generate_nullable_list(rng: Random, make_element) -> list | None:
    count = rng.choice([None, 0, 1, 1, 2, 2, 4])
    if count is None:
        return None
    return [None if rng.random() < 0.05 else make_element() for _ in range(count)]


def _generate_transactions_and_items(rng: Random) -> tuple[list[tuple], list[tuple]]:
    pick = rng.choice
    transactions, items = [], []
    for key in sorted({(pick(OWNER_IDS), rng.randrange(-9, 110)) for _ in range(900)}):
        if key[1] < 0 or rng.random() < 0.95:
            updated_at = pick([None, "2025-01-01T00:00:00", "2025-02-01T00:00:00"])
            origin = "feed" if key[1] >= 0 else pick(["manual", "adjustment"])
            details = (
                pick(SUBCATEGORY_IDS),
                pick(DESCRIPTIONS),
                pick(CURRENCIES),
                pick(INTERVALS),
            )
            transactions.append(
                (*key, _day(rng), pick([None, 1, 2]), *details, updated_at, origin)
            )
        for item_seq in rng.sample(range(6), pick([0, 1, 1, 1, 2, 4])):
            items.append(
                (
                    *key,
                    item_seq,
                    pick([None, *USER_IDS[:5]]),
                    pick(AMOUNTS),
                    pick(AMOUNTS),
                )
            )

    recurring_expenses = {
        "Gym": 7,
        "Cleaner": 14,
        "Phone": 30,
        "Licence": 365,
        "Coffee": 2,
        "Ticket": 0,
    }
    for index, (description, interval_days) in enumerate(recurring_expenses.items()):
        for occurrence in range(4):
            key = (1, 200 + 10 * index + occurrence)
            txn_date = date(2021, 5, 1) + timedelta(interval_days * occurrence)
            transactions.append(
                (*key, txn_date, None, 12, description, "EUR", "never", None, "feed")
            )
            items.append((*key, 0, 1, "9", "9"))
    return transactions, items


def _generate_expense(rng: Random) -> tuple:
    pick = rng.choice
    raw_date = _day(rng) + pick(
        ["", "T10:00:00Z", "T23:30:00-05:00", "T00:15:00+01:00"]
    )
    return (
        pick(OWNER_IDS),
        rng.randrange(80, 130),
        pick(INVALID_DATES) if rng.random() < 0.15 else raw_date,
        pick([None, 1, 3]),
        pick(DESCRIPTIONS),
        pick(CURRENCIES),
        pick([None, "", *INTERVALS]),
        pick(EDIT_TIMES),
        pick([None] * 8 + ["", "2025-02-20T09:00:00Z"]),
        pick([None, *({"name": name} for name in CATEGORY_NAMES)]),
        _generate_nullable_list(
            rng,
            lambda: {"id": pick([None, *USER_IDS]), "paid_share": pick(AMOUNT_TEXTS)},
        ),
    )


def _generate_group(rng: Random) -> tuple:
    return rng.choice(OWNER_IDS), rng.randrange(4), rng.choice(NAMES)


def _generate_friend(rng: Random) -> tuple:
    pick = rng.choice
    balances = _generate_nullable_list(
        rng, lambda: {"currency_code": pick(CURRENCIES), "amount": pick(AMOUNT_TEXTS)}
    )
    return pick(OWNER_IDS), pick(USER_IDS), pick(NAMES), pick(NAMES), balances


def _generate_income_entry(rng: Random) -> tuple:
    def pick_mostly_valid(valid: list, invalid: list) -> str | None:
        return rng.choice(valid if rng.random() < 0.85 else invalid)

    day = date.fromisoformat(_day(rng))
    return (
        rng.choice([40, *OWNER_IDS]),
        "2025-03-01T09:00:00",
        pick_mostly_valid(
            ["101", "0102", "104\t", " gIFTS ", "OTHER"],
            [None, "", "+101", "106", "0Salary"],
        ),
        rng.choice(AMOUNT_TEXTS),
        pick_mostly_valid(
            [f"{day:%d.%m.%Y}", f"{day.day}.{day.month}.{day.year}"],
            [
                None,
                "31.02.2025",
                "1.2.25",
                "01.01.2025 ",
                "01.01.2025\n",
                "2025-01-01",
                "1.1.0000",
            ],
        ),
        pick_mostly_valid(USER_ENTERED_INTERVALS, [None, " weekly", "never"]),
    )


def _generate_rate_document(rng: Random) -> tuple:
    currency = rng.choice(["USD", "USD", "IDR", "GBP", "EUR"])
    return currency, _day(rng), rng.choice(RATE_BODIES)
