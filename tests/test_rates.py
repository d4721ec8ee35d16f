"""Tests for parsing exchange rate documents. The malformed documents are synthetic."""

from decimal import Decimal

import pytest

from ledgerloom.operators import rates
from ledgerloom.operators.books import Books
from ledgerloom.operators.conversion import convert_items
from ledgerloom.session import SESSION_SETTINGS
from tests.support import booked, day, make_expense, create_df, collect_sorted_rows

EXPECTED_RATES_BY_BODY = {
    '{"base":"X","base":"X","rates":{"EUR":0.5}}': {"EUR": "0.5"},
    '{"rates":{"EUR":1,"USD":2,"EUR":3,"USD":null}}': {"EUR": "3", "USD": "2"},
    '{"rates":5,"rates":{"EUR":4}}': {"EUR": "4"},
    '{"rates":{"EUR":2,"USD":{"a":1,"a":2},"GBP":"3","CHF":"3_","JPY":[1]}}': {
        "EUR": "2"
    },
    '{"note":"a \\"rates\\": 7","r\\u0061tes":{"_1 \\"":1.5E+1,"":-2}}': {
        '_1 "': "15",
        "": "-2",
    },
    '{"rates":{"A":0.000000025,"B":0.00000002500000000000001}}': {
        "A": "2e-8",
        "B": "3e-8",
    },
    '{"rates":{"A":1e10,"B":1e999999999,"C":1e-99,"D":-0.0}}': {"C": "0"},
    '{"rates":{"EUR":0.5}},"end"': {},
    '{"rates":{"EUR":0.5}},{"is_end":true}]}': {},
    '{"rates":{"EUR":0.5}} {}': {},
    '{"rates":"{\\"EUR\\":0.5}"}': {},
    '{"rates":[{"EUR":0.5}]}': {},
    '{"rates":{"EUR":0.5,"USD":01}}': {},
    '{"rates":{"EUR":0.5,"USD":NaN}}': {},
    '{"rates":{"EUR":0.5,7:1}}': {},
    '{"rates":{"EUR":0.5},}': {},
}


@pytest.fixture
def untuned(spark):
    """Return a session that uses Spark's defaults instead of the library's SQL settings."""
    session = spark.newSession()
    for name in filter(session.conf.isModifiable, SESSION_SETTINGS):
        session.conf.unset(name)
    return session


def documents(spark, *bodies):
    return create_df(
        spark,
        "rate_docs",
        [(n, "XAU", "2025-01-01", body) for n, body in enumerate(bodies)],
    )


def test_parses_only_numeric_rates_from_valid_json(untuned):
    actual = {body: {} for body in EXPECTED_RATES_BY_BODY}
    quotes_df = rates.parse_rate_quotes(documents(untuned, *EXPECTED_RATES_BY_BODY))
    for doc_id, target, rate in collect_sorted_rows(
        quotes_df, "doc_id", "target_currency", "rate"
    ):
        assert (
            actual[list(EXPECTED_RATES_BY_BODY)[doc_id]].setdefault(target, rate)
            is rate
        )
    assert actual == {
        body: {t: Decimal(r) for t, r in quotes.items()}
        for body, quotes in EXPECTED_RATES_BY_BODY.items()
    }


def test_conversion_uses_rate_precision_beyond_eight_decimals(untuned):
    amounts = ["1250000", "3750000", "9999999.99", "10000000", "1234567890123456.78"]
    tables = booked(make_expense(1, 1, *amounts, currency="XAU"))
    books = Books(*(create_df(untuned, name, rows) for name, rows in tables.items()))
    items_df = convert_items(
        books, rates.base_rates(documents(untuned, '{"rates":{"EUR":4e-9}}'))
    )
    base_amounts = [str(row[-1]) for row in collect_sorted_rows(items_df)]
    assert base_amounts == ["0.00", "0.02", "0.04", "0.04", "4938271.56"]


def test_small_rate_table_is_one_file_regardless_of_shuffle_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "500"})
    rows = [(n, "XAU", f"2025-01-{n:02}", '{"rates":{"EUR":2}}') for n in range(1, 31)]
    rates_df = rates.base_rates(create_df(spark, "rate_docs", rows))
    assert (rates_df.count(), len(rates_df.inputFiles())) == (30, 1)


def test_sizing_materialized_rates_triggers_no_spark_job(spark):
    rates_df = rates.base_rates(documents(spark, '{"rates":{"EUR":2}}'))
    dates_df = create_df(
        spark, "currency string, txn_date date", [("XAU", "2030-01-01")]
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    result_df = rates.with_day_rates(dates_df, rates_df)
    assert set(get_job_ids()) <= job_ids_before
    assert collect_sorted_rows(result_df, "rate") == [(2,)]


@pytest.mark.parametrize("bodies", [["{}"], []])
def test_day_rate_is_null_when_no_rates_exist(spark, bodies):
    dates_df = create_df(
        spark, "currency string, txn_date date", [("XAU", "2030-01-01")]
    )
    result_df = rates.with_day_rates(
        dates_df, rates.base_rates(documents(spark, *bodies))
    )
    assert collect_sorted_rows(result_df, "rate") == [(None,)]


def test_latest_rates_support_custom_target_currency(spark):
    usd_rates_df = rates.get_rates_to_target(
        documents(spark, '{"rates":{"EUR":2,"USD":3}}'), "USD"
    )
    latest_df = rates.latest_rates(usd_rates_df, day("2025-03-01"), "USD")
    assert collect_sorted_rows(latest_df, "currency", "rate") == [
        ("USD", 1),
        ("XAU", 3),
    ]
