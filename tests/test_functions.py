"""Test money and date parsing against Python's decimal and datetime modules."""

import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_EVEN, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from ledgerloom.functions import dates, kinds
from ledgerloom.functions.money import money_text, parse_money
from ledgerloom.functions.text import wording
from tests.support import day, create_df


def evaluate_column_function(spark, function, values, column_type="string"):
    df = create_df(spark, f"position int, value {column_type}", enumerate(values))
    results = dict(df.select("position", function(col("value"))).collect())
    return [results[position] for position in range(len(results))]


def assert_function_results(spark, function, expected, column_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, expected, column_type),
            )
        )
        == expected
    )


def parse_reference_money(text):
    stripped = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped):
        return None
    with localcontext(prec=500):
        amount = Decimal(stripped).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    return amount if abs(amount) < 10**16 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_money_edge_cases(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        "12.5": "12.50",
        "\v.5\n": "0.50",
        "75.": "75",
        "+1e3": "1000",
        "2.675": "2.68",
        "-2.665": "-2.66",
        "2665e-3": "2.66",
        "0.005" + "0" * 40 + "1": "0.01",
        "0.014" + "9" * 40: "0.01",
        "0.025" + "0" * 40: "0.02",
        "0" * 50 + "7": "7",
        "9999999999999999.985": "9999999999999999.98",
        "0e999": "0",
        "1e-999999999": "0",
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "-",
        "1e",
        "12,50",
        "1 2",
        "nan",
        "inf",
        "5d",
        "0x10",
    ]
    non_ascii_inputs = ["٣", "\xa05"]
    overflow_inputs = ["1e16", "9999999999999999.995", "1e999999999", "9" * 60]
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    assert_function_results(
        spark,
        parse_money,
        expected | dict.fromkeys(invalid_inputs + non_ascii_inputs + overflow_inputs),
    )


def test_parse_money_matches_reference_on_random_input(spark):
    rng = Random(7)

    def generate_digits():
        return "".join(
            rng.choices("0000555912", k=rng.choice([0, 1, 2, 3, 3, 4, 16, 25]))
        )

    inputs = [
        rng.choice(["", "", "-", "+", " "])
        + generate_digits()
        + rng.choice([".", ".", ".", "", ","])
        + generate_digits()
        + rng.choice(["", "", "", "\t", "e2", "E-1", "e-20", "e+15", "e"])
        for _ in range(20_000)
    ]
    assert evaluate_column_function(spark, parse_money, inputs) == [
        parse_reference_money(text) for text in inputs
    ]


def test_money_is_formatted_without_thousands_separators(spark):
    expected = {"-1234567.5": "-1234567.50 EUR", "0": "0.00 EUR"}
    assert_function_results(spark, money_text, expected, "decimal(28,2)")


def test_feed_date_is_parsed_without_timezone_conversion(spark):
    valid_cases = {
        "2025-01-31T23:30:00-05:00": day("2025-01-31"),
        "2024-02-29": day("2024-02-29"),
    }
    invalid_inputs = [
        None,
        "",
        "2023-02-29",
        "2024-3-7",
        " 2024-03-07",
        "0000-01-01",
        "2024",
        "today",
    ]
    assert_function_results(
        spark, dates.leading_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_user_entered_date_requires_four_digit_year_but_not_zero_padding(spark):
    valid_cases = {"1.2.2025": day("2025-02-01"), "29.02.2024": day("2024-02-29")}
    invalid_inputs = [
        None,
        "31.02.2025",
        "1.2.25",
        "1.2.2025 ",
        "1.2.2025\n",
        "2025-02-01",
        "0.1.2025",
    ]
    assert_function_results(
        spark, dates.typed_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_utc_timestamp_ignores_session_timezone(spark):
    epoch_seconds = int(datetime(2024, 9, 6, 10, 48, 17, tzinfo=UTC).timestamp())
    invalid_inputs = [
        "2024-09-06T10:48:17",
        "2024-09-06T24:00:00Z",
        "2024-09-31T10:48:17Z",
        "",
        None,
    ]
    expected = {"2024-09-06T10:48:17Z": epoch_seconds} | dict.fromkeys(invalid_inputs)
    assert_function_results(
        spark, lambda text: unix_seconds(dates.parse_utc_timestamp(text)), expected
    )


def test_description_normalization_only_lowercases_and_trims_spaces(spark):
    assert_function_results(
        spark, wording, {" CAFÉ  Noir ": "café  noir", "\tRent": "\trent", None: None}
    )


def test_income_and_expense_classification_rules(spark):
    income, expense = kinds.INCOME, kinds.EXPENSE
    subcategory_ids = [None, 0, 99, 100, 101, 106, 107, 200, 201]

    def classify(rule):
        return evaluate_column_function(spark, rule, subcategory_ids, "bigint")

    def classify_for_reconciliation(description):
        description_col = lit(description).cast("string")
        return classify(
            lambda subcategory_id: kinds.reconciliation_kind(
                description_col, subcategory_id
            )
        )

    def classify_for_forecast(interval):
        return classify(
            lambda subcategory_id: kinds.forecast_kind(subcategory_id, lit(interval))
        )

    assert (
        classify_for_reconciliation("Rent")
        == [None] + [expense] * 2 + [income] * 3 + [expense] * 3
    )
    assert classify_for_reconciliation(None) == [None] * 3 + [income] * 3 + [None] * 3
    assert classify_for_reconciliation("Income") == [income] * 9
    assert (
        classify(kinds.report_kind)
        == [None] + [expense] * 3 + [income] * 2 + [expense] * 3
    )
    assert classify_for_forecast("monthly") == [None, None, expense] + [income] * 5 + [
        None
    ]
    assert classify_for_forecast("YEARLY") == [income, income, expense] + [income] * 6
