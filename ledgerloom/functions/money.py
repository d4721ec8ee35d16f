"""Exact decimal arithmetic for money, using half-even (banker's) rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    lit,
    try_divide,
    when,
)

from ledgerloom.functions.text import trim_whitespace

BASE_CURRENCY = "EUR"

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
RATE = "decimal(18,8)"
EXACT_RATE = "decimal(28,18)"

_MONEY_PATTERN = r"^-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"
_DECIMAL_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_OVER_19_SIGNIFICANT_DIGITS = r"^[+-]?[0.]*+(?:[0-9]\.?){19}[0.]*+[1-9]"


def parse_money(text: Column) -> Column:
    """Parse a string like `12.5`, ` .5 ` or `1e3` as money; null if non-numeric or on overflow.

    A plain cast rounds half cents away from zero, so values are parsed at a higher scale first. A
    value with too many digits for that scale cannot be an exact half cent, and is cast directly.
    """
    trimmed = trim_whitespace(text)
    magnitude = F.abs(trimmed.try_cast("double"))
    return (
        when(text.rlike(_MONEY_PATTERN), text.try_cast(MONEY))
        .when(~trimmed.rlike(_DECIMAL_NUMBER) | (magnitude > 1e17), None)
        .when(magnitude < 1e-3, lit(0).cast(MONEY))
        .when(trimmed.rlike(_OVER_19_SIGNIFICANT_DIGITS), trimmed.try_cast(MONEY))
        .otherwise(round_to_cents(trimmed.try_cast("decimal(38,22)")))
    )


def round_to_cents(value: Column, money_type: str = MONEY) -> Column:
    """Round an exact decimal to the nearest cent; null if the result overflows `money_type`."""
    return bround(value, 2).try_cast(money_type)


def round_rate(rate: Column | str) -> Column:
    """Round a rate to the eight decimal places used for display; null on overflow."""
    return bround(rate, 8).try_cast(RATE)


def multiply_by_rate(amount: Column, rate: Column) -> Column:
    """Multiply an amount exactly by a rate with up to 18 decimal places; null on overflow.

    The direct product fits within decimal precision only for amounts below ten million. Larger
    amounts are multiplied by the integer and fractional parts of the rate separately.
    """
    product_type = "decimal(37,20)"
    integer_part = floor(rate)
    fractional_part = (rate - integer_part).cast("decimal(18,18)")
    return coalesce(
        amount.try_cast("decimal(9,2)") * rate,
        (amount * integer_part).try_cast(product_type) + amount * fractional_part,
    )


def cross_rate(rate: Column, divisor: Column) -> Column:
    """Divide one rate by another, rounding only once to eight decimal places; null on overflow."""
    numerator = F.abs(rate) * lit(10**8).cast("decimal(9,0)")
    denominator = F.abs(divisor)
    quotient = call_function("div", numerator, denominator)
    twice_remainder = numerator % denominator * 2
    rounds_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 == 1)
    )
    magnitude = (quotient + rounds_up.cast("int")) * lit("1e-8").cast("decimal(8,8)")
    in_range = F.abs(try_divide(rate.cast("double"), divisor.cast("double"))) < 2e10
    return when(
        in_range,
        when((rate < 0) == (divisor < 0), magnitude)
        .otherwise(-magnitude)
        .try_cast(RATE),
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a money column over the rows matching `where`, returning 0 if there are none."""
    if isinstance(value, str):
        value = col(value)
    return zero_if_null(F.sum(value if where is None else when(where, value))).cast(
        TOTAL
    )


def percent_of(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0."""
    return try_divide((part * 100).cast("double"), whole.cast("double"))


def money_text(value: Column) -> Column:
    """Format an amount for display, like `-1234.50 EUR`."""
    return concat(value.cast("string"), lit(f" {BASE_CURRENCY}"))
