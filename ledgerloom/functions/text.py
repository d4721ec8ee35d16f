"""Normalization of user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, trim

ASCII_WHITE_SPACE = " \t\n\r\f\v"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def wording(description: Column | str) -> Column:
    """Normalize a description for comparison by trimming spaces and lowercasing it."""
    return lower(trim(description))
