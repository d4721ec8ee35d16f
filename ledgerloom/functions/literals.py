"""Column expressions for the library's small constant lookup tables."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_element_at


def literal_map(mapping: Mapping[int | str, int | str]) -> Column:
    """Build a literal map column from a dictionary of integers and simple strings."""
    entries = ", ".join(f"{key!r}, {value!r}" for key, value in mapping.items())
    return expr(f"map({entries})")


def map_lookup(key: Column, mapping: Mapping[int | str, int | str]) -> Column:
    """Look up `key` in `mapping`, or return null if it is missing."""
    return try_element_at(literal_map(mapping), key)
