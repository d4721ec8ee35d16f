"""Validate tables against their declared schemas and key constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit
from pyspark.sql.types import StructType

from ledgerloom.sources.catalog import TABLES


class InvalidTableError(ValueError):
    """Raised when a table violates its declared schema or primary key."""


def conform_to_schema(name: str, frame: DataFrame) -> DataFrame:
    """Validate column names and types, and return `frame` with its columns in declared order."""
    if name not in TABLES:
        return frame
    expected_types = _get_column_types(TABLES[name].schema)
    actual_types = _get_column_types(frame.schema)
    if actual_types != expected_types:
        raise InvalidTableError(
            f"{name} is declared as {expected_types}, but has the columns {actual_types}"
        )
    return frame.select(*expected_types)


def has_null_in_required_column(name: str) -> Column:
    """Return a predicate that is true for rows with a null in any non-nullable column."""
    return greatest(
        lit(False), *(col(column).isNull() for column in TABLES[name].required)
    )


def check_rows(name: str, frame: DataFrame) -> None:
    """Raise `InvalidTableError` if a required value is null or a key is duplicated."""
    key = TABLES[name].key
    key_counts_df = frame.groupBy(*key).agg(
        count_if(has_null_in_required_column(name)).alias("incomplete_rows"),
        count("*").alias("rows"),
    )
    is_duplicate = col("rows") > 1 if key else lit(False)
    violation = key_counts_df.filter(
        (col("incomplete_rows") > 0) | is_duplicate
    ).first()
    if violation is not None:
        raise InvalidTableError(
            f"{name} breaks its declaration at {violation.asDict()}"
        )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
