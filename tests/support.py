"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import importlib.util
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.hot_groups import HOT_KEY_ROWS_SETTING
from ledgerloom.sources.catalog import TABLES

# Treat keys with two rows as hot, and stop AQE from coalescing their range partitions into one.
LOW_SKEW_THRESHOLD_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SUBCATEGORIES = [
    (11, "Rent", 1),
    (12, "Rent", 1),
    (13, "Loose"),
    (101, "Salary"),
    (150, "Games"),
]


def get_data_folder(scale: str) -> str:
    """Return the folder of generated tables for a scale factor, such as `sf0.001`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_expense(
    ledger_id: int, transaction_id: int, *payments: object, **overrides: object
) -> dict:
    """Build a stored expense. Each payment is an amount or an (amount, base amount) pair."""
    key = {"ledger_id": ledger_id, "transaction_id": transaction_id}
    defaults = {
        "txn_date": "2025-01-10",
        "subcategory_id": 11,
        "currency": "EUR",
        "origin": "feed",
    }
    return key | defaults | {"repeat_interval": "never", "paid": payments} | overrides


def booked(*expenses: dict) -> dict[str, list]:
    """Convert `make_expense` results into rows for the transaction and item fact tables."""
    transactions = [dict(expense) for expense in expenses]
    items = []
    for row in transactions:
        for item_seq, payment in enumerate(row.pop("paid")):
            amounts = payment if isinstance(payment, tuple) else (payment, payment)
            items.append(
                (row["ledger_id"], row["transaction_id"], item_seq, 1, *amounts)
            )
    return {"ledger_transactions": transactions, "ledger_items": items}


def landed(
    feed_pos: int, ledger_id: int, expense_id: int, *shares: str, **overrides: object
) -> dict:
    """Build an expense feed row whose defaults match those of `make_expense`."""
    key = {"feed_pos": feed_pos, "ledger_id": ledger_id, "expense_id": expense_id}
    defaults = {
        "expense_date": "2025-01-10",
        "currency_code": "EUR",
        "category": {"name": "Rent"},
    }
    return (
        key
        | defaults
        | {"users": [{"id": 1, "paid_share": share} for share in shares]}
        | overrides
    )


def create_arrow_table(schema_ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. Omitted fields are null; decimals and dates may be given as strings."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl.replace(" not null", "")))

    def cast_value(value: object, field: pa.Field) -> object:
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_date(field.type):
            return day(value)
        if isinstance(value, str) and pa.types.is_timestamp(field.type):
            return datetime.fromisoformat(value).replace(tzinfo=UTC)
        return value

    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert all(row.keys() <= set(schema.names) for row in row_dicts)
    records = [
        {field.name: cast_value(row.get(field.name), field) for field in schema}
        for row in row_dicts
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame. `table_or_ddl` is a catalog table name or a DDL schema string."""
    schema_ddl = (
        TABLES[table_or_ddl].columns if table_or_ddl in TABLES else table_or_ddl
    )
    return spark.createDataFrame(create_arrow_table(schema_ddl, rows))


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write catalog tables to `folder` as plain Parquet files."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLES[name].columns, rows), folder / f"{name}.parquet"
        )
    return str(folder)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each plain Parquet table in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
    return connection


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has no fixed expected result."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free query and return the number of rows decoded by its scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        scans.apply(i).metrics().apply("numOutputRows") for i in range(scans.size())
    )
    return sum(metric.value() for metric in metrics)


def assert_same_rows(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that `df` has the same schema and rows as `sql`, and return the row count."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    actual_schema = _get_normalized_schema(actual)
    expected_schema = _get_normalized_schema(expected)
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, like {extra[:3]}; {len(missing)} missing, like {missing[:3]}"
    return actual.num_rows


def _get_normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, omitting engine-specific time zones and nested field names."""
    return [
        (field.name, re.split(r"[\[<]", str(field.type))[0]) for field in table.schema
    ]


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(*(map(_comparable, column.to_pylist()) for column in table.columns))
    )


def _comparable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return repr(value) if isinstance(value, list | dict) else value
