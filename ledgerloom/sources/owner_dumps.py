"""Reader for CSV dumps of ledger owners' standalone single-user databases.

A dump folder contains the subfolders `transactions`, `items`, `groups` and `users`. Each file has
a header row, and a `ledger_id` column followed by the columns of the single-user schema. An empty
field is null, and `""` is an empty string. Files may mix ledgers and may be compressed.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from ledgerloom.functions.dates import typed_date, parse_timestamp
from ledgerloom.functions.money import parse_money
from ledgerloom.functions.text import trim_whitespace
from ledgerloom.session import materialize_as_table, is_broadcastable

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped wherever it precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class DumpField(NamedTuple):
    """Maps the CSV column `header` to the output column `name`, using the parser `read`.

    A row is quarantined if a field fails to parse, unless the field is empty and not `required`.
    """

    header: str
    name: str
    read: Callable[[Column], Column] = lambda text: text
    required: bool = False

    @property
    def value_column(self) -> str:
        """Temporary column name for the parsed value, to avoid colliding with the raw column."""
        return f"_read_{self.name}"


class ParsedDump(NamedTuple):
    """The result of parsing one table of a dump.

    rows: valid rows, typed and deduplicated.
    quarantined: rejected rows, with their `dump_table`, `file_name`, `reason` and JSON `record`.
    every_row: all valid and rejected rows, with null for values that failed to parse.
    """

    rows: DataFrame
    quarantined: DataFrame
    every_row: DataFrame


def _parse_id(text: Column) -> Column:
    return when(text.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), text.try_cast("bigint"))


_LEDGER = DumpField("ledger_id", "ledger_id", _parse_id, required=True)

# The single-user schema. The first two fields of each table form its primary key.
LAYOUT = {
    "transactions": (
        _LEDGER,
        DumpField("transactionID", "old_id", _parse_id, required=True),
        DumpField(
            "date",
            "txn_date",
            lambda text: typed_date(trim_whitespace(text)),
            required=True,
        ),
        DumpField("groupID", "group_id", _parse_id),
        DumpField("subcategoryID", "subcategory_id", _parse_id),
        DumpField("description", "description"),
        DumpField("currency", "currency"),
        DumpField("repeatInterval", "repeat_interval"),
        DumpField(
            "updated", "updated_at", lambda text: parse_timestamp(trim_whitespace(text))
        ),
    ),
    "items": (
        _LEDGER,
        DumpField("itemID", "item_id", _parse_id, required=True),
        DumpField("transactionID", "old_id", _parse_id, required=True),
        DumpField("userID", "user_id", _parse_id),
        DumpField("amount", "amount", parse_money),
        DumpField("baseAmount", "base_amount", parse_money),
    ),
    "groups": (
        _LEDGER,
        DumpField("groupID", "group_id", _parse_id, required=True),
        DumpField("group", "group_name"),
    ),
    "users": (
        _LEDGER,
        DumpField("userID", "user_id", _parse_id, required=True),
        DumpField("name", "user_name"),
    ),
}


def read_dump(
    spark: SparkSession, folder: str, table: str, line_end: str = "\n"
) -> ParsedDump:
    """Read one table from a dump folder. Raise an error if a file's header differs from `LAYOUT`.

    The quarantine `reason` is `malformed` for a wrong field count, `bad_<header>` for the first
    field that fails to parse, or `conflict` for otherwise valid rows that share a key but differ.
    """
    fields = LAYOUT[table]
    headers = [field.header for field in fields]
    columns = [field.name for field in fields]
    raw_df = spark.read.csv(
        f"{folder}/{table}",
        ", ".join(f"`{header}` string" for header in [*headers, "unparsed"]),
        **CSV_OPTIONS,
        multiLine=True,
        lineSep=line_end,
        enforceSchema=False,
        columnNameOfCorruptRecord="unparsed",
        # Use a null sentinel that matches no real value, or empty strings are also read as null.
        nullValue=uuid.uuid4().hex,
    )
    parsed_values = (
        field.read(col(field.header)).alias(field.value_column) for field in fields
    )
    reason = coalesce(
        when(raw_df.unparsed.isNotNull(), "malformed"),
        *map(_get_rejection_reason, fields),
    )
    typed_df = materialize_as_table(
        raw_df.select("*", "_metadata.file_name", *parsed_values).select(
            *(col(field.value_column).alias(field.name) for field in fields),
            "file_name",
            reason.alias("reason"),
            when(reason.isNotNull(), to_json(struct(*raw_df.columns))).alias("record"),
        )
    )
    deduplicated_df, conflicts_df = _deduplicate_and_find_conflicts(
        typed_df.filter(col("reason").isNull()), columns
    )
    rejected_conflicts_df = conflicts_df.withColumns(
        {
            "reason": lit("conflict"),
            "record": to_json(struct(*columns), {"timeZone": "UTC"}),
        }
    )
    quarantined_df = typed_df.filter(col("reason").isNotNull()).unionByName(
        rejected_conflicts_df
    )
    return ParsedDump(
        deduplicated_df,
        quarantined_df.select(
            lit(table).alias("dump_table"), "file_name", "reason", "record"
        ),
        typed_df.select(*columns),
    )


def _deduplicate_and_find_conflicts(
    valid_df: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated conflict-free rows, and the conflicting rows with their `file_name`.

    Duplicates are detected on the key columns first, so full rows are only shuffled for
    comparison if their key is duplicated.
    """
    key = columns[:2]

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        return materialize_as_table(
            df.groupBy(*key).count().filter("count > 1").select(key)
        )

    duplicate_keys_df = find_duplicate_keys(valid_df)
    if duplicate_keys_df.isEmpty():
        return valid_df.select(columns), valid_df.select(*columns, "file_name").limit(0)
    grouped_duplicates = valid_df.join(duplicate_keys_df, key, "left_semi").groupBy(
        *columns
    )
    versions_df = materialize_as_table(
        grouped_duplicates.agg(F.min("file_name").alias("file_name"))
    )
    conflict_keys_df = find_duplicate_keys(versions_df)
    unique_df = valid_df.select(columns).join(duplicate_keys_df, key, "left_anti")
    deduplicated_df = unique_df.unionByName(
        versions_df.select(columns).join(conflict_keys_df, key, "left_anti")
    )
    if not is_broadcastable(duplicate_keys_df):
        deduplicated_df = materialize_as_table(deduplicated_df)
    return deduplicated_df, versions_df.join(conflict_keys_df, key, "left_semi")


def _get_rejection_reason(field: DumpField) -> Column:
    raw_value = col(field.header)
    parsed_value = col(field.value_column)
    is_invalid = parsed_value.isNull() & (lit(field.required) | (raw_value != ""))
    return when(is_invalid, f"bad_{field.header}")
