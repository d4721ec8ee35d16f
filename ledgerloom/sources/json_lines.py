"""Reader for input feeds delivered as JSON Lines files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, lit, struct, when
from pyspark.sql.types import StructType

from ledgerloom.functions.text import trim_whitespace
from ledgerloom.session import materialize
from ledgerloom.sources.catalog import INPUT_TABLES
from ledgerloom.sources.validation import has_null_in_required_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


class ParsedJsonLines(NamedTuple):
    """Valid records (`rows`) and malformed lines with their raw text and file name (`broken`)."""

    rows: DataFrame
    broken: DataFrame


def read_json_lines(spark: SparkSession, path: str, table_name: str) -> ParsedJsonLines:
    """Read the files at `path` using the declared schema of the input table `table_name`.

    A line is valid only if it is exactly one JSON object that matches the declared types and has
    all required fields. Malformed lines never produce partially parsed rows.
    """
    schema = INPUT_TABLES[table_name].schema
    lines_df = spark.read.text(path).filter(trim_whitespace("value") != "")
    # Spark's parser ignores trailing content after a complete object. To detect it, wrap each line
    # in an object with a final sentinel field that is only parsed if there is no trailing content.
    wrapped_json = concat(lit('{"row":'), "value", lit(',"is_whole":true}'))
    wrapper_schema = (
        StructType()
        .add("row", schema)
        .add("is_whole", "boolean")
        .add("unparsed", "string")
    )
    parsed_df = lines_df.select(
        "value",
        "_metadata.file_name",
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS).alias("parsed"),
    ).select("value", "file_name", "parsed.is_whole", "parsed.unparsed", "parsed.row.*")

    is_malformed = (
        col("is_whole").isNull()
        | col("unparsed").isNotNull()
        | has_null_in_required_column(table_name)
    )
    malformed_record = when(
        is_malformed, struct("file_name", col("value").alias("line"))
    )
    flagged_df = materialize(
        parsed_df.select(*schema.names, malformed_record.alias("broken"))
    )
    return ParsedJsonLines(
        rows=flagged_df.filter(col("broken").isNull()).drop("broken"),
        broken=flagged_df.filter(col("broken").isNotNull()).select("broken.*"),
    )
