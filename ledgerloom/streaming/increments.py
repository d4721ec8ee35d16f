"""Helpers that merge a micro-batch into stored tables, touching only the keys in the batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.operators.keyed import REMOVED, get_latest_rows
from ledgerloom.session import materialize
from ledgerloom.sources.catalog import TABLES
from ledgerloom.sources.table_folder import ChangeSet, TableFolder


def get_newer_records(
    batch: DataFrame, tables: TableFolder, table_name: str
) -> DataFrame:
    """Return the batch's latest record per key, unless the table has an equal or later position."""
    key_cols = list(TABLES[table_name].key)
    latest = materialize(get_latest_rows(batch, key_cols, "feed_pos"))
    if table_name not in tables:
        return latest
    stored_positions = tables.lookup(table_name, latest).select(
        *key_cols, col("feed_pos").alias("seen_pos")
    )
    is_newer = col("seen_pos").isNull() | (col("feed_pos") > col("seen_pos"))
    return materialize(
        latest.join(stored_positions, key_cols, "left")
        .filter(is_newer)
        .drop("seen_pos")
    )


def build_totals_upserts(
    deltas: DataFrame, tables: TableFolder, table_name: str, count: str
) -> DataFrame:
    """Build upserts that add `deltas` to the table, deleting rows whose `count` column is 0."""
    table_spec = TABLES[table_name]
    if table_name in tables:
        deltas = materialize(deltas)
        deltas = deltas.unionByName(tables.lookup(table_name, deltas))
    sum_exprs = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in table_spec.schema
        if field.name not in table_spec.key
    )
    return (
        deltas.groupBy(*table_spec.key)
        .agg(*sum_exprs)
        .withColumn(REMOVED, col(count) == 0)
    )


def update_totals_incrementally(
    batch: DataFrame,
    tables: TableFolder,
    *,
    versions: str,
    totals: str,
    summarize: Callable[[DataFrame], DataFrame],
    count: str,
) -> ChangeSet:
    """Build changes that keep table `totals` equal to `summarize` of each key's latest version.

    Table `versions` stores the latest versions. When the batch contains a newer version, the
    previous version's contribution to the totals is retracted.
    """
    new_versions = get_newer_records(batch, tables, versions)
    retractions = summarize(tables.lookup(versions, new_versions))
    negated_cols = {
        name: -col(name)
        for name in retractions.columns
        if name not in TABLES[totals].key
    }
    deltas = summarize(new_versions).unionByName(retractions.withColumns(negated_cols))
    totals_upserts = build_totals_upserts(deltas, tables, totals, count)
    return ChangeSet(upsert={versions: new_versions, totals: totals_upserts})
