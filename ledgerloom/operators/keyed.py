"""Picking, matching and replacing rows by key."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

# Rows of a few numbers each: some tens of megabytes once broadcast.
MAX_BROADCAST_ROWS = 1_000_000

# In the rows of an upsert, this column marks the keys to delete.
REMOVED = "removed"

# A lookup gives the scan at most this many ranges per id, found on a grid of this many cells.
_MAX_ID_RANGES = 16
_ID_CELLS = 4096


def latest_rows(
    frame: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """The row of each key that comes last by `order`, in which null comes before any value.

    Each task first reduces its own rows, so a key with very many versions burdens no one task.
    """
    return _pick_rows(frame, key, order, max_by)


def earliest_rows(
    frame: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """The row of each key that comes first by `order`."""
    return _pick_rows(frame, key, order, min_by)


def _pick_rows(
    frame: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    pick: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in frame.columns if name not in key))
    picked = frame.groupBy(*key).agg(pick(values, struct(*order)).alias("_row"))
    return picked.select(*key, "_row.*")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Join on `key` with null matching null, and on `where`, keeping the key columns of `left`."""
    aliases = {name: f"_right_{name}" for name in key}
    matches = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    if where is not None:
        matches.append(where)
    return left.join(right.withColumnsRenamed(aliases), matches, how).drop(
        *aliases.values()
    )


def without_keys(frame: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of `frame` whose key does not occur in `other`."""
    return frame.join(other.select(*key), list(key), "left_anti")


def key_filter(
    keys: DataFrame, by: Sequence[str] | None = None, where: Column | None = None
) -> Callable[[DataFrame], DataFrame]:
    """A function that keeps those rows of a large table that have one of the `keys`.

    The keys are measured first. If they are few enough they are broadcast, so the table is not
    shuffled. The ranges in which their ids cluster go to the scan, which then skips the files
    between them. So one old id among the recent ones adds just the files that may hold it.

    If just the columns `by` are the key, `where` can compare the others with those of the table.
    """
    by = by or keys.columns
    ids = [
        name for name, data_type in keys.dtypes if name in by and data_type == "bigint"
    ]
    spans = (F.max(name).cast("double") - F.min(name) for name in ids)
    key_count, *widths = keys.agg(count("*"), *spans).first()
    wanted = broadcast(keys) if key_count <= MAX_BROADCAST_ROWS else keys
    conditions = _id_conditions(keys, dict(zip(ids, widths, strict=True)))

    def matching(table: DataFrame) -> DataFrame:
        narrowed = reduce(
            lambda rows, condition: rows.filter(condition), conditions, table
        )
        return null_safe_join(narrowed, wanted, by, "left_semi", where)

    return matching


def _id_conditions(keys: DataFrame, widths: dict[str, float | None]) -> list[Column]:
    """For each id column, a few ranges that cover its values and leave out the widest gaps."""
    if not widths:
        return []
    placed = (
        struct(
            lit(name).alias("name"),
            col(name).alias("id"),
            floor(col(name) / (1 + (width or 0) / _ID_CELLS)).alias("cell"),
        )
        for name, width in widths.items()
    )
    cells = keys.select(inline(array(*placed))).dropna().groupBy("name", "cell")
    occupied = sorted(
        cells.agg(F.min("id").alias("low"), F.max("id").alias("high")).collect()
    )

    def covering(name: str) -> Column:
        own = [cell for cell in occupied if cell.name == name]
        by_gap = sorted(
            range(1, len(own)), key=lambda at: own[at - 1].high - own[at].low
        )
        cuts = sorted({0, *by_gap[: _MAX_ID_RANGES - 1], len(own)})
        ranges = (
            col(name).between(own[a].low, own[b - 1].high) for a, b in pairwise(cuts)
        )
        return reduce(or_, ranges, col(name).isNull())

    return [covering(name) for name in widths]


def with_removals(rows: DataFrame, removed_keys: DataFrame) -> DataFrame:
    """An upsert that writes `rows` and deletes the rows with the `removed_keys`."""
    removals = removed_keys.withColumn(REMOVED, lit(True))
    return rows.withColumn(REMOVED, lit(False)).unionByName(
        removals, allowMissingColumns=True
    )


def apply_upserts(rows: DataFrame, upserts: DataFrame, key: Sequence[str]) -> DataFrame:
    """`rows` after inserting, replacing or deleting each key that `upserts` has one row for."""
    untouched = null_safe_join(rows, upserts.select(*key), key, "left_anti")
    return untouched.unionByName(upserts.filter(~col(REMOVED)).select(*rows.columns))


def changed_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys on which two tables differ, with the new values and the kind of `change`.

    That is `insert`, `update`, or `remove`, in which case the values are null.
    """
    values = struct(*(name for name in new.columns if name not in key))
    before, after = col("before"), col("after")
    change = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "remove")
        .otherwise("update")
    )
    return (
        old.select(*key, values.alias("before"))
        .join(new.select(*key, values.alias("after")), list(key), "full")
        .filter(~before.eqNullSafe(after))
        .select(*key, "after.*", change.alias("change"))
    )


def upserts_between(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """The smallest upsert that turns one table into the other."""
    changed = changed_rows(old, new, key)
    return changed.withColumn(REMOVED, col("change") == "remove").drop("change")
