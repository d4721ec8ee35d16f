"""Seeded orderings and distributed running totals that never collect a group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from ledgerloom.session import materialize_as_table, get_shuffle_partitions

_BANDS_PER_PARTITION = 4

# `monotonically_increasing_id` stores the row number in this many low bits, and the partition above.
_ROW_NUMBER_BITS = 33


def seeded_fraction(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and the columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def with_offsets(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_key: Column,
    tiebreakers: Sequence[Column | str],
    size: Column | str | None = None,
) -> DataFrame:
    """Add `offset` (the exclusive running sum of `size` per group) and `total` (the group's sum).

    `size` defaults to 1 per row. Rows are ordered by `sort_key` and then by `tiebreakers`, where
    `sort_key` should be roughly uniform over 0 to 1 within each group. That range is split into
    narrow bands that are summed independently, so only the band totals are combined in one task.
    `df` is read twice.
    """
    size = lit(1) if size is None else size
    num_bands = _BANDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    banded = df.withColumn(
        "_band", struct(*group_keys, floor(sort_key * num_bands).alias("_number"))
    )

    group_window = Window.partitionBy(*(col("_band")[name] for name in group_keys))
    preceding_bands = group_window.orderBy("_band._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_offsets = (
        banded.groupBy("_band")
        .agg(F.sum(size).alias("_size"))
        .select(
            "_band",
            zeroifnull(F.sum("_size").over(preceding_bands)).alias("offset"),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    band_window = Window.partitionBy("_band").orderBy(sort_key, *tiebreakers)
    local_offset = zeroifnull(
        F.sum(size).over(band_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    joined = banded.join(band_offsets, "_band")
    return joined.withColumn("offset", col("offset") + local_offset).drop("_band")


def with_global_index(df: DataFrame, index_col: str, *order_by: str) -> DataFrame:
    """Add a 0-based global row index in ascending order, nulls first, regardless of data skew.

    Rows are range-partitioned evenly, and only the partition counts are combined in one task. Tied
    rows are ordered nondeterministically and may span partitions. `df` is read once.
    """
    row_id = monotonically_increasing_id()
    df_with_ids = materialize_as_table(df.withColumn(index_col, row_id))
    sorted_df = df_with_ids.repartitionByRange(
        *order_by, index_col
    ).sortWithinPartitions(*order_by, index_col)
    indexed = materialize_as_table(sorted_df.withColumn(index_col, row_id)).withColumn(
        "_range", shiftright(index_col, _ROW_NUMBER_BITS)
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offset = preceding_count - shiftleft("_range", _ROW_NUMBER_BITS)
    # Safe to broadcast: there is at most one offset per shuffle partition.
    partition_offsets = (
        indexed.groupBy("_range").count().select("_range", offset.alias("_shift"))
    )
    joined = indexed.join(broadcast(partition_offsets), "_range")
    return joined.withColumn(index_col, col(index_col) + col("_shift")).drop(
        "_range", "_shift"
    )


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample at most `limit` rows, selected and ordered by a seeded hash of their unique `key`."""
    hash_fraction = seeded_fraction(seed, key)
    oversample_fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(hash_fraction < oversample_fraction)
        .orderBy(hash_fraction, key)
        .limit(limit)
    )
