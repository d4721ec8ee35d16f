"""Skew-aware window functions and joins.

A window shuffles each group to a single task. That is the cheapest plan for ordinary keys but a
severe bottleneck for hot keys, so `SkewSplit` detects hot keys by sampling and computes the same
columns for them without moving all their rows to one task. The sample only selects between two
exact plans; it does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerloom.functions.money import zero_if_null
from ledgerloom.operators.keyed import null_safe_join
from ledgerloom.session import materialize, get_shuffle_partitions, is_broadcastable

HOT_KEY_ROWS_SETTING = "spark.ledgerloom.hotGroupRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Limits the data collected and broadcast. Any key outside this many largest accounts for
# under 0.01% of the rows, which a regular window can handle.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results over two ranges of rows can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def mergeable_sum(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of `value`, which is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def row_count() -> MergeableAggregate:
    """Return a mergeable row count."""
    return mergeable_sum(lit(1))


def mergeable_max(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum of `value`, which is null for empty input."""
    return MergeableAggregate(value, F.max, greatest)


def mergeable_min(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum of `value`, which is null for empty input."""
    return MergeableAggregate(value, F.min, least)


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame grouped by `key` and split into ordinary rows and hot-key rows."""

    key: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], census: DataFrame | None = None
    ) -> SkewSplit:
        """Split `df` into ordinary and hot keys by estimated group size.

        `census` is sampled in place of `df` to detect hot keys. It should be cheaper to read and
        have groups at least as large, such as one side of the join that produces `df`. If it is
        omitted, `df` is materialized so that sampling does not compute it twice.
        """
        if census is None:
            df = census = materialize(df)
        hot_hashes = _detect_hot_key_hashes(census, key)
        if not hot_hashes:
            return cls(tuple(key), df, None)
        is_hot = xxhash64(*key).isin(hot_hashes)
        return cls(tuple(key), df.filter(~is_hot), df.filter(is_hot))

    def with_totals(self, **aggregates: Column) -> SkewSplit:
        """Add aggregate columns computed over each row's entire group."""
        window = Window.partitionBy(*self.key)
        ordinary = self.ordinary.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        totals = self.hot.groupBy(*self.key).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        hot = null_safe_join(self.hot, broadcast(totals), self.key, "inner")
        return replace(self, ordinary=ordinary, hot=hot)

    def with_preceding(
        self, order_by: Sequence[Column | str], **aggregates: MergeableAggregate
    ) -> SkewSplit:
        """Add running aggregates over preceding rows. `order_by` must have no ties in a group."""
        window = _preceding_rows_window(self.key, order_by)
        ordinary = self.ordinary.withColumns(
            {
                name: _merge_running_aggregate(agg, lit(None), window)
                for name, agg in aggregates.items()
            }
        )
        hot = (
            None
            if self.hot is None
            else _running_aggregate_by_range(self.hot, self.key, order_by, aggregates)
        )
        return replace(self, ordinary=ordinary, hot=hot)

    def rows(self) -> DataFrame:
        """Union the ordinary and hot-key rows into a single DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def with_row_number(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each group, ordered by `order_by`."""
    split = SkewSplit.of(df, key, census).with_preceding(order_by, row_no=row_count())
    return split.rows().withColumn("row_no", col("row_no") + 1)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner join or any type of left join, salting the hot keys of `left`.

    Hot-key rows are salted by a hash of `salt_cols`, and the matching `right` rows are replicated
    for every salt value. See `SkewSplit.of` for `census`; if it is omitted, `left` is read twice.
    """
    census = left if census is None else census
    hot_hashes = [] if is_broadcastable(right) else _detect_hot_key_hashes(census, key)
    if not hot_hashes:
        return left.join(right, list(key), how)
    is_hot = xxhash64(*key).isin(hot_hashes)
    max_salt = when(is_hot, get_shuffle_partitions(left.sparkSession) - 1).otherwise(0)
    salted = left.withColumn("_salt", when(is_hot, _salt(left, salt_cols)).otherwise(0))
    replicated = right.withColumn(
        "_salt", explode(sequence(lit(0), max_salt.cast("long")))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def salted_left_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join `right` to `left`, salting every key to handle arbitrary skew in `left`.

    Unlike `skew_join`, this does not sample and so triggers no Spark job. Rows are salted by a hash
    of `salt_cols`, and each `right` row is replicated only for the salt values that occur with its
    key. `left` is read twice, so it should be materialized.
    """
    if is_broadcastable(right):
        return left.join(right, list(key), "left")
    salted = left.withColumn("_salt", _salt(left, salt_cols))
    replicated = salted.select(*key, "_salt").distinct().join(right, list(key))
    return salted.join(replicated, [*key, "_salt"], "left").drop("_salt")


def _salt(df: DataFrame, salt_cols: Sequence[str]) -> Column:
    return pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(df.sparkSession)))


def _detect_hot_key_hashes(census: DataFrame, key: Sequence[str]) -> list[int]:
    setting = census.sparkSession.conf.get(
        HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)
    )
    hot_threshold = int(setting)
    sample_threshold = min(hot_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    key_counts = (
        census.select(*key)
        .sample(sample_threshold / hot_threshold, seed=0)
        .groupBy(xxhash64(*key).alias("group_hash"))
        .count()
    )
    hot_keys = key_counts.filter(col("count") >= sample_threshold).orderBy(
        desc("count")
    )
    return [row.group_hash for row in hot_keys.take(MAX_HOT_KEYS)]


def _preceding_rows_window(
    key: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _merge_running_aggregate(
    agg: MergeableAggregate, prefix: Column, window: WindowSpec
) -> Column:
    return agg.combine(prefix, agg.aggregate(agg.value).over(window))


def _running_aggregate_by_range(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, MergeableAggregate],
) -> DataFrame:
    """Compute running aggregates per range partition, then merge in the preceding partitions.

    Range boundaries are sampled, so the partitioned data is materialized to keep them stable across
    both reads. The prefix aggregates have at most one row per hot key plus one per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*key, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*key, "_range"]
    preceding_ranges = _preceding_rows_window(key, ["_range"])
    prefixes = (
        partitioned.groupBy(*range_key)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg.aggregate(col(name)).over(preceding_ranges)
                for name, agg in aggregates.items()
            }
        )
    )
    preceding_rows = _preceding_rows_window(range_key, order_by)
    running_aggs = {
        name: _merge_running_aggregate(agg, col(name), preceding_rows)
        for name, agg in aggregates.items()
    }
    with_prefixes = null_safe_join(partitioned, broadcast(prefixes), range_key, "inner")
    return with_prefixes.withColumns(running_aggs).drop("_range")
