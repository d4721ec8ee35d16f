"""Test that skew handling matches plain window results without sending a hot key to one task."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from ledgerloom.operators import hot_groups, income, sync
from ledgerloom.operators.hot_groups import SkewSplit
from tests.support import booked, make_expense, create_df, collect_sorted_rows


@pytest.fixture
def skewed(spark, configure):
    configure(
        {
            hot_groups.HOT_KEY_ROWS_SETTING: "400",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = Random(3)
    rows = [
        (
            rng.choice([1, None, rng.randrange(500)]),
            position,
            rng.choice([None, -2, 5, 9]),
        )
        for position in rng.sample(range(10**9), 3000)
    ]
    return create_df(spark, "owner bigint, position bigint, value bigint", rows)


def test_skew_split_isolates_only_hot_keys(skewed):
    split = SkewSplit.of(skewed, ["owner"])
    assert collect_sorted_rows(split.hot.select("owner").distinct()) == [(None,), (1,)]
    assert collect_sorted_rows(split.rows()) == collect_sorted_rows(skewed)


def test_running_aggregates_and_totals_match_plain_window(skewed):
    value_col = col("value")
    order_by = [desc("position")]
    split = (
        SkewSplit.of(skewed, ["owner"])
        .with_preceding(
            order_by,
            count=hot_groups.row_count(),
            total=hot_groups.mergeable_sum(value_col),
            least=hot_groups.mergeable_min(col("position")),
            greatest=hot_groups.mergeable_max(struct(value_col, "position")),
        )
        .with_totals(size=count("*"), valued=count(value_col))
    )
    owner_window = Window.partitionBy("owner")
    preceding_window = owner_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "*",
        count("*").over(preceding_window),
        coalesce(F.sum(value_col).over(preceding_window), lit(0)),
        F.min("position").over(preceding_window),
        F.max(struct(value_col, "position")).over(preceding_window),
        count("*").over(owner_window),
        count(value_col).over(owner_window),
    )
    assert collect_sorted_rows(split.rows()) == collect_sorted_rows(expected_df)


def test_row_numbering_distributes_hot_key_across_partitions(skewed, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    numbered_df = hot_groups.with_row_number(skewed, ["owner"], ["position"])
    hot_key_df = numbered_df.withColumn("task", spark_partition_id()).filter(
        "owner = 1"
    )
    rows = collect_sorted_rows(hot_key_df, "position", "row_no", "task")
    assert [row_no for _, row_no, _ in rows] == list(range(1, len(rows) + 1))
    assert len({partition_id for _, _, partition_id in rows}) >= 4


def test_inaccurate_hot_key_detection_does_not_change_results(skewed):
    def collect_numbered_rows(key_stats_df):
        return collect_sorted_rows(
            hot_groups.with_row_number(skewed, ["owner"], ["position"], key_stats_df)
        )

    assert collect_numbered_rows(skewed.limit(0)) == collect_numbered_rows(skewed)


@pytest.fixture
def unaided_joins(configure):
    """Disable automatic broadcast joins and AQE so Spark does not mitigate skew itself."""
    configure(
        {
            hot_groups.HOT_KEY_ROWS_SETTING: "400",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def get_max_partition_fraction(df, condition):
    """Return the largest fraction of rows matching the condition held by a single partition."""
    rows = df.select(spark_partition_id(), expr(condition)).collect()
    partition_sizes = Counter(
        partition_id for partition_id, is_match in rows if is_match
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("unaided_joins")
@pytest.mark.parametrize(
    "how", ["inner", "left", "left_semi", "left_anti", "unsampled"]
)
def test_skew_join_matches_plain_join(spark, skewed, how):
    lookup_df = create_df(
        spark, "owner bigint, name string", [(1, "a"), (1, "b"), (7, "c"), (None, "d")]
    )
    if how == "unsampled":
        how = "left"
        joined_df = hot_groups.salted_left_join(
            skewed, lookup_df, ["owner"], ["position"]
        )
    else:
        joined_df = hot_groups.skew_join(
            skewed, lookup_df, ["owner"], how, ["position"]
        )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "owner", how)
    )
    assert (
        get_max_partition_fraction(
            joined_df, "owner IS NULL" if how == "left_anti" else "owner = 1"
        )
        < 0.8
    )


@pytest.mark.usefixtures("unaided_joins")
def test_join_to_ledgers_distributes_large_ledger_across_partitions(spark):
    ledgers_df = create_df(spark, "ledgers", [(1, True)])
    transaction_rows = booked(*(make_expense(1, n) for n in range(2000)))[
        "ledger_transactions"
    ]
    live_expenses_df = sync.get_latest_live_expenses(
        create_df(spark, "expense_feed", [])
    )
    entries_df = create_df(spark, "income_entries", [(n, 1) for n in range(2000)])
    transactions_df = create_df(spark, "ledger_transactions", transaction_rows)
    unreplaced_df = sync.find_unreplaced_transactions(
        transactions_df, live_expenses_df, ledgers_df
    )
    assert get_max_partition_fraction(unreplaced_df, "is_deleted") < 0.8
    assert (
        get_max_partition_fraction(
            income.validate_income_entries(entries_df, ledgers_df), "reason > ''"
        )
        < 0.8
    )
