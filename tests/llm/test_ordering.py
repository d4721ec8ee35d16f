"""Test running totals, sampling and connected components against pure-Python references."""

import random

from pyspark.sql.functions import col

from ledgerloom.llm.components import find_connected_components
from ledgerloom.llm.ordering import bounded_sample, with_offsets
from tests.llm.support import compute_reference_components
from tests.support import create_df, collect_sorted_rows


def test_offsets_follow_sort_order_across_range_buckets_ties_and_null_keys(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["a", "a", None]), rng.randrange(20) / 19, n % 3)
        for n in range(200)
    ]
    df = create_df(spark, "id int, key string, place double, size int", rows)
    result = with_offsets(df, ["key"], col("place"), ["id"], "size")

    def compute_expected(row):
        group = [other for other in rows if other[1] == row[1]]
        preceding = [
            other for other in group if (other[2], other[0]) < (row[2], row[0])
        ]
        return (
            row[0],
            sum(other[3] for other in preceding),
            sum(other[3] for other in group),
        )

    assert collect_sorted_rows(result, "id", "offset", "total") == [
        compute_expected(row) for row in rows
    ]


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 40, 1) for n in (1, 7)
    )
    assert (
        collect_sorted_rows(first) == collect_sorted_rows(second)
        and first.count() == 40
    )


def test_connected_components_handle_chains_stars_cycles_and_invalid_edges(spark):
    chain = [(n, n + 1) for n in range(100, 400)]
    star = [(n, 1000) for n in range(500, 900)]
    edges = [*chain, *star, (-1, -2), (-2, -1), (-2, -3), (-3, -1)]
    edges_df = create_df(
        spark, "src bigint, dst bigint", [*edges, (7, 7), (8, None), (None, None)]
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(
        collect_sorted_rows(find_connected_components(edges_df))
    ) == compute_reference_components(nodes, edges)
