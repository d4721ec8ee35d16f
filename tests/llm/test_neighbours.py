"""Test graph-based nearest-neighbour search against brute-force search."""

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from ledgerloom.llm.neighbours import build_index, measure_recall, search_index
from ledgerloom.llm.proximity_graph import (
    NO_NODE,
    GraphSettings,
    build_graph,
    robust_prune,
)
from ledgerloom.llm.racks import PartitionSettings, choose_partition_count
from tests.llm.support import EMBEDDINGS_SCHEMA
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, {1, 3}), (1.2, {1, 3, 4})])
def test_pruning_drops_occluded_edges_and_higher_alpha_keeps_long_edge(alpha, kept):
    points = np.array([[0], [1], [2], [-3], [20]], dtype=np.float32)
    candidates = np.array([[4, 3, NO_NODE, 2, 1]])
    neighbours = robust_prune(
        points, np.array([0]), candidates, GraphSettings(degree=4, alpha=alpha)
    )
    assert set(neighbours[0]) - {NO_NODE} == kept


def test_graph_has_bounded_degree_and_no_self_loops_or_duplicate_edges():
    points = np.random.default_rng(0).standard_normal((600, 16), dtype=np.float32)
    for node, row in enumerate(build_graph(points, GraphSettings(degree=8)).tolist()):
        edges = [neighbour for neighbour in row if neighbour != NO_NODE]
        assert 0 < len(edges) == len(set(edges) - {node}) <= 8


def test_recall_holds_with_a_third_of_the_vectors_in_one_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((6000, 48), dtype=np.float32)
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, shard_rows=3000)
    queries = embeddings_df.filter("vec_id % 100 = 0")
    neighbours_df = search_index(
        index, queries, racking=PartitionSettings(block_rows=25)
    )
    assert index.select(explode("vec_ids")).distinct().count() == len(vectors)

    rows, hits = collect_sorted_rows(neighbours_df), 0
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(
            vectors.astype(np.float64) - vectors[query_id], axis=1
        )
        _, ranks, ids, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-14)
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits / len(rows) >= 0.95
    assert measure_recall(index, queries, neighbours_df) == pytest.approx(
        hits / len(rows)
    )


def get_shuffle_row_counts(df):
    """Return the rows written by each shuffle, last first. `df` must already have been collected."""
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return counts


def test_index_is_shuffled_once_regardless_of_query_block_count(spark):
    vectors = np.random.default_rng(2).standard_normal((2000, 8), dtype=np.float32)
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, shard_rows=500)
    queries = embeddings_df.filter("vec_id < 300")
    broadcast_df, shuffled_df = (
        search_index(
            index,
            queries,
            racking=PartitionSettings(block_rows=10, broadcast_bytes=limit),
        )
        for limit in (1 << 20, 0)
    )
    assert (
        collect_sorted_rows(broadcast_df) == collect_sorted_rows(shuffled_df)
        and len(collect_sorted_rows(shuffled_df)) == 3000
    )
    assert get_shuffle_row_counts(broadcast_df)[1:] == [2000]
    assert get_shuffle_row_counts(shuffled_df)[1:] == [2000 + 4 * 300, 300]


def test_shard_size_grows_with_table_up_to_task_memory_limit(spark):
    def get_rows_per_shard(num_rows):
        vectors = spark.range(num_rows).withColumn(
            "embedding", array_repeat(lit(1.0), 64)
        )
        return num_rows / choose_partition_count(vectors, None)

    cores = spark.sparkContext.defaultParallelism
    assert (
        get_rows_per_shard(16_000) == 16_000
        and get_rows_per_shard(40_000 * cores) == 40_000
    )
    assert get_rows_per_shard(2_000_000 * cores) == pytest.approx(90_000, rel=0.05)


def test_skips_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *((n, [1, 0]) for n in range(10, 60)),
        (10, [1, 0]),
        (None, [1, 0]),
        (70, [4, 4]),
        (80, [1, 2, 3]),
        (81, [1, 2, 2.0**100]),
    ]
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {"shard": lit("x"), "row": lit("x")}
    )
    queries = embeddings_df.filter(
        "vec_id < 10 OR vec_id IN (11, 70, 80) OR vec_id IS NULL"
    )
    assert collect_sorted_rows(
        search_index(build_index(embeddings_df, shard_rows=20), queries, k=2)
    ) == [
        (11, 1, 10, 0.0),
        (11, 2, 12, 0.0),
        (70, 1, 10, 5.0),
        (70, 2, 11, 5.0),
        (80, 1, 81, 2.0**100),
    ]
