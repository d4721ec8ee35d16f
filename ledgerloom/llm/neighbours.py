"""Approximate nearest neighbour search by Euclidean distance over sharded, robust-pruned graphs.

Vectors are hash-partitioned by id, so shards stay balanced however the data is clustered. Each
shard's graph is built by one task. At search time, a task loads a shard once and streams all
queries through it (see `racks`), and the top results from each shard are then merged.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, row_number, size, zeroifnull

from ledgerloom.llm.arrays import (
    from_list_array,
    arrow_to_matrix,
    iter_groups,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from ledgerloom.llm.proximity_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
)
from ledgerloom.llm.racks import (
    PartitionSettings,
    assign_partitions,
    choose_partition_count,
    search_partitions,
)
from ledgerloom.llm.vectors import deduplicate_vectors
from ledgerloom.session import materialize_as_table

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# The default beam width, the node count up to which it applies, and the exponent by which it scales
# for larger shards. This keeps recall stable even on unstructured vectors.
_BEAM = 160
_BEAM_NODES = 16_384
_BEAM_GROWTH = 2 / 3

# Takes a shard's rows and vectors, and returns a function mapping queries to their candidate nodes.
_CandidateGenerator = Callable[
    [pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


def build_index(
    embeddings: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build an index with about `shard_rows` vectors per shard. It can be saved as a regular table.

    The index has one row per `shard` and `node`, with its `embedding`, its `neighbours` and the
    `vec_ids` of all its exact duplicates in that shard. A task needs about 1 kB per shard row, plus
    30 bytes per dimension. Every query visits every shard, so larger shards make searches cheaper.
    By default, shards are as large as executor memory allows while still giving each core one.

    Edge cases: vectors that are null, empty, zero or non-finite, or have no id, are dropped. Rows
    are deduplicated by id. Vectors of different dimensions get separate graphs and are never
    compared. An empty table produces an empty index. Extra columns are ignored.
    """
    vectors = materialize_as_table(_clean_embeddings(embeddings))
    num_shards = choose_partition_count(vectors, shard_rows)
    sharded = assign_partitions(vectors, num_shards, seed).withColumnRenamed(
        "rack", "shard"
    )
    schema = (
        "shard int, dimensions int, node bigint, vec_ids array<bigint>, "
        f"embedding {dict(vectors.dtypes)['embedding']}, neighbours array<int>"
    )

    def index_shard(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, settings, seed)

    # Graph construction is expensive relative to input size, so run one task per shard.
    groups = sharded.repartitionById(num_shards, "shard").groupBy("shard", "dimensions")
    return materialize_as_table(groups.applyInArrow(index_shard, schema))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int | None = None,
    racking: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries have a `vec_id` and an `embedding`, and are cleaned the same way as indexed vectors. A
    query's own id is excluded from its results. The score is the double-precision distance between
    the original vectors, with ties broken by the smaller id. If there are fewer than `k`
    candidates, all are returned. By default, the `beam` width scales with shard size. Each index
    row is shuffled once, regardless of the number of queries.
    """
    return _search(
        index,
        queries,
        k,
        racking,
        partial(_beam_search_candidates, beam=beam, least=k + 1),
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int = 10
) -> float:
    """Compute the recall@k of `results` against an exact brute-force search."""
    ground_truth = _search(
        index, queries, k, PartitionSettings(), _brute_force_candidates
    )
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    recall_df = ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(
        avg(zeroifnull("hit"))
    )
    recall = recall_df.first()[0]
    return 1.0 if recall is None else recall


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = deduplicate_vectors(embeddings).dropna(subset="embedding")
    return vectors.withColumn("dimensions", size("embedding"))


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    racking: PartitionSettings,
    candidate_generator: _CandidateGenerator,
) -> DataFrame:
    def load_shard(shard: pa.Table) -> Callable[[pa.Table], pa.Table]:
        graphs = {
            dim: _ShardGraph(rows, candidate_generator)
            for dim, rows in iter_groups(shard, "dimensions")
        }

        def search_batch(query_batch: pa.Table) -> pa.Table:
            query_groups = iter_groups(query_batch, "dimensions")
            results = (
                graphs[dim].nearest(rows, k)
                for dim, rows in query_groups
                if dim in graphs
            )
            return pa.concat_tables([_RESULT_SCHEMA.empty_table(), *results])

        return search_batch

    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    partitioned_index = index.withColumnRenamed("shard", "rack")
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        search_partitions(
            partitioned_index,
            num_shards,
            _clean_embeddings(queries),
            load_shard,
            _RESULT_SCHEMA,
            racking,
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _build_shard(shard: pa.Table, settings: GraphSettings, seed: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    matrix = arrow_to_matrix(shard["embedding"])
    vectors, first_rows, inverse = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    order = np.random.default_rng(seed).permutation(len(vectors))
    graph = build_graph(_make_float32_converter(vectors)(vectors[order]), settings)

    row_to_node = np.argsort(order)[inverse.ravel()]
    vec_ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    nodes = shard.take(first_rows[order])
    is_edge = graph != NO_NODE
    return pa.table(
        {
            "shard": nodes["shard"],
            "dimensions": nodes["dimensions"],
            "node": np.arange(len(nodes)),
            "vec_ids": to_list_array(np.bincount(row_to_node), vec_ids),
            "embedding": nodes["embedding"],
            "neighbours": to_list_array(is_edge.sum(axis=1), graph[is_edge]),
        }
    )


class _ShardGraph:
    """In-memory index over a shard's vectors of the same dimension, reusable across queries."""

    def __init__(self, rows: pa.Table, candidate_generator: _CandidateGenerator):
        nodes = rows.sort_by("node")
        self._vectors = arrow_to_matrix(nodes["embedding"])
        self._copies, self._vec_ids = from_list_array(nodes["vec_ids"])
        self._first_copy, self._propose = lengths_to_offsets(
            self._copies
        ), candidate_generator(nodes, self._vectors)

    def nearest(self, queries: pa.Table, k: int) -> pa.Table:
        """Rerank each query's candidates by exact distance and return the top `k`."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = arrow_to_matrix(queries["embedding"])
        results = []
        for query_id, query_vector, candidates in zip(
            query_ids, query_vectors, self._propose(query_vectors)
        ):
            nodes = candidates[candidates != NO_NODE]
            ids_per_node = np.minimum(self._copies[nodes], k + 1)
            ids = self._vec_ids[concat_ranges(self._first_copy[nodes], ids_per_node)]
            diffs = self._vectors[nodes] - query_vector.astype(np.float64)
            scores = np.linalg.norm(diffs, axis=1).repeat(ids_per_node)
            order = np.lexsort((ids, scores))
            top_k = order[ids[order] != query_id][:k]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
        )


def _beam_search_candidates(
    nodes: pa.Table, vectors: np.ndarray, beam: int | None, least: int
) -> Callable[[np.ndarray], np.ndarray]:
    beam_width = max(
        beam or math.ceil(_BEAM * max(len(nodes) / _BEAM_NODES, 1) ** _BEAM_GROWTH),
        least,
    )
    to_float32 = _make_float32_converter(vectors)
    points = to_float32(vectors)
    graph = arrow_to_matrix(nodes["neighbours"], padding=NO_NODE)
    return lambda queries: beam_search(points, graph, to_float32(queries), beam_width)


def _brute_force_candidates(
    nodes: pa.Table, vectors: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    return lambda queries: np.broadcast_to(
        np.arange(len(vectors)), (len(queries), len(vectors))
    )


def _make_float32_converter(vectors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a centre-and-scale transform, fitted to `vectors`, that limits float32 precision loss."""
    centre = np.median(vectors, axis=0).astype(np.float64)
    scale = np.median(np.abs(vectors - centre).max(axis=1)) or 1.0
    return (
        lambda matrix: ((matrix - centre) / scale).clip(-1e15, 1e15).astype(np.float32)
    )
