"""Test hard negative mining with length buckets against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm.hard_negatives import MiningSettings, mine_hard_negatives
from ledgerloom.llm.length_buckets import Anchors, Bucket, LengthBucketIndex, Vectors
from ledgerloom.llm.racks import PartitionSettings
from tests.llm.support import EMBEDDINGS_SCHEMA
from tests.support import create_df, collect_sorted_rows


def compute_reference_triplets(rows, anchor_ids):
    quantised = {
        n: [math.floor(256 * float(np.float32(x))) for x in vector]
        for n, vector, _ in rows
    }
    labels = {n: label for n, _, label in rows}
    triplets = []
    for anchor in anchor_ids:
        candidates = (
            n
            for n in quantised
            if n != anchor and len(quantised[n]) == len(quantised[anchor])
        )
        scores = {
            n: sum(a * b for a, b in zip(quantised[anchor], quantised[n]))
            for n in candidates
        }
        ranking = sorted(
            (n for n in scores if abs(scores[n]) < 2**63), key=lambda n: (-scores[n], n)
        )
        for positive in [n for n in ranking if labels[n] == labels[anchor]][:5]:
            positive_score = scores[positive]
            in_band = (
                n
                for n in ranking
                if 80 * positive_score <= 100 * scores[n] <= 100 * positive_score
            )
            negatives = [n for n in in_band if labels[n] != labels[anchor]][:5]
            for rank, negative in enumerate(negatives, 1):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, scores[negative])
                )
    return sorted(triplets)


def make_vectors(values):
    ids = np.arange(len(values))
    return Vectors(ids, ids, np.floor(values))


@pytest.mark.parametrize("share", [-0.9, 0.0, 0.5, 0.95])
def test_pruning_keeps_all_matches_and_is_selective_at_high_threshold(share):
    rng = np.random.default_rng(0)
    directions = rng.standard_normal((2000, 6))
    vectors = make_vectors(
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    )
    anchors = Anchors.of(vectors.values[:200])
    min_scores = np.full(200, int(share * 1e6))
    is_candidate = Bucket(vectors).candidates(anchors, min_scores)
    assert is_candidate[anchors.values @ vectors.values.T >= min_scores[:, None]].all()
    assert is_candidate.mean() < 0.02 or share < 0.95


def test_search_skips_buckets_of_low_norm_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = make_vectors(
        rng.standard_normal((20_000, 8)) * rng.lognormal(5, 1, (20_000, 1))
    )
    queries = vectors.take(np.arange(50))
    visited = []
    original_search = Bucket.search
    monkeypatch.setattr(
        Bucket,
        "search",
        lambda self, *args: visited.append(self) or original_search(self, *args),
    )
    upper_bounds = np.full((50, 1), 1 << 62)
    result = LengthBucketIndex(vectors).best(queries, -upper_bounds, upper_bounds, k=3)
    scores = queries.values @ vectors.values.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        result.ids.tolist()
        == np.argsort(-scores, kind="stable")[:, :3].ravel().tolist()
    )
    assert sum(len(bucket.vectors.ids) for bucket in visited) < 2000


@pytest.fixture(scope="module")
def rows():
    """Return rows with widely varying norms, many ties, one-third duplicates and skewed labels."""
    rng = np.random.default_rng(2)
    mixed_norm_vectors = rng.standard_normal((900, 8)) * rng.lognormal(
        -1, 0.7, (900, 1)
    )
    vectors = [
        *mixed_norm_vectors.tolist(),
        *[mixed_norm_vectors[0].tolist()] * 900,
        *(rng.integers(-1, 2, (500, 8)) / 256).tolist(),
        *rng.standard_normal((300, 64)).tolist(),
        *(2e6 * rng.uniform(0.9, 1, (100, 3))).tolist(),
    ]
    labels = rng.choice(5, len(vectors), p=[0.6, 0.2, 0.1, 0.098, 0.002]).tolist()
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors, labels))


@pytest.mark.parametrize(
    "racking",
    [
        PartitionSettings(),
        PartitionSettings(rack_rows=500, block_rows=16, broadcast_bytes=0),
    ],
)
def test_triplets_match_brute_force(spark, rows, racking):
    df = create_df(spark, EMBEDDINGS_SCHEMA, rows)
    is_anchor = col("vec_id") % 20 == 0
    expected = compute_reference_triplets(rows, range(0, len(rows), 20))
    assert (
        collect_sorted_rows(mine_hard_negatives(df, is_anchor, racking=racking))
        == expected
    )
    assert max(score for *_, score in expected) > 2**53


def test_pairs_vectors_of_any_norm_when_score_fits_in_int64(spark):
    rng = np.random.default_rng(3)
    scales = rng.choice([1, 1e4, 6e6, 1e9, 1e14, 1e37], (600, 1))
    vectors = (rng.standard_normal((600, 4)) * scales).tolist()
    # The large terms in these dot products cancel, and float64 would lose the remainder.
    vectors += [[1e30, 1.0, 1e30], *([1e30, n / 256, -1e30] for n in range(70, 110))]
    rows = [(n, vector, n % 3) for n, vector in enumerate(vectors)]
    actual = collect_sorted_rows(
        mine_hard_negatives(
            create_df(spark, EMBEDDINGS_SCHEMA, rows), col("vec_id") % 10 == 0
        )
    )
    assert actual == compute_reference_triplets(rows, range(0, len(rows), 10))
    assert max(score for *_, score in actual) > 2**62 and actual[-1][0] == 600


def test_handles_edge_case_rows_and_inclusive_band_bounds(spark):
    def dequantise(*values):
        return [value / 256 for value in values]

    valid_rows = [
        (0, dequantise(1, 0), 1),
        *((n, dequantise(score, 9), 1) for n, score in enumerate([100, 0, -10], 1)),
        *(
            (n, dequantise(score, 9), 2)
            for n, score in enumerate([101, 100, 80, 79, -9, -10], 10)
        ),
        (20, dequantise(0, 0), 2),
        (21, dequantise(90, 0, 0), 2),
        (22, [], 2),
        (23, [0.35, 3e38], 2),
    ]
    invalid_vectors = [None, [0.35, None], [0.35, float("nan")], [0.35, float("inf")]]
    null_and_duplicate_rows = [
        (None, dequantise(90, 0), 2),
        (30, dequantise(90, 0), None),
        valid_rows[5],
    ]
    rows = [
        *valid_rows,
        *null_and_duplicate_rows,
        *((n, vector, 2) for n, vector in enumerate(invalid_vectors, 40)),
    ]
    conflicting_cols = {
        name: lit("x") for name in ("rank", "rack", "row", "dimensions", "positive_id")
    }
    df = create_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(conflicting_cols)
    result = mine_hard_negatives(df, (col("vec_id") == 0) | (col("vec_id") > 20))
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 11, 100, 100),
        (0, 1, 2, 23, 100, 89),
        (0, 1, 3, 12, 100, 80),
        (0, 2, 1, 20, 0, 0),
    ]
    assert mine_hard_negatives(df.limit(0), lit(True)).isEmpty()


def test_rejects_inverted_band_bounds():
    with pytest.raises(ValueError, match="lowest first"):
        MiningSettings(lowest_share=0.9, highest_share=0.8)
