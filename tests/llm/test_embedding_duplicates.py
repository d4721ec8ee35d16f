"""Test near-duplicate detection with binary codes against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm.binary_codes import (
    SIGNATURE_BITS,
    fit_quantiser,
    learn_rotation,
    normalize_rows,
)
from ledgerloom.llm.embedding_duplicates import (
    measure_recall,
    find_near_duplicate_vectors,
)
from tests.llm.support import EMBEDDINGS_SCHEMA, compute_reference_components
from tests.support import create_df, collect_sorted_rows


def make_vectors_at_cosines(rng, unit_vectors, cosines):
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def compute_adjacency_matrix(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def count_similar_neighbours(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    chunks = np.array_split(unit_vectors, 40)
    return np.concatenate(
        [(chunk @ unit_vectors.T >= 0.93).sum(axis=1) - 1 for chunk in chunks]
    )


def make_anisotropic_vectors(num_rows, shift, spread):
    """Generate vectors with a common mean direction, followed by 30 clustered close to it."""
    rng = np.random.default_rng(0)
    parts = [
        shift + rng.standard_normal((num_rows, 64)),
        shift + spread * rng.normal(size=(30, 64)),
    ]
    return np.vstack(parts).astype(np.float32)


def create_embeddings_df(spark, vectors, labels):
    return create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(0)
    sample = normalize_rows(
        1 + rng.standard_normal((2000, 16)) * np.geomspace(2, 0.1, 16)
    )
    centred = sample - sample.mean(axis=0)
    learned_rotation = learn_rotation(centred, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(16))
    assert (
        np.abs(centred @ learned_rotation).sum()
        > 1.03 * np.abs(centred @ random_rotation).sum()
    )
    _, signatures = fit_quantiser(sample, 0.93, 0.99, 16_000, seed=0).encode(sample)
    bit_frequencies = np.unpackbits(signatures.view(np.uint8), axis=1).mean(axis=0)
    assert bit_frequencies == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize("limit", [{"block_rows": 400}, {"cell_pairs": 30_000}])
def test_counts_and_components_are_exact_when_cluster_exceeds_cell_limits(spark, limit):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((1500, 32)))
    cluster = make_vectors_at_cosines(rng, base_vectors[[0] * 800], np.full(800, 0.995))
    neighbours = make_vectors_at_cosines(
        rng, base_vectors[1:201], np.repeat([0.99, 0.929], 100)
    )
    vectors = np.vstack(
        [base_vectors, cluster, 3 * neighbours, base_vectors[[1] * 30]]
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 11 == 5).astype(int)

    adjacency = compute_adjacency_matrix(vectors, labels)
    components = compute_reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors, labels), 0.93, **limit
    )
    assert collect_sorted_rows(result) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in components.items()
    ]


@pytest.mark.parametrize(("dimensions", "shift"), [(64, 0.0), (64, 1.5), (3, 0.0)])
def test_finds_pairs_just_above_threshold(spark, dimensions, shift):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(shift + rng.standard_normal((1200, dimensions)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosines(rng, base_vectors, np.full(1200, 0.931))]
    ).astype(np.float32)
    labels = np.zeros(len(vectors), dtype=int)
    result = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors, labels), 0.93, sample_rows=1000
    )
    actual = np.array(collect_sorted_rows(result))[:, 1]
    expected = compute_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()


@pytest.mark.parametrize("rows", [2000, 20_000])
@pytest.mark.parametrize(("shift", "spread"), [(1.5, 0.36), (1.0, 0.24)])
def test_finds_pairs_near_mean_direction_of_anisotropic_vectors(
    spark, rows, shift, spread
):
    vectors = make_anisotropic_vectors(rows, shift, spread)
    result = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors, np.zeros(len(vectors), int)), 0.93
    )
    actual = np.array(collect_sorted_rows(result))[:, 1]
    expected = count_similar_neighbours(vectors)
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 600


def test_finds_pairs_at_threshold_at_any_distance_from_centroid(spark):
    rng = np.random.default_rng(3)
    spreads = np.repeat([0.2, 0.4, 0.6, 0.7, 0.8, 1.0, 1.0, 1.0], 400)[:, None]
    base_vectors = normalize_rows(1 + spreads * rng.standard_normal((len(spreads), 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosines(
                rng, base_vectors, np.full(len(base_vectors), 0.9301)
            ),
        ]
    )
    vectors = vectors.astype(np.float32)
    result = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors, np.zeros(len(vectors), int)), 0.93
    )
    missed = (
        count_similar_neighbours(vectors) - np.array(collect_sorted_rows(result))[:, 1]
    )
    assert (
        missed.min() == 0
        and missed[len(base_vectors) :].reshape(8, 400).sum(axis=1).max() <= 4
    )


def test_probe_tables_and_radius_increase_near_centroid():
    rng = np.random.default_rng(4)
    quantiser = fit_quantiser(
        normalize_rows(make_anisotropic_vectors(2000, 1.0, 0.24)),
        0.93,
        0.999,
        10**6,
        seed=0,
    )
    spreads = np.array([[9], [1], [0.1]])
    tables, radii = quantiser.probing(
        normalize_rows(1 + spreads * rng.standard_normal((3, 64)))
    )
    assert (
        tables[0] < tables[1] <= tables[2]
        and radii[0] < radii[1] < radii[2] == SIGNATURE_BITS
    )


def test_measure_recall_reports_missed_pairs_and_full_recall_is_exact(spark):
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.standard_normal((600, 32)))
    neighbours = make_vectors_at_cosines(rng, base_vectors, np.full(600, 0.931))
    vectors = np.vstack([base_vectors, neighbours, base_vectors[:9]]).astype(np.float32)
    labels = np.arange(len(vectors)) % 2
    df = create_embeddings_df(spark, vectors, labels)
    expected = compute_adjacency_matrix(vectors, labels).sum(axis=1)

    low_recall_result = find_near_duplicate_vectors(df, 0.93, recall=0.1)
    sample_recall = (
        np.array(collect_sorted_rows(low_recall_result))[::3, 1].sum()
        / expected[::3].sum()
    )
    assert (
        measure_recall(df, low_recall_result, 0.93, col("vec_id") % 3 == 0)
        == sample_recall
        < 0.9
    )
    exact_result = find_near_duplicate_vectors(df, 0.93, recall=1, block_rows=250)
    assert [
        n_links for _, n_links, _, _ in collect_sorted_rows(exact_result)
    ] == expected.tolist()


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        (7, [1, 1], None),
        (8, [1, 1], None),
        (9, [1, 1, 0], 1),
        (None, [1, 1], 1),
        (10, [1, 1], 1),
        (10, [1, 1], 1),
        (11, [1, 1], 1),
        (12, [3e38, 3e38], 1),
    ]
    df = create_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {"kept": lit(0), "scope": lit(0)}
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(df, 0.93)) == [
        *((n, 0, n, True) for n in range(10)),
        *((n, 2, 10, n == 10) for n in (10, 11, 12)),
    ]
