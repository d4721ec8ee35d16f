"""Binary codes for unit vectors, learned by iterative quantisation (Gong and Lazebnik, 2011).

Bits are balanced because they are the signs of *centred* unit vectors. The trade-off is that
neighbours lie within a fixed distance of each other, so the closer they are to the centroid, the
larger the angle between them after centring, and the more of their bits differ. The number of hash
tables and the Hamming radius are therefore chosen per vector, from its maximum neighbour angle.
*Near-centroid* vectors, for which no table count is sufficient, are compared with each other by
brute force.

The angle bound of the vector farther from the centroid holds for the pair, so its table count and
radius are sufficient for both.
"""

import math
from dataclasses import dataclass

import numpy as np

# Length of the code prefix used to filter candidates before their vectors are fetched.
SIGNATURE_BITS = 256

# Keys that differ only in this many low bits share a page. Probing a higher bit costs a table entry.
PAGE_BITS = 6

_SUBSTRING_BITS = range(8, 31)
_MAX_TABLES = 64

# Approximate cost of shuffling one table entry, measured in signature comparisons.
_COMPARISONS_PER_ENTRY = 64

_ANGLES = np.radians(np.arange(2, 90, 2))
_MAX_ROTATED_DIMENSIONS = 128
_TOLERANCE = 1e-4
_TRIAL_PAIRS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as the signs of their centred, rotated components.

    A code starts with one substring of `substring_bits` bits per hash table. Two vectors are
    candidates if some substring differs in at most one bit and their signatures are within the
    Hamming radius.

    reach: the maximum Euclidean distance between linked unit vectors.
    tables, radii: the required table count and Hamming radius, by increasing maximum neighbour
        angle. The last element applies to near-centroid vectors.
    """

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int
    reach: float
    tables: np.ndarray
    radii: np.ndarray

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the substrings and the signature of each vector, as rows of integers."""
        bits = self._centred(unit_vectors) @ self.projection > 0
        substring_bits = _split_substrings(bits, self.tables[-1], self.substring_bits)
        substrings = substring_bits @ (
            1 << np.arange(self.substring_bits, dtype=np.int32)
        )
        return substrings, np.packbits(bits[:, :SIGNATURE_BITS], axis=1).view(np.int64)

    def probing(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's table count and Hamming radius (`SIGNATURE_BITS` if near-centroid)."""
        angles = _max_neighbour_angles(self._centred(unit_vectors), self.reach)
        angle_idx = np.searchsorted(_ANGLES[: len(self.tables) - 1], angles)
        return self.tables[angle_idx], self.radii[angle_idx]

    def _centred(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors, first zero-padding or truncating them, which never increases a distance."""
        pad_width = max(len(self.centre) - unit_vectors.shape[1], 0)
        return (
            np.pad(unit_vectors, ((0, 0), (0, pad_width)))[:, : len(self.centre)]
            - self.centre
        )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision. All-zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    scaled = np.ldexp(matrix.astype(np.float64), -np.frexp(max_abs)[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that moves the rows towards hypercube vertices, so their signs are stable.

    Starting from a random rotation, alternate between binarising the rows and solving the
    orthogonal Procrustes problem. Both steps increase the objective; stop when it converges.
    """
    rotation = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2))[0]
    prev_objective = 0.0
    while True:
        # Regularise towards the previous rotation to resolve directions with zero variance.
        cross_covariance = centred.T @ np.sign(centred @ rotation) + 1e-6 * rotation
        u, singular_values, vt = np.linalg.svd(cross_covariance)
        rotation = u @ vt
        if singular_values.sum() <= prev_objective * (1 + _TOLERANCE):
            return rotation
        prev_objective = singular_values.sum()


def fit_quantiser(
    sample: np.ndarray, threshold: float, recall: float, num_rows: int, seed: int
) -> Quantiser:
    """Fit a quantiser on a sample of unit vectors, for hash tables of about `num_rows` vectors.

    The table count and radius needed to reach `recall` at each angle are the larger of two
    estimates: the theoretical one for random hyperplanes, and the empirical one for the learned
    hyperplanes on trial pairs. A recall of 1 uses no tables and treats all vectors as near-centroid.
    """
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    centred = sample - centre
    max_distance = math.sqrt(2 - 2 * threshold) + 1e-7
    # Split the false-negative budget evenly between the table lookups and the radius filter.
    miss_rate = (1 - recall) / 2
    substring_bits, table_count = _choose_table_layout(
        _max_neighbour_angles(centred, max_distance), num_rows, miss_rate
    )
    projection = _learn_projection(
        centred, max(SIGNATURE_BITS, table_count * substring_bits), rng
    )

    base, orthogonal = (
        directions @ projection for directions in _sample_trial_directions(centred, rng)
    )
    requirements = []
    for angle, expected_tables in zip(
        _ANGLES, _required_tables(_ANGLES, substring_bits, miss_rate)
    ):
        bit_diffs = (base > 0) != (
            math.cos(angle) * base + math.sin(angle) * orthogonal > 0
        )
        table_misses = (
            _split_substrings(bit_diffs, table_count, substring_bits).sum(axis=2) > 1
        )
        tables = max(
            expected_tables,
            1 + np.quantile(table_misses.cumprod(axis=1).sum(axis=1), 1 - miss_rate),
        )
        if tables > table_count:
            break
        observed_radius = np.quantile(
            bit_diffs[:, :SIGNATURE_BITS].sum(axis=1), 1 - miss_rate
        )
        requirements.append(
            (
                tables,
                min(
                    max(observed_radius, _required_radius(angle, miss_rate)),
                    SIGNATURE_BITS - 1,
                ),
            )
        )
    tables, radii = (
        np.maximum.accumulate(np.ceil([*requirements, (0, SIGNATURE_BITS)]))
        .astype(np.int32)
        .T
    )
    return Quantiser(centre, projection, substring_bits, max_distance, tables, radii)


def _max_neighbour_angles(centred: np.ndarray, max_distance: float) -> np.ndarray:
    """Return each centred vector's maximum angle to a neighbour, or pi/2 if it is unbounded."""
    return np.arcsin(
        max_distance / np.maximum(np.linalg.norm(centred, axis=1), max_distance)
    )


def _required_tables(
    angles: np.ndarray, substring_bits: int, miss_rate: float
) -> np.ndarray:
    """Return the number of tables needed at each angle, assuming random hyperplanes."""
    if not miss_rate:
        return np.full(len(angles), np.inf)
    flip_prob = angles / np.pi
    collision_prob = (1 - flip_prob) ** substring_bits + substring_bits * flip_prob * (
        1 - flip_prob
    ) ** (substring_bits - 1)
    return np.ceil(
        math.log(miss_rate) / np.log(np.maximum(1 - collision_prob, miss_rate))
    )


def _required_radius(angle: float, miss_rate: float) -> int:
    flip_prob = angle / math.pi
    binomial_pmf = [
        math.comb(SIGNATURE_BITS, k)
        * flip_prob**k
        * (1 - flip_prob) ** (SIGNATURE_BITS - k)
        for k in range(SIGNATURE_BITS + 1)
    ]
    return int(np.searchsorted(np.cumsum(binomial_pmf), 1 - miss_rate))


def _choose_table_layout(
    angles: np.ndarray, num_rows: int, miss_rate: float
) -> tuple[int, int]:
    """Return the substring length with the lowest cost per vector, and the table count to allocate."""

    def estimate_cost(bits: int) -> float:
        required = _required_tables(angles, bits, miss_rate)
        cost_per_table = num_rows * (bits + 1) / 2**bits + _COMPARISONS_PER_ENTRY * (
            2 + bits - PAGE_BITS
        )
        brute_force_cost = num_rows * (required > _MAX_TABLES).mean() ** 2
        return (
            np.minimum(required, _MAX_TABLES).mean() * cost_per_table + brute_force_cost
        )

    bits = min(_SUBSTRING_BITS, key=estimate_cost)
    required = _required_tables(angles, bits, miss_rate)
    return bits, min(
        2 * int(required.max(where=required <= _MAX_TABLES, initial=0)), _MAX_TABLES
    )


def _learn_projection(
    centred: np.ndarray, num_bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Concatenate independently learned rotations, each in a random subspace if the dimension is high."""
    dimensions, projections = centred.shape[1], []
    subspace_dim = min(dimensions, _MAX_ROTATED_DIMENSIONS)
    for _ in range(math.ceil(num_bits / subspace_dim)):
        subspace = np.linalg.qr(rng.standard_normal((dimensions, subspace_dim)))[0]
        projections.append(subspace @ learn_rotation(centred @ subspace, rng))
    return np.hstack(projections)[:, :num_bits]


def _split_substrings(
    bits: np.ndarray, num_tables: int, substring_bits: int
) -> np.ndarray:
    return bits[:, : num_tables * substring_bits].reshape(
        len(bits), num_tables, substring_bits
    )


def _sample_trial_directions(
    centred: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample unit directions from the data, each with an orthogonal direction typical of the data."""
    jitter = 1e-3 * rng.standard_normal((3, _TRIAL_PAIRS, centred.shape[1]))
    base_sample, sample_a, sample_b = rng.choice(centred, (3, _TRIAL_PAIRS)) + jitter
    base = normalize_rows(base_sample)
    delta = sample_a - sample_b
    return base, normalize_rows(
        delta - base * (delta * base).sum(axis=1, keepdims=True)
    )
