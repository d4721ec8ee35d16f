"""Exact maximum inner product search over integer-valued vectors, within a single task.

Implements LEMP with coordinate pruning (Teflioudi, Gemulla and Mykytiuk, 2015). Vectors are grouped
into buckets of similar norm, which each anchor (query vector) scans in descending order of norm.
The anchor's current score threshold is converted to a cosine threshold per bucket. If that exceeds
1, the bucket and all later ones are pruned. Otherwise it bounds each coordinate of a match's
direction to a feasible range. The bucket's sorted lists give the vectors within the ranges of the
anchor's largest coordinates (its focus coordinates), and only vectors within all of them are scored.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import concat_ranges

FOCUS_COORDINATES = 4

# Pairs whose absolute score exceeds this are never returned.
MAX_SCORE = np.iinfo(np.int64).max

# A bucket ends where norms drop to this fraction of its largest norm. The first buckets are small,
# so that an anchor has a score threshold to prune with before it reaches a large one.
_MIN_LENGTH_RATIO = 0.9
_MIN_BUCKET_ROWS, _MAX_BUCKET_ROWS = 32, 2048

# Bounds are widened by this much, so that rounding error never prunes a true match.
_TOLERANCE = 1e-6

# Below these limits, integer dot products are exact in float64 and int64 respectively.
_EXACT_DOUBLES, _EXACT_LONGS = 2.0**52, 2.0**62

# Above this fraction of candidates, a dense matrix product is cheaper than gathering their rows.
_DENSITY_THRESHOLD = 1 / 32

_UNREACHABLE = np.iinfo(np.int64).max


class Vectors(NamedTuple):
    """Integer-valued vectors stored as doubles. Vectors with equal `tags` are never paired."""

    ids: np.ndarray
    tags: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        """Select the given rows."""
        return Vectors(*(column[rows] for column in self))


class Matches(NamedTuple):
    """Search results. Each row is a vector matched to one `anchor` in one score `band`."""

    anchor: np.ndarray
    band: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def feasible_ranges(
    coordinates: np.ndarray, cosine: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return coordinate bounds for a unit vector with at least `cosine` similarity to a given one.

    The angles that two vectors make with an axis differ by at most the angle between them.
    """
    axis_angle, max_angle = (
        np.arccos(np.clip(value, -1, 1)) for value in (coordinates, cosine)
    )
    lower, upper = (
        np.cos(np.clip(axis_angle + delta, 0, np.pi))
        for delta in (max_angle, -max_angle)
    )
    return lower - _TOLERANCE, upper + _TOLERANCE


class Bucket:
    """Vectors of similar norm, with a sorted list of their normalized values for each coordinate."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors
        norms, directions = _norms_and_directions(vectors.values)
        self.longest = norms.max()
        self._shortest = norms.min()
        order = np.argsort(directions.T, axis=1)
        self._places = np.argsort(order, axis=1).astype(np.int16)
        # Offset each list above the previous one, so that one searchsorted call covers many lists.
        offsets = 4 * np.arange(len(order))[:, None]
        self._lists = (
            np.take_along_axis(directions.T, order, axis=1) + offsets
        ).ravel()

    def candidates(self, anchors: "Anchors", min_scores: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors (columns) within all feasible ranges of each anchor (row)."""
        norm_products = anchors.lengths * np.where(
            min_scores > 0, self.longest, self._shortest
        )
        cosine = np.divide(
            min_scores,
            norm_products,
            out=np.full(len(min_scores), -1.0),
            where=norm_products > 0,
        )
        num_rows = len(self.vectors.ids)
        starts, stops = (
            (
                np.searchsorted(self._lists, bound + 4 * anchors.focus)
                - num_rows * anchors.focus
            )
            .astype(np.int16)
            .T[:, :, None]
            for bound in feasible_ranges(
                anchors.focus_values, cosine[:, None] - _TOLERANCE
            )
        )
        is_candidate = np.ones((len(min_scores), num_rows), dtype=bool)
        for coordinate, start, stop in zip(anchors.focus.T, starts, stops):
            ranks = self._places[coordinate]
            is_candidate &= (start <= ranks) & (ranks < stop)
        return is_candidate

    def search(
        self, anchors: "Anchors", min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor index, vector index and exact score of each pair that meets `min_scores`."""
        is_candidate = self.candidates(anchors, min_scores)
        left, right = anchors.values, self.vectors.values
        score_bound = anchors.lengths.max() * self.longest
        if score_bound >= _EXACT_LONGS:
            return _verify_unbounded(left, right, is_candidate, min_scores)
        if score_bound >= _EXACT_DOUBLES:
            left = left.astype(np.int64)
            right = right.astype(np.int64)
        if np.count_nonzero(is_candidate) > _DENSITY_THRESHOLD * is_candidate.size:
            products = (left @ right.T).astype(np.int64)
            anchor, row = np.nonzero(is_candidate & (products >= min_scores[:, None]))
            return anchor, row, products[anchor, row]
        anchor, row = np.nonzero(is_candidate)
        scores = np.einsum("ij,ij->i", left[anchor], right[row]).astype(np.int64)
        is_match = scores >= min_scores[anchor]
        return anchor[is_match], row[is_match], scores[is_match]


class Anchors(NamedTuple):
    """Query vectors, with their focus coordinates and their normalized values at those coordinates."""

    values: np.ndarray
    lengths: np.ndarray
    focus: np.ndarray
    focus_values: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Anchors":
        """Build anchors focused on their largest coordinates, whose feasible ranges are narrowest."""
        norms, directions = _norms_and_directions(values)
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
        return cls(values, norms, focus, np.take_along_axis(directions, focus, axis=1))

    def take(self, rows: np.ndarray) -> "Anchors":
        """Select the given rows."""
        return Anchors(*(column[rows] for column in self))


class LengthBucketIndex:
    """A reusable search index of vectors bucketed by norm."""

    def __init__(self, vectors: Vectors):
        norms = np.linalg.norm(vectors.values, axis=1)
        order = np.lexsort((vectors.ids, -norms))
        self._buckets = [
            Bucket(vectors.take(order[rows]))
            for rows in _iter_bucket_slices(norms[order])
        ]

    def best(
        self,
        queries: Vectors,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> Matches:
        """Return the top `k` vectors in each score band (column) of each anchor (row).

        Band bounds are inclusive. Matches are ranked by descending score, then by ascending id.
        """
        anchors = Anchors.of(queries.values)
        top_k = _TopMatches(lower_bounds, upper_bounds, k)
        for bucket in self._buckets:
            min_scores = top_k.floors.min(axis=1)
            active = np.flatnonzero(
                anchors.lengths * bucket.longest * (1 + _TOLERANCE) >= min_scores
            )
            if not len(active):
                break
            anchor, row, scores = bucket.search(
                anchors.take(active), min_scores[active]
            )
            anchor = active[anchor]
            tags_differ = queries.tags[anchor] != bucket.vectors.tags[row]
            top_k.offer(
                anchor[tags_differ],
                bucket.vectors.ids[row[tags_differ]],
                scores[tags_differ],
            )
        return top_k.matches


class _TopMatches:
    """Running top-k matches. `floors` holds the current score threshold of each band."""

    def __init__(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray, k: int):
        self.floors = np.where(lower_bounds <= upper_bounds, lower_bounds, _UNREACHABLE)
        self._highs = upper_bounds
        self._k = k
        self._last_ids = np.full(lower_bounds.shape, _UNREACHABLE)
        self.matches = Matches(*np.empty((4, 0), dtype=np.int64))

    def offer(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        score = scores[:, None]
        floors = self.floors[anchor]
        wins_tie = (score == floors) & (ids[:, None] <= self._last_ids[anchor])
        accepted, band = np.nonzero(
            ((score > floors) | wins_tie) & (score <= self._highs[anchor])
        )
        merged = np.hstack(
            [self.matches, (anchor[accepted], band, ids[accepted], scores[accepted])]
        )
        anchor, band, ids, scores = merged
        slot = anchor * self.floors.shape[1] + band
        order = np.lexsort((ids, -scores, slot))
        rank = concat_ranges(1, np.bincount(slot))
        self.matches, kth = (
            Matches(*merged[:, order[rank <= self._k]]),
            order[rank == self._k],
        )
        self.floors.flat[slot[kth]], self._last_ids.flat[slot[kth]] = (
            scores[kth],
            ids[kth],
        )


def _verify_unbounded(
    left: np.ndarray,
    right: np.ndarray,
    is_candidate: np.ndarray,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verify candidates of any norm, using big integers only where doubles would lose precision."""
    to_bigint, matches = np.frompyfunc(int, 1, 1), []
    for anchor, values in enumerate(left):
        rows = np.flatnonzero(is_candidate[anchor])
        candidates = right[rows]
        scores = to_bigint(candidates @ values)
        is_inexact = np.abs(candidates) @ np.abs(values) >= _EXACT_DOUBLES
        scores[is_inexact] = to_bigint(candidates[is_inexact]) @ to_bigint(values)
        is_match = (scores >= int(min_scores[anchor])) & (np.abs(scores) <= MAX_SCORE)
        match_rows = rows[is_match]
        matches.append(
            np.stack(
                [
                    np.full_like(match_rows, anchor),
                    match_rows,
                    scores[is_match].astype(np.int64),
                ]
            )
        )
    return tuple(np.hstack(matches))


def _norms_and_directions(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's norm and unit direction. An integer vector's norm is either 0 or at least 1."""
    norms = np.linalg.norm(values, axis=1)
    return norms, values / np.maximum(norms, 1)[:, None]


def _iter_bucket_slices(descending_norms: np.ndarray) -> Iterator[slice]:
    negated_norms, start = -descending_norms, 0
    while start < len(negated_norms):
        num_similar = (
            np.searchsorted(
                negated_norms, _MIN_LENGTH_RATIO * negated_norms[start], "right"
            )
            - start
        )
        num_rows = max(_MIN_BUCKET_ROWS, min(num_similar, start, _MAX_BUCKET_ROWS))
        yield slice(start, start + num_rows)
        start += num_rows
