"""Multi-index hashing (Norouzi et al., 2012): hash table entries and per-cell lookups.

Each substring of a code is the key for one table. Two keys that differ in one bit collide at the
key with that bit cleared. Keys that differ only in their lowest `PAGE_BITS` bits form a page, and a
page stays in one cell. Low bits are therefore probed locally within the task, and only high bits
need extra entries. Near-centroid vectors also share a single bucket in table 0, which precedes the
substring tables.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import (
    bounded_slices,
    arrow_to_matrix,
    concat_ranges,
    run_starts,
    splitmix64,
    matrix_to_arrow,
)
from ledgerloom.llm.binary_codes import (
    PAGE_BITS,
    SIGNATURE_BITS,
    Quantiser,
    normalize_rows,
)

ENTRY_COLUMNS = (
    "vec_id bigint, table_no bigint, key bigint, is_stored boolean, "
    "signature array<bigint>, radius int"
)

# For buckets with at least this many entries, a matrix product is faster than enumerating pairs.
_LARGE_BUCKET_THRESHOLD = 128

_PAIRS_PER_STEP = 1 << 18
_ELEMENTS_PER_STEP = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


def build_table_entries(points: pa.RecordBatch, quantiser: Quantiser) -> pa.RecordBatch:
    """Build each point's stored entries in the tables of its `scope`, plus probes for other pages."""
    unit_vectors = normalize_rows(arrow_to_matrix(points["embedding"]))
    (substrings, signatures), (table_counts, radii) = quantiser.encode(
        unit_vectors
    ), quantiser.probing(unit_vectors)
    keys = np.pad(substrings, ((0, 0), (1, 0)))
    in_table = np.arange(keys.shape[1]) <= table_counts[:, None]
    in_table[:, 0] = radii == SIGNATURE_BITS
    masks = np.array(
        [0, *(1 << bit for bit in range(PAGE_BITS, quantiser.substring_bits))]
    )
    point_idx, table_idx, mask_idx = np.nonzero(
        (keys[:, :, None] & masks == masks) & in_table[:, :, None]
    )
    key_prefix = (
        splitmix64(points["scope"].to_numpy()[point_idx] + table_idx)
        << quantiser.substring_bits
    )
    return pa.record_batch(
        {
            "vec_id": points["vec_id"].take(point_idx),
            "table_no": table_idx,
            "key": key_prefix | (keys[point_idx, table_idx] ^ masks[mask_idx]),
            "is_stored": mask_idx == 0,
            "signature": matrix_to_arrow(signatures[point_idx]),
            "radius": radii[point_idx],
        }
    )


class CellLookups:
    """Looks up each entry of a cell among the stored entries of its `partner` block."""

    def __init__(self, cell: pa.Table):
        columns = (
            "key",
            "is_stored",
            "vec_id",
            "table_no",
            "radius",
            "block",
            "partner",
        )
        (
            self._key,
            self._is_stored,
            self._vec_id,
            self._table,
            self._radius,
            block,
            partner,
        ) = (cell[name].to_numpy() for name in columns)
        self._signature_words = (
            arrow_to_matrix(cell["signature"]).view(np.uint64).T.copy()
        )
        stored = np.flatnonzero(self._is_stored)
        self._stored = stored[np.lexsort((self._key[stored], block[stored]))]

        masks = np.array([0, *(1 << bit for bit in range(PAGE_BITS))])
        can_flip = self._is_stored[:, None] | (masks == 0)
        self._asker, mask_idx = np.nonzero(
            (self._key[:, None] & masks == masks) & can_flip
        )
        probe_keys = self._key[self._asker] ^ masks[mask_idx]
        self._first, self._hits = np.zeros((2, len(probe_keys)), dtype=np.int64)
        for block_id in np.unique(block):
            start, stop = np.searchsorted(block[self._stored], [block_id, block_id + 1])
            keys = self._key[self._stored[start:stop]]
            targets_block = partner[self._asker] == block_id
            bucket_starts = np.searchsorted(keys, probe_keys[targets_block])
            self._first[targets_block] = start + bucket_starts
            self._hits[targets_block] = (
                np.searchsorted(keys, probe_keys[targets_block], "right")
                - bucket_starts
            )

    def has_candidate(self) -> np.ndarray:
        """Flag entries that need their vector. Large buckets are flagged whole to avoid listing pairs."""
        is_candidate = np.zeros(len(self._key), dtype=bool)
        for left, right in self._crowds():
            is_candidate[left] = is_candidate[right] = True
        for left, right in self._scattered_candidates():
            is_candidate[left] = is_candidate[right] = True
        return is_candidate

    def links(
        self, unit_vectors: np.ndarray, quantiser: Quantiser, threshold: float
    ) -> Iterator[Pairs]:
        """Yield row indices of candidate pairs whose cosine meets the threshold, in bounded batches.

        A pair is emitted only for the first table in which it collides, so it is unique across cells.
        """
        substrings = quantiser.encode(unit_vectors)[0].T.copy()
        for probes, stored in self._crowds():
            bucket_vectors = unit_vectors[stored].T
            for batch in bounded_slices(
                np.full(len(probes), len(stored)), _PAIRS_PER_STEP
            ):
                row, column = np.nonzero(
                    unit_vectors[probes[batch]] @ bucket_vectors >= threshold
                )
                first_collisions = self._first_meetings(
                    probes[batch][row], stored[column], substrings
                )
                yield self._within_radius(*self._once(*first_collisions))
        for candidates in self._scattered_candidates():
            left_rows, right_rows = self._first_meetings(*candidates, substrings)
            for batch in bounded_slices(
                np.full(len(left_rows), unit_vectors.shape[1]), _ELEMENTS_PER_STEP
            ):
                left, right = left_rows[batch], right_rows[batch]
                is_link = (
                    np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                    >= threshold
                )
                yield left[is_link], right[is_link]

    def _crowds(self) -> Iterator[Pairs]:
        """Yield the probing entries and the stored entries of each large bucket."""
        large_lookups = np.flatnonzero(self._hits >= _LARGE_BUCKET_THRESHOLD)
        large_lookups = large_lookups[
            np.argsort(self._first[large_lookups], kind="stable")
        ]
        for lookups in np.split(large_lookups, run_starts(self._first[large_lookups]))[
            1:
        ]:
            start = self._first[lookups[0]]
            bucket_size = self._hits[lookups[0]]
            yield self._asker[lookups], self._stored[start : start + bucket_size]

    def _scattered_candidates(self) -> Iterator[Pairs]:
        hits = np.where(self._hits < _LARGE_BUCKET_THRESHOLD, self._hits, 0)
        for batch in bounded_slices(hits, _PAIRS_PER_STEP):
            right = self._stored[concat_ranges(self._first[batch], hits[batch])]
            yield self._within_radius(
                *self._once(self._asker[batch].repeat(hits[batch]), right)
            )

    def _once(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Deduplicate symmetric pairs within a bucket, keeping the one with the smaller id on the left."""
        is_symmetric = self._is_stored[left] & (self._key[left] == self._key[right])
        keep = ~is_symmetric | (self._vec_id[left] < self._vec_id[right])
        return left[keep], right[keep]

    def _within_radius(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        hamming_distance = np.zeros(len(left), dtype=np.int16)
        for word in self._signature_words:
            hamming_distance += np.bitwise_count(word[left] ^ word[right])
        in_radius = hamming_distance <= np.minimum(
            self._radius[left], self._radius[right]
        )
        return left[in_radius], right[in_radius]

    def _first_meetings(
        self, left: np.ndarray, right: np.ndarray, substrings: np.ndarray
    ) -> Pairs:
        for earlier_table in range(self._table[left].max(initial=0)):
            if earlier_table:
                keys = substrings[earlier_table - 1]
                collides = np.bitwise_count(keys[left] ^ keys[right]) <= 1
            else:
                collides = (
                    np.minimum(self._radius[left], self._radius[right])
                    == SIGNATURE_BITS
                )
            keep = ~collides | (self._table[left] <= earlier_table)
            left, right = left[keep], right[keep]
        return left, right
