"""Task-local operations on word windows: super-k-mer construction and duplicate detection.

A window's minimiser is the minimum hash of its short word n-grams. Equal windows have equal
minimisers, and adjacent windows usually do too. Consecutive windows that share a minimiser are
therefore written as a single string, a super-k-mer, which is sent to the minimiser's bucket (Li et
al., "Memory Efficient Minimum Substring Partitioning", 2013).

A *passage* is a span of a document: the word range [`start`, `stop`) and its `text`. A passage with
null text marks a known duplicate: all of its windows occur in an earlier document.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    splitmix64,
    to_list_array,
)
from ledgerloom.llm.words import split_words

_PLACE = {
    "doc_id": pa.int64(),
    "text_key": pa.int64(),
    "start": pa.int32(),
    "stop": pa.int32(),
}

PASSAGE = pa.schema({**_PLACE, "text": pa.string()})

# All passages from one chunk of text for one bucket. `packed` decompresses to `size` bytes, with
# one line per text. A passage's `mark` is a 32-bit fingerprint of its minimiser.
MESSAGE = pa.schema(
    {
        name: pa.list_(data_type)
        for name, data_type in (_PLACE | {"mark": pa.int32()}).items()
    }
    | {"bucket": pa.int64(), "size": pa.int64(), "packed": pa.binary()}
)

_CODEC = "zstd"

# Batch sizes are chosen so that the working arrays fit in the CPU cache.
_HASHES_PER_STEP = 1 << 13
_COMPARED_WORDS_PER_STEP = 1 << 15

# Any odd base works, since it is invertible modulo 2**64.
_BASE = 0x2545F4914F6CDD1D


class Windows:
    """All sliding windows of `size` consecutive words in a set of passages."""

    def __init__(self, passages: pa.Table | pa.RecordBatch, size: int):
        sorted_passages = pa.table(passages).sort_by("doc_id")
        self._size = size
        self._passages = sorted_passages.drop_columns("text")
        self._words = split_words(sorted_passages["text"].combine_chunks())
        counts = np.maximum(self._words.counts - size + 1, 0)
        self._owner = parent_indices(counts)
        self._first_word = concat_ranges(
            lengths_to_offsets(self._words.counts)[:-1], counts
        )
        self.doc_ids = sorted_passages["doc_id"].to_numpy()[self._owner]
        self.starts = concat_ranges(sorted_passages["start"].to_numpy(), counts)

    def minimisers(self, minimiser_words: int, seed: int) -> np.ndarray:
        """Return each window's minimum `minimiser_words`-gram hash, consistent across tasks."""
        word_hashes = (self._words.hashes() + seed)[self._words.codes]
        min_hashes = splitmix64(run_hashes(word_hashes, minimiser_words))
        width = 1
        while step := min(width, self._size - minimiser_words + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes[self._first_word]

    def repeats(self) -> np.ndarray:
        """Return a mask of the windows that exactly match a window with a smaller `doc_id`.

        Windows are grouped by hash, and each is compared word by word with the first in its group.
        Mismatches are retried in the next iteration, so hash collisions never affect the result.
        """
        hashes = run_hashes(self._words.codes, self._size)[self._first_word]
        is_duplicate = np.zeros(len(hashes), dtype=bool)
        pending = np.argsort(hashes)
        while len(pending):
            group_starts = run_starts(hashes[pending])
            counts = np.diff(group_starts, append=len(pending))
            earliest = np.minimum.reduceat(pending, group_starts).repeat(counts)
            pending, earliest = (
                pending[pending != earliest],
                earliest[pending != earliest],
            )
            is_equal = self._are_equal(pending, earliest)
            is_duplicate[
                pending[is_equal & (self.doc_ids[pending] > self.doc_ids[earliest])]
            ] = True
            pending = pending[~is_equal]
        return is_duplicate

    def runs(self, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window index and length of each run of equal keys within a passage."""
        first_windows = run_starts(self._owner, *keys)
        return first_windows, np.diff(first_windows, append=len(self._owner))

    def passages(
        self, first_windows: np.ndarray, counts: np.ndarray, is_duplicate: np.ndarray
    ) -> pa.Table:
        """Build one passage per run of windows, with null text for duplicate runs."""
        lengths = counts + self._size - 1
        text_lengths = np.where(is_duplicate, 0, lengths)
        codes = self._words.codes[
            concat_ranges(self._first_word[first_windows], text_lengths)
        ]
        words = self._words.vocabulary.cast(pa.string()).take(codes)
        texts = pc.if_else(
            is_duplicate, None, pc.binary_join(to_list_array(text_lengths, words), " ")
        )
        parents = self._passages.take(self._owner[first_windows])
        starts = self.starts[first_windows]
        return pa.table(
            [parents["doc_id"], parents["text_key"], starts, starts + lengths, texts],
            schema=PASSAGE,
        )

    def _are_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        window_codes = sliding_window_view(self._words.codes, self._size)
        is_equal = np.empty(len(left), dtype=bool)
        step = 1 + _COMPARED_WORDS_PER_STEP // self._size
        for offset in range(0, len(left), step):
            left_codes, right_codes = (
                window_codes[self._first_word[side[offset : offset + step]]]
                for side in (left, right)
            )
            is_equal[offset : offset + step] = (left_codes == right_codes).all(axis=1)
        return is_equal


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every window of `length` consecutive values."""
    block_size = _HASHES_PER_STEP + length - 1
    powers, inverse_powers = (
        np.full(block_size, pow(_BASE, exponent, 1 << 64), dtype=np.uint64).cumprod()
        for exponent in (1, -1)
    )
    hashes = np.empty(max(len(values) - length + 1, 0), dtype=np.uint64)
    for offset in range(0, len(hashes), _HASHES_PER_STEP):
        terms = splitmix64(values[offset : offset + block_size]).view(np.uint64)
        prefix_sums = np.cumulative_sum(
            terms * powers[: len(terms)], include_initial=True
        )
        window_sums = prefix_sums[length:] - prefix_sums[:-length]
        hashes[offset : offset + len(window_sums)] = (
            window_sums * inverse_powers[: len(window_sums)]
        )
    return hashes


def pack_messages(
    passages: pa.Table, minimisers: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Bucket passages by minimiser and serialise them into one compressed message per bucket."""
    buckets = minimisers % num_buckets
    order = np.argsort(buckets, kind="stable")
    bucket_starts = run_starts(buckets[order])
    counts = np.diff(bucket_starts, append=len(order))
    fingerprinted = passages.append_column(
        "mark", pa.array((minimisers >> 32).astype(np.int32))
    )
    *location_columns, texts, fingerprints = (
        to_list_array(counts, column.combine_chunks())
        for column in fingerprinted.take(order).columns
    )
    payloads = pc.binary_join(to_list_array(counts, texts.values.fill_null("")), "\n")
    compressed = [
        pa.compress(payload.as_buffer(), _CODEC, asbytes=True) for payload in payloads
    ]
    sizes = pc.binary_length(payloads).to_numpy()
    return pa.record_batch(
        [
            *location_columns,
            fingerprints,
            buckets[order[bucket_starts]],
            sizes,
            compressed,
        ],
        schema=MESSAGE,
    )


def unpack_messages(messages: pa.Table, skip_loners: bool) -> pa.Table:
    """Deserialise messages into passages.

    `skip_loners` drops singletons: texts whose minimiser no other passage shares. Provided that
    `messages` covers a whole bucket, a singleton can neither contain a duplicate nor be duplicated.
    Most passages are singletons.
    """
    payloads = [
        pa.decompress(compressed.as_buffer(), size, _CODEC, asbytes=True)
        for compressed, size in zip(messages["packed"], messages["size"].to_pylist())
    ]
    lines = pc.split_pattern(
        pa.array(payloads, pa.binary()).view(pa.string()), "\n"
    ).flatten()
    passages = pa.table(
        [*(pc.list_flatten(messages[name]) for name in _PLACE), lines], schema=PASSAGE
    )
    if skip_loners:
        fingerprints = pd.Series(pc.list_flatten(messages["mark"]).to_numpy())
        is_shared = fingerprints.duplicated(keep=False).to_numpy()
        passages = passages.filter(pc.or_(is_shared, pc.equal(lines, "")))
    texts = pc.if_else(pc.equal(passages["text"], ""), None, passages["text"])
    return passages.drop_columns("text").append_column("text", texts)
