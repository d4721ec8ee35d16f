"""Split texts into passages and extract a numeric feature vector for each passage."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from ledgerloom.llm.words import TokenizedTexts, split_words

PASSAGE_WORDS = 64

# Sentinel token that replaces newlines, so line breaks are counted as words.
_LINE_MARK = "\x1e"

# A word's shape is the bitmask of character classes it contains. Unlisted bytes count as lowercase.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_ENDINGS = string.punctuation + _LINE_MARK
_LENGTH_BOUNDS = (2, 3, 4, 5, 6, 8, 10, 13, 17, 25, 41)
_WORD_BUCKETS = 64

_SHAPES = 2 << len(_CHARACTER_CLASSES)
_SCALAR_FEATURE_COUNT = 6
FEATURE_COUNT = (
    _SHAPES
    + len(_ENDINGS)
    + len(_LENGTH_BOUNDS)
    + 2
    + _WORD_BUCKETS
    + _SCALAR_FEATURE_COUNT
)


class Bags(NamedTuple):
    """Passage counts per text (always at least 1) and a feature matrix with one row per passage."""

    counts: np.ndarray
    features: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags for the texts at the given indices."""
        counts = self.counts[indices]
        return Bags(
            counts,
            self.features[
                concat_ranges(lengths_to_offsets(self.counts)[indices], counts)
            ],
        )


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and featurise them.

    An empty text yields one passage. Features are the square roots of the relative frequencies of
    word shapes, endings, lengths, hash buckets and repetitions, plus passage and text length.
    """
    words = split_words(pc.replace_substring(texts, "\n", f" {_LINE_MARK} "))
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = parent_indices(words.counts)
    num_passages = int(counts.sum())
    local_passage_ids = (
        concat_ranges(0, words.counts) * counts[text_ids] // words.counts[text_ids]
    )
    passage_ids = lengths_to_offsets(counts)[text_ids] + local_passage_ids
    passage_lengths = np.bincount(passage_ids, minlength=num_passages)

    def histogram(categories: np.ndarray, num_bins: int) -> np.ndarray:
        flat_indices = passage_ids * num_bins + categories.astype(np.uint8)[words.codes]
        return np.bincount(flat_indices, minlength=num_passages * num_bins).reshape(
            num_passages, num_bins
        )

    feature_counts = [
        histogram(categories, num_bins)
        for categories, num_bins in _categorise_words(words)
    ]
    feature_counts += [
        np.bincount(passage_ids[idx], minlength=num_passages)
        for idx in _find_repeats(words, text_ids, passage_ids)
    ]
    frequencies = (
        np.column_stack(feature_counts).astype(np.float32)
        / np.maximum(passage_lengths, 1)[:, None]
    )
    length_decay = np.exp2(-words.counts / PASSAGE_WORDS).repeat(counts)
    features = np.column_stack(
        [np.sqrt(frequencies), passage_lengths / PASSAGE_WORDS, length_decay]
    )
    return Bags(counts, features.astype(np.float32))


def _categorise_words(words: TokenizedTexts) -> list[tuple[np.ndarray, int]]:
    """Return (category ids, category count) for the vocabulary by shape, ending, length and hash."""
    class_lookup = np.ones(256, dtype=np.uint8)
    ending_lookup = np.zeros(256, dtype=np.uint8)
    for bit, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_lookup[list(characters.encode())] = 1 << bit
    class_lookup[ord(_LINE_MARK)] = 0
    ending_lookup[list(_ENDINGS.encode())] = 1 + np.arange(len(_ENDINGS))

    byte_lengths = pc.binary_length(words.vocabulary).to_numpy()
    offsets = lengths_to_offsets(byte_lengths)
    vocab_bytes = np.frombuffer(
        words.vocabulary.buffers()[2] or b"", np.uint8, offsets[-1]
    )
    characters = pc.utf8_length(words.vocabulary).to_numpy()
    return [
        (np.bitwise_or.reduceat(class_lookup[vocab_bytes], offsets[:-1]), _SHAPES),
        (ending_lookup[vocab_bytes[offsets[1:] - 1]], len(_ENDINGS) + 1),
        (np.searchsorted(_LENGTH_BOUNDS, characters, "right"), len(_LENGTH_BOUNDS) + 1),
        (words.hashes() % _WORD_BUCKETS, _WORD_BUCKETS),
    ]


def _find_repeats(
    words: TokenizedTexts, text_ids: np.ndarray, passage_ids: np.ndarray
) -> list[np.ndarray]:
    """Locate repeats: consecutive words, unigrams and bigrams per passage, and 4-grams per text."""
    unigram_hashes = splitmix64(words.codes)
    bigram_hashes = splitmix64(unigram_hashes + 3 * np.roll(unigram_hashes, 1))
    fourgram_hashes = bigram_hashes + 5 * np.roll(bigram_hashes, 2)
    positions = concat_ranges(0, words.counts)
    return [
        np.flatnonzero(
            (unigram_hashes == np.roll(unigram_hashes, 1)) & (positions >= 1)
        ),
        _find_duplicate_positions(unigram_hashes + passage_ids, positions >= 0),
        _find_duplicate_positions(bigram_hashes + passage_ids, positions >= 1),
        _find_duplicate_positions(fourgram_hashes + text_ids, positions >= 3),
    ]


def _find_duplicate_positions(keys: np.ndarray, is_complete: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(is_complete)
    return positions[pd.Series(keys[positions]).duplicated().to_numpy()]
