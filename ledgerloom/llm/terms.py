"""Task-local term matching over batches of texts.

A term is either a word, such as `idiot`, or a stem that matches longer words by prefix, such as
`idiot*`. In this module, words are lowercased runs of letters and digits.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_starts,
    splitmix64,
)
from ledgerloom.llm.words import TokenizedTexts, split_words

STEM_LENGTHS = (7, 6, 5, 4, 3)
STEM_MARKER = "*"
NO_TERM = -1

# Number of context words on each side of a word.
CONTEXT_WORDS = 3


class TermMatches(NamedTuple):
    """Matches against `terms`, with one row per distinct (text, word) pair matched by word or stem.

    text: the index of each row's text.
    found: the indices in `terms` of the word and of its stems, longest first, with `NO_TERM` for
        forms that are not listed.
    places: the position of every occurrence of a matched word in the flattened words of all texts.
    """

    terms: Sequence[str]
    text: np.ndarray
    found: np.ndarray
    places: np.ndarray


def extract_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words with punctuation removed."""
    raw_words = split_words(texts)
    lowercased = pc.utf8_lower(raw_words.vocabulary)
    normalized = split_words(
        pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
    )
    return TokenizedTexts(
        *raw_words.substitute(normalized.counts, normalized.codes),
        normalized.vocabulary
    )


def find_terms(words: TokenizedTexts, terms: Sequence[str]) -> TermMatches:
    """Find all occurrences of `terms` in the tokenized texts."""
    term_array = pa.array(terms, pa.string())
    term_indices = np.stack(
        [
            pc.index_in(form, term_array).fill_null(NO_TERM)
            for form in _iter_word_forms(words.vocabulary)
        ]
    )
    positions = np.flatnonzero((term_indices != NO_TERM).any(axis=0)[words.codes])
    text_indices, word_codes = _distinct_pairs(
        _text_indices_at(words, positions), words.codes[positions]
    )
    return TermMatches(terms, text_indices, term_indices[:, word_codes].T, positions)


def hash_context_features(
    words: TokenizedTexts, positions: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the unigrams and bigrams around each position, each crossed with the centre word.

    Returns the distinct (text index, hash bucket) pairs, with buckets in [0, `num_buckets`).
    """
    text_indices = _text_indices_at(words, positions)
    offsets = lengths_to_offsets(words.counts)
    context_positions = positions[:, None] + np.arange(
        -CONTEXT_WORDS, CONTEXT_WORDS + 1
    )
    in_bounds = (offsets[text_indices, None] <= context_positions) & (
        context_positions < offsets[text_indices + 1, None]
    )
    codes, inverse = np.unique(
        words.codes.take(context_positions, mode="clip"), return_inverse=True
    )
    hashes = words._replace(vocabulary=words.vocabulary.take(codes)).hashes()[inverse]
    ngram_hashes = np.hstack([hashes, splitmix64(hashes[:, :-1]) + hashes[:, 1:]])
    is_valid = np.hstack(
        [
            in_bounds & (context_positions != positions[:, None]),
            in_bounds[:, :-1] & in_bounds[:, 1:],
        ]
    )
    match_indices, ngram_indices = np.nonzero(is_valid)
    buckets = (
        splitmix64(
            splitmix64(ngram_hashes[match_indices, ngram_indices])
            + hashes[match_indices, CONTEXT_WORDS]
        )
        % num_buckets
    )
    return _distinct_pairs(text_indices[match_indices], buckets)


def aggregate_term_stats(
    words: TokenizedTexts, values: np.ndarray, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each `term` with its document frequency (`texts`), `uses` and sum of values (`total`).

    A text contributes one use per distinct word matching the term, and each use adds the text's
    value to `total`. All three sums are weighted by the text's weight.
    """

    def sum_by_term(term_codes: np.ndarray, addends: np.ndarray) -> np.ndarray:
        return np.bincount(term_codes, addends).astype(np.float64)

    text_indices, word_codes = _distinct_pairs(
        parent_indices(words.counts), words.codes
    )
    pair_weights = weights[text_indices]
    weighted_values = (weights * values)[text_indices]
    for form in _iter_word_forms(words.vocabulary):
        encoded = form.dictionary_encode("encode")
        term_codes = encoded.indices.to_numpy()[word_codes]
        posting_texts, posting_terms = _distinct_pairs(text_indices, term_codes)
        stats = {
            "term": encoded.dictionary,
            "texts": sum_by_term(posting_terms, weights[posting_texts]),
            "uses": sum_by_term(term_codes, pair_weights),
            "total": sum_by_term(term_codes, weighted_values),
        }
        yield pa.record_batch(stats).drop_null()


def _text_indices_at(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(lengths_to_offsets(words.counts), positions, "right") - 1


def _iter_word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with null where a word is too short."""
    words = vocabulary.cast(pa.string())
    yield words
    word_lengths = pc.utf8_length(words)
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, stem_length)
        markers = pc.if_else(pc.greater(word_lengths, stem_length), STEM_MARKER, None)
        yield pc.binary_join_element_wise(stems, markers, "")


def _distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | codes)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
