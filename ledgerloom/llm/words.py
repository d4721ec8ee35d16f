"""Vectorized word tokenization that avoids creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

# Bytes of text that a task processes at a time. Intermediate arrays use about 20x as much memory.
CHUNK_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `counts` per text, and flat `codes` indexing the `vocabulary`."""

    counts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def spellings(self) -> np.ndarray:
        """Return the UTF-8 bytes of each vocabulary entry."""
        return self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry that is stable across tasks."""
        return pd.util.hash_array(self.spellings(), categorize=False).view(np.int64)

    def substitute(
        self, lengths: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each vocabulary entry to a list. Return per-text counts and flattened values."""
        expansion_lengths = lengths[self.codes]
        counts = np.diff(
            lengths_to_offsets(expansion_lengths)[lengths_to_offsets(self.counts)]
        )
        return (
            counts,
            values[
                concat_ranges(
                    lengths_to_offsets(lengths)[self.codes], expansion_lengths
                )
            ],
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    encoded = words.filter(is_word).dictionary_encode()
    return TokenizedTexts(counts, encoded.indices.to_numpy(), encoded.dictionary)


def compute_shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text shingle counts and flat hashes. A non-empty text has at least one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.append(
        words.hashes()[words.codes], np.zeros(shingle_size, dtype=np.int64)
    )
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
    text_lengths = words.counts.repeat(counts)
    shingle_hashes = np.zeros(len(starts), dtype=np.int64)
    for offset in range(shingle_size):
        shingle_hashes = splitmix64(
            shingle_hashes + word_hashes[starts + offset] * (offset < text_lengths)
        )
    return counts, shingle_hashes


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def extract_word_ranges(text: Column | str, starts: Column, stops: Column) -> Column:
    """Return the text of each word range [start, stop), keeping the whitespace after each word."""

    def slice_ranges(words: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: array_join(F.slice(words, start + 1, stop - start), ""),
        )

    # Bind the words to a lambda argument so the regex is evaluated once rather than per range.
    return F.transform(
        array(regexp_extract_all(text, lit(rf"{WORD_PATTERN}\s*"), 0)), slice_ranges
    )[0]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch to about `chunk_bytes` of `text` per batch. A single longer text is not split."""
    pending = []
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], chunk_bytes):
            pending.append(batch[row_slice])
            if 2 * sum(part["text"].nbytes for part in pending) >= chunk_bytes:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)
    pa.default_memory_pool().release_unused()


def map_text_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `transform` to each partition, rebatched by `iter_text_chunks`."""
    _limit_arrow_batch_size(df)
    return df.mapInArrow(
        lambda batches: transform(iter_text_chunks(batches, chunk_bytes)), schema
    )


def with_column_from_text(
    df: DataFrame, name: str, compute: Callable[[pa.Array], np.ndarray], data_type: str
) -> DataFrame:
    """Add a column by applying `compute` to the `text` column in size-bounded chunks."""

    def compute_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            compute(texts[row_slice])
            for row_slice in _slice_by_bytes(texts, CHUNK_BYTES // 2)
        ]
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate(results or [compute(texts)]))

    _limit_arrow_batch_size(df)
    return df.withColumn(
        name, arrow_udf(compute_in_chunks, data_type)(sanitize_text("text"))
    )


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Lower the 64 MB default batch size unless set by the user, as the JVM and Python copy it."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)
