"""Exact substring deduplication: remove long passages that already occur in an earlier document.

A window is a sequence of consecutive words. It is a duplicate if a document with a smaller `doc_id`
contains exactly the same words. Windows are shuffled to buckets as super-k-mers (see
`super_kmers`), so each word is shuffled about three times instead of once per window containing it.
Each bucket sorts its windows. Hashes are only used for routing; equality is decided on the words.

Two measures limit bucket skew from common passages or phrases. First, each chunk of text
deduplicates its own windows before the shuffle and sends only the positions of the duplicates.
Second, a bucket that is still skewed is salted across tasks. Each sub-bucket is deduplicated on its
own, and its first occurrences go to another round with a longer minimiser, up to the whole window.

Words are runs of characters other than ASCII whitespace, and are compared without normalisation.

Edge cases: text that is null, empty or shorter than a window is unchanged, and long text is
searched in full. Repetition within a single id is not removed, so duplicate rows are all kept and
edited identically. Rows with a null id are never edited and never count as an earlier occurrence.
Empty input returns no rows. Other columns are preserved, except that `n_words`, `n_removed` and
`removed_spans` are overwritten.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.arrays import splitmix64
from ledgerloom.llm.ordering import seeded_fraction
from ledgerloom.llm.super_kmers import (
    MESSAGE,
    PASSAGE,
    Windows,
    pack_messages,
    unpack_messages,
)
from ledgerloom.llm.words import (
    map_text_partitions,
    sanitize_text,
    word_count,
    extract_word_ranges,
)
from ledgerloom.operators.hot_groups import salted_left_join
from ledgerloom.session import materialize_as_table, get_shuffle_partitions

# The text hash distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "text_key"]

# Bucket sizes are estimated from a sample containing this many bytes per target-sized bucket.
_SAMPLED_BYTES_PER_BUCKET = 1 << 17
_SAMPLED_PIECE_BYTES = 1 << 14

_MAX_WINDOWS_PER_PASSAGE = 4096


@dataclass(frozen=True)
class WindowSettings:
    """Window and minimiser lengths in words, and the target bucket size in bytes of text.

    A bucket is split once it exceeds twice the target. A task needs about ten times its bucket's
    size in memory.
    """

    window_words: int = 50
    minimiser_words: int = 5
    bucket_bytes: int = 8 << 20

    def __post_init__(self):
        if not 1 <= self.minimiser_words <= self.window_words or self.bucket_bytes < 1:
            raise ValueError(
                "a minimiser must fit in a window, and all sizes be above 0"
            )


def find_repeated_spans(
    documents: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return the maximal word spans [`start`, `stop`) covered by duplicate windows.

    Each span is keyed by `doc_id` and `text_key`, the hash of the document's text.
    """
    valid_docs = documents.select(col("doc_id").cast("long"), "text").dropna()
    passages = valid_docs.withColumns({"text_key": xxhash64("text"), "start": lit(0)})
    min_len = settings.minimiser_words
    max_len = settings.window_words
    minimiser_lengths = [min_len, (min_len + max_len) // 2, max_len, max_len]
    span_dfs = []
    for seed, minimiser_words in enumerate(minimiser_lengths):
        dedup_round = _Turn.over(passages, settings, minimiser_words, seed)
        # The last round needs no salting: three salted rounds leave few copies of any window.
        skewed_buckets = (
            dedup_round.crowded_buckets(passages)
            if seed < len(minimiser_lengths) - 1
            else None
        )
        round_result = materialize_as_table(dedup_round.judge(passages, skewed_buckets))
        span_dfs.append(round_result.where(col("text").isNull()).drop("text"))
        passages = round_result.dropna(subset="text")
        if skewed_buckets is None:
            break
    return _merge_spans(reduce(DataFrame.union, span_dfs).distinct())


def remove_repeated_spans(
    documents: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Remove the words covered by duplicate windows, as detected on the original input.

    Adds `n_words` (the original word count), `n_removed` (the number of words removed) and
    `removed_spans`. Retained words keep their trailing whitespace, and text without duplicates is
    unchanged.
    """
    sorted_spans = array_sort(collect_list(struct("start", "stop"))).alias("spans")
    spans_by_doc = (
        find_repeated_spans(documents, settings)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sorted_spans)
    )
    keyed_rows = documents.drop("n_words", "n_removed", "removed_spans").select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_key"),
        struct("*").alias("row"),
    )
    starts = col("spans.start")
    stops = col("spans.stop")
    retained_segments = extract_word_ranges(
        "row.text",
        array_prepend(stops, 0),
        array_append(starts, col("n_words").cast("int")),
    )
    deduped_text = when(size("spans") > 0, array_join(retained_segments, "")).otherwise(
        col("row.text")
    )
    removed_count = aggregate(
        "spans", lit(0), lambda acc, span: acc + (span.stop - span.start)
    )
    return (
        keyed_rows.join(spans_by_doc, _DOCUMENT_KEY, "left")
        .withColumns(
            {"spans": coalesce("spans", array()), "n_words": word_count("row.text")}
        )
        .withColumn("row", col("row").withField("text", deduped_text))
        .select(
            "row.*",
            "n_words",
            removed_count.cast("long").alias("n_removed"),
            col("spans").alias("removed_spans"),
        )
    )


@dataclass(frozen=True)
class _Turn:
    """One deduplication round, which shuffles windows to buckets and finds duplicates in each."""

    window_words: int
    minimiser_words: int
    seed: int
    buckets: int
    bucket_bytes: int
    chunk_bytes: int

    @classmethod
    def over(
        cls,
        passages: DataFrame,
        settings: WindowSettings,
        minimiser_words: int,
        seed: int,
    ) -> "_Turn":
        """Create a round with enough buckets for the passages, and chunks of about one bucket."""
        window_words = settings.window_words
        bucket_bytes = settings.bucket_bytes
        # A minimiser persists for about half a window's n-grams, and each change resends a window.
        amplification = 1 + 2 * (window_words - 1) / (
            window_words - minimiser_words + 2
        )
        text_bytes = passages.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_partitions = get_shuffle_partitions(passages.sparkSession)
        num_buckets = num_partitions * max(
            1, math.ceil(amplification * text_bytes / bucket_bytes / num_partitions)
        )
        chunk_bytes = math.ceil(bucket_bytes / amplification)
        return cls(
            window_words, minimiser_words, seed, num_buckets, bucket_bytes, chunk_bytes
        )

    def crowded_buckets(self, passages: DataFrame) -> DataFrame | None:
        """Return each skewed `bucket` with the number of `parts` to split it into, or None.

        The estimate only affects load balancing, never which windows count as duplicates.
        """
        fraction = min(1.0, _SAMPLED_BYTES_PER_BUCKET / self.bucket_bytes)
        num_parts = ceil(F.sum("size") / fraction / self.bucket_bytes).alias("parts")
        sampled_messages = self._messages(
            _sample_text_chunks(passages, fraction, self.seed)
        )
        skewed_buckets = materialize_as_table(
            sampled_messages.groupBy("bucket").agg(num_parts).where("parts > 2")
        )
        return None if skewed_buckets.isEmpty() else skewed_buckets

    def judge(self, passages: DataFrame, skewed_buckets: DataFrame | None) -> DataFrame:
        """Return duplicate passages with null text, and unresolved passages with their text."""
        messages = self._messages(passages).withColumn(
            "draw", xxhash64("doc_id", "start")
        )
        if skewed_buckets is None:
            messages = messages.withColumn("parts", lit(None).cast("long"))
        else:
            messages = salted_left_join(messages, skewed_buckets, ["bucket"], ["draw"])
        salted = messages.withColumn("part", zeroifnull(pmod("draw", "parts")))
        num_partitions = get_shuffle_partitions(passages.sparkSession)
        partition_id = ((col("bucket") + col("part")) % num_partitions).cast("int")

        def find_duplicates(group: pa.Table) -> pa.Table:
            is_unsplit = not group["parts"][0].is_valid
            return self._settle(
                unpack_messages(group, skip_loners=is_unsplit), is_unsplit
            )

        partitioned = salted.withColumn("task", partition_id).repartitionById(
            num_partitions, "task"
        )
        return partitioned.groupBy("task", "bucket", "part").applyInArrow(
            find_duplicates, from_arrow_schema(PASSAGE)
        )

    def _messages(self, passages: DataFrame) -> DataFrame:
        def build_messages(
            chunks: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._send, chunks)

        # Sort so that a retried task produces the same chunks.
        sorted_passages = passages.sortWithinPartitions(*_DOCUMENT_KEY, "start")
        return map_text_partitions(
            sorted_passages,
            build_messages,
            from_arrow_schema(MESSAGE),
            self.chunk_bytes,
        )

    def _send(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        windows = Windows(chunk, self.window_words)
        is_duplicate = windows.repeats()
        minimisers = windows.minimisers(self.minimiser_words, self.seed)
        # Known duplicates pass through unchanged, so they can be routed to any bucket.
        routing_keys = np.where(is_duplicate, splitmix64(windows.doc_ids), minimisers)
        first_windows, counts = windows.runs(
            routing_keys, is_duplicate, windows.starts // _MAX_WINDOWS_PER_PASSAGE
        )
        passages = windows.passages(first_windows, counts, is_duplicate[first_windows])
        return pack_messages(passages, routing_keys[first_windows], self.buckets)

    def _settle(self, passages: pa.Table, is_unsplit: bool) -> pa.Table:
        windows = Windows(passages.drop_null(), self.window_words)
        is_duplicate = windows.repeats()
        first_windows, counts = windows.runs(is_duplicate)
        emit_mask = is_duplicate[first_windows] | (not is_unsplit)
        emitted = windows.passages(
            first_windows[emit_mask],
            counts[emit_mask],
            is_duplicate[first_windows[emit_mask]],
        )
        return pa.concat_tables([passages.filter(passages["text"].is_null()), emitted])


def _sample_text_chunks(passages: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample approximately `fraction` of all text, in small chunks.

    If whole texts were sampled, a long one would either be missed, hiding the skew it causes, or be
    weighted so heavily that every bucket looks skewed.
    """
    offsets = sequence(lit(0), octet_length("text"), lit(_SAMPLED_PIECE_BYTES))
    sampled_offsets = F.filter(
        offsets, lambda offset: seeded_fraction(seed, "serial", offset) < fraction
    )

    def slice_chunks(encoded: Column) -> Column:
        return transform(
            sampled_offsets,
            lambda offset: substr(encoded, offset + 1, lit(_SAMPLED_PIECE_BYTES)),
        )

    # Bind the text as a lambda argument so that it is encoded once rather than once per chunk.
    chunks = transform(array(col("text").cast("binary")), slice_chunks)[0]
    return (
        passages.withColumn("serial", monotonically_increasing_id())
        .select(*_DOCUMENT_KEY, "start", explode(chunks).alias("text"))
        .withColumn("text", sanitize_text(col("text").cast("string")))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", col("start") > prev_max_stop)
        .withColumn("stretch", count_if("is_apart").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "stretch")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("stretch")
    )
