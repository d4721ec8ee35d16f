"""Sequence packing by power-of-two decomposition, with no padding or cross-document sequences.

A document of 4096 + 512 + 2 tokens is split into sequences of exactly those lengths. Sequences of
equal length form a bucket, and each training batch takes a fixed number of tokens from one bucket.
See Pouransari et al., "Dataset Decomposition" (2024).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import lengths_to_offsets, parent_indices
from ledgerloom.llm.ordering import seeded_fraction, with_offsets
from ledgerloom.llm.tokenizing import TOKEN_TYPE, TextEncoder
from ledgerloom.llm.words import map_text_partitions, sanitize_text
from ledgerloom.sources.files import FileStore

_PIECE_COLUMNS = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# A sequence id stores its index within the bucket in this many low bits, and the bucket above.
_NUMBER_BITS = 48

# Bit widths of the index and bucket in a sharded sequence id. The shard occupies the high bits.
_NUMBER_BITS_IN_SHARD, _BUCKET_BITS = 28, 5


def decompose_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append `end_id` and split it into pieces of power-of-two length.

    Pieces of `max_length` come first, followed by one per set bit of the remaining length. Each
    piece has its `doc_id`, `start`, `length`, the document's `doc_tokens`, and its token `ids`
    encoded as little-endian uint32. No shuffle is required.

    Edge cases: a null or empty text produces one piece containing only the end id. Long texts are
    encoded in full. Every row counts as a document, even if it is a duplicate or has no id. An
    empty table produces no pieces. Columns listed in `carried` are passed through to every piece;
    other extra columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"the longest piece must be a power of two, not {max_length}")
    spark = documents.sparkSession
    # A worker deserializes a broadcast only once, so all its tasks share the word cache.
    encoder_broadcast = spark.sparkContext.broadcast(
        (FileStore(spark, tokenizer_path).read_text("."), {})
    )

    def decompose_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(*encoder_broadcast.value)
        for batch in batches:
            token_counts, token_ids = encoder.encode(batch["text"])
            ids_with_eos = np.insert(token_ids, np.cumsum(token_counts), end_id)
            yield _build_pieces(
                batch.drop_columns("text"), token_counts + 1, ids_with_eos, max_length
            )

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text"), *carried
    )
    schema = StructType([*StructType.fromDDL(_PIECE_COLUMNS), *texts.schema[2:]])
    return map_text_partitions(texts, decompose_partition, schema.toNullable())


def assign_length_buckets(
    pieces: DataFrame, batch_tokens: int = 1 << 19, seed: int = 0
) -> DataFrame:
    """Bucket pieces by length, one sequence per piece, in a seeded order within each bucket.

    Adds the `bucket` (log2 of the length), a unique `sequence_id`, the piece's `offset` in the
    sequence (always 0) and its `batch` in the bucket. Every batch except a bucket's last holds
    `batch_tokens` tokens. Existing columns with those names are overwritten, and the rest are
    preserved. `pieces` is read twice, so it should be materialized. No bucket is collected into a
    single task.
    """
    base_df = pieces.drop("sequence_id", "offset", "bucket", "batch")
    nested_df = base_df.select("doc_id", "start", "length", struct("*").alias("piece"))
    indexed = with_offsets(
        nested_df, ["length"], seeded_fraction(seed, "doc_id", "start"), ["piece"]
    )
    bucket = bit_count(col("length") - 1)
    return indexed.withColumnRenamed("offset", "number").select(
        "piece.*",
        (shiftleft(bucket.cast("long"), _NUMBER_BITS) + col("number")).alias(
            "sequence_id"
        ),
        lit(0).cast("long").alias("offset"),
        bucket.alias("bucket"),
        expr(f"number * length div {batch_tokens}").alias("batch"),
    )


def bucket_within_shards(
    pieces: DataFrame, batch_tokens: int = 1 << 19, seed: int = 0
) -> DataFrame:
    """Like `assign_length_buckets`, but with separate buckets and batches for each `shard`.

    Shards are numbered from 0 and must each fit in one task. `pieces` is read and shuffled only
    once, so it need not be materialized even if it includes the token ids.
    """
    base_df = pieces.drop("sequence_id", "offset", "bucket", "batch")
    bucket_window = Window.partitionBy("shard", "length").orderBy(
        xxhash64(lit(seed), struct("*"))
    )
    row_index = row_number().over(bucket_window) - 1
    bucket = bit_count(col("length") - 1)
    id_prefix = shiftleft(col("shard").cast("long"), _BUCKET_BITS) + bucket
    return base_df.select(
        "*",
        (shiftleft(id_prefix, _NUMBER_BITS_IN_SHARD) + row_index).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        bucket.alias("bucket"),
        floor(row_index * col("length") / batch_tokens).alias("batch"),
    )


def _build_pieces(
    documents: pa.RecordBatch,
    token_counts: np.ndarray,
    token_ids: np.ndarray,
    max_length: int,
) -> pa.RecordBatch:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = token_counts[:, None] // bucket_lengths
    piece_counts[:, 1:] &= 1
    lengths = np.repeat(
        np.tile(bucket_lengths, len(token_counts)), piece_counts.ravel()
    )
    doc_indexes = parent_indices(piece_counts.sum(axis=1))
    offsets = lengths_to_offsets(lengths)
    buffers = [
        None,
        pa.py_buffer(offsets * TOKEN_TYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    doc_ids, *passthrough_columns = documents.take(doc_indexes).columns
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": offsets[:-1] - lengths_to_offsets(token_counts)[doc_indexes],
            "length": lengths,
            "doc_tokens": token_counts[doc_indexes],
            "ids": packed_ids.cast(pa.binary()),
            **dict(zip(documents.column_names[1:], passthrough_columns)),
        }
    )
