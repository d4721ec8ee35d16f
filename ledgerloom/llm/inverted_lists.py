"""Build the inverted lists of a corpus's word shingles and find the lists each document is in.

Each shingle has an inverted list of the documents that contain it. Two optimizations keep the index
small enough to search. Single-document lists contribute to no overlap and are dropped. Shingles
that occur in the same documents, as in any shared passage, are merged into one list whose *weight*
is the shingle count. The overlap of two documents is then the total weight of their common lists.

Full lists are never materialized. Documents are read in chunks, and the documents of a chunk that
contain a shingle form its *local list* (the `holders` column). A chunk sends each distinct shingle
to a bucket once, with the local list's id and size. The bucket aggregates these into the global
list's length and id, and returns them. Shingles and lists are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    splitmix64,
    to_list_array,
)
from ledgerloom.llm.words import (
    CHUNK_BYTES,
    map_text_partitions,
    compute_shingle_hashes,
)
from ledgerloom.session import get_shuffle_partitions

# The default chunk size grows with the square root of the corpus size (64 MB at 100 TB), so that a
# message covers at least this much text and a shingle sent by every chunk fills only part of a bucket.
_MIN_MESSAGE_BYTES = 40

_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())

# A chunk's documents and the members of each local list. Attached to one of the chunk's messages.
_CHUNK_METADATA_TYPE = pa.struct(
    {"doc_ids": _LONGS, "sizes": _LONGS, "members": pa.list_(_LONGS)}
)

_ROUTING_FIELDS = {
    "chunk": pa.int64(),
    "roster": _CHUNK_METADATA_TYPE,
    "holders": _INTS,
}
_REQUEST_SCHEMA = pa.schema(
    {**_ROUTING_FIELDS, "bucket": pa.int32(), "shingles": _LONGS, "counts": _INTS}
)
_RESPONSE_SCHEMA = pa.schema(
    {**_ROUTING_FIELDS, "lists": _LONGS, "lengths": _LONGS, "weights": _INTS}
)
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "home": pa.int64(),
        "centrality": pa.float64(),
        "lists": _LONGS,
        "weights": _INTS,
        "largest_partners": _LONGS,
    }
)


def build_document_profiles(
    documents: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    chunk_bytes: int | None,
) -> DataFrame:
    """Return one row per document with its `n_shingles`.

    Documents that share enough shingles to have a possible match also get:

    lists, weights: the inverted lists that contain the document, from shortest to longest.
    largest_partners: for each list in its prefix, the maximum size of a match for which that is
        the first common list. Two similar documents always share a prefix list.
    fingerprint: equal for two documents if and only if their shingle sets are equal.
    home: a weighted MinHash. Two documents collide with probability close to their similarity.
    centrality: how common its shingles are. It is highest for the original among near-duplicates.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    chunk_bytes = chunk_bytes or max(
        CHUNK_BYTES, math.isqrt(text_bytes * _MIN_MESSAGE_BYTES)
    )
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    buckets = max(num_partitions, math.ceil(text_bytes / chunk_bytes))

    def generate_requests(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_chunk_id = TaskContext.get().partitionId() << 32
        for chunk_id, chunk in enumerate(chunks, first_chunk_id):
            yield _build_requests(chunk, chunk_id, shingle_words, buckets)

    def build_profiles(responses: pa.Table) -> pa.Table:
        return _profiles(responses, threshold)

    # Sort so that a retried task produces the same chunks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    requests = map_text_partitions(
        sorted_texts, generate_requests, from_arrow_schema(_REQUEST_SCHEMA), chunk_bytes
    )
    by_bucket = requests.repartitionById(num_partitions, "bucket").groupBy("bucket")
    responses = by_bucket.applyInArrow(
        _build_responses, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    return responses.groupBy("chunk").applyInArrow(
        build_profiles, from_arrow_schema(_PROFILE_SCHEMA)
    )


def _build_requests(
    chunk: pa.RecordBatch, chunk_id: int, shingle_words: int, buckets: int
) -> pa.RecordBatch:
    """Build one request for each bucket that the chunk's distinct shingles hash to."""
    counts, hashes = compute_shingle_hashes(chunk["text"], shingle_words)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_idx = parent_indices(counts)[order]
    distinct_idx = run_starts(hashes, doc_idx)
    hashes = hashes[distinct_idx]
    doc_idx = doc_idx[distinct_idx]

    starts = run_starts(hashes)
    shingles = hashes[starts]
    doc_counts = np.diff(starts, append=len(hashes))
    local_ids, local_hashes = pd.factorize(np.add.reduceat(splitmix64(doc_idx), starts))
    sample_idx = np.empty(len(local_hashes), dtype=np.int64)
    sample_idx[local_ids] = np.arange(len(local_ids))
    members = to_list_array(
        doc_counts[sample_idx],
        doc_idx[concat_ranges(starts[sample_idx], doc_counts[sample_idx])],
    )
    sizes = np.bincount(doc_idx, minlength=len(chunk))

    bucket_ids = (((shingles >> 32) + (1 << 31)) * buckets) >> 32
    metadata_bucket = splitmix64(np.array([chunk_id])) % buckets
    target_buckets = np.union1d(
        bucket_ids[run_starts(bucket_ids)], metadata_bucket
    ).astype(np.int32)
    lengths = np.diff(
        np.searchsorted(bucket_ids, target_buckets), append=len(bucket_ids)
    )
    metadata = pa.StructArray.from_arrays(
        [
            to_list_array([len(field)], field)
            for field in (chunk["doc_id"], sizes, members)
        ],
        type=_CHUNK_METADATA_TYPE,
    )
    requests = {
        "chunk": np.full(len(target_buckets), chunk_id),
        "roster": metadata.take(
            pa.array(
                np.zeros_like(target_buckets), mask=target_buckets != metadata_bucket
            )
        ),
        "holders": to_list_array(lengths, local_ids.astype(np.int32)),
        "bucket": target_buckets,
        "shingles": to_list_array(lengths, shingles),
        "counts": to_list_array(lengths, doc_counts.astype(np.int32)),
    }
    return pa.record_batch(requests, schema=_REQUEST_SCHEMA)


def _build_responses(questions: pa.Table) -> pa.Table:
    """Map the local lists in each of a bucket's requests to global lists of two or more documents."""
    request_sizes, shingles = from_list_array(questions["shingles"])
    local_ids, counts = (
        from_list_array(questions[name])[1] for name in ("holders", "counts")
    )
    request_idx, (shingle_idx, distinct_shingles) = parent_indices(
        request_sizes
    ), pd.factorize(shingles)
    lengths = np.bincount(shingle_idx, counts).astype(np.int64)

    shared_idx = np.flatnonzero(lengths[shingle_idx] > 1)
    request_idx = request_idx[shared_idx]
    shingle_idx = shingle_idx[shared_idx]
    local_ids = local_ids[shared_idx]
    list_ids = np.zeros(len(distinct_shingles), dtype=np.int64)
    np.add.at(
        list_ids,
        shingle_idx,
        splitmix64(splitmix64(questions["chunk"].to_numpy())[request_idx] + local_ids),
    )

    order = np.lexsort((list_ids[shingle_idx], request_idx))
    starts = run_starts(request_idx[order], list_ids[shingle_idx[order]])
    entry_idx = order[starts]
    response_sizes = np.bincount(request_idx[entry_idx], minlength=len(questions))
    responses = {
        "chunk": questions["chunk"],
        "roster": questions["roster"],
        "holders": to_list_array(response_sizes, local_ids[entry_idx]),
        "lists": to_list_array(response_sizes, list_ids[shingle_idx[entry_idx]]),
        "lengths": to_list_array(response_sizes, lengths[shingle_idx[entry_idx]]),
        "weights": to_list_array(
            response_sizes, np.diff(starts, append=len(order)).astype(np.int32)
        ),
    }
    has_payload = (response_sizes > 0) | questions["roster"].is_valid().to_numpy()
    return pa.table(responses, schema=_RESPONSE_SCHEMA).filter(has_payload)


def _profiles(responses: pa.Table, threshold: Fraction) -> pa.Table:
    """Expand the responses for a chunk's local lists into one profile per document."""
    (metadata,) = responses["roster"].drop_null()
    local_ids, list_ids, lengths, weights = (
        from_list_array(responses[name])[1]
        for name in ("holders", "lists", "lengths", "weights")
    )
    order = np.lexsort((list_ids, lengths))
    starts = run_starts(list_ids[order])
    weights = np.add.reduceat(weights[order].astype(np.int64), starts)
    local_ids, list_ids, lengths = (
        column[order[starts]] for column in (local_ids, list_ids, lengths)
    )

    doc_counts, members = from_list_array(metadata["members"].values)
    doc_idx = members[
        concat_ranges(lengths_to_offsets(doc_counts)[local_ids], doc_counts[local_ids])
    ]
    entries = parent_indices(doc_counts[local_ids])[np.argsort(doc_idx, kind="stable")]
    sizes = metadata["sizes"].as_py()
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(sizes)))

    rows, chunk_id = [], responses["chunk"][0].as_py()
    for position, (doc_id, size) in enumerate(zip(metadata["doc_ids"].as_py(), sizes)):
        list_idx = entries[offsets[position] : offsets[position + 1]]
        rows.append({"doc_id": doc_id, "n_shingles": size})
        num_shared = int(weights[list_idx].sum())
        if doc_id is not None and num_shared and num_shared >= threshold * size:
            fingerprint_key = (
                list_ids[list_idx]
                if num_shared == size
                else np.array([chunk_id, position])
            )
            rows[-1]["fingerprint"] = xxhash.xxh3_128_digest(fingerprint_key.tobytes())
            rows[-1] |= _build_search_columns(
                size,
                list_ids[list_idx],
                lengths[list_idx],
                weights[list_idx],
                threshold,
            )
    return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)


def _build_search_columns(
    size: int,
    list_ids: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    threshold: Fraction,
) -> dict:
    numerator, denominator = threshold.as_integer_ratio()
    max_overlaps = np.cumsum(weights[::-1])[::-1]
    prefix_overlaps = max_overlaps[max_overlaps * denominator >= size * numerator]
    # Weighted MinHash: each list has the smallest draw with probability proportional to its weight.
    draws = (
        -np.log(((splitmix64(list_ids) >> 11) + (1 << 52) + 0.5) / (1 << 53)) / weights
    )
    return {
        "home": list_ids[draws.argmin()],
        "centrality": weights @ np.log(lengths) / size,
        "lists": list_ids,
        "weights": weights.astype(np.int32),
        "largest_partners": prefix_overlaps * (numerator + denominator) // numerator
        - size,
    }
