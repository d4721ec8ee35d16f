"""Test that documents split into power-of-two chunks holding exactly the tokenizer's ids."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from tokenizers import Tokenizer

from ledgerloom.llm import tokenizing
from ledgerloom.llm.packing import (
    assign_length_buckets,
    bucket_within_shards,
    decompose_documents,
)
from ledgerloom.session import materialize_as_table
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import create_df, collect_sorted_rows

WORDWISE = "word_bpe_49k.json"
BYTEWISE = "byte_bpe_50k.json"


def load(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", [WORDWISE, BYTEWISE])
def test_encoder_matches_tokenizer_on_edge_case_texts(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    fragments = [
        *" \t\n\x0b\x0c\r\x00\x1c\x85 ́Σİß漢😀'sA1.",
        "<|endoftext|>",
        "word",
        "'ll",
    ]
    rng = random.Random(0)
    tokenizer = load(name)
    word_cache = {}
    encoder = tokenizing.TextEncoder(tokenizer.to_str(), word_cache)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        counts, ids = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected
    assert len(word_cache) == (50 if name == WORDWISE else 0)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    regular_rows = [(n, generate_text(rng, rng.randrange(200))) for n in range(10, 60)]
    return [
        *regular_rows,
        (1, None),
        (2, ""),
        (3, generate_text(rng, 30_000)),
        (4, "a " * 63),
        (None, "no id"),
    ]


@pytest.fixture(scope="module")
def pieces(spark, rows):
    documents = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"length": lit(0), "ids": lit(0)}
    )
    path = tokenizing.resolve_tokenizer_path(WORDWISE)
    return materialize_as_table(
        decompose_documents(documents, path, end_id=2, max_length=64)
    )


def test_chunks_follow_binary_decomposition_of_token_count(rows, pieces):
    tokenizer = load(WORDWISE)
    actual = collect_sorted_rows(pieces)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        lengths = [64] * (len(ids) // 64) + [
            n for n in (32, 16, 8, 4, 2, 1) if len(ids) & n
        ]
        assert [chunk for chunk in actual if chunk[0] == doc_id] == [
            (
                doc_id,
                start,
                n,
                len(ids),
                np.array(ids[start : start + n], "<u4").tobytes(),
            )
            for start, n in zip(np.cumsum([0, *lengths]), lengths)
        ]


def test_duplicate_chunks_get_unique_sequence_ids_in_full_equal_length_batches(pieces):
    duplicated_df = pieces.union(pieces).withColumns(
        {"offset": lit(9), "piece": lit("x")}
    )
    sequences = assign_length_buckets(duplicated_df, batch_tokens=128).collect()
    assert (
        len({row.sequence_id for row in sequences})
        == len(sequences)
        == duplicated_df.count()
    )
    assert all((row.offset, row.length) == (0, 1 << row.bucket) for row in sequences)
    token_counts = Counter()
    for row in sequences:
        token_counts[row.bucket, row.batch] += row.length
    assert {
        n
        for (bucket, batch), n in token_counts.items()
        if (bucket, batch + 1) in token_counts
    } == {128}


def test_batches_are_filled_within_each_shard(pieces):
    sharded_df = pieces.union(pieces).withColumn(
        "shard", pmod(F.hash("doc_id"), lit(3))
    )
    sequences = bucket_within_shards(sharded_df, batch_tokens=128).collect()
    assert (
        len({row.sequence_id for row in sequences})
        == len(sequences)
        == sharded_df.count()
    )
    token_counts = Counter()
    for row in sorted(sequences, key=lambda row: row.sequence_id):
        token_counts[row.shard, row.bucket, row.batch] += row.length
    assert list(token_counts) == sorted(token_counts)
    assert {
        n
        for (*group, batch), n in token_counts.items()
        if (*group, batch + 1) in token_counts
    } == {128}


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(
            create_df(spark, DOCUMENTS_SCHEMA, []), "unused", end_id=2, max_length=100
        )
