"""Test source mixing: word targets, Sainte-Laguë quotas and the sampled word spans."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerloom.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    build_mixed_documents,
    summarise_word_usage,
)
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import create_df, collect_sorted_rows

SOURCE_SIZES = {"Z": 300, "a": 4000, "é": 2500, None: 1200}
BLOCK_WORDS, SHARD_BLOCKS = 64, 20


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    sources = [name for name, size in SOURCE_SIZES.items() for _ in range(size // 50)]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, generate_text(rng, 50), "en", s) for n, s in enumerate(sources)],
    )


def run_source_mixing(documents, seed=0):
    weights = assign_cyclic_weights(documents, (5, 2, 1))
    return mix_sources(documents, weights, 1.0, 2, BLOCK_WORDS, SHARD_BLOCKS, seed)


@pytest.fixture(scope="module")
def mixture(documents):
    return run_source_mixing(documents)


def test_capped_source_shortfall_is_redistributed_by_weight(mixture):
    assert collect_sorted_rows(mixture.targets, "source", "weight", "target") == [
        (None, 5, 2400.0),
        ("Z", 5, 600.0),
        ("a", 2, pytest.approx(10_000 / 3)),
        ("é", 1, pytest.approx(5000 / 3)),
    ]


def test_quotas_match_sequential_block_allocation(mixture):
    targets = dict(collect_sorted_rows(mixture.targets, "source", "target"))
    allocated, expected = Counter(), Counter()
    while below_target := [
        name
        for name in SOURCE_SIZES
        if allocated[name] * BLOCK_WORDS < round(targets[name])
    ]:
        next_source = max(
            below_target, key=lambda name: targets[name] / (2 * allocated[name] + 1)
        )
        expected[allocated.total() // SHARD_BLOCKS, next_source] += 1
        allocated[next_source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mixture.quotas.collect()
    } == expected


def test_spans_match_quotas_and_word_targets_exactly(mixture):
    span_totals_df = mixture.spans.groupBy("shard", "source").agg(F.sum("length"))
    assert collect_sorted_rows(span_totals_df) == collect_sorted_rows(
        mixture.quotas, "shard", "source", "words"
    )
    usage_df = (
        summarise_word_usage(mixture)
        .groupBy("source")
        .agg(F.sum("taken"), F.max("taken"))
    )
    assert collect_sorted_rows(usage_df) == [
        (None, 2400, 100),
        ("Z", 600, 100),
        ("a", 3333, 50),
        ("é", 1667, 50),
    ]


@pytest.mark.parametrize("is_one_text", [False, True])
def test_mixed_texts_are_maximal_contiguous_spans_within_a_shard(
    documents, mixture, is_one_text
):
    if is_one_text:
        documents = documents.limit(1).withColumn(
            "text", lit(generate_text(random.Random(1), 3000))
        )
        mixture = run_source_mixing(documents)
    texts = dict(collect_sorted_rows(documents, "doc_id", "text"))
    sampled_positions = set()
    spans = collect_sorted_rows(
        mixture.spans, "doc_id", "shard", "epoch", "start", "length"
    )
    for *key, start, length in spans:
        sampled_positions.update(
            (*key, position) for position in range(start, start + length)
        )

    mixed_df = build_mixed_documents(documents, mixture)
    actual_positions = []
    assert mixed_df.columns == [*documents.columns, "shard", "epoch", "word_start"]
    for row in mixed_df.collect():
        key, words, full_text = (
            (row.doc_id, row.shard, row.epoch),
            row.text.split(),
            texts[row.doc_id],
        )
        stop = row.word_start + len(words)
        assert words == full_text.split()[row.word_start : stop]
        assert (*key, row.word_start - 1) not in sampled_positions and (
            *key,
            stop,
        ) not in sampled_positions
        assert row.n_chars == (None if row.text == full_text else len(row.text))
        actual_positions += [
            (*key, position) for position in range(row.word_start, stop)
        ]
    assert sorted(actual_positions) == sorted(sampled_positions)


def test_mixture_depends_on_seed_but_not_partitioning(documents, mixture, configure):
    baseline = collect_sorted_rows(summarise_word_usage(mixture), "doc_id", "taken")
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_rows(
            summarise_word_usage(run_source_mixing(documents.repartition(5))),
            "doc_id",
            "taken",
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            summarise_word_usage(run_source_mixing(documents, seed=1)),
            "doc_id",
            "taken",
        )
        != baseline
    )


def test_handles_edge_case_rows_unweighted_sources_and_budget_above_caps(spark):
    rows = [
        (1, " one\ttwo\x0bthree too ", None, "a"),
        (1, " one\ttwo\x0bthree too ", None, "a"),
        (None, "word " * 9000, None, "a"),
        (2, None, None, "a"),
        (3, "", None, "empty"),
        (4, "not wanted", None, "unlisted"),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("size", "weight", "row", "epoch", "content")
    }
    documents = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        conflicting_columns
    )
    weights = create_df(
        spark, "source string, weight double", [("a", 1), ("a", 3), ("empty", 9)]
    )
    mixture = mix_sources(documents, weights, budget_ratio=5)
    assert collect_sorted_rows(
        summarise_word_usage(mixture), "doc_id", "size", "taken"
    ) == [
        (None, 9000, 18_000),
        (1, 3, 6),
        (1, 3, 6),
        (2, 0, 0),
        (3, 0, 0),
        (4, 2, 0),
    ]
    mixed_rows = collect_sorted_rows(
        build_mixed_documents(documents, mixture), "doc_id", "text", "size"
    )
    assert Counter(mixed_rows) == {(1, rows[0][1], "x"): 4, (None, rows[2][1], "x"): 2}
