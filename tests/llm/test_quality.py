"""Test the quality classifier's gradients, accuracy and attention weights."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm import attention, quality
from ledgerloom.llm.passages import PASSAGE_WORDS, Bags, extract_passage_features
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_text_with_junk(rng, num_passages, junk_index):
    """Generate synthetic text, corrupting the passage at `junk_index` unless it is None."""
    passages = [generate_text(rng, PASSAGE_WORDS) for _ in range(num_passages)]
    if junk_index is not None:
        passages[junk_index] = passages[junk_index].upper().replace(" ", "$$ ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 12) for _ in range(300)]
    junk_indices = [
        None if n % 3 else rng.randrange(size) for n, size in enumerate(sizes)
    ]
    texts = [
        generate_text_with_junk(rng, size, junk_index)
        for size, junk_index in zip(sizes, junk_indices)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    documents = create_df(
        spark, DOCUMENTS_SCHEMA, [*enumerate(texts), (1, texts[1]), (None, None)]
    )
    return quality.fit_quality(
        documents, create_df(spark, LABELS_SCHEMA, labels), steps=500
    )


def test_driver_holds_one_copy_of_sample_features(spark, monkeypatch):
    def measure_memory(bags, labels, *_):
        return (
            bags,
            labels,
            tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes(),
        )

    word_count_expr = f"int({PASSAGE_WORDS} * (20 + id % 2))"
    df = spark.range(2000).selectExpr(
        "id doc_id", "id % 2 label", f"repeat('a ', {word_count_expr}) text"
    )
    monkeypatch.setattr(quality, "train_network", measure_memory)
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        bags, labels, used_bytes = quality.fit_quality(
            df.drop("label"), df.drop("text")
        )
    finally:
        tracemalloc.stop()
    assert len(labels) == 2000 and np.array_equal(bags.counts, 20 + labels)
    assert used_bytes - baseline_bytes < 2 * bags.features.nbytes


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(np.array([3, 1, 4]), rng.normal(size=(8, 5)))
    labels = np.array([1.0, 0.0, 0.5])
    initial_network = attention.init_network(5, rng)
    network = {
        name: rng.normal(size=value.shape) / 2
        for name, value in initial_network.items()
    }

    def compute_loss(name, delta):
        scores = attention.forward(network | {name: network[name] + delta}, bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in attention.compute_gradients(network, bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_scores_match_pure_python_reference(spark, network):
    weights = {name: value.T.tolist() for name, value in network.items()}

    def dot(left, right):
        return sum(a * b for a, b in zip(left, right, strict=True))

    def sigmoid(value):
        return 1 / (1 + math.exp(-value))

    def encode(passage):
        units = zip(weights["encoder"], weights["encoder_bias"])
        return [math.tanh(dot(passage, unit) + bias) for unit, bias in units]

    def compute_attention_logit(hidden):
        units = zip(weights["content"], weights["gate"])
        gated = [math.tanh(dot(hidden, a)) * sigmoid(dot(hidden, b)) for a, b in units]
        return dot(gated, weights["attention"])

    def compute_reference_score(text):
        encoded = list(
            map(encode, extract_passage_features(pa.array([text])).features.tolist())
        )
        exp_logits = [math.exp(compute_attention_logit(hidden)) for hidden in encoded]
        pooled = [dot(exp_logits, column) / sum(exp_logits) for column in zip(*encoded)]
        return sigmoid(dot(pooled, weights["output"]) + network["output_bias"].item())

    rng = random.Random(3)
    texts = [
        "",
        *(
            generate_text_with_junk(rng, n, junk_index)
            for n in (1, 2, 9)
            for junk_index in (0, None)
        ),
    ]
    scored_df = quality.score_quality(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).coalesce(1), network
    )
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(list(map(compute_reference_score, texts)), abs=1e-6)


def test_trains_on_null_empty_and_long_texts(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        *(generate_text(rng, 100) for _ in range(10)),
        generate_text(rng, 50_000),
    ]
    documents = create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, int(bool(text))) for n, text in enumerate(texts)]
    )
    network = quality.fit_quality(documents, labels, steps=100)
    filtered_df = quality.filter_by_quality(documents, network, 0.7)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(2, len(texts))
    ]


def test_attention_locates_junk_passage_without_passage_labels(network):
    rng = random.Random(1)
    texts = [
        generate_text_with_junk(rng, 20, junk_index) for junk_index in (0, 7, 19, None)
    ]
    result = attention.forward(network, extract_passage_features(pa.array(texts)))
    assert result.attention.reshape(4, 20).argmax(axis=1)[:3].tolist() == [0, 7, 19]
    assert (result.scores > 0.7).tolist() == [False, False, False, True]


def test_scores_and_filters_edge_case_rows_preserving_columns(spark, network):
    rng = random.Random(2)
    clean_text = generate_text_with_junk(rng, 2000, None)
    junk_text = generate_text_with_junk(rng, 1, 0)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, junk_text),
        (3, None),
        (4, ""),
    ]
    documents = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"score": lit("x"), "row": lit("x")}
    )
    scored_df = quality.score_quality(documents, network)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert 1 >= scores[0] == scores[1] == scores[2] > 0.7 > scores[3] >= 0
    assert 0 <= scores[4] == scores[5] <= 1
    filtered_df = quality.filter_by_quality(
        documents.filter("length(text) > 0"), network, 0.7
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (None, "x"),
        (1, "x"),
        (1, "x"),
    ]


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    monkeypatch.setattr(quality, "train_network", lambda bags, *_: bags.counts.tolist())
    documents = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, "word " * 3 * PASSAGE_WORDS) for n in range(50)]
    )
    labels = create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(50)])
    assert quality.fit_quality(documents, labels, sample_documents=7) == [3] * 7
    assert quality.fit_quality(documents, labels, sample_passages=13) == [3] * 4


def test_score_defaults_to_half_without_labels(spark):
    documents = create_df(spark, DOCUMENTS_SCHEMA, [(1, "some text")])
    untrained = quality.fit_quality(documents, create_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        quality.score_quality(documents, untrained), "score"
    ) == [(0.5,)]
