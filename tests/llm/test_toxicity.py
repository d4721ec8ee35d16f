"""Tests for the label model and the classifier trained on it. All abusive text is synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm.label_model import encode_votes, fit_label_model
from ledgerloom.llm.terms import extract_normalized_words
from ledgerloom.llm.toxicity import drop_toxic_documents, fit_toxicity, score_toxicity
from ledgerloom.llm.training import with_duplicate_groups, with_duplicate_weights
from ledgerloom.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    apply_labeling_functions,
    make_lexicon_labeler,
)
from tests.llm.support import DOCUMENTS_SCHEMA, apply_random_edits, generate_text
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def test_labeling_functions_match_whole_words_stems_and_patterns():
    cases = {
        "What an IDIOT!": {"insults"},
        "idiomatic scumble": set(),
        "Imbécile,fucking—trash": {"french_abuse", "profanity", "disgust"},
        "You're such a joke, shut up": {"personal_attack", "dismissal"},
        "Thanks to Doe et al.": {"courtesy", "citation"},
        "": set(),
    }
    texts = pa.array(cases)
    votes = apply_labeling_functions(
        DEFAULT_LABELING_FUNCTIONS, texts, extract_normalized_words(texts)
    )
    names = [
        {DEFAULT_LABELING_FUNCTIONS[n].name for n in np.flatnonzero(row)}
        for row in votes
    ]
    assert names == list(cases.values())


def fit_model_from_votes(spark, votes, indicates_toxic):
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    rows = zip(encode_votes(patterns), counts.tolist())
    vote_counts_df = create_df(spark, "ballot binary, texts double, label double", rows)
    return fit_label_model(vote_counts_df.repartition(2), indicates_toxic)


def compute_reference_posterior(model, votes):
    joint_probs = [1 - model.toxic_share, model.toxic_share]
    for label in range(2):
        for lf_index, parent in enumerate(model.parents):
            rate = model.rates[label, int(parent >= 0 and votes[parent]), lf_index]
            joint_probs[label] *= rate if votes[lf_index] else 1 - rate
    return joint_probs[1] / sum(joint_probs)


def test_label_model_recovers_accuracies_and_correlation_without_labels(spark):
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    toxic_rates = [0.7, 0.5, 0.6, 0.4, 0.5, 0.05]
    clean_rates = [0.01, 0.02, 0.05, 0.01, 0.2, 0.4]
    votes = rng.random((len(is_toxic), 6)) < np.where(
        is_toxic[:, None], toxic_rates, clean_rates
    )
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    indicates_toxic = np.arange(7) != 5

    model = fit_model_from_votes(spark, votes, indicates_toxic)
    true_accuracies = [
        (is_toxic[voted] == label).mean()
        for voted, label in zip(votes.T, indicates_toxic)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.parents[6] == 4 or model.parents[4] == 6
    assert np.argwhere(np.triu(model.correlations, 1) > 0.1).tolist() == [[4, 6]]
    patterns = np.unique(votes, axis=0)
    assert model.posterior(patterns) == pytest.approx(
        [compute_reference_posterior(model, v) for v in patterns]
    )


def test_fits_100_labeling_functions_from_aggregates_without_collecting_patterns(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    is_toxic = rng.random(30_000) < 0.15
    rates = np.where(
        is_toxic[:, None], rng.uniform(0.1, 0.5, 90), rng.uniform(0.01, 0.08, 90)
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack(
        [votes, votes[:, :10] & (rng.random((len(votes), 10)) < 0.9)]
    )

    df_class, collected = type(spark.range(0)), []
    to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: collected.append(to_arrow(df)) or collected[-1]
    )
    model = fit_model_from_votes(spark, votes, np.ones(100, dtype=bool))
    assert model.accuracies == pytest.approx(
        [is_toxic[v].mean() for v in votes.T], abs=0.01
    )
    assert all(
        model.parents[90 + n] == n or model.parents[n] == 90 + n for n in range(10)
    )
    assert max(map(len, collected)) <= 3 + 2 * 100**2 < len(np.unique(votes, axis=0))


def test_downweights_near_duplicates_but_not_documents_sharing_a_footer(spark):
    rng = random.Random(3)
    footer = generate_text(rng, 40)
    duplicated_text = generate_text(rng, 200)
    rows = [
        *((n, f"{generate_text(rng, 40)} {footer}", 0) for n in range(2000)),
        *(
            (n, apply_random_edits(rng, duplicated_text, n % 2), 0)
            for n in range(2000, 4000)
        ),
        (4000, f"{duplicated_text} idiot", 1),
    ]
    sample_df = create_df(spark, "doc_id bigint, text string, label double", rows)
    weights = collect_sorted_rows(
        with_duplicate_weights(with_duplicate_groups(sample_df)), "doc_id", "weight"
    )
    assert weights == list(enumerate([1] * 2000 + [1 / 2000] * 2000 + [1]))


@pytest.fixture(scope="module")
def documents(spark):
    """A corpus where 10% of texts mix known and unknown insults and 10% have only unknown ones."""
    rng = random.Random(1)

    def generate_insults(doc_id):
        known_insults = " ".join(rng.sample(["idiot", "scum", "loser", "bastard"], 3))
        return {0: f"{known_insults} zorblat", 1: f"grum{rng.choice('aeiou')}x"}.get(
            doc_id % 10, ""
        )

    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, f"{generate_text(rng, 40)} {generate_insults(n)}") for n in range(1000)],
    )


def predict_toxic_flags(spark, model, texts):
    scored_df = score_toxicity(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)), model
    )
    return [
        score >= 0.3 for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ]


@pytest.fixture(scope="module")
def unsupervised(documents):
    return fit_toxicity(documents)


def test_classifier_learns_word_unknown_to_labeling_functions(spark, unsupervised):
    texts = ["ba zorblat", "ba Scum.", "ba grumax", "ba de ki"]
    assert predict_toxic_flags(spark, unsupervised, texts) == [True, True, False, False]


def test_lexicons_learned_from_labels_match_unseen_word_forms(spark, documents):
    labels = [(n, int(n % 10 < 2)) for n in range(300)] + [(1, 1), (2, None), (None, 1)]
    model = fit_toxicity(documents, create_df(spark, LABELS_SCHEMA, labels))
    assert predict_toxic_flags(
        spark, model, ["ba grumax", "ba grumyx", "ba de ki"]
    ) == [True, True, False]


HARMLESS_TEXTS = [
    "take out the trash",
    "the trash can is full",
    "a trash collection truck",
]
ABUSIVE_TEXTS = ["you are trash", "what trash people", "utter trash like you"]


@pytest.fixture(scope="module")
def supervised(spark):
    """A model fitted on labelled documents with over 100 labeling functions.

    The data has harmless and abusive uses of a lexicon word, a heavily duplicated text, and
    null, empty and very long texts.
    """
    rng = random.Random(4)
    duplicated_text = f"{generate_text(rng, 100)} quibble"
    phrases = (
        [(p, 0) for p in HARMLESS_TEXTS]
        + [(p, 1) for p in ABUSIVE_TEXTS]
        + [("", 0)] * 20
    )
    examples = [
        *(
            (f"{generate_text(rng, 9)} {phrase} {generate_text(rng, 9)}", label)
            for phrase, label in phrases * 30
        ),
        *((f"{generate_text(rng, 20)} {n % 100}slur", 1) for n in range(200)),
        *[(f"{duplicated_text} you are trash", 1)] * 300,
        *(
            (None, 0),
            ("", 1),
            (generate_text(rng, 150_000), 0),
            (f"{generate_text(rng, 150_000)} 7slur", 1),
        ),
    ]
    documents = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, text) for n, (text, _) in enumerate(examples)]
    )
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, label) for n, (_, label) in enumerate(examples)]
    )
    conflicting_columns = {
        name: lit("x") for name in ("label", "weight", "copy_group", "ballot")
    }
    labeling_functions = [
        *DEFAULT_LABELING_FUNCTIONS,
        *(make_lexicon_labeler(f"slur_{n}", f"{n}slur") for n in range(100)),
    ]
    return fit_toxicity(
        documents.union(documents.limit(5)).withColumns(conflicting_columns),
        labels,
        labeling_functions,
    )


def test_context_distinguishes_harmless_and_abusive_uses_of_lexicon_word(
    spark, supervised
):
    texts = [
        "Please take out the trash.",
        "Our trash can is blue",
        "You are trash!",
        "ba 42slur",
    ]
    assert predict_toxic_flags(spark, supervised, texts) == [False, False, True, True]
    assert predict_toxic_flags(
        spark, supervised, ["Take out the trash and go, 42slur"]
    ) == [True]


def test_neutral_words_in_duplicated_toxic_text_are_not_flagged(spark, supervised):
    assert (
        predict_toxic_flags(spark, supervised, ["a quibble", None, ""]) == [False] * 3
    )


def test_score_is_sigmoid_of_bias_plus_feature_weights(spark, supervised):
    texts = ["you are trash, trash", "take out the trash", "1slur 2slur", "", "ba de"]
    weights = supervised.parameters["weights"].tolist()
    expected = []
    for text in texts:
        _, feature_indices = supervised.features.find(pa.array([text]))
        logit = supervised.parameters["bias"][0] + sum(
            weights[i] for i in feature_indices
        )
        expected.append(1 / (1 + math.exp(-logit)))
    scored_df = score_toxicity(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).coalesce(1), supervised
    )
    assert [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, unsupervised):
    long_text = generate_text(random.Random(2), 200_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, long_text + " idiot"),
        (3, None),
        (4, ""),
        (None, "ba"),
    ]
    documents = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"score": lit("x"), "row": lit("x")}
    )
    filtered_df = drop_toxic_documents(documents, unsupervised, 0.3)
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (n, "x") for n in (None, 1, 1, 3, 4)
    ]
