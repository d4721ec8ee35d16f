"""A toxicity classifier trained with weak supervision.

1. Labeling functions (lexicons and patterns) vote on every document. If labelled documents are
   available, additional lexicons are mined from them to cover languages and slang that the default
   labeling functions miss.
2. A label model estimates the accuracies and correlations of the labeling functions from the
   frequency of each vote pattern in the whole corpus, and converts votes into a probability.
3. A logistic regression is trained on those probabilities using the words of a sample, and is the
   only model used for scoring. Through co-occurrence it learns terms that no labeling function
   covers. It also uses the unigrams and bigrams around each term to distinguish benign uses from
   abusive ones.

Every sampled text is used for training. Near-duplicates with the same label share a weight of 1.

Edge cases: every row is scored, including duplicates and rows with a null id, and identical texts
get identical scores. Null or empty text scores like any text without a significant term, and only
informs the class prior during training. Terms are matched at any position, regardless of text
length. Null labels are ignored and duplicate labels are averaged; without labels, only the default
labeling functions provide supervision. Empty input returns no rows. Other columns are preserved and
never read, except that `score` is overwritten.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from ledgerloom.llm.arrays import from_list_array, parent_indices, to_list_array
from ledgerloom.llm.label_model import LabelModel, encode_votes, fit_label_model
from ledgerloom.llm.terms import (
    NO_TERM,
    STEM_MARKER,
    hash_context_features,
    find_terms,
    extract_normalized_words,
    aggregate_term_stats,
)
from ledgerloom.llm.training import (
    Parameters,
    minimise_with_adam,
    sample_partly_labelled_documents,
    sigmoid,
    with_duplicate_groups,
    with_duplicate_weights,
)
from ledgerloom.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
    collect_lexicon_terms,
    compute_votes_from_hits,
)
from ledgerloom.llm.words import map_text_partitions, with_column_from_text
from ledgerloom.session import materialize_as_table

_CONTEXT_HASH_BUCKETS = 1 << 18

# A significant term needs this document frequency, and this fraction of its uses in toxic texts.
_MIN_TEXTS = 2
_MIN_TOXIC_SHARE = 0.8

# Total weight of the labelled texts in the label model, as a multiple of the corpus size. Without
# it, the model could fit abuse in a single language as the toxic class instead of all abuse.
_LABEL_WEIGHT = 20

# Context features get a stronger L2 penalty, so that they only explain what the terms cannot.
_PENALTY, _CONTEXT_PENALTY = 0.01, 1.0
_STEPS, _RATE = 600, 0.3


@dataclass(frozen=True)
class TextFeatures:
    """Classifier features: each word's most specific term, the votes, and the terms' contexts.

    Features are indexed in that order. `terms` includes the labeling functions' lexicon terms.
    """

    terms: tuple[str, ...]
    voters: tuple[LabelingFunction, ...]

    @property
    def first_context(self) -> int:
        """The index of the first context feature."""
        return len(self.terms) + len(self.voters)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature count of each text and the flattened feature indices."""
        words = extract_normalized_words(texts)
        matches = find_terms(words, self.terms)
        term_indices = matches.found[
            np.arange(len(matches.found)), (matches.found != NO_TERM).argmax(axis=1)
        ]
        vote_text_indices, lf_indices = np.nonzero(
            compute_votes_from_hits(self.voters, texts, matches)
        )
        context_text_indices, context_buckets = hash_context_features(
            words, matches.places, _CONTEXT_HASH_BUCKETS
        )
        text_indices = np.concatenate(
            [matches.text, vote_text_indices, context_text_indices]
        )
        feature_indices = np.concatenate(
            [
                term_indices,
                len(self.terms) + lf_indices,
                self.first_context + context_buckets,
            ]
        )
        return (
            np.bincount(text_indices, minlength=len(texts)),
            feature_indices[np.lexsort((feature_indices, text_indices))],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's features and parameters, and the label model used to train it."""

    features: TextFeatures
    parameters: Parameters
    label_model: LabelModel


class _TrainingExamples(NamedTuple):
    """Sparse training examples: feature counts, flattened feature indices, labels and weights."""

    counts: np.ndarray
    present: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    sample_size: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model from any number of labeling functions and optional labels.

    `labels` has the columns `doc_id` and `label` (1 for toxic). Votes are counted over all
    documents. Lexicons are mined from at most `sample_size` labelled documents. The classifier is
    fitted on those documents' labels and on the posteriors of at most `sample_size` others.
    """
    if labels is None:
        labels = documents.select("doc_id", lit(0).alias("label")).limit(0)
    sample = with_duplicate_groups(
        sample_partly_labelled_documents(documents, labels, sample_size, seed)
    )
    labelled = with_duplicate_weights(sample.dropna(subset="label"))
    all_lfs = (*labeling_functions, *_mine_lexicon_voters(labelled))
    label_model = _fit_label_model(documents, labelled, all_lfs)

    train_df = with_duplicate_weights(_with_posteriors(sample, all_lfs, label_model))
    significant_terms = _find_significant_terms(train_df)
    terms = collect_lexicon_terms(all_lfs).union(row.term for row in significant_terms)
    features = TextFeatures(tuple(sorted(terms)), all_lfs)
    examples = zip(
        _build_sample_examples(train_df, features),
        _build_term_examples(significant_terms, features, label_model),
        _build_voter_examples(labeling_functions, features, label_model),
    )
    parameters = _fit_classifier(
        _TrainingExamples(*map(np.concatenate, examples)), features
    )
    return ToxicityModel(features, parameters, label_model)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that `text` is toxic. Does not shuffle."""
    features = model.features
    parameters = model.parameters

    def score_texts(texts: pa.Array) -> np.ndarray:
        return _predict(parameters, *features.find(texts))

    return with_column_from_text(documents, "score", score_texts, "double")


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    scored = score_toxicity(documents.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _mine_lexicon_voters(labelled: DataFrame) -> list[LabelingFunction]:
    """Build lexicon labeling functions from the significant words and stems.

    A single match may be spurious, so some of the functions require several.
    """
    terms = tuple(row.term for row in _find_significant_terms(labelled))
    labeling_functions = [
        LabelingFunction(
            "mined_word",
            tuple(term for term in terms if not term.endswith(STEM_MARKER)),
        ),
        LabelingFunction("mined_term", terms),
        LabelingFunction("two_mined_terms", terms, min_words=2),
        LabelingFunction("three_mined_terms", terms, min_words=3),
    ]
    return [lf for lf in labeling_functions if lf.terms]


def _find_significant_terms(sample: DataFrame) -> list[Row]:
    """Return each `term` with a significantly high `toxic_share`, allowing for multiple testing."""

    def compute_term_stats(
        chunks: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            labels = chunk["label"].to_numpy()
            weights = chunk["weight"].to_numpy()
            yield from aggregate_term_stats(
                extract_normalized_words(chunk["text"]), labels, weights
            )

    sum_exprs = (
        F.round(F.sum(name), 6).alias(name) for name in ("texts", "uses", "total")
    )
    term_stats = materialize_as_table(
        map_text_partitions(
            sample,
            compute_term_stats,
            "term string, texts double, uses double, total double",
        )
        .groupBy("term")
        .agg(*sum_exprs)
        .filter(col("texts") >= _MIN_TEXTS)
    )
    # Weight the base rate by uses, so a few long toxic texts do not make all their words significant.
    num_terms, base_rate = term_stats.agg(
        count("*"), try_divide(F.sum("total"), F.sum("uses"))
    ).first()
    if not num_terms or not 0 < base_rate < _MIN_TOXIC_SHARE:
        return []
    toxic_share = col("total") / col("uses")
    log_likelihood_ratio = col("uses") * (
        _kl_divergence_term(toxic_share, base_rate)
        + _kl_divergence_term(1 - toxic_share, 1 - base_rate)
    )
    significant_terms = term_stats.filter(
        (toxic_share >= _MIN_TOXIC_SHARE)
        & (log_likelihood_ratio >= math.log(num_terms))
    )
    smoothed_share = (col("total") / (col("uses") + 1)).alias("toxic_share")
    return sorted(significant_terms.select("term", smoothed_share).collect())


def _kl_divergence_term(observed: Column, expected: float) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _fit_label_model(
    documents: DataFrame,
    labelled: DataFrame,
    labeling_functions: Sequence[LabelingFunction],
) -> LabelModel:
    def compute_vote_patterns(texts: pa.Array) -> np.ndarray:
        return encode_votes(
            apply_labeling_functions(
                labeling_functions, texts, extract_normalized_words(texts)
            )
        )

    unlabelled = documents.select("text", lit(None), lit(1.0))
    all_texts = labelled.select("text", "label", "weight").union(unlabelled)
    pattern_counts = materialize_as_table(
        with_column_from_text(all_texts, "ballot", compute_vote_patterns, "binary")
        .groupBy("ballot", "label")
        .agg(F.round(F.sum("weight"), 6).alias("texts"))
    )
    is_labelled = col("label").isNotNull()
    totals = dict(
        pattern_counts.groupBy(is_labelled).agg(F.round(F.sum("texts"))).collect()
    )
    labelled_weight = _LABEL_WEIGHT * totals.get(False, 0) / totals.get(True, 1)
    row_weight = when(is_labelled, labelled_weight).otherwise(1)
    weighted_counts = pattern_counts.withColumn("texts", row_weight * col("texts"))
    return fit_label_model(
        weighted_counts,
        np.array([lf.says_toxic for lf in labeling_functions], dtype=bool),
    )


def _with_posteriors(
    sample: DataFrame,
    labeling_functions: Sequence[LabelingFunction],
    label_model: LabelModel,
) -> DataFrame:
    """Fill null labels with the label model's posterior probability."""

    def compute_posteriors(texts: pa.Array) -> np.ndarray:
        return label_model.posterior(
            apply_labeling_functions(
                labeling_functions, texts, extract_normalized_words(texts)
            )
        )

    weakly_labelled = with_column_from_text(
        sample.filter("label IS NULL"), "posterior", compute_posteriors, "double"
    )
    posteriors = materialize_as_table(weakly_labelled.select("doc_id", "posterior"))
    joined = sample.join(broadcast(posteriors), "doc_id", "left")
    return joined.withColumn("label", coalesce("label", "posterior")).drop("posterior")


def _build_sample_examples(
    train_df: DataFrame, features: TextFeatures
) -> _TrainingExamples:
    def extract_features(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            feature_lists = to_list_array(*features.find(chunk["text"]))
            yield chunk.drop_columns("text").append_column("features", feature_lists)

    schema = (
        train_df.drop("text")
        .withColumn("features", array().cast("array<bigint>"))
        .schema
    )
    table = (
        map_text_partitions(train_df, extract_features, schema.toNullable())
        .toArrow()
        .sort_by("doc_id")
    )
    labels_and_weights = (table[name].to_numpy() for name in ("label", "weight"))
    return _TrainingExamples(*from_list_array(table["features"]), *labels_and_weights)


def _build_term_examples(
    significant_terms: Sequence[Row], features: TextFeatures, label_model: LabelModel
) -> _TrainingExamples:
    """Build a synthetic single-word example for each term.

    Abusive terms co-occur in the sample, so each would otherwise learn only part of its weight.
    """
    texts = pa.array(
        [row.term.replace(STEM_MARKER, "0") for row in significant_terms], pa.string()
    )
    votes = apply_labeling_functions(
        features.voters, texts, extract_normalized_words(texts)
    )
    toxic_shares = [row.toxic_share for row in significant_terms]
    labels = np.where(votes.any(axis=1), label_model.posterior(votes), toxic_shares)
    return _TrainingExamples(*features.find(texts), labels, np.ones(len(labels)))


def _build_voter_examples(
    labeling_functions: Sequence[LabelingFunction],
    features: TextFeatures,
    label_model: LabelModel,
) -> _TrainingExamples:
    """Build a single-vote example per labeling function, plus a non-toxic example with no votes.

    The sample may contain no text on which a given function votes alone.
    """
    labels = label_model.accuracies[: len(labeling_functions)] * [
        lf.says_toxic for lf in labeling_functions
    ]
    feature_indices = len(features.terms) + np.arange(len(labeling_functions))
    counts = np.append(np.ones_like(feature_indices), 0)
    return _TrainingExamples(
        counts, feature_indices, np.append(labels, 0), np.ones(len(counts))
    )


def _fit_classifier(examples: _TrainingExamples, features: TextFeatures) -> Parameters:
    counts, labels = examples.counts, examples.labels
    active_features, feature_indices = np.unique(examples.present, return_inverse=True)
    l2_penalty = np.where(
        active_features < features.first_context, _PENALTY, _CONTEXT_PENALTY
    )

    def compute_gradients(params: Parameters) -> Parameters:
        errors = examples.weights * (_predict(params, counts, feature_indices) - labels)
        loss_gradient = np.bincount(
            feature_indices, errors.repeat(counts), len(active_features)
        )
        return {
            "weights": loss_gradient + l2_penalty * params["weights"],
            "bias": errors.sum(keepdims=True),
        }

    initial_params = {"weights": np.zeros(len(active_features)), "bias": np.zeros(1)}
    fitted_params = minimise_with_adam(initial_params, compute_gradients, _STEPS, _RATE)
    weights = np.zeros(features.first_context + _CONTEXT_HASH_BUCKETS, dtype=np.float32)
    weights[active_features] = fitted_params["weights"]
    return {"weights": weights, "bias": fitted_params["bias"]}


def _predict(
    parameters: Parameters, counts: np.ndarray, feature_indices: np.ndarray
) -> np.ndarray:
    weight_sums = np.bincount(
        parent_indices(counts), parameters["weights"][feature_indices], len(counts)
    )
    return sigmoid(weight_sums + parameters["bias"])
