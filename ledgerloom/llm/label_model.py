"""A generative model of how labeling functions (LFs) vote on toxic and clean texts, fitted by EM.

Given the class, each LF's probability of voting depends on at most one other LF. The dependencies
form a forest of the strongest correlations (Chow and Liu, 1968), which is learned along with the
probabilities. Correlated LFs are therefore not counted as independent evidence.

The sufficient statistics are the per-class co-occurrence counts of each pair of LFs. The E-step
runs on the cluster and only those counts are collected to the driver, regardless of the number of
LFs or of distinct vote patterns.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.training import sigmoid
from ledgerloom.session import materialize_as_table

# Prior vote rates of an LF on texts of its own class and of the other class, weighted by a
# pseudo-count of a few texts.
_PRIOR_RATES = (0.2, 0.002)
_PRIOR_TEXTS = 2.0
_PRIOR_TOXIC_SHARE = 0.1

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 50_000

# Fractional counts are rounded to multiples of this, so that their sums are exact in any order.
_QUANTISATION_STEP = 2.0**-20

_VOTES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    toxic_share: the prior probability that a text is toxic.
    parents: the LF that each LF depends on, or -1.
    rates: the probability of voting, by class (clean, toxic), parent's vote (no, yes) and LF.
    accuracies: the probability that each LF is correct when it votes.
    correlations: pairwise correlations between LFs, conditional on the class.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic, for each row of votes."""
        log_clean, log_toxic = self.log_likelihoods(votes)
        return sigmoid(log_toxic - log_clean)

    def log_likelihoods(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each class and each row of votes."""
        rate = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(votes.shape[1])
        ]
        log_prior = np.log([[1 - self.toxic_share], [self.toxic_share]])
        return log_prior + np.log(np.where(votes, rate, 1 - rate)).sum(axis=2)


class _SufficientStats(NamedTuple):
    """Per-class text counts (`sizes`) and pairwise LF co-occurrence counts (`together`)."""

    log_likelihood: float
    sizes: np.ndarray
    together: np.ndarray


def encode_votes(votes: np.ndarray) -> np.ndarray:
    """Bit-pack each row of votes into bytes."""
    return np.array([row.tobytes() for row in np.packbits(votes, axis=1)], dtype=object)


def fit_label_model(patterns: DataFrame, is_toxic_lf: np.ndarray) -> LabelModel:
    """Fit the model to vote patterns, each a `ballot` from `encode_votes` with a count of `texts`.

    `label` is null where the class is unknown, which may be every row. EM is initialized from the
    majority vote and stops when the likelihood no longer increases.
    """
    materialized = materialize_as_table(patterns.select("ballot", "label", "texts"))
    stats = _e_step(materialized, None, is_toxic_lf)._replace(log_likelihood=-np.inf)
    for _ in range(_MAX_ITERATIONS):
        model = _m_step(stats, is_toxic_lf)
        prev_log_likelihood = stats.log_likelihood
        stats = _e_step(materialized, model, is_toxic_lf)
        if stats.log_likelihood - prev_log_likelihood <= _TOLERANCE * stats.sizes.sum():
            return model
    raise RuntimeError(
        f"the label model did not settle in {_MAX_ITERATIONS} iterations"
    )


def _e_step(
    patterns: DataFrame, model: LabelModel | None, is_toxic_lf: np.ndarray
) -> _SufficientStats:
    """Compute the expected sufficient statistics under `model`, or by majority vote if it is None."""
    num_lfs = len(is_toxic_lf)
    num_stats = 3 + 2 * num_lfs**2
    step = 1 + _VOTES_PER_STEP // (num_lfs + 1)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        )
        totals = sum(
            (_compute_flat_stats(chunk, model, is_toxic_lf) for chunk in chunks),
            np.zeros(num_stats),
        )
        yield pa.record_batch(
            {"position": np.flatnonzero(totals), "value": totals[totals != 0]}
        )

    partial_sums = patterns.mapInArrow(
        aggregate_partition, "position bigint, value double"
    )
    positions, values = partial_sums.groupBy("position").sum("value").toArrow().columns
    flat_stats = np.zeros(num_stats)
    flat_stats[positions.to_numpy()] = values.to_numpy()
    return _SufficientStats(
        flat_stats[0], flat_stats[1:3], flat_stats[3:].reshape(2, num_lfs, num_lfs)
    )


def _compute_flat_stats(
    patterns: pa.RecordBatch, model: LabelModel | None, is_toxic_lf: np.ndarray
) -> np.ndarray:
    packed = np.frombuffer(b"".join(patterns["ballot"].to_pylist()), np.uint8)
    votes = (
        np.unpackbits(packed.reshape(len(patterns), -1), axis=1, count=len(is_toxic_lf))
        > 0
    )
    labels, counts = (
        patterns[name].to_numpy(zero_copy_only=False) for name in ("label", "texts")
    )
    is_labeled = ~np.isnan(labels)
    if model is None:
        p_toxic = np.where(is_labeled, labels, votes @ np.where(is_toxic_lf, 1, -1) > 0)
        log_likelihood = np.zeros(len(votes))
    else:
        log_clean, log_toxic = model.log_likelihoods(votes)
        p_toxic = np.where(is_labeled, labels, sigmoid(log_toxic - log_clean))
        log_labeled = p_toxic * log_toxic + (1 - p_toxic) * log_clean
        log_likelihood = np.where(
            is_labeled, log_labeled, np.logaddexp(log_clean, log_toxic)
        )
    terms = (
        np.round(
            counts
            * np.stack([log_likelihood, 1 - p_toxic, p_toxic])
            / _QUANTISATION_STEP
        )
        * _QUANTISATION_STEP
    )
    cooccurrences = [
        (votes.T * weights) @ votes.astype(np.float64) for weights in terms[1:]
    ]
    return np.concatenate([terms.sum(axis=1), np.ravel(cooccurrences)])


def _m_step(stats: _SufficientStats, is_toxic_lf: np.ndarray) -> LabelModel:
    """Return the model that best fits the sufficient statistics."""
    _, class_sizes, cooccurrences = stats
    vote_counts = np.diagonal(cooccurrences, axis1=1, axis2=2)
    gains = sum(map(_mutual_information_gain, cooccurrences, vote_counts, class_sizes))
    parents = _maximum_spanning_forest(gains - np.log(class_sizes.sum() + 2))

    is_own_class = is_toxic_lf == np.array([[False], [True]])
    prior_votes = _PRIOR_TEXTS * np.where(is_own_class, *_PRIOR_RATES)
    parent_counts = vote_counts[:, parents] * (parents >= 0)
    joint_counts = cooccurrences[:, parents, np.arange(len(parents))] * (parents >= 0)
    contexts = [
        (vote_counts - joint_counts, class_sizes[:, None] - parent_counts),
        (joint_counts, parent_counts),
    ]
    rates = [
        (num_votes + prior_votes) / (num_texts + _PRIOR_TEXTS)
        for num_votes, num_texts in contexts
    ]

    expected = (
        vote_counts[:, :, None]
        * vote_counts[:, None]
        / np.maximum(class_sizes, 1e-12)[:, None, None]
    )
    covariance = (cooccurrences - expected).sum(axis=0)
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return LabelModel(
        toxic_share=(class_sizes[1] + _PRIOR_TEXTS * _PRIOR_TOXIC_SHARE)
        / (class_sizes.sum() + _PRIOR_TEXTS),
        parents=parents,
        rates=np.stack(rates, axis=1),
        accuracies=((vote_counts * is_own_class).sum(axis=0) + 0.7)
        / (vote_counts.sum(axis=0) + 1),
        correlations=covariance / np.outer(stddev, stddev),
    )


def _mutual_information_gain(
    together: np.ndarray, voted: np.ndarray, size: float
) -> np.ndarray:
    """Return one class's log-likelihood gain from modeling each pair of LFs as dependent."""
    count_i, count_j = voted[:, None], voted[None]
    contingency_cells = (
        (together, count_i * count_j),
        (count_i - together, count_i * (size - count_j)),
        (count_j - together, (size - count_i) * count_j),
        (size - count_i - count_j + together, (size - count_i) * (size - count_j)),
    )
    return sum(
        observed
        * np.log(
            np.maximum(observed * size, 1e-12) / np.maximum(marginal_product, 1e-12)
        )
        for observed, marginal_product in contingency_cells
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of positive gains (Prim's algorithm)."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    is_unvisited = np.ones(len(gains), dtype=bool)
    while is_unvisited.any():
        node = np.where(is_unvisited, best_gains, -1).argmax()
        is_unvisited[node] = False
        is_better = is_unvisited & (gains[node] > best_gains)
        parents[is_better], best_gains[is_better] = node, gains[node, is_better]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(np.intp)
