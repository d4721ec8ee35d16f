"""Shared classifier utilities: holdout folds, bounded training samples and gradient descent."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, crc32

from ledgerloom.llm.jaccard_join import find_duplicate_clusters
from ledgerloom.llm.ordering import bounded_sample
from ledgerloom.llm.words import sanitize_text
from ledgerloom.session import materialize_as_table, get_shuffle_partitions

Parameters = dict[str, np.ndarray]


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, mod `folds`, is `fold`. False for null."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return the `doc_id`, full `text` and `label` of at most `limit` labelled documents.

    Labels other than 0 and 1 are ignored, and multiple labels for one document are averaged.
    """
    return _join_texts(_sample_labelled_ids(documents, labels, limit, seed), documents)


def sample_partly_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return the rows of `sample_labelled_documents` plus at most `limit` from the whole corpus.

    The additional rows have a null `label`.
    """
    doc_ids = materialize_as_table(documents.select("doc_id").dropna().distinct())
    labelled_ids = _sample_labelled_ids(documents, labels, limit, seed)
    sampled_ids = labelled_ids.join(
        bounded_sample(doc_ids, "doc_id", limit, seed), "doc_id", "full"
    )
    return _join_texts(sampled_ids, documents)


def with_duplicate_groups(sample: DataFrame) -> DataFrame:
    """Add a `copy_group` id shared by near-duplicates, found with the exact similarity join."""
    materialized = materialize_as_table(sample)
    groups = find_duplicate_clusters(materialized).select(
        "doc_id", col("component_id").alias("copy_group")
    )
    return materialized.join(broadcast(materialize_as_table(groups)), "doc_id")


def with_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Add a `weight` column so that near-duplicates do not count as independent examples.

    Rows in a `copy_group` with the same class (`label` thresholded at 0.5) share a total weight of
    1, so an edit that flips the label of a heavily duplicated text keeps its full weight. `sample`
    is read twice.
    """
    binarized = sample.withColumn("side", col("label") >= 0.5)
    weights = binarized.groupBy("copy_group", "side").agg(
        (1 / count("*")).alias("weight")
    )
    return binarized.join(broadcast(weights), ["copy_group", "side"]).drop("side")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    num_steps: int,
    learning_rate: float,
) -> Parameters:
    """Minimise a loss with Adam, using cosine decay of the learning rate to zero."""
    params = {name: value.copy() for name, value in initial_params.items()}
    first_moment = {name: np.zeros_like(value) for name, value in params.items()}
    second_moment = {name: np.zeros_like(value) for name, value in params.items()}
    for step in range(1, num_steps + 1):
        step_size = learning_rate * (1 + np.cos(np.pi * step / num_steps)) / 2
        step_size *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for name, gradient in gradient_fn(params).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
            params[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return params


def _sample_labelled_ids(
    documents: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    labels_by_doc = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    mean_labels = labels_by_doc.agg(avg("label").alias("label"))
    matched_labels = mean_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    return bounded_sample(materialize_as_table(matched_labels), "doc_id", limit, seed)


def _join_texts(sampled_ids: DataFrame, documents: DataFrame) -> DataFrame:
    # Broadcast the sample, whose size is bounded by its limit, to avoid shuffling the whole corpus.
    joined = documents.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    repartitioned = joined.repartition(
        get_shuffle_partitions(joined.sparkSession), "doc_id"
    )
    return repartitioned.groupBy(*sampled_ids.columns).agg(
        sanitize_text(F.max("text")).alias("text")
    )
