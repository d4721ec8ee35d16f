"""Document quality classifier using attention-based multiple-instance learning.

Passages are encoded and pooled with attention weights, and the pooled vector is scored. A single
low-quality passage can therefore fail a long document, even though labels are document-level.

Edge cases: every row is scored, including duplicates and rows with null ids, and identical texts
get identical scores. Null or empty text is treated as one empty passage, and long texts are not
truncated. Null labels are ignored and duplicate labels are averaged. With no labels every score is
0.5, and empty input returns no rows. Other columns pass through unused; `score` is overwritten.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.attention import forward, train_network
from ledgerloom.llm.ordering import seeded_fraction
from ledgerloom.llm.passages import FEATURE_COUNT, Bags, extract_passage_features
from ledgerloom.llm.training import Parameters, sample_labelled_documents
from ledgerloom.llm.words import map_text_partitions, with_column_from_text
from ledgerloom.session import materialize_as_table

_STORED_TYPE = np.float16

# Scores are rounded because floating-point error in matrix products can vary between batches.
_SCORE_DECIMALS = 9


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 12_000,
    sample_passages: int = 150_000,
    steps: int = 2000,
    seed: int = 0,
) -> Parameters:
    """Train the classifier on `labels`, which has `doc_id` and `label` (1 = good, 0 = bad).

    Training uses a random sample of whole labelled documents, capped at `sample_documents`
    documents and `sample_passages` total passages. Features are extracted on the executors, and
    only the sample's features (300 bytes per passage) are collected to the driver.
    """
    sample_df = sample_labelled_documents(documents, labels, sample_documents, seed)
    schema = "doc_id bigint, label double, passages bigint, features binary"
    encoded_df = materialize_as_table(
        map_text_partitions(sample_df, _encode_bags, schema)
    )
    running_total = F.sum("passages").over(
        Window.orderBy(seeded_fraction(seed, "doc_id"), "doc_id")
    )
    within_budget_df = (
        encoded_df.filter(col("passages") <= sample_passages)
        .select("doc_id", running_total.alias("so_far"))
        .filter(col("so_far") <= sample_passages)
    )
    bags, labels = _collect_bags(encoded_df.join(broadcast(within_budget_df), "doc_id"))
    return train_network(bags, labels, steps, seed)


def score_quality(documents: DataFrame, network: Parameters) -> DataFrame:
    """Add a `score` column with the probability that `text` is high quality. Does not shuffle."""

    def score_batch(texts: pa.Array) -> np.ndarray:
        return forward(network, extract_passage_features(texts)).scores.round(
            _SCORE_DECIMALS
        )

    return with_column_from_text(documents, "score", score_batch, "double")


def filter_by_quality(
    documents: DataFrame, network: Parameters, threshold: float
) -> DataFrame:
    """Return the rows that score at least `threshold`, with all columns unchanged."""
    scored_df = score_quality(
        documents.select("text", struct("*").alias("row")), network
    )
    return scored_df.filter(col("score") >= threshold).select("row.*")


def _collect_bags(encoded_df: DataFrame) -> tuple[Bags, np.ndarray]:
    """Collect the bags and their labels, ordered by the cumulative passage count `so_far`.

    Partitions are streamed one at a time into a preallocated array, so the driver holds one copy of
    the features. Collecting and sorting would create copies whose memory the process then retains.
    """
    num_passages = encoded_df.agg(F.max("so_far")).first()[0] or 0
    features = np.empty((num_passages, FEATURE_COUNT), _STORED_TYPE)
    labels = {}
    for row in encoded_df.toLocalIterator():
        bag = np.frombuffer(row.features, _STORED_TYPE).reshape(-1, FEATURE_COUNT)
        features[row.so_far - len(bag) : row.so_far], labels[row.so_far] = (
            bag,
            row.label,
        )
    end_offsets = sorted(labels)
    return Bags(np.diff([0, *end_offsets]), features), np.array(
        [labels[end] for end in end_offsets]
    )


def _encode_bags(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        counts, features = extract_passage_features(chunk["text"])
        bags = np.split(features.astype(_STORED_TYPE), lengths_to_offsets(counts)[1:-1])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].cast(pa.int64()),
                "label": chunk["label"],
                "passages": counts,
                "features": [bag.tobytes() for bag in bags],
            }
        )
