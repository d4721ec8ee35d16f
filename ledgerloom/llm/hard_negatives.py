"""Hard negative mining: find vectors with a different label that score almost as high as a positive.

Components are scaled and floored to integers, so scores (inner products with the anchor) and ties
are exact. Results are ordered by descending score, then ascending id.

Vectors are split into evenly sized partitions regardless of label. Each partition indexes its
vectors in length buckets (see `length_buckets`), and the anchors are streamed through it twice:
first to find positives, then to find negatives in the score band below each positive. Both
searches are exact.

Edge cases: a row is dropped if its id, label or vector is null, or if a component or the sum of
squares is null or non-finite. Two vectors are never paired if their exact score overflows 64 bits
or their dimensions differ. Zero and empty vectors score 0. Duplicate ids are resolved by keeping
the greatest vector. Empty input returns no rows. Other columns are ignored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)

from ledgerloom.llm.arrays import arrow_to_matrix, iter_groups
from ledgerloom.llm.length_buckets import MAX_SCORE, LengthBucketIndex, Vectors
from ledgerloom.llm.racks import (
    PartitionSettings,
    assign_partitions,
    choose_partition_count,
    search_partitions,
)
from ledgerloom.session import materialize_as_table

_PAIR_COLUMNS = ["anchor_id", "positive_id", "positive_score"]
_POSITIVE_SCHEMA = pa.schema(dict.fromkeys(_PAIR_COLUMNS, pa.int64()))
_NEGATIVE_SCHEMA = pa.schema(
    dict.fromkeys([*_PAIR_COLUMNS, "negative_id", "negative_score"], pa.int64())
)


@dataclass(frozen=True)
class MiningSettings:
    """Mining limits: the number of `positives` per anchor and of `negatives` per positive.

    A negative must score between `lowest_share` and `highest_share` times its positive's score.
    Each component x is quantised to floor(`scale` * x).
    """

    positives: int = 5
    negatives: int = 5
    lowest_share: float = 0.8
    highest_share: float = 1.0
    scale: float = 256.0

    def __post_init__(self):
        if min(self.positives, self.negatives) < 1 or self.scale <= 0:
            raise ValueError("both counts and the scale must be above 0")
        if not 0 <= self.lowest_share <= self.highest_share <= 1:
            raise ValueError("the shares must lie from 0 to 1, the lowest first")

    def bands(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive score bounds for negatives, given the score of each positive."""
        low, high = (
            Fraction(str(ratio)) for ratio in (self.lowest_share, self.highest_share)
        )
        exact_scores = scores.astype(object)
        min_scores = -(-exact_scores * low.numerator // low.denominator)
        return min_scores.astype(np.int64), (
            exact_scores * high.numerator // high.denominator
        ).astype(np.int64)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    racking: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Build training triplets for rows matching `is_anchor`, a predicate on `vec_id` and `label`.

    An anchor's positives are the top-scoring other rows with the same label. For each
    (`anchor_id`, `positive_id`) pair, returns the top-scoring rows with a different label in the
    score band, with a 1-based `rank`, `positive_score` and `negative_score`. A positive that scores
    below zero gets no negatives.
    """
    vectors = materialize_as_table(_clean_embeddings(embeddings, settings.scale))
    num_partitions = choose_partition_count(vectors, racking.rack_rows)
    key_columns = {"label": xxhash64("label"), "dimensions": size("embedding")}
    corpus = assign_partitions(vectors.withColumns(key_columns), num_partitions)
    anchors = vectors.filter(is_anchor).withColumns(key_columns)

    def build_positive_search(partition: pa.Table) -> Callable[[pa.Table], pa.Table]:
        return _PartitionIndex(
            partition, settings, scope=("dimensions", "label"), tag="vec_id"
        ).positives

    def build_negative_search(partition: pa.Table) -> Callable[[pa.Table], pa.Table]:
        return _PartitionIndex(
            partition, settings, scope=("dimensions",), tag="label"
        ).negatives

    candidates = search_partitions(
        corpus,
        num_partitions,
        anchors,
        build_positive_search,
        _POSITIVE_SCHEMA,
        racking,
    )
    positives = (
        _top_k_per_key(candidates, ["anchor_id"], "positive", settings.positives)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list(struct("positive_id", "positive_score")).alias("positives"))
        .select("vec_id", "positives.positive_id", "positives.positive_score")
    )
    paired_anchors = anchors.join(positives, "vec_id")
    candidates = search_partitions(
        corpus,
        num_partitions,
        paired_anchors,
        build_negative_search,
        _NEGATIVE_SCHEMA,
        racking,
    )
    return _top_k_per_key(
        candidates, ["anchor_id", "positive_id"], "negative", settings.negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _clean_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    def add_square(acc: Column, component: Column) -> Column:
        return acc + F.pow(F.abs(component.cast("double")) * scale + 1, 2)

    # This check also rejects null and non-finite components.
    has_finite_norm = aggregate("embedding", lit(0.0), add_square) < math.inf
    non_null_df = embeddings.select(
        col("vec_id").cast("long"), "embedding", "label"
    ).dropna()
    max_row = F.max(struct("embedding", "label")).alias("row")
    return (
        non_null_df.filter(has_finite_norm)
        .groupBy("vec_id")
        .agg(max_row)
        .select("vec_id", "row.*")
    )


def _top_k_per_key(
    candidates: DataFrame, key_cols: list[str], col_prefix: str, k: int
) -> DataFrame:
    window = Window.partitionBy(*key_cols).orderBy(
        desc(f"{col_prefix}_score"), f"{col_prefix}_id"
    )
    return candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


class _PartitionIndex:
    """Index of one partition. An anchor searches vectors with the same `scope` and a different `tag`."""

    def __init__(
        self, rows: pa.Table, settings: MiningSettings, scope: tuple[str, ...], tag: str
    ):
        self._settings = settings
        self._scope = scope
        self._tag = tag
        self._unindexed = dict(iter_groups(rows, *scope))
        self._indexes = {}

    def positives(self, anchor_batch: pa.Table) -> pa.Table:
        """Return the top-k vectors for each anchor, with no score bounds."""
        results = [_POSITIVE_SCHEMA.empty_table()]
        for index, rows in self._visits(anchor_batch):
            anchors = self._vectors(rows)
            max_scores = np.full((len(rows), 1), MAX_SCORE)
            top_k = index.best(
                anchors, -max_scores, max_scores, self._settings.positives
            )
            columns = [anchors.ids[top_k.anchor], top_k.ids, top_k.scores]
            results.append(pa.table(columns, schema=_POSITIVE_SCHEMA))
        return pa.concat_tables(results)

    def negatives(self, anchor_batch: pa.Table) -> pa.Table:
        """Return the top-k vectors in the score band of each (anchor, positive) pair."""
        results = [_NEGATIVE_SCHEMA.empty_table()]
        for index, rows in self._visits(anchor_batch):
            anchors = self._vectors(rows)
            positive_ids = arrow_to_matrix(rows["positive_id"])
            positive_scores = arrow_to_matrix(
                rows["positive_score"], padding=-MAX_SCORE
            )
            min_scores, max_scores = self._settings.bands(positive_scores)
            min_scores[positive_scores < 0] = MAX_SCORE
            top_k = index.best(
                anchors, min_scores, max_scores, self._settings.negatives
            )
            pair_idx = top_k.anchor, top_k.band
            columns = [
                anchors.ids[top_k.anchor],
                positive_ids[pair_idx],
                positive_scores[pair_idx],
                top_k.ids,
                top_k.scores,
            ]
            results.append(pa.table(columns, schema=_NEGATIVE_SCHEMA))
        return pa.concat_tables(results)

    def _visits(
        self, anchor_batch: pa.Table
    ) -> Iterator[tuple[LengthBucketIndex, pa.Table]]:
        """Yield the index and the anchors of each scope, building indexes lazily."""
        for scope, anchors in iter_groups(anchor_batch, *self._scope):
            if scope in self._unindexed:
                self._indexes[scope] = LengthBucketIndex(
                    self._vectors(self._unindexed.pop(scope))
                )
            if scope in self._indexes:
                yield self._indexes[scope], anchors

    def _vectors(self, rows: pa.Table) -> Vectors:
        quantised = np.floor(
            arrow_to_matrix(rows["embedding"]).astype(np.float64) * self._settings.scale
        )
        return Vectors(rows["vec_id"].to_numpy(), rows[self._tag].to_numpy(), quantised)
