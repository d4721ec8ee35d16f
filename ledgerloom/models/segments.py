"""K-means segmentation of ledgers by their spending distribution across categories."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from ledgerloom.functions.money import total
from ledgerloom.session import materialize

# A poor initialization can leave a cluster empty, so k-means is tried with up to this many seeds.
_MAX_INITIALIZATIONS = 10
_MAX_ITERATIONS = 300

_log = logging.getLogger(__name__)


def compute_spending_segments(
    expenses: DataFrame, subcategories: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return the `segment_no` and centroid `distance` of each ledger with positive spending.

    `expenses` are report rows. A ledger's profile is the fraction of its spending in each
    category, so it is independent of ledger size. A centroid is the mean of a segment's profiles.
    """
    category_ids = [
        row[0] for row in subcategories.select("category_id").distinct().collect()
    ]
    profiles = materialize(_profiles(expenses, sorted(category_ids, key=str)))
    segmented, centroids = _cluster_profiles(profiles, len(category_ids), num_segments)
    centroid = coalesce(
        *(
            when(col("segment_no") == segment_no, lit(mean))
            for segment_no, mean in centroids.items()
        ),
        "profile",
    )
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return segmented.select(
        "ledger_id", "total_spending", "segment_no", distance.alias("distance")
    )


def _profiles(expenses: DataFrame, category_ids: list[int | None]) -> DataFrame:
    """Compute category shares per ledger from whole cents, so equal ratios give identical floats."""
    ledger_total = total("amount_eur")
    category_totals = (
        total("amount_eur", col("category_id").eqNullSafe(cat_id))
        for cat_id in category_ids
    )
    total_cents = (ledger_total * 100).cast("double")
    shares = (
        try_divide((amount * 100).cast("double"), total_cents)
        for amount in category_totals
    )
    profile = array(*shares).cast("array<double>")
    return (
        expenses.groupBy("ledger_id")
        .agg(ledger_total.alias("total_spending"), profile.alias("profile"))
        .filter(col("total_spending") > 0)
    )


def _cluster_profiles(
    profiles: DataFrame, num_features: int, k: int
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Return the profiles with their `segment_no`, and the centroid of each segment."""
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.withColumn("segment_no", lit(0)), {}
    mean_profile = array(*(avg(col("profile")[index]) for index in range(num_features)))
    feature_vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(
        predictionCol="segment_no", k=k, initSteps=k, maxIter=_MAX_ITERATIONS
    )
    for seed in range(_MAX_INITIALIZATIONS):
        model = kmeans.setSeed(seed).fit(feature_vectors)
        if model.summary.numIter >= _MAX_ITERATIONS:
            _log.warning(
                "the segments were still moving after %d iterations", _MAX_ITERATIONS
            )
        segmented = model.transform(feature_vectors)
        centroids = dict(segmented.groupBy("segment_no").agg(mean_profile).collect())
        if len(centroids) == k:
            return segmented, centroids
    raise RuntimeError(
        f"each of {_MAX_INITIALIZATIONS} starts left one of the {k} segments empty"
    )
