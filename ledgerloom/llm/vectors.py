"""Validate and deduplicate embeddings before they are compared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, struct, when


def deduplicate_vectors(embeddings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per `vec_id`, with its `embedding` and the `passthrough_cols`.

    An embedding that is empty, all zeros, or has a null or non-finite component is set to null.
    Rows with a null id are dropped. For duplicate ids, the greatest valid embedding is kept.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    row = struct(when(is_valid, col("embedding")).alias("embedding"), *passthrough_cols)
    rows_with_id = embeddings.filter(col("vec_id").isNotNull())
    grouped = rows_with_id.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return grouped.agg(F.max(row).alias("row")).select("vec_id", "row.*")
