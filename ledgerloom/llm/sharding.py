"""Split a corpus into stratified shards that each preserve its source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from ledgerloom.llm.ordering import seeded_fraction, with_offsets


def interleave_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based `shard` id and a contiguous, zero-based `slot` within that shard.

    Rows in each `source` are randomly ordered by `seed` and `doc_id`, and row r of n gets the
    fractional rank (r + 1/2) / n. Sorting by that rank interleaves the sources in proportion to
    their sizes, so any contiguous range has the overall source distribution. Shards are contiguous
    ranges whose row counts differ by at most one. No source is collected into a single task.

    Edge cases: every row is assigned exactly once, including duplicates and rows with null ids, and
    ties are broken by row content. Null is treated as a separate source. Text is not validated.
    With fewer rows than shards, some shards are empty. Other columns pass through unchanged;
    `shard` and `slot` are overwritten.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    keyed_df = documents.drop("shard", "slot").select(
        "doc_id", "source", struct("*").alias("row")
    )
    tiebreakers = ["doc_id", xxhash64(col("row").cast("string"))]
    ranked_df = with_offsets(
        keyed_df, ["source"], seeded_fraction(seed, "doc_id"), tiebreakers
    ).select("source", "row", ((col("offset") + 0.5) / col("total")).alias("fraction"))
    return (
        with_offsets(ranked_df, [], col("fraction"), ["source"])
        .withColumn("shard", expr(f"offset * {shards} div total"))
        .withColumn(
            "slot", expr(f"offset - (shard * total + {shards - 1}) div {shards}")
        )
        .select("row.*", col("shard").cast("int"), "slot")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `interleave_shards` to a new folder, partitioned by `shard`.

    Reading a shard's Parquet files in filename order yields its rows in `slot` order.

    Edge cases: every row is written exactly once with all its columns, regardless of their values.
    Empty shards have no partition directory, so empty input produces a folder with no partitions.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
