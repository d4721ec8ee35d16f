"""Parquet directories bucketed by transaction key, so that fact tables join without a shuffle.

Spark tracks bucketing metadata only in its catalog. Each directory is registered as an external
table just long enough to write or load it; dropping an external table does not delete its files.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.operators.books import TRANSACTION_KEY
from ledgerloom.session import new_scratch_path, get_shuffle_partitions

_REQUIRE_ALL_CLUSTER_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def write_bucketed(frame: DataFrame, path: str, buckets: int) -> None:
    """Write one sorted file per bucket."""
    _save_bucketed_table(frame.repartition(buckets, *TRANSACTION_KEY), path, buckets)


def read_bucketed(
    spark: SparkSession, paths: list[str], schema: StructType, buckets: int
) -> DataFrame:
    """Read directories written by `write_bucketed` with the given number of buckets.

    A table has a single location, so multiple paths are combined into a glob pattern. Paths with
    different parent directories, as in a fork that was appended to, are read as unbucketed Parquet.
    """
    parent_dirs, dir_names = zip(*map(posixpath.split, paths), strict=True)
    if len(set(parent_dirs)) > 1:
        return spark.read.schema(schema).parquet(*paths)
    location = f"{parent_dirs[0]}/{{{','.join(dir_names)}}}".replace("'", "\\'")
    bucket_cols = ", ".join(TRANSACTION_KEY)
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {buckets} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


def materialize_bucketed(frame: DataFrame, is_grouped: bool = False) -> DataFrame:
    """Materialize `frame` like `materialize_as_table`, with one bucket per shuffle partition.

    Set `is_grouped` to skip the shuffle when `frame` is already partitioned by transaction key,
    with each bucket in a single task.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    buckets = get_shuffle_partitions(spark)
    partitioned = frame if is_grouped else frame.repartition(buckets, *TRANSACTION_KEY)
    _save_bucketed_table(partitioned, path, buckets, compression="zstd")
    # Spark preserves bucketing through a union only if the columns have no table qualifier.
    return read_bucketed(spark, [path], frame.schema, buckets).toDF(*frame.columns)


@contextmanager
def joining_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow bucketed joins on a superset of the transaction key, e.g. the item key."""
    previous_value = spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_SETTING)
    spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_SETTING, False)
    try:
        yield
    finally:
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_SETTING, previous_value)


def _save_bucketed_table(
    frame: DataFrame, path: str, buckets: int, **options: str
) -> None:
    writer = frame.write.bucketBy(buckets, *TRANSACTION_KEY).sortBy(*TRANSACTION_KEY)
    with _temporary_table(frame.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, **options)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledgerloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
