"""Run a set of queries against every row of a table, shuffling each row only once.

Rows are split into partitions (the `rack` column) that each fit in a task's memory. Each task loads
its partition and processes the queries in blocks. Small query sets are broadcast. Larger ones are
replicated to every partition through the shuffle, which is cheaper with larger partitions.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.session import materialize_as_table

# Memory per vector, including working arrays, and the fraction of task memory vectors may use.
_BYTES_PER_VECTOR, _BYTES_PER_DIMENSION = 1024, 30
_MEMORY_FRACTION = 0.25

# Takes a partition's rows and returns a function that maps a block of queries to their results.
Loader = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]


@dataclass(frozen=True)
class PartitionSettings:
    """Per-task size limits. These do not affect the results of an exact search.

    rack_rows: rows per partition; defaults to as many as executor memory allows.
    block_rows: number of queries processed per block.
    broadcast_bytes: maximum size of a query set to broadcast.
    """

    rack_rows: int | None = None
    block_rows: int = 512
    broadcast_bytes: int = 32 << 20


def choose_partition_count(
    vectors: DataFrame, partition_rows: int | None, min_rows: int = 16_384
) -> int:
    """Return the number of partitions needed for a DataFrame with an `embedding` column.

    If `partition_rows` is not set, target one partition per core with at least `min_rows` rows,
    capped at the number of rows that fit in task memory.
    """
    num_rows, dimensions = vectors.agg(count("*"), avg(size("embedding"))).first()
    spark = vectors.sparkSession
    rows_per_core = math.ceil(num_rows / spark.sparkContext.defaultParallelism)
    max_rows = _task_memory_bytes(spark) / (
        _BYTES_PER_VECTOR + _BYTES_PER_DIMENSION * (dimensions or 0)
    )
    return max(
        1,
        math.ceil(
            num_rows / (partition_rows or min(max(rows_per_core, min_rows), max_rows))
        ),
    )


def assign_partitions(
    vectors: DataFrame, num_partitions: int, seed: int = 0
) -> DataFrame:
    """Add a `rack` partition id by hashing `vec_id`, so clustered vectors do not cause skew."""
    return vectors.withColumn(
        "rack", pmod(F.hash(lit(seed), "vec_id"), lit(num_partitions))
    )


def search_partitions(
    df: DataFrame,
    num_partitions: int,
    queries: DataFrame,
    loader: Loader,
    result_schema: pa.Schema,
    settings: PartitionSettings,
) -> DataFrame:
    """Run every query against every partition and return all results.

    `df` needs a `rack` column in [0, `num_partitions`). Query columns must be numbers or arrays of
    numbers.
    """
    queries_df = materialize_as_table(queries)
    block_rows = settings.block_rows
    input_df = df.select("rack", struct("*").alias("row"))
    if _estimate_size_bytes(queries_df) <= settings.broadcast_bytes:
        broadcast_queries = df.sparkSession.sparkContext.broadcast(
            queries_df.toArrow().combine_chunks()
        )
        input_df = input_df.repartitionById(num_partitions, "rack")
    else:
        broadcast_queries = None
        partition_ids = explode(sequence(lit(0), lit(num_partitions - 1))).alias("rack")
        replicated_df = queries_df.repartition(num_partitions).select(
            partition_ids, struct("*").alias("query")
        )
        combined_df = input_df.unionByName(replicated_df, allowMissingColumns=True)
        input_df = combined_df.repartitionById(
            num_partitions, "rack"
        ).sortWithinPartitions(isnull("row"))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_tables, query_tables = _split_rows_and_queries(iter(batches))
        if not row_tables:
            return
        search_block = loader(pa.concat_tables(row_tables))
        row_tables.clear()
        for query_table in (
            query_tables if broadcast_queries is None else [broadcast_queries.value]
        ):
            for start in range(0, len(query_table), block_rows):
                yield from search_block(
                    query_table.slice(start, block_rows)
                ).to_batches()

    return input_df.mapInArrow(search_partition, from_arrow_schema(result_schema))


def _split_rows_and_queries(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.Table], Iterator[pa.Table]]:
    """Return a partition's leading data rows and a lazy iterator over the queries that follow."""
    row_tables, boundary_batches = [], []
    for batch in batches:
        if batch["row"].null_count < len(batch):
            row_tables.append(pa.Table.from_struct_array(batch["row"].drop_null()))
        if batch["row"].null_count:
            boundary_batches.append(batch)
            break
    query_batches = chain(boundary_batches, batches)
    return row_tables, (
        pa.Table.from_struct_array(batch["query"].drop_null())
        for batch in query_batches
    )


def _estimate_size_bytes(queries: DataFrame) -> int:
    value_counts = (
        size(name) + 1 if data_type.startswith("array") else lit(1)
        for name, data_type in queries.dtypes
    )
    return 8 * (queries.agg(F.sum(reduce(add, value_counts))).first()[0] or 0)


def _task_memory_bytes(spark: SparkSession) -> float:
    conf = spark.sparkContext._jsc.getConf()
    task_slots = conf.getInt("spark.executor.cores", 1) // conf.getInt(
        "spark.task.cpus", 1
    )
    executor_memory = conf.getSizeAsMb("spark.executor.memory", "1g") << 20
    return _MEMORY_FRACTION * executor_memory / max(task_slots, 1)
