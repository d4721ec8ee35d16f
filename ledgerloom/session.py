"""Spark session configuration and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import FileStore

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions from very large ledgers, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM and the Python worker both hold copies of each Arrow batch (64 MB by default).
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run compiles several hundred codegen stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. `master` defaults to the launcher's value."""
    builder = SparkSession.builder.appName("ledgerloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether the estimated size of `frame` is within the auto-broadcast join threshold."""
    estimated_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which is shared by all executors.

    On a cluster, `spark.checkpoint.dir` must be set. Only a local session falls back to a
    temporary directory, which is removed when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and not current_dir.startswith(FileStore(spark, configured_dir).path())
    ):
        sc.setCheckpointDir(configured_dir or _get_local_checkpoint_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory, valid until the application exits."""
    return f"{_get_scratch_root(spark, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"


@lru_cache(maxsize=8)
def _get_scratch_root(spark: SparkSession, parent: str) -> str:
    return FileStore(spark, parent).create_temporary_folder()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to reliable storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet so that the optimizer sees its actual size.

    The checkpoint created by `materialize` inherits the size estimate of its plan. In a loop of
    joins those estimates multiply until query planning stalls, so iterative algorithms use this
    function instead.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so small jobs use cores large ones leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
