"""Read a landing folder as a stream and publish each micro-batch exactly once."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.catalog import TABLES
from ledgerloom.sources.table_folder import ChangeSet, TableFolder


@dataclass(frozen=True)
class StreamSettings:
    """Trigger settings. Without an `interval`, the stream processes available files and stops."""

    interval: str | None = None
    max_files_per_batch: int | None = None


CATCH_UP = StreamSettings()

# Maximum commit attempts per batch. Write conflicts are retried with exponential backoff.
MAX_ATTEMPTS = 8
_FIRST_PAUSE_SECONDS = 0.5


def read_stream(
    spark: SparkSession, folder: str, name: str, pace: StreamSettings
) -> DataFrame:
    """Stream the Parquet files in `<folder>/<name>.parquet` using the table's declared schema."""
    # The default maxFileAge would skip new files with a modification time over a week old.
    reader = spark.readStream.schema(TABLES[name].schema).option("maxFileAge", "36500d")
    if pace.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.max_files_per_batch)
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def publish_batches(
    stream_df: DataFrame,
    name: str,
    folder: str,
    build_changes: Callable[[DataFrame, TableFolder], ChangeSet],
    pace: StreamSettings,
) -> StreamingQuery:
    """Start a query that publishes `build_changes(batch_df, tables)` to `folder` for each batch.

    Checkpoints are stored under `progress/<name>` in that folder. Spark replays interrupted
    batches; a batch that was already committed is detected by its progress marker and skipped. On
    a write conflict, the batch is recomputed against the latest snapshot. The query fails after
    `MAX_ATTEMPTS` attempts and can then be restarted.
    """
    spark = stream_df.sparkSession
    marker_name = f"stream {name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_key = f"{query_id}/{batch_id}"
        for attempt in range(MAX_ATTEMPTS):
            tables = TableFolder(spark, folder)
            try:
                if tables.mark(marker_name) != batch_key:
                    tables.publish(
                        build_changes(batch_df, tables), {marker_name: batch_key}
                    )
                return
            except FileExistsError:
                if attempt + 1 == MAX_ATTEMPTS:
                    raise
                sleep(_FIRST_PAUSE_SECONDS * 2**attempt * random.uniform(0.5, 1.5))

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{folder}/progress/{name}")
