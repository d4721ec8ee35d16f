"""Run pipeline stages sequentially with checkpoints, so an interruption loses at most one stage."""

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import FileStore
from ledgerloom.sources.table_folder import ChangeSet, TableFolder

# Takes the Spark session, the previous stage's output and the folder of input tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_FILES = ("documents.parquet", "labels.parquet")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_folder: str,
    output_folder: str,
) -> DataFrame:
    """Apply the stages to the documents in order and return the last stage's output.

    Each output is published atomically to `output_folder` as a Parquet table named after its stage,
    then read back for the next stage. A stage is skipped if its output already exists for the same
    input files and upstream stages. Stages are identified by name only, so changing a stage's code
    requires a new name or output folder. Nothing is overwritten or deleted.
    """
    input_store = FileStore(spark, input_folder)
    output_tables = TableFolder(spark, output_folder)
    input_tables = {
        name: spark.read.parquet(input_store.path(name)) for name in _INPUT_FILES
    }
    fingerprint = sha256()
    for name, table in input_tables.items():
        fingerprint.update(
            f"{input_store.modified_at(name)} {sorted(table.inputFiles())}".encode()
        )

    df = input_tables["documents.parquet"]
    for name, stage in stages:
        fingerprint.update(f" {name}".encode())
        if output_tables.mark(name) != fingerprint.hexdigest():
            result_df = stage(spark, df, input_folder)
            output_tables.publish(
                ChangeSet(replace={name: result_df}),
                marks={name: fingerprint.hexdigest()},
            )
        df = output_tables[name]
    return df
