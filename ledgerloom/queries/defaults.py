"""Default dates for queries and the scratch location for their job output."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from ledgerloom.session import new_scratch_path
from ledgerloom.sources.table_folder import TableFolder

RUN_TIME = datetime(2025, 3, 1, 22, tzinfo=UTC)
AS_OF = RUN_TIME.date()
BACKTEST_START = date(2024, 3, 1)
HOLDOUT_START = date(2024, 9, 1)


def create_working_copy(spark: SparkSession, folder: str) -> TableFolder:
    """Fork `folder` to a scratch path that a job can safely publish to."""
    return TableFolder(spark, folder).fork(new_scratch_path(spark))
