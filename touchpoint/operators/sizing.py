"""Broadcast and repartition decisions based on the size of a DataFrame's input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from touchpoint.sources.folder import input_bytes, count_input_files

BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024
_BROADCAST_LIMIT_FILES = 200

# Spark's minimum file split size for a scan task. Parsing compressed JSON or CSV is expensive
# enough to justify a task for far less input.
_SCAN_TASK_BYTES = 4 * 1024 * 1024
_PARSE_TASK_BYTES = 128 * 1024


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the input files are within the count and size limits for a broadcast."""
    is_measurable = 0 < count_input_files(df) <= _BROADCAST_LIMIT_FILES
    return is_measurable and input_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is read from small files.

    If the files are large, or there are none to measure, it is left unchanged for a shuffle join.
    """
    return broadcast(df) if is_broadcastable(df) else df


def estimate_parse_tasks(spark: SparkSession, size: int) -> int:
    """Estimate the number of tasks needed to parse ``size`` bytes, capped at one per core."""
    return min(spark.sparkContext.defaultParallelism, size // _PARSE_TASK_BYTES + 1)


def repartition_if_small(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by ``partition_col`` if scanning the input files would leave most cores idle.

    Large inputs and streaming DataFrames are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or count_input_files(df) > num_cores // 2:
        return df
    size = input_bytes(df)
    num_tasks = estimate_parse_tasks(df.sparkSession, size)
    return (
        df.repartition(num_tasks, partition_col)
        if num_tasks > 2 * (size // _SCAN_TASK_BYTES + 1)
        else df
    )
