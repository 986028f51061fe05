"""Sessionize events by key without sorting all of a key's events in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from touchpoint.functions.times import seconds_interval, time_bucket


def sessionize(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap_seconds: int,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Return one row per session. Inactivity longer than ``gap_seconds`` starts a new session.

    ``metrics`` must be additive aggregates. Events in the same ``gap_seconds``-wide time bucket
    always share a session, so they are pre-aggregated before the shuffle, and even a hot key
    contributes at most one row per bucket to the window.
    """
    partial_sessions = events.groupBy(
        *key, time_bucket(col(time_col), gap_seconds)
    ).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    return merge_sessions(partial_sessions, key, gap_seconds, list(metrics))


def merge_sessions(
    partial_sessions: DataFrame,
    key: Sequence[str],
    gap_seconds: int,
    metric_cols: Sequence[str],
) -> DataFrame:
    """Merge partial sessions that overlap or are within ``gap_seconds``; number them per key."""
    window = Window.partitionBy(*key).orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("session_start") <= max_prev_end + seconds_interval(
        gap_seconds
    )
    flagged = partial_sessions.withColumn(
        "_starts", when(is_same_session, 0).otherwise(1)
    )
    numbered = flagged.withColumn(
        "session_no", F.sum("_starts").over(window).cast("int")
    )
    return numbered.groupBy(*key, "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in metric_cols),
    )
