"""Sessionize the stream of website events by browser.

Spark's ``session_window`` closes a session at the watermark and drops late data. Here a
late event may still extend a stored session, or merge two of them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from touchpoint.analytics.gameplay import SESSION_GAP_SECONDS
from touchpoint.functions.labels import is_non_empty
from touchpoint.functions.times import parse_wall_clock, seconds_interval
from touchpoint.lake import Lake
from touchpoint.operators.lineage import checkpoint
from touchpoint.operators.sessions import merge_sessions, sessionize
from touchpoint.sources.folder import Folder
from touchpoint.sources.keyed_table import KeyedTable
from touchpoint.sources.raw import WEB_EVENTS
from touchpoint.sources.schema import Schema
from touchpoint.streaming.running import replay, start_batches

BROWSER_KEY = ("bundle_id", "web_id")

WEB_SESSIONS = KeyedTable(
    "live/web_sessions",
    Schema("""
        bundle_id string, web_id string, session_start timestamp_ntz, session_end timestamp_ntz,
        events bigint
    """),
    key=(*BROWSER_KEY, "session_start"),
    day_column="session_start",
)


def read_adjacent_sessions(store: Folder, batch_sessions: DataFrame) -> DataFrame:
    """Read the stored sessions that ``batch_sessions`` may extend.

    The batch's time range, padded by the session gap, is pushed down to the scan.
    """
    gap = seconds_interval(SESSION_GAP_SECONDS)
    time_range = array(F.min("session_start") - gap, F.max("session_end") + gap).cast(
        "array<string>"
    )
    start, end = (
        lit(bound).cast("timestamp_ntz")
        for bound in batch_sessions.select(time_range).first()[0]
    )
    overlaps_range = (col("session_end") >= start) & (col("session_start") <= end)
    return (
        WEB_SESSIONS.read(store)
        .filter(overlaps_range)
        .join(batch_sessions, list(BROWSER_KEY), "left_semi")
    )


def add_visits(store: Folder, visits: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of visits into the stored sessions.

    Counts are additive, so committed batches are skipped to avoid double counting.
    """
    if batch_id <= WEB_SESSIONS.version(store).batch_id:
        return
    batch_sessions = sessionize(
        visits, BROWSER_KEY, "time", SESSION_GAP_SECONDS, {"events": count("*")}
    )
    batch_sessions = checkpoint(WEB_SESSIONS.schema.conform(batch_sessions))
    stored_sessions = read_adjacent_sessions(store, batch_sessions)
    merged_sessions = merge_sessions(
        stored_sessions.union(batch_sessions),
        BROWSER_KEY,
        SESSION_GAP_SECONDS,
        ["events"],
    )
    # Skip unchanged sessions to avoid rewriting old weekly partitions.
    changed = checkpoint(
        stored_sessions.withColumn("was_stored", lit(True))
        .join(merged_sessions, stored_sessions.columns, "full")
        .filter("was_stored IS NULL OR session_no IS NULL")
    )
    WEB_SESSIONS.swap(store, changed, changed.filter("was_stored IS NULL"), batch_id)


def start_web_sessions(
    lake: Lake, events: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    visits = events.filter(is_non_empty("bundle_id") & is_non_empty("web_id"))
    visits = visits.select(
        *BROWSER_KEY, parse_wall_clock(col("event_time")).alias("time")
    ).dropna()
    return start_batches(
        lake,
        WEB_SESSIONS.name,
        visits,
        partial(add_visits, lake.store),
        trigger_interval,
    )


def stream_web_sessions(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Incrementally update each browser's sessions using a 30-minute inactivity gap."""
    lake = Lake.open(spark, source, store)
    start_web_sessions(lake, replay(lake, WEB_EVENTS)).awaitTermination()
    return WEB_SESSIONS.read(lake.store)
