"""Streaming jobs for in-app reports: routing, registrations, and install-registration matching."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from touchpoint.events.app import APP_CHANNEL, REGISTRATION_EVENT, filter_mobile_events
from touchpoint.events.installs import DEVICE, is_install
from touchpoint.events.payloads import with_app_fields
from touchpoint.events.registrations import (
    USER_KEY,
    get_app_registration_candidates,
    first_touch_ordering,
)
from touchpoint.functions.labels import is_non_empty
from touchpoint.functions.times import SECONDS_PER_DAY, seconds_interval
from touchpoint.lake import Lake
from touchpoint.operators.lineage import materialize
from touchpoint.operators.ranking import first_per_key
from touchpoint.operators.sizing import broadcast_if_small
from touchpoint.sources.folder import Folder
from touchpoint.sources.keyed_table import IS_INCOMING, KeyedTable
from touchpoint.sources.raw import APP_EVENTS, APP_INSTALLS
from touchpoint.sources.schema import Schema
from touchpoint.streaming.running import (
    AppendedTable,
    BatchedTable,
    replay,
    start_batches,
)

# Target rows per salt bucket for each join side, device and day.
LINES_PER_BUCKET = 2000

ROUTED_EVENTS = AppendedTable(
    "live/routed_events",
    Schema("""
        line_id bigint, event_table string, game_code string, platform string, report_date date,
        event_name string, event_time timestamp_ntz, user_id string, server_id string
    """),
    ("event_table", "game_code"),
)

# Precedence depends only on row values, so upserts are order-independent and idempotent.
LIVE_REGISTRATIONS = KeyedTable(
    "live/registrations",
    Schema("""
        game_code string, user_id string, line_id bigint, report_date date,
        event_time timestamp_ntz, event_name string, media_source string, campaign string,
        adset string, platform string, device_id string
    """),
    USER_KEY,
    "report_date",
    precedence=lambda: [*first_touch_ordering(), col(IS_INCOMING)],
)

# Install and registration rows for both sides of the join, each stored once.
MATCH_LINES = BatchedTable(
    "live/match_lines",
    Schema("""
        is_install boolean, game_code string, device_id string, line_id bigint,
        event_time timestamp_ntz, week date
    """),
    ("week",),
)

REGISTERED_INSTALLS = BatchedTable(
    "live/registered_installs",
    Schema("""
        install_line_id bigint, registration_line_id bigint, game_code string, device_id string,
        install_time timestamp_ntz, registration_time timestamp_ntz
    """),
    ("game_code",),
)


def start_routing(
    lake: Lake, events: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    routed = with_app_fields(
        APP_CHANNEL.routed(filter_mobile_events(events)), "user_id", "server_id"
    )
    return ROUTED_EVENTS.start(lake, routed, trigger_interval)


def start_registrations(
    lake: Lake, events: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    def upsert(candidates: DataFrame, _batch_id: int) -> None:
        LIVE_REGISTRATIONS.merge(
            lake.store, first_per_key(candidates, USER_KEY, first_touch_ordering())
        )

    candidates = LIVE_REGISTRATIONS.schema.conform(
        get_app_registration_candidates(events)
    ).fillna("")
    return start_batches(
        lake, LIVE_REGISTRATIONS.name, candidates, upsert, trigger_interval
    )


def match_installs_to_registrations(
    events: DataFrame, lane_lines: int = LINES_PER_BUCKET
) -> DataFrame:
    """Join each install to registrations on the same device within the following 24 hours.

    The install day is part of the join key, so each registration is exploded to its own day and
    the previous day. Skewed device-day keys are salted on each side into buckets of about
    ``lane_lines`` rows. Each row is replicated across all of the other side's salt buckets, so
    every pair matches exactly once.
    """
    day = col("event_time").cast("date")
    join_key = [*DEVICE, "install_day"]
    install_days = when(col("is_install"), array(day)).otherwise(
        array(day, date_sub(day, 1))
    )
    exploded = events.withColumn("install_day", explode(install_days))
    side_filters = {"install": col("is_install"), "registration": ~col("is_install")}
    max_salts = (
        floor(count_if(side_filters[side]) / lane_lines).alias(side)
        for side in side_filters
    )
    skewed_keys = materialize(
        exploded.groupBy(*join_key).agg(*max_salts).filter("install + registration > 0")
    )
    with_max_salts = exploded.join(
        broadcast_if_small(skewed_keys), join_key, "left"
    ).fillna(0, list(side_filters))

    def salt_side(side: str, other_side: str) -> DataFrame:
        return with_max_salts.filter(side_filters[side]).select(
            *join_key,
            col("line_id").alias(f"{side}_line_id"),
            col("event_time").alias(f"{side}_time"),
            col("batch").alias(f"{side}_batch"),
            pmod(F.hash("line_id"), col(side) + 1).alias(f"{side}_lane"),
            explode(sequence(lit(0), other_side)).alias(f"{other_side}_lane"),
        )

    pairs = salt_side("install", "registration").join(
        salt_side("registration", "install"),
        [*join_key, "install_lane", "registration_lane"],
    )
    install_time = col("install_time")
    return pairs.filter(
        col("registration_time").between(
            install_time, install_time + seconds_interval(SECONDS_PER_DAY)
        )
    )


def match_batch(store: Folder, batch: DataFrame, batch_id: int) -> None:
    """Store a micro-batch and its new matches, searching only the affected devices and weeks."""
    day = col("event_time").cast("date")
    MATCH_LINES.add(store, batch.withColumn("week", trunc(day, "week")), batch_id)
    stored_events = MATCH_LINES.read_with_batch(store)
    batch_events = stored_events.filter(col("batch") == batch_id)
    candidate_weeks = array(
        *(trunc(date_add(day, offset), "week") for offset in (-1, 0, 1))
    )
    weeks = [
        week
        for (week,) in batch_events.select(explode(candidate_weeks))
        .distinct()
        .collect()
    ]
    devices = batch_events.select(*DEVICE).distinct()
    candidates = stored_events.filter(col("week").isin(weeks)).join(
        devices, list(DEVICE), "left_semi"
    )
    pairs = match_installs_to_registrations(materialize(candidates))
    is_new = greatest("install_batch", "registration_batch") == batch_id
    REGISTERED_INSTALLS.add(store, pairs.filter(is_new), batch_id)


def start_matching(
    lake: Lake,
    installs: DataFrame,
    events: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    columns = (*DEVICE, "line_id", "event_time")
    registrations = events.filter(col("event_name") == REGISTRATION_EVENT)
    candidates = installs.filter(is_install()).select(
        lit(True).alias("is_install"), *columns
    )
    candidates = candidates.union(registrations.select(lit(False), *columns))
    valid_events = candidates.filter(
        is_non_empty("device_id") & col("event_time").isNotNull()
    )
    process_batch = partial(match_batch, lake.store)
    return start_batches(
        lake, REGISTERED_INSTALLS.name, valid_events, process_batch, trigger_interval
    )


def stream_app_event_routing(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Route in-app events to their five event tables as report files arrive."""
    lake = Lake.open(spark, source, store)
    start_routing(lake, replay(lake, APP_EVENTS)).awaitTermination()
    return ROUTED_EVENTS.read(lake.store)


def stream_registration_upsert(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Upsert each app user's first-touch record, regardless of event arrival order."""
    lake = Lake.open(spark, source, store)
    start_registrations(lake, replay(lake, APP_EVENTS)).awaitTermination()
    return LIVE_REGISTRATIONS.read(lake.store)


def stream_install_registration_match(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Match the stream of installs with the registrations on the same device within a day."""
    lake = Lake.open(spark, source, store)
    start_matching(
        lake, replay(lake, APP_INSTALLS), replay(lake, APP_EVENTS)
    ).awaitTermination()
    return REGISTERED_INSTALLS.read(lake.store)
