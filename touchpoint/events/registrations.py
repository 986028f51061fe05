"""First-touch attribution for app and web registrations, with one row per game and user.

Each day yields one candidate record per user. The upsert inserts new users and upgrades existing
users from an 'unknown' media source to a known one. A known source is never overwritten.

Applying the days in order therefore keeps the earliest candidate with a known source, or the
earliest overall if none has one. This allows any date range to be merged in a single pass instead
of day by day.

State tables are partitioned by the week of each user's record. A daily merge only rewrites that
day's weekly partition and any partitions containing upgraded users.
"""

import json
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, min_by, struct, trunc, when

from touchpoint.events.payloads import with_app_fields, with_web_fields
from touchpoint.events.places import GEO_CARRIER_COLUMNS, normalize_geo_and_carrier
from touchpoint.events.web import (
    WEB_CHANNEL,
    assign_events_to_games,
    read_game_events,
    get_web_day_scope,
)
from touchpoint.functions.labels import (
    MISSING_SOURCE_VALUES,
    has_unknown_source,
    is_valid_id,
    fill_missing,
    traffic_labels,
)
from touchpoint.lake import Dataset, Lake
from touchpoint.operators.columns import fill_defaults
from touchpoint.operators.ranking import first_per_key
from touchpoint.scope import FULL_SCOPE, Scope
from touchpoint.sources.folder import Folder
from touchpoint.sources.keyed_table import IS_INCOMING, KeyedTable
from touchpoint.sources.partitioned_table import (
    PartitionedTable,
    parse_partition_values,
)
from touchpoint.sources.raw import APP_EVENTS, GAMES, GEO_CODES, WEB_EVENTS
from touchpoint.sources.schema import Schema

# Events which show that a user has an account, even if the registration itself was not tracked.
APP_REGISTRATION_TRIGGER_EVENTS = (
    "af_registration",
    "af_login",
    "af_play_now",
    "af_play_game",
)
WEB_REGISTRATION_TRIGGER_EVENTS = (
    "af_web_registration",
    "af_registration",
    "af_login",
    "af_h5_play_game",
    "af_h5_tutorial_complete",
)

USER_KEY = ("game_code", "user_id")


def only_upgrades_win() -> list[Column]:
    return [has_unknown_source(), col(IS_INCOMING)]


def first_touch_ordering() -> list[Column]:
    return [has_unknown_source(), col("report_date"), col("event_time"), col("line_id")]


APP_USER_STATE = KeyedTable(
    "state/app_users",
    Schema("""
        game_code string, user_id string, line_id bigint, report_date date, character_id string,
        event_revenue_currency string, cost_model string, event_value string, app_id string,
        cost_value double, cost_currency string, attributed_touch_time timestamp_ntz,
        install_time timestamp_ntz, event_time timestamp_ntz, event_name string,
        partner string, media_source string, campaign string, adset string, campaign_type string,
        region string, country_code string, state string, city string, ip string,
        operator string, carrier string, device_id string, customer_user_id string,
        platform string, device_type string, os_version string, device_model string,
        device_category string
    """),
    USER_KEY,
    "report_date",
    precedence=only_upgrades_win,
)

WEB_USER_STATE = KeyedTable(
    "state/web_users",
    WEB_CHANNEL.line_columns + Schema.text("user_id", "character_id", "sign_up_method"),
    USER_KEY,
    "drop_date",
    precedence=only_upgrades_win,
)

CHANGE_LOG = PartitionedTable(
    "events/registration_changes",
    Schema("""
        game_code string, user_id string, change string, report_date date, line_id bigint,
        media_source string, campaign string, previous_line_id bigint
    """),
    ("report_date",),
    "report_date",
)


def get_app_registration_candidates(events: DataFrame) -> DataFrame:
    """Return in-app events from any platform that can register a user, with traffic labels."""
    candidates = events.filter(col("event_name").isin(*APP_REGISTRATION_TRIGGER_EVENTS))
    candidates = with_app_fields(candidates, "user_id", "character_id")
    return candidates.filter(is_valid_id("user_id")).withColumns(traffic_labels())


def get_first_app_touches(events: DataFrame) -> DataFrame:
    first_touches = first_per_key(
        get_app_registration_candidates(events), USER_KEY, first_touch_ordering()
    )
    return APP_USER_STATE.schema.conform(first_touches)


def attributed_app_users(events: DataFrame) -> DataFrame:
    """Return app registrations without geo and carrier columns, which no model or report needs."""
    return get_first_app_touches(events).drop(*GEO_CARRIER_COLUMNS).fillna("")


def get_first_web_touches(events: DataFrame) -> DataFrame:
    """Return the first-touch web record for each game and user.

    Only a user's first event of each day is considered, even if a later one has a known source.
    """
    candidates = with_web_fields(
        events.filter(col("event_name").isin(*WEB_REGISTRATION_TRIGGER_EVENTS)),
        "user_id",
        "character_id",
        "sign_up_method",
    )
    candidates = candidates.filter(is_valid_id("user_id")).withColumn(
        "media_source", fill_missing("media_source", absent=MISSING_SOURCE_VALUES)
    )
    first_per_day = first_per_key(
        candidates, (*USER_KEY, "drop_date"), ["event_time", "line_id"]
    )
    first_touches = first_per_key(
        first_per_day, USER_KEY, [has_unknown_source(), "drop_date"]
    )
    return fill_defaults(WEB_USER_STATE.schema.conform(first_touches))


def attributed_web_users(events: DataFrame, games: DataFrame) -> DataFrame:
    return get_first_web_touches(assign_events_to_games(events, games))


APP_USERS = Dataset(
    APP_USER_STATE, attributed_app_users, (APP_EVENTS,), incremental=True
)
WEB_USERS = Dataset(
    WEB_USER_STATE, attributed_web_users, (WEB_EVENTS, GAMES), incremental=True
)


def get_published_table(state: KeyedTable) -> PartitionedTable:
    """Return the plain table that mirrors ``state`` for consumers that do not use this library.

    It is partitioned like the state table, so writing it requires no shuffle.
    """
    name = state.name.rpartition("/")[2]
    schema = state.schema + Schema.text("week")
    return PartitionedTable(
        f"published/{name}", schema, ("game_code", "week"), gathers=False
    )


def read_published(store: Folder, state: KeyedTable) -> DataFrame:
    return get_published_table(state).read(store).drop("week")


def publish(lake: Lake, state: KeyedTable, game: str | None = None) -> None:
    """Sync the published table with the full current state, for one game or all games.

    Weekly partitions unchanged since the last publish are skipped. Each run checkpoints the
    writes it copied, so the next run also picks up any unpublished merges.
    """
    target = get_published_table(state)
    version = state.version(lake.store)
    checkpoint_key = "all" if game is None else f"game-{game.encode().hex()}"
    checkpoint_dir = lake.store / "progress" / target.name / checkpoint_key
    checkpoint = checkpoint_dir.last_match("*.json")
    previous = json.loads(checkpoint_dir.read_text(checkpoint)) if checkpoint else {}
    current = version.writes
    changes = [
        parse_partition_values(part)
        for part in previous | current
        if previous.get(part) != current.get(part)
    ]
    if changes := [
        partition for partition in changes if game in (None, partition["game_code"])
    ]:
        games, weeks = (
            {partition[name] for partition in changes} for name in target.partition_by
        )
        read_scope = Scope.between(
            date.fromisoformat(min(weeks)), None, game_code=games
        )
        df = state.read(lake.store, read_scope).withColumn(
            "week", trunc(state.day_column, "week")
        )
        # Without a checkpoint, the target may contain stale weeks that are no longer in the state.
        write_scope = (
            Scope.of(game_code=games, week=weeks)
            if checkpoint
            else Scope.of(game_code=game)
        )
        target.replace(lake.store, df.filter(write_scope.condition()), write_scope)
        checkpoint_dir.create_text(f"{version.number:08d}.json", json.dumps(current))


def upsert_app_users(
    lake: Lake, scope: Scope = FULL_SCOPE, events: DataFrame | None = None
) -> None:
    """Upsert app registrations. Pass ``events`` to reuse events already read for ``scope``."""
    with lake.loading(scope, APP_USERS):
        first_touches = get_first_app_touches(events or lake.raw(APP_EVENTS, scope))
        APP_USER_STATE.merge(
            lake.store,
            normalize_geo_and_carrier(first_touches, lake.raw(GEO_CODES)).fillna(""),
        )


def upsert_web_users(lake: Lake, scope: Scope = FULL_SCOPE) -> None:
    with lake.loading(scope, WEB_USERS):
        WEB_USER_STATE.merge(
            lake.store, get_first_web_touches(read_game_events(lake, scope))
        )


def register_app_day(lake: Lake, game: str, day: date) -> None:
    """Upsert app registrations for one game and day, then publish the game's state."""
    upsert_app_users(lake, Scope.on(day, game_code=game))
    publish(lake, APP_USER_STATE, game)


def register_web_day(lake: Lake, game: str, day: date) -> None:
    """Upsert web registrations for one game and day, then publish the game's state."""
    upsert_web_users(lake, get_web_day_scope(lake, game, day))
    publish(lake, WEB_USER_STATE, game)


def compute_state_changes(candidates: DataFrame) -> DataFrame:
    """Return an insert per user, plus an upgrade if the final record differs from the first."""
    record = struct("report_date", "line_id", "media_source", "campaign")
    insert_ordering = struct(
        "report_date", has_unknown_source(), "event_time", "line_id"
    )
    users = candidates.groupBy(*USER_KEY).agg(
        min_by(record, insert_ordering).alias("inserted"),
        min_by(record, struct(*first_touch_ordering())).alias("final"),
    )

    def build_change(kind: str, struct_name: str, previous_id: Column) -> Column:
        return struct(
            lit(kind).alias("change"),
            f"{struct_name}.*",
            previous_id.alias("previous_line_id"),
        )

    insert = build_change("insert", "inserted", lit(None).cast("bigint"))
    upgrade = build_change("upgrade", "final", col("inserted.line_id"))
    was_upgraded = col("final") != col("inserted")
    changes = when(was_upgraded, array(insert, upgrade)).otherwise(array(insert))
    return users.select(*USER_KEY, inline(changes)).fillna("")


STATE_CHANGES = Dataset(
    CHANGE_LOG,
    lambda events: compute_state_changes(get_app_registration_candidates(events)),
    needs=(APP_EVENTS,),
)


def log_state_changes(
    lake: Lake, scope: Scope = FULL_SCOPE, events: DataFrame | None = None
) -> None:
    """Write the app registration inserts and upgrades in ``scope`` to the change log.

    Prior state is derived from earlier change log entries, so a day can be reprocessed.
    Pass ``events`` to reuse events already read for ``scope``.
    """
    with lake.loading(scope, STATE_CHANGES):
        candidates = get_app_registration_candidates(
            events or lake.raw(APP_EVENTS, scope)
        )
        if scope.first_day:
            prior_scope = Scope(None, scope.first_day - timedelta(days=1), scope.values)
            prior_changes = lake.as_of(scope.first_day).rows(STATE_CHANGES, prior_scope)
            candidates = candidates.unionByName(prior_changes, allowMissingColumns=True)
        changes = compute_state_changes(candidates).filter(
            scope.condition("report_date")
        )
        CHANGE_LOG.replace(lake.store, changes, scope)


def app_registration_upsert(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Merge all days into the app registrations and return the published state."""
    lake = Lake.open(spark, source, store)
    upsert_app_users(lake)
    publish(lake, APP_USER_STATE)
    return read_published(lake.store, APP_USER_STATE)


def web_registration_upsert(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Merge all days into the web registrations and return the published state."""
    lake = Lake.open(spark, source, store)
    upsert_web_users(lake)
    publish(lake, WEB_USER_STATE)
    return read_published(lake.store, WEB_USER_STATE)


def registration_state_changes(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Log every insert and source upgrade in the app registrations, by day."""
    lake = Lake.open(spark, source, store)
    log_state_changes(lake)
    return CHANGE_LOG.read(lake.store)
