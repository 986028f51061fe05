"""The seven web event tables for games that have a web version."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, nullif

from touchpoint.events.app import LOGIN_EVENTS
from touchpoint.events.payloads import with_web_fields
from touchpoint.events.routing import Channel, Route
from touchpoint.lake import Dataset, Lake
from touchpoint.operators.sizing import broadcast_if_small
from touchpoint.scope import FULL_SCOPE, Scope
from touchpoint.settings import get_game_settings, filter_web_games
from touchpoint.sources.raw import GAMES, WEB_EVENTS
from touchpoint.sources.schema import Schema

_PLAYER_FIELDS = (
    "user_id",
    "mobile_carrier",
    "character_id",
    "server_id",
    "server_name",
)

# Event names as the websites send them.
WEB_LEVEL = Route("level", _PLAYER_FIELDS, prefix="af_h5_lev_")
WEB_VIP_LEVEL = Route("vip_level", _PLAYER_FIELDS, prefix="af_h5_vip_level_")
WEB_LOGIN = Route(
    "login", ("user_id", "character_id", "login_method"), events=LOGIN_EVENTS
)
WEB_PLAY_GAME = Route("play_game", _PLAYER_FIELDS, events=("af_h5_play_game",))
WEB_PURCHASE = Route(
    "purchase",
    ("user_id", "character_id", "server_id", "server_name", "package_id"),
    events=("purchase",),
    game_events=("web_start_iap_", "web_purchase_"),
)
WEB_TUTORIAL = Route("tutorial", _PLAYER_FIELDS, events=("af_h5_tutorial_completed",))
WEB_RETENTION = Route("retention", prefix="af_retention_")

WEB_CHANNEL = Channel(
    "events/web",
    Schema.text("game_code") + WEB_EVENTS.schema.without("connector", "postal_code"),
    "drop_date",
    (
        WEB_LEVEL,
        WEB_VIP_LEVEL,
        WEB_LOGIN,
        WEB_PLAY_GAME,
        WEB_PURCHASE,
        WEB_TUTORIAL,
        WEB_RETENTION,
    ),
    with_web_fields,
)


def assign_events_to_games(events: DataFrame, games: DataFrame) -> DataFrame:
    """Join events to web games on connector and bundle ID, as one connector serves many sites."""
    sites = filter_web_games(games).selectExpr(
        "game_code", "connector", "web_bundle_id AS bundle_id"
    )
    return events.join(broadcast_if_small(sites), ["connector", "bundle_id"])


def read_game_events(lake: Lake, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Read web events for the games and days in ``scope``, skipping other connectors' files."""
    games = lake.raw(GAMES, scope.on_all_days())
    connectors = None
    if scope.values:
        connectors = [
            row.connector for row in games.select("connector").dropna().collect()
        ]
    read_scope = Scope.between(scope.first_day, scope.last_day, connector=connectors)
    return assign_events_to_games(lake.raw(WEB_EVENTS, read_scope), games)


def get_web_day_scope(lake: Lake, game: str, day: date) -> Scope:
    """Return the scope of a single-day web job, failing if the game has no connector."""
    get_game_settings(lake.raw(GAMES), game).require_connector()
    return Scope.on(day, game_code=game)


def _make_dataset(route: Route) -> Dataset:
    def build(events: DataFrame, games: DataFrame) -> DataFrame:
        return WEB_CHANNEL.rows(assign_events_to_games(events, games), route)

    return Dataset(
        WEB_CHANNEL.table(route), build, needs=(WEB_EVENTS, GAMES), incremental=True
    )


WEB_DATASETS = tuple(map(_make_dataset, WEB_CHANNEL.routes))


def web_table(lake: Lake, route: Route) -> DataFrame:
    """Return all rows of one web event table."""
    return lake.rows(_make_dataset(route))


def load_web_table_day(lake: Lake, table: str, game: str, day: date) -> None:
    """Load one web event table for a single game and day."""
    scope = get_web_day_scope(lake, game, day)
    WEB_CHANNEL.store(
        lake.store, read_game_events(lake, scope), WEB_CHANNEL.route(table), scope
    )


def load_web_tables(lake: Lake, scope: Scope = FULL_SCOPE) -> None:
    """Load a day or a range of days into all seven web event tables."""
    with lake.loading(scope, *WEB_DATASETS):
        WEB_CHANNEL.store_all(lake.store, read_game_events(lake, scope), scope)


def count_web_events_by_route(lake: Lake) -> DataFrame:
    """Count stored and unrouted events and distinct browsers per game, day and event table."""
    unrouted = WEB_CHANNEL.unrouted(read_game_events(lake))
    events = (
        WEB_CHANNEL.all_tables()
        .read(lake.store)
        .unionByName(unrouted, allowMissingColumns=True)
    )
    return events.groupBy("game_code", "drop_date", "event_table").agg(
        count("*").alias("lines"),
        count_distinct(nullif("web_id", lit(""))).alias("browsers"),
    )


def _load_all_days(lake: Lake, route: Route) -> DataFrame:
    with lake.loading(FULL_SCOPE, _make_dataset(route)):
        WEB_CHANNEL.store(lake.store, read_game_events(lake), route, FULL_SCOPE)
    return WEB_CHANNEL.table(route).read(lake.store)


def web_level_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the table of levels reached on the web."""
    return _load_all_days(Lake.open(spark, source, store), WEB_LEVEL)


def web_vip_level_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the table of VIP levels reached on the web."""
    return _load_all_days(Lake.open(spark, source, store), WEB_VIP_LEVEL)


def web_login_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the table of successful and failed logins on the web."""
    return _load_all_days(Lake.open(spark, source, store), WEB_LOGIN)


def web_play_game_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the table of games started on the web."""
    return _load_all_days(Lake.open(spark, source, store), WEB_PLAY_GAME)


def web_purchase_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the table of purchase funnel events on the web."""
    return _load_all_days(Lake.open(spark, source, store), WEB_PURCHASE)


def web_tutorial_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the table of tutorials completed on the web."""
    return _load_all_days(Lake.open(spark, source, store), WEB_TUTORIAL)


def web_retention_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the table of retention events reported by the websites."""
    return _load_all_days(Lake.open(spark, source, store), WEB_RETENTION)


def web_event_fanout(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build all seven web event tables in one pass and return event counts by route."""
    lake = Lake.open(spark, source, store)
    load_web_tables(lake)
    return count_web_events_by_route(lake)
