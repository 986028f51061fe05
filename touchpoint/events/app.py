"""The five in-app event tables: level, VIP level, tutorial, login and purchase."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from touchpoint.events.payloads import PLAYER_FIELDS, with_app_fields
from touchpoint.events.routing import Channel, Route
from touchpoint.functions.labels import is_valid_id
from touchpoint.functions.numbers import flag
from touchpoint.lake import Dataset, Lake
from touchpoint.scope import FULL_SCOPE, Scope
from touchpoint.settings import APP_PLATFORMS, GameSettings
from touchpoint.sources.raw import APP_EVENTS
from touchpoint.sources.schema import Schema

# Event names as sent by the game clients.
REGISTRATION_EVENT = "af_registration"
LOGIN_EVENTS = ("af_login", "af_login_fail", "af_web_login", "af_h5_login_fail")
PURCHASE_EVENTS = (
    "af_start_iap",
    "af_pay_fail",
    "af_pay_success",
    "af_pay_notyet_success",
    "af_h5_start_iap",
    "af_h5_pay_success",
    "af_h5_pay_notyet_success",
)
PAYMENT_EVENTS = ("af_pay_success", "af_h5_pay_success")

APP_LEVEL = Route("level", PLAYER_FIELDS, prefix="af_lev_")
APP_VIP_LEVEL = Route("vip_level", PLAYER_FIELDS, prefix="af_vip_level_")
APP_TUTORIAL = Route(
    "tutorial",
    ("user_id", "server_id", "server_name", "mobile_carrier"),
    events=("af_tutorial_completed",),
    taken_from={"server_name": "top_level_server_name"},
)
APP_LOGIN = Route(
    "login",
    ("user_id", "server_id", "character_id", "mobile_carrier", "login_method"),
    events=LOGIN_EVENTS,
)
APP_PURCHASE = Route(
    "purchase", (*PLAYER_FIELDS, "package_id", "order_id"), events=PURCHASE_EVENTS
)

APP_CHANNEL = Channel(
    "events/app",
    Schema("""
        line_id bigint, game_code string, report_date date,
        install_time timestamp_ntz, event_time timestamp_ntz, event_name string,
        event_value string, event_revenue double, event_revenue_currency string,
        event_source string, media_source string, channel string, campaign string,
        campaign_id string, adset string, adset_id string, advertising_id string, carrier string,
        platform string, app_id string, app_name string, bundle_id string, ip string, city string,
        is_retargeting boolean
    """),
    "report_date",
    (APP_LEVEL, APP_VIP_LEVEL, APP_TUTORIAL, APP_LOGIN, APP_PURCHASE),
    with_app_fields,
    below_day=("platform",),
)


def is_payment() -> Column:
    return col("event_name").isin(*PAYMENT_EVENTS)


def filter_mobile_events(events: DataFrame) -> DataFrame:
    """Filter to Android and iOS events and convert ``is_retargeting`` to a boolean."""
    mobile_events = events.filter(col("platform").isin(*APP_PLATFORMS))
    return mobile_events.withColumn("is_retargeting", flag(col("is_retargeting")))


def _make_dataset(route: Route) -> Dataset:
    def build(events: DataFrame) -> DataFrame:
        return APP_CHANNEL.rows(filter_mobile_events(events), route)

    return Dataset(
        APP_CHANNEL.table(route), build, needs=(APP_EVENTS,), incremental=True
    )


APP_DATASETS = tuple(map(_make_dataset, APP_CHANNEL.routes))


def app_table(lake: Lake, route: Route, *fields: str) -> DataFrame:
    """Return all rows of an in-app event table.

    Pass only the required payload ``fields`` to skip parsing the other nesting levels.
    """
    return lake.rows(_make_dataset(replace(route, fields=fields or route.fields)))


def load_app_table_day(
    lake: Lake, table: str, settings: GameSettings, platform: str, day: date
) -> None:
    """Load the organic and paid reports for one game, platform and day into an event table."""
    settings.require_app_id(platform)
    scope = Scope.on(day, game_code=settings.game_code, platform=platform)
    APP_CHANNEL.store(
        lake.store,
        filter_mobile_events(lake.raw(APP_EVENTS, scope)),
        APP_CHANNEL.route(table),
        scope,
    )


def load_app_tables(
    lake: Lake, scope: Scope = FULL_SCOPE, events: DataFrame | None = None
) -> None:
    """Load a day or a date range into all five event tables.

    Pass ``events`` if the raw events for ``scope`` are already partitioned by game and day.
    """
    with lake.loading(scope, *APP_DATASETS):
        mobile_events = filter_mobile_events(events or lake.raw(APP_EVENTS, scope))
        APP_CHANNEL.store_all(lake.store, mobile_events, scope, gather=events is None)


def count_app_events_by_route(lake: Lake) -> DataFrame:
    """Count events and users per game, platform, day and event table, including unrouted events."""
    unrouted = with_app_fields(
        APP_CHANNEL.unrouted(filter_mobile_events(lake.raw(APP_EVENTS))), "user_id"
    )
    events = (
        APP_CHANNEL.all_tables()
        .read(lake.store)
        .unionByName(unrouted, allowMissingColumns=True)
    )
    has_user = is_valid_id("user_id")
    return events.groupBy("game_code", "platform", "report_date", "event_table").agg(
        count("*").alias("lines"),
        count_if(~has_user).alias("lines_without_user"),
        count_distinct(when(has_user, col("user_id"))).alias("users"),
    )


def _load_all_days(lake: Lake, route: Route) -> DataFrame:
    with lake.loading(FULL_SCOPE, _make_dataset(route)):
        APP_CHANNEL.store(
            lake.store, filter_mobile_events(lake.raw(APP_EVENTS)), route, FULL_SCOPE
        )
    return APP_CHANNEL.table(route).read(lake.store)


def app_level_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the in-app level event table."""
    return _load_all_days(Lake.open(spark, source, store), APP_LEVEL)


def app_vip_level_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the in-app VIP level event table."""
    return _load_all_days(Lake.open(spark, source, store), APP_VIP_LEVEL)


def app_tutorial_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the in-app tutorial completion event table."""
    return _load_all_days(Lake.open(spark, source, store), APP_TUTORIAL)


def app_login_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the in-app login event table, covering successful and failed logins."""
    return _load_all_days(Lake.open(spark, source, store), APP_LOGIN)


def app_purchase_events(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the in-app purchase event table."""
    return _load_all_days(Lake.open(spark, source, store), APP_PURCHASE)


def app_event_fanout(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build all five in-app event tables in one pass and return event counts per route."""
    lake = Lake.open(spark, source, store)
    load_app_tables(lake)
    return count_app_events_by_route(lake)
