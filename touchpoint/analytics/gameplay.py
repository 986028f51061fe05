"""Gameplay reports: level progression, login failures and play sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, grouping, lit, lower

from touchpoint.events.app import APP_LEVEL, APP_LOGIN, app_table, is_payment
from touchpoint.events.installs import DEVICE
from touchpoint.events.registrations import USER_KEY
from touchpoint.events.web import WEB_LEVEL, WEB_LOGIN, web_table
from touchpoint.functions.labels import WEB, is_non_empty, is_valid_id, fill_missing
from touchpoint.functions.numbers import safe_divide
from touchpoint.lake import Lake
from touchpoint.operators.sessions import sessionize
from touchpoint.sources.raw import APP_EVENTS

SESSION_GAP_SECONDS = 30 * 60


def compute_level_progression(
    app_levels: DataFrame, web_levels: DataFrame
) -> DataFrame:
    """Count players who were seen at, reached at least, or stopped at each level of each game."""
    events = app_levels.select(*USER_KEY, APP_LEVEL.number().alias("seen")).union(
        web_levels.select(*USER_KEY, WEB_LEVEL.number())
    )
    events = events.filter(is_valid_id("user_id") & col("seen").isNotNull())
    # In one pass, emit a row per player and observed level, plus one for each player's max level.
    players = events.groupingSets(
        [[*USER_KEY, "seen"], list(USER_KEY)], *USER_KEY, "seen"
    ).agg(F.max("seen").alias("level"), (grouping("seen") == 1).alias("is_highest"))
    levels = players.groupBy("game_code", "level").agg(
        count_if(~col("is_highest")).alias("players_seen"),
        count_if("is_highest").alias("players_stopped"),
    )
    reached = F.sum("players_stopped").over(
        Window.partitionBy("game_code").orderBy(desc("level"))
    )
    return levels.select(
        "game_code",
        "level",
        "players_seen",
        reached.alias("players_reached"),
        "players_stopped",
    ).withColumn("stop_rate", safe_divide("players_stopped", "players_reached"))


def count_login_failures(app_logins: DataFrame, web_logins: DataFrame) -> DataFrame:
    """Count failures and locked-out users (all attempts failed) per day, platform and method."""
    common_cols = (*USER_KEY, "event_name", "login_method")
    attempts = app_logins.selectExpr(
        *common_cols, "platform", "report_date AS login_day"
    ).union(web_logins.select(*common_cols, lit(WEB), "drop_date"))
    group_cols = ("game_code", "login_day", "platform", "login_method")
    users = (
        attempts.withColumn("login_method", lower(fill_missing("login_method")))
        .groupBy(*group_cols, "user_id")
        .agg(
            count("*").alias("attempts"),
            count_if(col("event_name").endswith("_fail")).alias("failures"),
        )
    )
    is_locked_out = is_valid_id("user_id") & (col("failures") == col("attempts"))
    return users.groupBy(*group_cols).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        safe_divide(F.sum("failures"), F.sum("attempts")).alias("failure_rate"),
        count_if(is_locked_out).alias("locked_out_users"),
    )


def build_play_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    valid_events = events.filter(
        is_non_empty("device_id") & col("event_time").isNotNull()
    )
    counts = {"events": count("*"), "payments": count_if(is_payment())}
    return sessionize(valid_events, DEVICE, "event_time", gap_seconds, counts)


def level_progression(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report level progression and drop-off per game, across app and web."""
    lake = Lake.open(spark, source, store)
    return compute_level_progression(
        app_table(lake, APP_LEVEL, "user_id"), web_table(lake, WEB_LEVEL)
    )


def login_failure_rates(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report login failure rates per game, day, platform and login method, across app and web."""
    lake = Lake.open(spark, source, store)
    app_logins = app_table(lake, APP_LOGIN, "user_id", "login_method")
    return count_login_failures(app_logins, web_table(lake, WEB_LOGIN))


def device_sessions(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Sessionize events per device, ending a session after more than 30 minutes of inactivity."""
    return build_play_sessions(Lake.open(spark, source, store).raw(APP_EVENTS))
