"""The login table: logins per account, game, operating system and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from touchpoint.functions.labels import os_platform
from touchpoint.ingest.logs import LOGIN_LOG
from touchpoint.lake import Dataset, Lake
from touchpoint.models.loading import PLAYER_KEY, build_model, model_table
from touchpoint.settings import filter_configured_games
from touchpoint.sources.raw import GAMES
from touchpoint.sources.schema import Schema

LOGIN_KEY = (*PLAYER_KEY, "os_type", "login_date")
LOGIN_COLUMNS = Schema("""
    account_id string, game_code string, os_type int, platform string, login_date date,
    number_login int
""")


def clean_player_rows(log_df: DataFrame, games: DataFrame) -> DataFrame:
    """Filter a login or billing log to rows with an account ID and a configured game.

    Casts ``account_id`` to string to match reports and payloads, and fills null ``os_type`` with 0.
    """
    df = filter_configured_games(log_df.filter(col("account_id").isNotNull()), games)
    return df.withColumn("account_id", col("account_id").cast("string")).fillna(
        0, ["os_type"]
    )


def count_player_logins(logins: DataFrame) -> DataFrame:
    counts = logins.groupBy(*LOGIN_KEY).agg(count("*").alias("number_login"))
    return LOGIN_COLUMNS.conform(
        counts.withColumn("platform", os_platform(col("os_type")))
    )


def count_logins(logins: DataFrame, games: DataFrame) -> DataFrame:
    return count_player_logins(clean_player_rows(logins, games))


FACT_LOGIN = Dataset(
    model_table("fact_login", LOGIN_COLUMNS, LOGIN_KEY, "login_date"),
    count_logins,
    needs=(LOGIN_LOG, GAMES),
    day_by_day=True,
)


def fact_login(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Build the table of logins per account, game, operating system and day."""
    return build_model(Lake.open(spark, source, store), FACT_LOGIN)
