"""Simulate a refresh or full reload of a model table that is several days stale.

Each query first builds the table as of an earlier cutoff, from the rows that had arrived by then,
and then runs the regular job on it. The result flags the rows that the job wrote, which shows
what late and corrected data a refresh picks up and what it leaves stale.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from touchpoint.lake import Dataset, Lake
from touchpoint.models.loading import LAST_RUN_DATE, load_model, with_last_run_date
from touchpoint.models.logins import FACT_LOGIN
from touchpoint.models.revenue import FACT_TRANSACTION, FACT_VIP_LEVEL
from touchpoint.models.users import DIM_USER, DIM_USER_APP
from touchpoint.operators.columns import get_max_value
from touchpoint.operators.lineage import materialize
from touchpoint.operators.sizing import broadcast_if_small
from touchpoint.scope import Scope
from touchpoint.sources.raw import ACCOUNT_LOGINS, TOPUPS, RawTable

REFRESH_LAG = timedelta(days=3)
RELOAD_LAG = timedelta(days=14)


def refresh_touched_users(
    lake: Lake,
    game: str | None,
    day: date,
    since: date | None = None,
    model: Dataset = DIM_USER,
) -> None:
    """Upsert the users that appear in any recently loaded login or top-up.

    The eight-day refresh only covers users who registered within its window. This also keeps the
    last login and first purchase of older users current. ``day`` is the run date, and ``since``
    is the earliest load date to include, which defaults to three days before ``day``.
    """
    since = since or day - REFRESH_LAG
    scope = Scope.of(game_code=game)

    def select_recent_users(log_table: RawTable) -> DataFrame:
        df = lake.raw(log_table, scope).filter(~log_table.arrived_before(since))
        return df.select(col("account_id").cast("string"), "game_code")

    user_keys = materialize(
        select_recent_users(ACCOUNT_LOGINS)
        .union(select_recent_users(TOPUPS))
        .distinct()
    )
    model.table.merge(
        lake.store,
        with_last_run_date(derive_for_players(lake, model, scope, user_keys), day),
    )


def derive_for_players(
    lake: Lake, dataset: Dataset, scope: Scope, players: DataFrame
) -> DataFrame:
    """Derive a dataset for the given players, filtering staged inputs before any aggregation."""
    if dataset.incremental:
        df = lake.rows(dataset, scope)
        account_id = col(
            "account_id" if "account_id" in df.columns else "user_id"
        ).cast("string")
        join_condition = (account_id == col("player")) & (
            col("game_code") == col("game")
        )
        return df.join(
            broadcast_if_small(players.toDF("player", "game")),
            join_condition,
            "left_semi",
        )
    inputs = (
        (
            derive_for_players(lake, dependency, scope, players)
            if isinstance(dependency, Dataset)
            else lake.raw(dependency)
        )
        for dependency in dataset.needs
    )
    return dataset.build(*inputs)


def _refresh_stale_table(
    lake: Lake, model: Dataset, log_table: RawTable, touched_users: bool = False
) -> DataFrame:
    """Build the table three days stale, then refresh it for the last day in ``log_table``."""
    run_date = get_max_value(lake.raw(log_table), log_table.day_column)
    if run_date is not None:
        load_model(lake.as_of(run_date - REFRESH_LAG), model)
        if touched_users:
            refresh_touched_users(lake, None, run_date, model=model)
        else:
            load_model(lake, model, run_date=run_date)
    df = model.table.read(lake.store)
    return df.withColumn("refreshed", col(LAST_RUN_DATE).isNotNull()).drop(
        LAST_RUN_DATE
    )


def transaction_lookback_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Return the transaction table after an eight-day refresh."""
    return _refresh_stale_table(Lake.open(spark, source), FACT_TRANSACTION, TOPUPS)


def vip_level_lookback_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Return the VIP table after an eight-day refresh. Totals still cover the full history."""
    return _refresh_stale_table(Lake.open(spark, source), FACT_VIP_LEVEL, TOPUPS)


def dim_user_lookback_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Return the user table after refreshing the users who registered in the last eight days."""
    return _refresh_stale_table(Lake.open(spark, source), DIM_USER_APP, ACCOUNT_LOGINS)


def dim_user_touched_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Return the user table after refreshing every user with newly loaded logins or top-ups."""
    lake = Lake.open(spark, source)
    return _refresh_stale_table(lake, DIM_USER_APP, ACCOUNT_LOGINS, touched_users=True)


def model_full_reload(spark: SparkSession, source: str) -> DataFrame:
    """Build the login table two weeks stale, and return it after reloading its largest game."""
    lake = Lake.open(spark, source)
    last_day = get_max_value(lake.raw(ACCOUNT_LOGINS), "login_date")
    if last_day is not None:
        load_model(lake.as_of(last_day - RELOAD_LAG), FACT_LOGIN)
    row_counts = FACT_LOGIN.table.read(lake.store).groupBy("game_code").count()
    games_to_reload = [
        row.game_code for row in row_counts.orderBy(desc("count"), "game_code").take(1)
    ]
    load_model(lake, FACT_LOGIN, games_to_reload)
    df = FACT_LOGIN.table.read(lake.store).drop(LAST_RUN_DATE)
    return df.withColumn("reloaded", col("game_code").isin(games_to_reload))
