"""Player activity reports: daily KPIs, rolling active users and cross-game account overlap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    dense_rank,
    inline,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from touchpoint.functions.numbers import safe_divide, total
from touchpoint.lake import Lake
from touchpoint.models.loading import PLAYER_KEY
from touchpoint.models.logins import FACT_LOGIN
from touchpoint.models.revenue import FACT_TRANSACTION
from touchpoint.models.users import login_spans
from touchpoint.operators.day_spans import compute_daily_totals

ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def build_player_days(logins: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate logins and top-ups to one row per player and active day.

    ``regist_date`` and ``first_topup`` are the player's first login and top-up dates. Each player
    has at most one row per calendar day, so windows and joins on the player key are safe from skew.
    """
    activity = logins.selectExpr(
        *PLAYER_KEY, "login_date AS day", "number_login"
    ).unionByName(
        transactions.selectExpr(
            *PLAYER_KEY, "topup_date AS day", "revenue", "transaction"
        ),
        allowMissingColumns=True,
    )
    player_days = activity.groupBy(*PLAYER_KEY, "day").agg(
        total("number_login").alias("logins"),
        total("revenue").alias("revenue"),
        total("transaction").alias("transactions"),
    )

    def first_day_with(metric: str) -> Column:
        return F.min(when(col(metric) > 0, col("day"))).over(
            Window.partitionBy(*PLAYER_KEY)
        )

    return player_days.withColumns(
        {
            "regist_date": first_day_with("logins"),
            "first_topup": first_day_with("transactions"),
        }
    )


def read_player_days(lake: Lake) -> DataFrame:
    return build_player_days(lake.rows(FACT_LOGIN), lake.rows(FACT_TRANSACTION))


def compute_daily_metrics(player_days: DataFrame) -> DataFrame:
    day = col("day")
    metrics = player_days.groupBy("game_code", day.alias("activity_date")).agg(
        count_if(col("logins") > 0).alias("active_users"),
        F.sum("logins").alias("logins"),
        count_if(day == col("regist_date")).alias("new_users"),
        count_if(col("transactions") > 0).alias("payers"),
        count_if(day == col("first_topup")).alias("new_payers"),
        F.sum("revenue").alias("revenue"),
        F.sum("transactions").alias("transactions"),
    )
    return metrics.withColumns(
        {
            "arpu": safe_divide("revenue", "active_users"),
            "arppu": safe_divide("revenue", "payers"),
        }
    )


def active_users(logins: DataFrame) -> DataFrame:
    """Compute exact distinct account counts over the trailing 1, 7 and 30 days for every date.

    Each login starts an active interval that lasts until the window expires or the next login.
    An account's intervals never overlap, so summing them avoids a distinct count per window.
    """
    login_days = logins.select(
        *PLAYER_KEY, col("login_date").alias("activity_date")
    ).distinct()
    next_login = lead("activity_date").over(
        Window.partitionBy(*PLAYER_KEY).orderBy("activity_date")
    )
    gap = least(
        datediff(next_login, "activity_date"), lit(max(ACTIVE_WINDOWS.values()))
    )
    gaps = (
        login_days.withColumn("pause", gap)
        .groupBy("game_code", "activity_date", "pause")
        .count()
    )
    gaps = gaps.withColumn(
        "end", F.max("activity_date").over(Window.partitionBy("game_code"))
    )

    def active_until(window_days: int) -> Column:
        return least(
            date_add("activity_date", least("pause", lit(window_days)) - 1), "end"
        )

    spans = {
        name: (col("count"), active_until(days))
        for name, days in ACTIVE_WINDOWS.items()
    }
    totals = compute_daily_totals(gaps, ["game_code"], "activity_date", **spans)
    return totals.withColumn("stickiness", safe_divide("dau", "mau"))


def shared_accounts(logins: DataFrame) -> DataFrame:
    """Count shared accounts per ordered game pair, and those that joined ``from_game`` first.

    Accounts are pre-aggregated by game registration order. Pairs are generated from these few
    distinct sequences, whose length is bounded by the number of configured games.
    """
    game_rank = dense_rank().over(
        Window.partitionBy("account_id").orderBy("regist_date")
    )
    ranked = login_spans(logins).withColumn("place", game_rank)
    sequences = (
        ranked.groupBy("account_id")
        .agg(sort_array(collect_list(struct("game_code", "place"))).alias("games"))
        .groupBy("games")
        .count()
    )
    pairs = sequences.select(
        "*", inline("games").alias("from_game", "from_place")
    ).select("*", inline("games").alias("to_game", "to_place"))
    migrated_count = when(col("from_place") < col("to_place"), col("count"))
    overlaps = pairs.groupBy("from_game", "to_game").agg(
        F.sum("count").alias("shared_accounts"),
        total(migrated_count).alias("moved_accounts"),
    )
    # The maximum comes from the game's self-pair, which holds its total account count.
    total_accounts = F.max("shared_accounts").over(Window.partitionBy("from_game"))
    shares = overlaps.withColumn(
        "overlap_share", col("shared_accounts") / total_accounts
    )
    return shares.filter("from_game <> to_game")


def daily_game_kpis(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute active users, new users, payers and revenue per game and day."""
    return compute_daily_metrics(read_player_days(Lake.open(spark, source, store)))


def rolling_active_users(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users per game for every calendar day."""
    return active_users(Lake.open(spark, source, store).rows(FACT_LOGIN))


def cross_game_migration(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report account overlap and migration direction for each pair of games."""
    return shared_accounts(Lake.open(spark, source, store).rows(FACT_LOGIN))
