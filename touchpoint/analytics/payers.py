"""Payer analytics: VIP tier counts over time, top spenders and package performance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lag,
    lead,
    lit,
)

from touchpoint.functions.labels import fill_missing
from touchpoint.functions.numbers import safe_divide
from touchpoint.lake import Lake
from touchpoint.models.loading import PLAYER_KEY
from touchpoint.models.revenue import (
    FACT_TRANSACTION,
    FACT_VIP_LEVEL,
    compute_lifetime_spend,
)
from touchpoint.models.users import DIM_USER
from touchpoint.operators.day_spans import compute_daily_totals
from touchpoint.operators.lineage import checkpoint
from touchpoint.operators.ranking import top_per_key
from touchpoint.operators.skew import with_key_total

TOP_SPENDERS_LIMIT = 100


def count_payers_by_tier(vip_levels: DataFrame) -> DataFrame:
    """Count payers per tier and day, carrying each tier forward until the payer's next top-up."""
    tiers = vip_levels.filter(col("current_vip_level").isNotNull()).withColumnsRenamed(
        {"current_vip_level": "vip_level", "topup_date": "status_date"}
    )
    last_day = tiers.select(F.max("status_date")).scalar()
    player_window = Window.partitionBy(*PLAYER_KEY).orderBy("status_date")
    intervals = tiers.withColumns(
        {
            "next_topup": lead("status_date").over(player_window),
            "is_new": ~col("vip_level").eqNullSafe(
                lag("vip_level").over(player_window)
            ),
        }
    ).withColumn("held_until", coalesce(date_sub("next_topup", 1), last_day))
    totals = compute_daily_totals(
        intervals,
        ["game_code", "vip_level"],
        "status_date",
        accounts=(lit(1), col("held_until")),
        entered=(col("is_new").cast("int"), col("status_date")),
        lifetime_revenue=(col("total_revenue"), col("held_until")),
    )
    return totals.filter(col("accounts") > 0).select(
        "game_code",
        "status_date",
        "vip_level",
        "accounts",
        "entered",
        "lifetime_revenue",
    )


def rank_top_spenders(
    transactions: DataFrame, users: DataFrame, limit: int = TOP_SPENDERS_LIMIT
) -> DataFrame:
    payers = compute_lifetime_spend(transactions).filter(col("revenue") > 0)
    game_totals = payers.groupBy("game_code").agg(
        F.sum("revenue").alias("game_revenue")
    )
    top_payers = top_per_key(
        payers, ["game_code"], [desc("revenue"), "account_id"], limit, "spender_rank"
    )
    attributed = top_payers.join(game_totals, "game_code").join(
        users, list(PLAYER_KEY), "left"
    )
    return attributed.select(
        "game_code",
        "spender_rank",
        "account_id",
        "revenue",
        "transactions",
        (col("revenue") / col("game_revenue")).alias("revenue_share"),
        "last_topup_date",
        fill_missing("media_source").alias("media_source"),
    )


def compute_package_metrics(transactions: DataFrame) -> DataFrame:
    """Aggregate payer and revenue metrics per game and package.

    An entry payer bought the package on their first paying day. A repeat payer bought it on at
    least two different days.
    """
    purchases = checkpoint(
        transactions.groupBy(*PLAYER_KEY, "package_id").agg(
            F.min("topup_date").alias("first_day"),
            F.max("topup_date").alias("last_day"),
            F.sum("transaction").alias("transactions"),
            F.sum("revenue").alias("revenue"),
        )
    )
    first_day = col("first_day")
    purchases = with_key_total(
        purchases, PLAYER_KEY, "package_id", "first_paying_day", first_day, F.min
    )
    packages = purchases.groupBy("game_code", "package_id").agg(
        count("*").alias("payers"),
        count_if(first_day == col("first_paying_day")).alias("entry_payers"),
        count_if(first_day < col("last_day")).alias("repeat_payers"),
        F.sum("transactions").alias("transactions"),
        F.sum("revenue").alias("revenue"),
    )
    return packages.withColumns(
        {
            "repeat_rate": safe_divide("repeat_payers", "payers"),
            "revenue_per_payer": safe_divide("revenue", "payers"),
        }
    )


def vip_tier_population(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return daily counts of payers and new entrants for each VIP tier."""
    lake = Lake.open(spark, source, store).holding(FACT_VIP_LEVEL)
    return count_payers_by_tier(lake.rows(FACT_VIP_LEVEL))


def top_spenders(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each game's top 100 spenders with their revenue share and media source."""
    lake = Lake.open(spark, source, store).holding(FACT_TRANSACTION)
    return rank_top_spenders(lake.rows(FACT_TRANSACTION), lake.rows(DIM_USER))


def package_performance(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return payer conversion and repeat purchase metrics for each package."""
    return compute_package_metrics(
        Lake.open(spark, source, store).rows(FACT_TRANSACTION)
    )
