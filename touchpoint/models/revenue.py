"""The transaction fact table and the VIP levels derived from it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    struct,
    when,
)

from touchpoint.functions.numbers import billed_revenue, total
from touchpoint.ingest.logs import TOPUP_LOG
from touchpoint.lake import Dataset, Lake
from touchpoint.models.loading import PLAYER_KEY, build_model, model_table
from touchpoint.models.logins import clean_player_rows
from touchpoint.operators.sizing import broadcast_if_small
from touchpoint.sources.raw import GAMES, VIP_TIERS
from touchpoint.sources.schema import Schema

TRANSACTION_COLUMNS = Schema("""
    account_id string, game_code string, os_type int, platform string, package_id string,
    topup_date date, topup_desc string, payment_type string, payment_name string,
    revenue bigint, transaction int
""")
TRANSACTION_KEY = tuple(TRANSACTION_COLUMNS.without("revenue", "transaction").names)

VIP_COLUMNS = Schema("""
    account_id string, game_code string, topup_date date, total_revenue bigint,
    revenue_by_date bigint, total_transaction int, transaction_by_date int, current_vip_level int
""")


def sum_transactions(topups: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate revenue and top-up count per key. Refunds are negative and reduce revenue."""
    df = (
        clean_player_rows(topups, games)
        .withColumn("platform", lower("os_name"))
        .fillna("")
    )
    return df.groupBy(*TRANSACTION_KEY).agg(
        billed_revenue(total("topup_amount")).alias("revenue"),
        count("*").cast("int").alias("transaction"),
    )


def with_vip_level(payers: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add the highest tier ``total_revenue`` reaches: 0 if none, null if the game has no tiers."""
    tiers_by_game = tiers.groupBy("game_code").agg(
        collect_list(struct("tier", "min_revenue")).alias("ladder")
    )
    reached = F.filter(
        "ladder", lambda tier: tier["min_revenue"] <= col("total_revenue")
    )
    level = when(
        col("ladder").isNotNull(), coalesce(array_max(reached["tier"]), lit(0))
    )
    joined = payers.join(broadcast_if_small(tiers_by_game), "game_code", "left")
    return joined.select(*payers.columns, level.alias("current_vip_level"))


def track_vip_levels(transactions: DataFrame, tiers: DataFrame) -> DataFrame:
    """Compute each payer's running totals and VIP tier for every day with top-ups."""
    daily_totals = transactions.groupBy(*PLAYER_KEY, "topup_date").agg(
        F.sum("revenue").alias("revenue_by_date"),
        F.sum("transaction").alias("transaction_by_date"),
    )
    # Pre-aggregating by day limits each window partition to one row per calendar day.
    payer_window = Window.partitionBy(*PLAYER_KEY).orderBy("topup_date")
    running_totals = daily_totals.withColumns(
        {
            "total_revenue": F.sum("revenue_by_date").over(payer_window),
            "total_transaction": F.sum("transaction_by_date").over(payer_window),
        }
    )
    return VIP_COLUMNS.conform(with_vip_level(running_totals, tiers))


def compute_lifetime_spend(transactions: DataFrame) -> DataFrame:
    """Return each payer's lifetime revenue, transaction count and last top-up date."""
    return transactions.groupBy(*PLAYER_KEY).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("transaction").alias("transactions"),
        F.max("topup_date").alias("last_topup_date"),
    )


FACT_TRANSACTION = Dataset(
    model_table("fact_transaction", TRANSACTION_COLUMNS, TRANSACTION_KEY, "topup_date"),
    sum_transactions,
    needs=(TOPUP_LOG, GAMES),
    day_by_day=True,
)

FACT_VIP_LEVEL = Dataset(
    model_table(
        "fact_vip_level", VIP_COLUMNS, (*PLAYER_KEY, "topup_date"), "topup_date"
    ),
    track_vip_levels,
    needs=(FACT_TRANSACTION, VIP_TIERS),
)


def fact_transaction(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the table of revenue per account, game, platform, package, day and payment method."""
    return build_model(Lake.open(spark, source, store), FACT_TRANSACTION)


def fact_vip_level(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the table of each payer's running revenue and VIP tier."""
    return build_model(
        Lake.open(spark, source, store), FACT_VIP_LEVEL, after=[FACT_TRANSACTION]
    )
