"""Campaign payback analysis: break-even dates and lowest cumulative balances."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, desc, max_by, when, zeroifnull

from touchpoint.analytics.currency import with_usd_rate
from touchpoint.analytics.spend import CAMPAIGN_KEY
from touchpoint.functions.labels import fill_missing
from touchpoint.functions.numbers import total
from touchpoint.lake import Lake
from touchpoint.models.loading import PLAYER_KEY
from touchpoint.models.marketing import PARTNER_REPORT
from touchpoint.models.revenue import FACT_TRANSACTION
from touchpoint.models.users import DIM_USER
from touchpoint.sources.raw import EXCHANGE_RATES


def compute_daily_cash_flow(
    partner_metrics: DataFrame,
    users: DataFrame,
    transactions: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Return ``cost``, attributed ``revenue`` and the USD rate per campaign and ``day``."""
    labels = (fill_missing(name).alias(name) for name in ("media_source", "campaign"))
    spend = partner_metrics.select(
        "game_code", *labels, col("report_date").alias("day"), "total_cost"
    )
    by_player_day = transactions.groupBy(*PLAYER_KEY, col("topup_date").alias("day"))
    user_revenue = by_player_day.agg(F.sum("revenue").alias("revenue")).join(
        users, list(PLAYER_KEY)
    )
    combined = spend.unionByName(
        user_revenue.select(*CAMPAIGN_KEY, "day", "revenue"), allowMissingColumns=True
    )
    daily_totals = combined.groupBy(*CAMPAIGN_KEY, "day").agg(
        total("total_cost").alias("cost"), total("revenue").alias("revenue")
    )
    return with_usd_rate(daily_totals, "day", rates)


def find_payback_dates(daily_cash_flow: DataFrame) -> DataFrame:
    """Find the first day from which each campaign's cumulative balance stays non-negative."""
    revenue = col("revenue")
    rate = col("usd_per_unit")
    # A campaign has one row per day, so window partition size is bounded by the number of days.
    cumulative_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy("day")
    lookahead_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(desc("day"))
    balance = F.sum(zeroifnull(revenue * rate) - col("cost")).over(cumulative_window)
    has_spent = bool_or(col("cost") > 0).over(cumulative_window)
    balances = daily_cash_flow.withColumn("balance", when(has_spent, balance))
    has_balance = col("balance").isNotNull()
    is_paid_back = has_balance & (
        F.round(F.min("balance").over(lookahead_window), 2) >= 0
    )
    first_spend_date = F.min(when(has_balance, col("day")))
    payback_date = F.min(when(col("stays_even"), col("day")))
    return (
        balances.withColumn("stays_even", is_paid_back)
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            first_spend_date.alias("first_spend_date"),
            payback_date.alias("payback_date"),
            datediff(payback_date, first_spend_date).alias("payback_days"),
            F.min("balance").alias("lowest_balance_usd"),
            max_by("balance", "day").alias("final_balance_usd"),
            total(when(rate.isNull(), revenue)).alias("unconverted_revenue"),
        )
        .filter(col("first_spend_date").isNotNull())
    )


def campaign_payback(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each campaign's payback date with its lowest and final balance, computed in USD."""
    lake = Lake.open(spark, source, store).holding(FACT_TRANSACTION)
    inputs = map(lake.rows, (PARTNER_REPORT, DIM_USER, FACT_TRANSACTION))
    return find_payback_dates(
        compute_daily_cash_flow(*inputs, lake.raw(EXCHANGE_RATES))
    )
