"""Marketing spend analytics: return on ad spend (ROAS), rollups and partner data quality checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    lag,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from touchpoint.events.installs import INSTALLS
from touchpoint.functions.labels import fill_missing
from touchpoint.functions.numbers import safe_divide, total
from touchpoint.ingest.partners import (
    PARTNER_FIGURES,
    PARTNER_KEY,
    current_partner_figures,
)
from touchpoint.lake import Lake
from touchpoint.models.loading import PLAYER_KEY
from touchpoint.models.marketing import PARTNER_REPORT
from touchpoint.models.revenue import FACT_TRANSACTION, compute_lifetime_spend
from touchpoint.models.users import DIM_USER
from touchpoint.sources.raw import PARTNER_REPORTS

CAMPAIGN_KEY = ("game_code", "media_source", "campaign")


def compute_roas(
    partner_metrics: DataFrame, users: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute ROAS per campaign. Spend and user rows are unioned to avoid double counting."""
    spend = partner_metrics.select(
        "game_code",
        fill_missing("media_source").alias("media_source"),
        fill_missing("campaign").alias("campaign"),
        "total_cost",
        "installs",
    )
    user_revenue = users.join(
        compute_lifetime_spend(transactions), list(PLAYER_KEY), "left"
    )
    campaigns = (
        spend.unionByName(
            user_revenue.select(*CAMPAIGN_KEY, "is_paid", "revenue"),
            allowMissingColumns=True,
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            total("total_cost").alias("cost"),
            total("installs").alias("reported_installs"),
            count("is_paid").alias("users"),
            total("is_paid").alias("payers"),
            total("revenue").alias("revenue"),
        )
    )
    return campaigns.withColumns(
        {
            "cost_per_user": safe_divide("cost", "users"),
            "revenue_per_cost": safe_divide("revenue", "cost"),
        }
    )


def roll_up_weekly_spend(partner_metrics: DataFrame) -> DataFrame:
    """Roll up weekly totals by campaign, source and game. Ratios use each level's own totals."""
    game_keys = ["game_code", "week_start"]
    source_keys = [*game_keys, "media_source"]
    campaign_keys = [*source_keys, "campaign"]
    level = (
        when(grouping("media_source") == 1, "game")
        .when(grouping("campaign") == 1, "source")
        .otherwise("campaign")
    )
    totals = (
        partner_metrics.withColumn("week_start", trunc("report_date", "week"))
        .groupingSets([campaign_keys, source_keys, game_keys], *campaign_keys)
        .agg(
            level.alias("level"),
            *(
                F.sum(name).alias(name)
                for name in ("impressions", "clicks", "installs")
            ),
            F.sum("total_cost").alias("cost"),
        )
    )
    return totals.select(
        *game_keys,
        "level",
        "media_source",
        "campaign",
        "impressions",
        "clicks",
        "installs",
        "cost",
        safe_divide("clicks", "impressions").alias("ctr"),
        safe_divide("installs", "clicks").alias("conversion_rate"),
        safe_divide("cost", "installs").alias("ecpi"),
    )


def reconcile_installs(installs: DataFrame, partner_metrics: DataFrame) -> DataFrame:
    """Compare distinct device counts from install events with partner-reported installs."""
    observed = installs.filter(col("event_time").isNotNull()).selectExpr(
        "game_code",
        "platform",
        "DATE(event_time) AS install_date",
        "media_source",
        "device_id",
    )
    reported = partner_metrics.withColumn(
        "media_source", fill_missing("media_source")
    ).selectExpr(
        "game_code",
        "platform",
        "report_date AS install_date",
        "media_source",
        "installs",
    )
    install_counts = (
        observed.distinct()
        .unionByName(reported, allowMissingColumns=True)
        .groupBy("game_code", "platform", "install_date", "media_source")
        .agg(
            count("device_id").alias("raw_installs"),
            total("installs").alias("reported_installs"),
        )
    )
    difference = col("reported_installs") - col("raw_installs")
    status = (
        when(difference == 0, "equal")
        .when(difference > 0, "over_reported")
        .otherwise("under_reported")
    )
    return install_counts.withColumns({"difference": difference, "status": status})


def find_restatements(partner_reports: DataFrame) -> DataFrame:
    """Return partner records whose installs or cost changed between pulls."""
    pulls = current_partner_figures(partner_reports, key=(*PARTNER_KEY, "pull_date"))
    current = struct("installs", "total_cost")
    previous = lag(current).over(Window.partitionBy(*PARTNER_KEY).orderBy("pull_date"))
    return (
        pulls.withColumn("changed", current != previous)
        .groupBy(*PARTNER_KEY)
        .agg(
            count("*").alias("pulls"),
            count_if("changed").alias("changes"),
            min_by("installs", "pull_date").alias("first_installs"),
            max_by("installs", "pull_date").alias("last_installs"),
            min_by("total_cost", "pull_date").alias("first_cost"),
            max_by("total_cost", "pull_date").alias("last_cost"),
        )
        .filter(col("changes") > 0)
    )


def campaign_return(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compare each campaign's reported spend with its attributed users, payers and revenue."""
    lake = Lake.open(spark, source, store).holding(FACT_TRANSACTION)
    return compute_roas(
        lake.rows(PARTNER_REPORT), lake.rows(DIM_USER), lake.rows(FACT_TRANSACTION)
    )


def marketing_spend_rollup(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return weekly partner spend at campaign, source and game level."""
    return roll_up_weekly_spend(Lake.open(spark, source, store).rows(PARTNER_FIGURES))


def install_reconciliation(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Reconcile partner-reported installs with observed installs per day and media source."""
    lake = Lake.open(spark, source, store)
    return reconcile_installs(lake.rows(INSTALLS), lake.rows(PARTNER_FIGURES))


def partner_restatements(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return partner metrics that changed between overlapping pulls of the same report date."""
    return find_restatements(Lake.open(spark, source, store).raw(PARTNER_REPORTS))
