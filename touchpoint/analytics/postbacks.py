"""Estimate first-week iOS revenue per campaign from anonymous postbacks and attributed users.

The ad network receives a postback for each paid iOS install. Its conversion value encodes a revenue
band for the first seven days, and is withheld when install volume is below the privacy threshold.

1. Read all postback feeds. They overlap, so deduplicate by postback ID, or by all fields for
   records without an ID. Redownloads also generate revenue and are included.
2. Map each conversion value to the midpoint of its band in that game, or to the lower bound of an
   open-ended band. Impute the remaining postbacks with the campaign mean, shrunk toward the game
   mean. For a game without bands, the game mean is the billed revenue per attributed user.
3. Prefer billing data, which is more reliable, where the tracker also attributed the install.
   Blended revenue is the attributed users' billed revenue plus the estimate for the postbacks that
   those users do not account for.

Postback feeds among the general feed files are excluded: they have no game code and their
connectors serve multiple games, so their conversion values cannot be mapped to revenue.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    least,
    lit,
    struct,
    to_date,
    to_json,
    when,
    zeroifnull,
)

from touchpoint.analytics.currency import with_usd_rate
from touchpoint.analytics.spend import CAMPAIGN_KEY
from touchpoint.events.registrations import APP_USERS
from touchpoint.functions.labels import (
    MISSING_SOURCE_VALUES,
    ORGANIC,
    OS_TYPES,
    UNKNOWN,
    fill_missing,
)
from touchpoint.functions.numbers import flag, parse_number, safe_divide, total
from touchpoint.ingest.feeds import parse_files, with_cells
from touchpoint.lake import Lake
from touchpoint.models.loading import PLAYER_KEY
from touchpoint.models.revenue import FACT_TRANSACTION
from touchpoint.operators.lineage import materialize
from touchpoint.operators.ranking import first_per_key
from touchpoint.operators.sizing import broadcast_if_small
from touchpoint.sources.raw import CONVERSION_BANDS, EXCHANGE_RATES, POSTBACK_FILES

REVENUE_WINDOW_DAYS = 7
# Weight of the game mean, in pseudo-observations, when smoothing each campaign's mean.
PRIOR_OBSERVATIONS = 5

_FIELDS = (
    *CAMPAIGN_KEY,
    "conversion_value",
    "is_redownload",
    "is_attributed",
    "event_time",
)


def _campaign_labels() -> list[Column | str]:
    labels = (
        fill_missing(name, absent=MISSING_SOURCE_VALUES).alias(name)
        for name in CAMPAIGN_KEY[1:]
    )
    return ["game_code", *labels]


def deduplicate_postbacks(records: DataFrame) -> DataFrame:
    """Deduplicate postbacks that have a game code, preferring records with a conversion value."""
    parsed = with_cells(records, ("postback_id", *_FIELDS)).filter(
        "game_code IS NOT NULL"
    )
    typed = parsed.select(
        coalesce("postback_id", to_json(struct(*_FIELDS))).alias("postback"),
        *_campaign_labels(),
        parse_number(col("conversion_value"), "int").alias("conversion_value"),
        *(flag(col(name)).alias(name) for name in ("is_redownload", "is_attributed")),
    )
    return first_per_key(
        typed, ["postback"], [desc("conversion_value"), *typed.columns]
    )


def compute_postback_revenue(postbacks: DataFrame, bands: DataFrame) -> DataFrame:
    """Count postbacks per campaign, with the count and revenue of those that match a band."""
    band_revenue = (col("min_usd") + coalesce("max_usd", "min_usd")) / 2
    banded = postbacks.join(
        broadcast_if_small(bands), ["game_code", "conversion_value"], "left"
    )
    return banded.groupBy(*CAMPAIGN_KEY).agg(
        count("*").alias("postbacks"),
        count_if("is_redownload").alias("redownloads"),
        count_if("is_attributed").alias("attributed_postbacks"),
        count(band_revenue).alias("valued_postbacks"),
        total(band_revenue).alias("valued_revenue_usd"),
    )


def compute_attributed_revenue(
    users: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count each paid campaign's iOS users and sum their first-week iOS revenue in USD."""
    is_paid_ios = (col("platform") == "ios") & ~col("media_source").isin(
        ORGANIC, UNKNOWN
    )
    attributed_users = users.filter(is_paid_ios).select(
        col("user_id").alias("account_id"),
        *_campaign_labels(),
        coalesce(to_date("install_time"), "report_date").alias("install_date"),
    )
    ios_transactions = transactions.filter(col("os_type") == OS_TYPES["ios"])
    daily_revenue = ios_transactions.groupBy(*PLAYER_KEY, "topup_date").agg(
        F.sum("revenue").alias("revenue")
    )
    billed = attributed_users.join(
        with_usd_rate(daily_revenue, "topup_date", rates), list(PLAYER_KEY), "left"
    )
    is_first_week = datediff("topup_date", "install_date").between(
        0, REVENUE_WINDOW_DAYS - 1
    )
    revenue_usd = when(is_first_week, col("revenue") * col("usd_per_unit"))
    return billed.groupBy(*CAMPAIGN_KEY).agg(
        count_distinct("account_id").alias("attributed_users"),
        total(revenue_usd).alias("attributed_revenue_usd"),
    )


def blend_revenue(
    postback_revenue: DataFrame, attributed_revenue: DataFrame
) -> DataFrame:
    joined = materialize(
        postback_revenue.join(attributed_revenue, list(CAMPAIGN_KEY), "full").fillna(0)
    )
    game_mean = coalesce(
        safe_divide(F.sum("valued_revenue_usd"), F.sum("valued_postbacks")),
        safe_divide(F.sum("attributed_revenue_usd"), F.sum("attributed_users")),
        lit(0.0),
    )
    game_priors = joined.groupBy("game_code").agg(game_mean.alias("game_mean"))
    total_count, valued_count, revenue = map(
        col, ("postbacks", "valued_postbacks", "valued_revenue_usd")
    )
    smoothed_mean = (revenue + PRIOR_OBSERVATIONS * col("game_mean")) / (
        valued_count + PRIOR_OBSERVATIONS
    )
    estimate = revenue + (total_count - valued_count) * smoothed_mean
    untracked_share = safe_divide(
        total_count - least("attributed_postbacks", "attributed_users"), total_count
    )
    blended = col("attributed_revenue_usd") + zeroifnull(untracked_share) * estimate
    return joined.join(broadcast_if_small(game_priors), "game_code").select(
        *joined.drop("valued_revenue_usd").columns,
        estimate.alias("postback_revenue_usd"),
        blended.alias("blended_revenue_usd"),
    )


def privacy_postback_revenue_estimate(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return postback-estimated, attributed and blended first-week revenue per iOS campaign."""
    lake = Lake.open(spark, source, store)
    postbacks = deduplicate_postbacks(parse_files(lake.raw(POSTBACK_FILES)))
    billing_inputs = (
        lake.rows(APP_USERS),
        lake.rows(FACT_TRANSACTION),
        lake.raw(EXCHANGE_RATES),
    )
    return blend_revenue(
        compute_postback_revenue(postbacks, lake.raw(CONVERSION_BANDS)),
        compute_attributed_revenue(*billing_inputs),
    )
