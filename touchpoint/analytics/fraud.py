"""Install fraud scoring, with reason codes for disputing installs billed by a partner.

Scoring is rule-based so that it can be explained to partners. Each signal's weight is the
probability of fraud given that signal alone, and independent signals combine as a noisy-OR:
``1 - (1 - w1) * (1 - w2) * ...``. A strong signal flags an install on its own. Weak signals are
also common in legitimate installs, so they flag an install only in combination.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    sqrt,
    when,
)

from touchpoint.analytics.acquisition import (
    CLICK_INJECTION_SECONDS,
    touch_to_install_seconds,
)
from touchpoint.events.installs import DEVICE, is_install
from touchpoint.functions.labels import (
    ORGANIC,
    is_non_empty,
    is_valid_id,
    fill_missing,
    traffic_labels,
)
from touchpoint.functions.numbers import safe_divide, total
from touchpoint.functions.times import SECONDS_PER_DAY
from touchpoint.lake import Lake
from touchpoint.operators.lineage import checkpoint, materialize
from touchpoint.operators.ranking import first_per_key
from touchpoint.operators.skew import salted_lookup
from touchpoint.sources.raw import APP_EVENTS, APP_INSTALLS

SIGNAL_WEIGHTS = {
    "touch_after_install": 0.7,
    "click_injection": 0.6,
    "click_flooding": 0.2,
    "shared_address": 0.5,
    "device_reuse": 0.4,
    "repeat_install": 0.2,
    "no_play": 0.2,
}

# This many new devices per game, IP address and day is too many for a single household.
# The count is daily because any mobile carrier IP would reach the threshold over time.
SHARED_IP_DEVICE_THRESHOLD = 5
# The advertising ID reported by all devices with ad tracking disabled.
BLANK_ADVERTISING_ID = "00000000-0000-0000-0000-000000000000"

SUSPECT_SCORE_THRESHOLD = 0.5
# Flag a partner whose suspect rate is this many standard errors above its peers'. The threshold
# is high to allow for multiple comparisons: every source of every game is tested at once.
Z_SCORE_THRESHOLD = 4.0


def fraud_signals() -> dict[str, Column]:
    gap = col("seconds_from_touch")
    return {
        "touch_after_install": gap < 0,
        "click_injection": gap.between(0, CLICK_INJECTION_SECONDS - 1),
        "click_flooding": gap > SECONDS_PER_DAY,
        "shared_address": col("devices_on_ip") >= SHARED_IP_DEVICE_THRESHOLD,
        "device_reuse": col("devices_on_hardware") > 1,
        "repeat_install": col("install_time") > col("first_install_time"),
        "no_play": col("events") == 0,
    }


def _deduplicate_installs(raw_installs: DataFrame) -> DataFrame:
    """Deduplicate installs by device, event time and media source."""
    installs = raw_installs.filter(
        is_install() & is_non_empty("device_id")
    ).withColumns(traffic_labels())
    hardware_ids = (
        when(is_valid_id(name), nullif(name, lit(BLANK_ADVERTISING_ID)))
        for name in ("advertising_id", "idfa", "android_id", "imei", "idfv")
    )
    install_date = col("event_time").cast("date")
    return first_per_key(
        installs, (*DEVICE, "event_time", "media_source"), ["line_id"]
    ).select(
        "line_id",
        *DEVICE,
        col("event_time").alias("install_time"),
        "media_source",
        fill_missing("partner").alias("partner"),
        fill_missing("campaign").alias("campaign"),
        when(col("campaign_type") != ORGANIC, touch_to_install_seconds()).alias(
            "seconds_from_touch"
        ),
        when(is_valid_id("ip"), concat("ip", lit(" "), install_date)).alias(
            "ip_and_day"
        ),
        "ip",
        coalesce(*hardware_ids).alias("hardware_id"),
    )


def build_fraud_evidence(raw_installs: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich installs with timing, device counts per IP and hardware ID, and device history."""
    installs = materialize(_deduplicate_installs(raw_installs))

    def join_to_installs(lookup: DataFrame, column: str) -> DataFrame:
        key = ["game_code", column]
        matched = salted_lookup(
            installs.select("line_id", *key), lookup, key, "line_id", "inner"
        )
        return matched.drop(*key)

    def count_devices_sharing(column: str, output_col: str) -> DataFrame:
        grouped = installs.filter(is_valid_id(column)).groupBy("game_code", column)
        counts = grouped.agg(count_distinct("device_id").alias(output_col))
        return join_to_installs(counts.filter(col(output_col) > 1), column)

    device_history = (
        events.select(*DEVICE, lit(True).alias("is_event"))
        .unionByName(installs.select(*DEVICE, "install_time"), allowMissingColumns=True)
        .groupBy(*DEVICE)
        .agg(
            F.min("install_time").alias("first_install_time"),
            count("is_event").alias("events"),
        )
    )
    return (
        installs.drop("ip_and_day", "ip", "hardware_id")
        .join(count_devices_sharing("ip_and_day", "devices_on_ip"), "line_id", "left")
        .join(count_devices_sharing("ip", "devices_ever_on_ip"), "line_id", "left")
        .join(
            count_devices_sharing("hardware_id", "devices_on_hardware"),
            "line_id",
            "left",
        )
        .join(join_to_installs(device_history, "device_id"), "line_id")
        .fillna(1, ["devices_on_ip", "devices_ever_on_ip", "devices_on_hardware"])
    )


def score_installs(evidence: DataFrame) -> DataFrame:
    """Add ``reasons`` (the triggered signals), ``fraud_score`` (0 to 1) and ``is_suspect``."""
    signals = fraud_signals().items()
    non_fraud_probs = (
        when(cond, 1 - SIGNAL_WEIGHTS[name]).otherwise(1.0) for name, cond in signals
    )
    score = F.round(1 - reduce(operator.mul, non_fraud_probs), 6)
    reasons = concat_ws(",", *(when(cond, name) for name, cond in signals))
    return evidence.withColumns(
        {
            "reasons": reasons,
            "fraud_score": score,
            "is_suspect": score >= SUSPECT_SCORE_THRESHOLD,
        }
    )


def score_partners(scored_installs: DataFrame) -> DataFrame:
    """Compare each paid source's suspect install rate with that of the game's other paid sources.

    ``z_score`` is the two-proportion z-test statistic; it is null when the test is undefined.
    """
    sources = checkpoint(
        scored_installs.filter(col("media_source") != ORGANIC)
        .groupBy("game_code", "media_source")
        .agg(
            count("*").alias("installs"),
            count_if("is_suspect").alias("suspects"),
            *(count_if(cond).alias(name) for name, cond in fraud_signals().items()),
        )
    )
    game_totals = sources.groupBy("game_code").agg(
        total("installs").alias("all_installs"), total("suspects").alias("all_suspects")
    )
    peer_installs = col("all_installs") - col("installs")
    rate = safe_divide("suspects", "installs")
    peer_rate = safe_divide(col("all_suspects") - col("suspects"), peer_installs)
    pooled = safe_divide("all_suspects", "all_installs")
    variance = (
        pooled
        * (1 - pooled)
        * (1 / col("installs") + safe_divide(lit(1), peer_installs))
    )
    z_score = safe_divide(rate - peer_rate, sqrt(variance))
    return sources.join(game_totals, "game_code").select(
        *sources.columns,
        rate.alias("suspect_rate"),
        peer_rate.alias("peer_rate"),
        z_score.alias("z_score"),
        coalesce(z_score >= Z_SCORE_THRESHOLD, lit(False)).alias("challenge"),
    )


def install_fraud_scoring(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return every install with its fraud score, reason codes and supporting evidence."""
    lake = Lake.open(spark, source, store)
    return score_installs(
        build_fraud_evidence(lake.raw(APP_INSTALLS), lake.raw(APP_EVENTS))
    )


def partner_fraud_summary(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count suspect installs and fraud signals per paid source, and flag outliers to dispute."""
    return score_partners(install_fraud_scoring(spark, source, store))
