"""Attribution coverage and multi-touch attribution models (rule-based and Markov chain)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    inline,
    least,
    lit,
    size,
    when,
)

from touchpoint.events.app import is_payment
from touchpoint.events.installs import DEVICE, INSTALLS
from touchpoint.events.registrations import STATE_CHANGES, USER_KEY
from touchpoint.functions.labels import has_unknown_source, is_non_empty
from touchpoint.functions.numbers import safe_divide, total
from touchpoint.lake import Lake
from touchpoint.operators.markov import removal_losses
from touchpoint.scope import LOOKBACK_DAYS
from touchpoint.sources.raw import APP_EVENTS, CONTRIBUTORS

# Shares below this are floating-point noise.
EPSILON = 1e-9


def count_paths(installs: DataFrame, *group_cols: Column) -> DataFrame:
    """Count installs per game and ``path``: contributors oldest first, then the attributed touch."""
    contributor_cols = [f"contributor_{n}_media_source" for n in reversed(CONTRIBUTORS)]
    counts = installs.groupBy(
        "game_code", *contributor_cols, "media_source", *group_cols
    ).count()
    path = array_append(array_remove(array(*contributor_cols), ""), col("media_source"))
    return counts.withColumn("path", path).drop(*contributor_cols, "media_source")


def compute_rule_based_attribution(installs: DataFrame) -> DataFrame:
    sources = count_paths(installs).withColumn(
        "media_source", explode(array_distinct("path"))
    )
    source = col("media_source")
    installs_on_path = col("count")
    is_last_touch = source == element_at("path", -1)
    share = size(F.filter("path", lambda touch: touch == source)) / size("path")
    return sources.groupBy("game_code", "media_source").agg(
        total(when(is_last_touch, installs_on_path)).alias("last_touch"),
        total(when(source == element_at("path", 1), installs_on_path)).alias(
            "first_touch"
        ),
        total(when(~is_last_touch, installs_on_path)).alias("assists"),
        F.sum(installs_on_path * share).alias("linear_credit"),
    )


def count_transitions(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Count transitions between media sources per game, using null for the start and end states."""
    payers = (
        events.filter(is_payment()).select(*DEVICE, lit(True).alias("paid")).distinct()
    )
    devices = installs.filter(is_non_empty("device_id")).join(
        payers, list(DEVICE), "left"
    )
    sentinel = array(lit(None).cast("string"))
    pairs = arrays_zip(concat(sentinel, "path"), concat("path", sentinel))
    transitions = count_paths(devices, col("paid")).select(
        "*", inline(pairs).alias("state", "next")
    )
    return transitions.groupBy(col("game_code").alias("chain"), "state", "next").agg(
        F.sum("count").alias("steps"),
        total(when(col("next").isNull() & col("paid"), col("count"))).alias("wins"),
    )


def compute_removal_effects(installs: DataFrame, events: DataFrame) -> DataFrame:
    base_prob = col("win_chance")
    loss = col("loss")
    effect = least(safe_divide(loss, base_prob), lit(1.0))
    return removal_losses(count_transitions(installs, events)).select(
        col("chain").alias("game_code"),
        col("state").alias("media_source"),
        base_prob.alias("base_probability"),
        when(effect > 1 - EPSILON, 0.0)
        .otherwise(base_prob - loss)
        .alias("probability_without"),
        when(base_prob > 0, when(effect < EPSILON, 0.0).otherwise(effect)).alias(
            "removal_effect"
        ),
    )


def measure_coverage(changes: DataFrame) -> DataFrame:
    """Bucket users by attribution delay; the eight-day user refresh misses ``known_too_late``."""
    first_attributed_date = F.min(when(~has_unknown_source(), col("report_date")))
    users = changes.groupBy(*USER_KEY).agg(
        F.min("report_date").alias("first_date"),
        datediff(first_attributed_date, F.min("report_date")).alias("waited"),
    )
    delay_days = col("waited")
    return users.groupBy("game_code", "first_date").agg(
        count("*").alias("users"),
        count_if(delay_days == 0).alias("known_at_once"),
        count_if(delay_days.between(1, LOOKBACK_DAYS)).alias("known_within_lookback"),
        count_if(delay_days > LOOKBACK_DAYS).alias("known_too_late"),
        count_if(delay_days.isNull()).alias("still_unknown"),
        safe_divide(count(delay_days), count("*")).alias("coverage"),
    )


def attribution_coverage(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report attribution coverage and delay for app users by first-seen date."""
    return measure_coverage(Lake.open(spark, source, store).rows(STATE_CHANGES))


def multi_touch_attribution(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Credit installs to media sources using last-touch, first-touch and linear attribution."""
    return compute_rule_based_attribution(
        Lake.open(spark, source, store).rows(INSTALLS)
    )


def markov_channel_attribution(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute each media source's removal effect on the probability of a paying install."""
    lake = Lake.open(spark, source, store)
    return compute_removal_effects(lake.rows(INSTALLS), lake.raw(APP_EVENTS))
