"""Approximate metrics using fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from touchpoint.functions.labels import is_non_empty
from touchpoint.lake import Lake
from touchpoint.models.revenue import FACT_TRANSACTION, compute_lifetime_spend
from touchpoint.parallel import run_concurrently
from touchpoint.scope import FULL_SCOPE, Scope
from touchpoint.sources.keyed_table import KeyedTable
from touchpoint.sources.raw import APP_EVENTS
from touchpoint.sources.schema import Schema

# A theta sketch keeps the 2 ** 14 smallest hashes: exact below that cardinality, with a 0.8%
# standard error above it. Unlike a HyperLogLog estimate, the result is independent of row order.
SKETCH_SIZE_LOG2 = 14

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

SENDER_COLUMNS = ("device_id", "customer_user_id", "ip")
HEAVY_HITTER_PERCENT = 1

DEVICE_SKETCHES = KeyedTable(
    "summaries/active_devices",
    Schema("game_code string, day date, events bigint, devices binary"),
    key=("game_code", "day"),
)


def store_device_sketches(lake: Lake, scope: Scope = FULL_SCOPE) -> None:
    """Upsert a theta sketch of active devices for each game and event date."""
    events = lake.raw(APP_EVENTS).filter(scope.condition("event_time"))
    events = events.filter(is_non_empty("device_id") & col("event_time").isNotNull())
    sketches = events.groupBy(
        "game_code", col("event_time").cast("date").alias("day")
    ).agg(
        count("*").alias("events"),
        theta_sketch_agg("device_id", SKETCH_SIZE_LOG2).alias("devices"),
    )
    DEVICE_SKETCHES.merge(lake.store, sketches)


def estimate_devices_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly, monthly and all-time device estimates."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    merged_sketches = (
        sketches.select("*", explode(periods).alias("period", "start"))
        .groupBy("game_code", "period", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            F.sum("events").alias("events"),
            theta_union_agg("devices", SKETCH_SIZE_LOG2).alias("devices"),
        )
    )
    estimate = theta_sketch_estimate("devices")
    return merged_sketches.withColumn("devices_estimate", estimate).drop(
        "start", "devices"
    )


def estimate_spend_percentiles(
    transactions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    payers = compute_lifetime_spend(transactions).filter(col("revenue") > 0)
    fractions = [percentile / 100 for percentile in percentiles]
    games = payers.groupBy("game_code").agg(
        count("*").alias("payers"),
        percentile_approx("revenue", fractions, PERCENTILE_ACCURACY).alias("estimates"),
    )
    estimates = map_from_arrays(lit(list(percentiles)), "estimates")
    return games.select(
        "*", explode(estimates).alias("percentile", "revenue_estimate")
    ).select("game_code", "percentile", "payers", "revenue_estimate")


def heavy_hitters(
    lines: DataFrame, column: str, percent: float = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return values that occur in at least ``percent``% of the rows with a non-empty ``column``.

    A fixed-size Misra-Gries summary finds every candidate that could meet the threshold. A second
    pass counts only the candidates, so the counts are exact and rare values are never shuffled.
    """
    values = lines.filter(is_non_empty(column)).select(col(column).alias("key_value"))
    candidates = values.freqItems(["key_value"], support=percent / 200).first()[0]
    candidate = when(col("key_value").isin(candidates), col("key_value"))
    counts = values.groupBy(candidate.alias("key_value")).agg(
        count("*").alias("lines_estimate")
    )
    summary = counts.agg(
        F.sum("lines_estimate").alias("total_lines"),
        collect_list(struct("*")).alias("counts"),
    )
    is_heavy_hitter = col("lines_estimate") * 100 >= col("total_lines") * percent
    return (
        summary.select("total_lines", inline("counts"))
        .filter(is_heavy_hitter & col("key_value").isNotNull())
        .select(
            lit(column).alias("key_kind"), "key_value", "total_lines", "lines_estimate"
        )
    )


def approx_active_devices(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct active devices per game by day, week, month and overall."""
    lake = Lake.open(spark, source, store)
    store_device_sketches(lake)
    return estimate_devices_by_period(DEVICE_SKETCHES.read(lake.store))


def approx_spend_percentiles(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate percentiles of lifetime spend per payer in each game, to help set VIP tiers."""
    return estimate_spend_percentiles(
        Lake.open(spark, source, store).rows(FACT_TRANSACTION)
    )


def approx_heavy_hitters(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find devices, accounts and IP addresses that send at least 1% of in-app events."""
    events = Lake.open(spark, source, store).raw(APP_EVENTS)
    tasks = (partial(heavy_hitters, events, column) for column in SENDER_COLUMNS)
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))
