"""Acquisition reports: conversion funnel, uninstall rates and touch-to-install times."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, nvl2, when

from touchpoint.analytics.spend import CAMPAIGN_KEY
from touchpoint.events.app import (
    APP_LEVEL,
    APP_TUTORIAL,
    REGISTRATION_EVENT,
    is_payment,
)
from touchpoint.events.installs import DEVICE, INSTALLS, PAID_INSTALL_REPORT
from touchpoint.functions.labels import (
    MISSING_SOURCE_VALUES,
    is_non_empty,
    fill_missing,
)
from touchpoint.functions.numbers import safe_divide
from touchpoint.functions.times import (
    SECONDS_PER_DAY,
    seconds_interval,
    seconds_between,
)
from touchpoint.lake import Lake
from touchpoint.operators.asof import asof_join
from touchpoint.operators.funnel import steps_taken
from touchpoint.operators.lineage import checkpoint
from touchpoint.operators.median import exact_median
from touchpoint.operators.ranking import first_per_key
from touchpoint.sources.raw import APP_EVENTS, APP_INSTALLS

# A real user cannot download and open a game within this many seconds of the ad touch.
CLICK_INJECTION_SECONDS = 10


def first_installs(installs: DataFrame) -> DataFrame:
    """Return each device's first reported install, dropping it if ``event_time`` is null."""
    earliest = first_per_key(
        installs.filter(is_non_empty("device_id")), DEVICE, ["report_date", "line_id"]
    )
    timestamped = earliest.filter(col("event_time").isNotNull())
    return timestamped.select(*DEVICE, "event_time", "platform", "media_source")


def _funnel_steps() -> dict[str, Column]:
    """Return the event predicate for each post-install funnel step, in order."""
    return {
        "registered": col("event_name") == REGISTRATION_EVENT,
        "tutorial_done": APP_TUTORIAL.matches(),
        "levelled": APP_LEVEL.matches(),
        "paid": is_payment(),
    }


def compute_funnel(installs: DataFrame, events: DataFrame) -> DataFrame:
    devices = checkpoint(first_installs(installs))
    steps = _funnel_steps()
    step = coalesce(
        *(when(matches, n) for n, matches in enumerate(steps.values(), start=1))
    )
    step_events = events.select(*DEVICE, "event_time", step.alias("step")).dropna()
    timeline = step_events.union(devices.select(*DEVICE, "event_time", lit(0)))
    progress = steps_taken(timeline, DEVICE, "event_time", "step", len(steps) + 1)
    counts = (
        count_if(col("steps_taken") > step_index).alias(name)
        for step_index, name in enumerate(["installed", *steps])
    )
    return (
        devices.join(progress, list(DEVICE))
        .groupBy("game_code", "media_source")
        .agg(*counts)
    )


def count_uninstalls(installs: DataFrame, raw_installs: DataFrame) -> DataFrame:
    uninstalls = raw_installs.filter(
        col("report").contains("uninstall") & is_non_empty("device_id")
    )
    devices = checkpoint(first_installs(installs))
    devices = asof_join(
        devices, uninstalls, DEVICE, "event_time", "forward", "device_id"
    )
    time_to_uninstall = col("mark.event_time") - col("event_time")
    counts = devices.groupBy("game_code", "platform", "media_source").agg(
        F.count("*").alias("devices"),
        F.count("mark").alias("uninstalled"),
        count_if(time_to_uninstall <= seconds_interval(SECONDS_PER_DAY)).alias(
            "within_1_day"
        ),
        count_if(time_to_uninstall <= seconds_interval(7 * SECONDS_PER_DAY)).alias(
            "within_7_days"
        ),
    )
    return counts.withColumn("uninstall_rate", safe_divide("uninstalled", "devices"))


def touch_to_install_seconds() -> Column:
    """Return the time from the attributed ad touch to the install, in whole seconds."""
    return seconds_between(col("attributed_touch_time"), col("event_time"))


def profile_touch_to_install_times(raw_installs: DataFrame) -> DataFrame:
    paid = raw_installs.filter(
        (col("report") == PAID_INSTALL_REPORT) & is_non_empty("device_id")
    )
    paid = paid.dropna(subset=["attributed_touch_time", "event_time"])
    devices = checkpoint(
        first_per_key(paid, DEVICE, ["event_time", "line_id"]).select(
            "game_code",
            fill_missing("media_source", absent=MISSING_SOURCE_VALUES).alias(
                "media_source"
            ),
            fill_missing("campaign", absent=MISSING_SOURCE_VALUES).alias("campaign"),
            touch_to_install_seconds().alias("gap"),
            "ip",
        )
    )
    gap = col("gap")
    counts = {
        "installs": F.count("*"),
        "negative_gaps": count_if(gap < 0),
        "under_10_seconds": count_if(gap.between(0, CLICK_INJECTION_SECONDS - 1)),
        "over_24_hours": count_if(gap > SECONDS_PER_DAY),
    }
    campaigns = (
        devices.groupBy(*CAMPAIGN_KEY, "ip")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.max(nvl2("ip", "installs", lit(0))).alias("top_ip_installs"),
        )
    )
    medians = exact_median(devices, CAMPAIGN_KEY, "gap", "median_seconds")
    return campaigns.join(medians, list(CAMPAIGN_KEY)).select(
        *CAMPAIGN_KEY, *counts, "median_seconds", "top_ip_installs"
    )


def acquisition_funnel(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count devices per source that install, register, finish the tutorial, level up and pay."""
    lake = Lake.open(spark, source, store)
    return compute_funnel(lake.rows(INSTALLS), lake.raw(APP_EVENTS))


def uninstall_rates(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute uninstall rates and 1-day and 7-day uninstalls per platform and media source."""
    lake = Lake.open(spark, source, store)
    return count_uninstalls(lake.rows(INSTALLS), lake.raw(APP_INSTALLS))


def touch_to_install_profile(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Profile touch-to-install times per campaign to detect click injection and click flooding."""
    return profile_touch_to_install_times(
        Lake.open(spark, source, store).raw(APP_INSTALLS)
    )
