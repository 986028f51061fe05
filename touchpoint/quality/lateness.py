"""Profile late-arriving data to check whether the eight-day lookback window is long enough."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from touchpoint.lake import Lake
from touchpoint.scope import LOOKBACK_DAYS
from touchpoint.sources.raw import (
    ACCOUNT_LOGINS,
    APP_EVENTS,
    APP_INSTALLS,
    TOPUPS,
    RawTable,
)


def _select_delays(table: RawTable, records: DataFrame, delay: Column) -> DataFrame:
    return records.select(lit(table.name).alias("source"), delay.alias("delay_days"))


def compute_report_delays(lake: Lake, table: RawTable) -> DataFrame:
    """Compute each event's reporting delay in days. Same-day reporting counts as on time."""
    events = lake.raw(table).filter(col("event_time").isNotNull())
    return _select_delays(
        table, events, datediff("report_date", col("event_time").cast("date"))
    )


def compute_extract_delays(lake: Lake, table: RawTable, id_column: str) -> DataFrame:
    """Compute each log row's extraction delay in days. Next-day extraction counts as on time."""
    versions = (
        lake.raw(table).select(id_column, "loaded_at", table.day_column).distinct()
    )
    return _select_delays(
        table, versions, datediff(col("loaded_at").cast("date"), table.day_column) - 1
    )


def profile_delays(delays: DataFrame) -> DataFrame:
    counts = delays.groupBy("source", "delay_days").agg(count("*").alias("records"))
    window = Window.partitionBy("source")
    share = F.sum("records").over(window.orderBy("delay_days")) / F.sum("records").over(
        window
    )
    return counts.withColumns(
        {
            "cumulative_share": share,
            "beyond_lookback": col("delay_days") > LOOKBACK_DAYS,
        }
    )


def late_arrival_profile(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the record count and cumulative share of arrivals per source and delay in days."""
    lake = Lake.open(spark, source, store)
    delays = (
        compute_report_delays(lake, APP_EVENTS),
        compute_report_delays(lake, APP_INSTALLS),
        compute_extract_delays(lake, ACCOUNT_LOGINS, "log_id"),
        compute_extract_delays(lake, TOPUPS, "trans_id"),
    )
    return profile_delays(reduce(DataFrame.union, delays))
