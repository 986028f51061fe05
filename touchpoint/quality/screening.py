"""Quarantine invalid in-app events and deduplicate resent ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, xxhash64

from touchpoint.events.payloads import with_app_fields, with_payload
from touchpoint.functions.labels import is_non_empty, is_valid_id
from touchpoint.lake import Lake
from touchpoint.scope import FULL_SCOPE, Scope
from touchpoint.sources.partitioned_table import PartitionedTable
from touchpoint.sources.raw import APP_EVENTS
from touchpoint.sources.schema import Schema


def _daily_partitioned_table(
    name: str, schema: Schema, *leading_columns: str
) -> PartitionedTable:
    partition_columns = (*leading_columns, "report_date")
    return PartitionedTable(f"quality/{name}", schema, partition_columns, "report_date")


# Both tables are written in one pass and one commit, as partitions of a common parent table.
_VALIDATED = _daily_partitioned_table(
    "screened", APP_EVENTS.schema + Schema.text("reason", "outcome"), "outcome"
)
ACCEPTED = _daily_partitioned_table("screened/outcome=accepted", APP_EVENTS.schema)
QUARANTINE = _daily_partitioned_table(
    "screened/outcome=quarantined", APP_EVENTS.schema + Schema.text("reason")
)

DISTINCT_EVENTS = PartitionedTable(
    "quality/distinct_events",
    APP_EVENTS.schema + Schema("copies bigint, last_report_date date"),
    ("game_code",),
)


def with_rejection_reason(events: DataFrame) -> DataFrame:
    """Add ``reason``, the first check that an event fails, or null if it passes them all."""
    reason = (
        when(~is_non_empty("event_value"), "no_payload")
        .when(col("payload").isNull(), "bad_payload")
        .when(~is_valid_id("user_id"), "no_user")
        .when(~is_non_empty("event_name"), "no_event_name")
        .when(col("event_time").isNull(), "no_event_time")
        .when(col("event_time") < col("install_time"), "before_install")
        .when(~is_non_empty("device_id"), "no_device")
    )
    parsed = with_app_fields(with_payload(events), "user_id")
    return parsed.select(*events.columns, reason.alias("reason"))


def screen_lines(lake: Lake, scope: Scope = FULL_SCOPE) -> None:
    """Validate the in-app events in scope, and store each full row as accepted or quarantined."""
    outcome = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    events = with_rejection_reason(lake.raw(APP_EVENTS, scope)).withColumn(
        "outcome", outcome
    )
    _VALIDATED.replace(lake.store, events, scope)


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all columns but ``line_id`` and ``report_date``, keeping the earliest row."""
    dedup_columns = APP_EVENTS.schema.without("line_id", "report_date").names
    # The leading hash is only a sort optimization: Spark compares one number, not forty columns.
    deduplicated = events.groupBy(xxhash64(*dedup_columns), *dedup_columns).agg(
        F.min(struct("report_date", "line_id")).alias("first"),
        count("*").alias("copies"),
        F.max("report_date").alias("last_report_date"),
    )
    return deduplicated.select("first.*", *dedup_columns, "copies", "last_report_date")


def app_event_quarantine(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Validate all in-app events, and return the quarantined ones with their rejection reason."""
    lake = Lake.open(spark, source, store)
    screen_lines(lake)
    return QUARANTINE.read(lake.store).select(
        "line_id", "game_code", "report_date", "platform", "reason"
    )


def resent_event_dedup(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Deduplicate in-app events within and across reports, then store and return them."""
    lake = Lake.open(spark, source, store)
    DISTINCT_EVENTS.replace(lake.store, distinct_events(lake.raw(APP_EVENTS)))
    return DISTINCT_EVENTS.read(lake.store).select(
        "line_id",
        "game_code",
        "report_date",
        "device_id",
        "event_name",
        "event_time",
        "copies",
        "last_report_date",
    )
