"""Profile client payload keys to catch schema drift before it leaves extracted fields empty."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    inline,
    lit,
)

from touchpoint.events.payloads import with_payload
from touchpoint.functions.json_text import leaves
from touchpoint.lake import Lake
from touchpoint.operators.columns import with_column_once
from touchpoint.sources.raw import APP_EVENTS

MAX_PAYLOAD_DEPTH = 3


def profile_payload_keys(events: DataFrame) -> DataFrame:
    """Return total and populated event counts and the date range per game, platform and path."""
    parsed = with_column_once(
        with_payload(events), "leaves", leaves(col("payload"), MAX_PAYLOAD_DEPTH)
    )

    # A key containing a slash can collide with a nested key's path. Prefer the populated leaf so
    # that the event is counted only once.
    def is_preferred_leaf(leaf: Column) -> Column:
        return leaf["filled"] | ~array_contains(
            "leaves", leaf.withField("filled", lit(True))
        )

    unique_leaves = F.filter(array_distinct("leaves"), is_preferred_leaf)
    leaf_rows = parsed.select(
        "game_code", "platform", "report_date", inline(unique_leaves)
    )
    return leaf_rows.groupBy("game_code", "platform", "path").agg(
        count("*").alias("lines"),
        count_if("filled").alias("filled_lines"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )


def payload_key_profile(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """List the payload keys that each game and platform sends, with frequency and date range."""
    return profile_payload_keys(Lake.open(spark, source, store).raw(APP_EVENTS))
