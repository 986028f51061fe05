"""Character changes between a game's consecutive full snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, unix_date, when

from touchpoint.functions.numbers import total
from touchpoint.lake import Lake
from touchpoint.sources.raw import CMS_CHARACTERS


def compare_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compare each snapshot with the game's previous one. Reappearing characters count as added."""
    snapshot_key = ("game_code", "snapshot_date")
    characters = (
        snapshots.filter(col("character_id").isNotNull())
        .groupBy(*snapshot_key, "character_id")
        .agg(
            F.max("level").alias("level"),
            (count_if("is_banned") > 0).alias("is_banned"),
        )
    )
    character_window = Window.partitionBy("game_code", "character_id").orderBy(
        "snapshot_date"
    )
    changes = characters.withColumns(
        {
            "last_seen": lag("snapshot_date").over(character_window),
            "levelled": col("level") > lag("level").over(character_window),
            "banned": col("is_banned") & ~lag("is_banned").over(character_window),
        }
    )
    # This aggregation leaves only a few rows per pair of snapshot dates.
    counts = changes.groupBy(*snapshot_key, "last_seen", "levelled", "banned").count()
    game_window = Window.partitionBy("game_code").orderBy(unix_date("snapshot_date"))
    prev_date = F.max("snapshot_date").over(
        game_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    retained_count = when(col("last_seen") == col("previous_date"), col("count"))
    totals = (
        counts.withColumn("previous_date", prev_date)
        .groupBy(*snapshot_key, "previous_date")
        .agg(
            F.sum("count").alias("characters"),
            total(retained_count).alias("stayed"),
            total(when(col("levelled"), retained_count)).alias("levelled_up"),
            total(when(col("banned"), retained_count)).alias("newly_banned"),
        )
    )
    turnover = totals.withColumns(
        {
            "added": col("characters") - col("stayed"),
            "vanished": lag("characters").over(game_window) - col("stayed"),
        }
    )
    return turnover.filter(col("previous_date").isNotNull()).drop("stayed")


def character_turnover(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count characters added, removed, levelled up and banned since the previous snapshot.

    These counts also reveal truncated snapshots.
    """
    return compare_snapshots(Lake.open(spark, source, store).raw(CMS_CHARACTERS))
