"""As-of joins: match each row to the nearest earlier or later record with the same key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_first, struct

from touchpoint.functions.times import SECONDS_PER_HOUR, time_bucket
from touchpoint.operators.skew import SALT, with_salt


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    time_col: str,
    direction: Literal["backward", "forward"],
    spread_by: str,
    values: Sequence[str] = (),
) -> DataFrame:
    """Add ``mark``: a struct of ``time_col`` and ``values`` from the nearest ``right`` row.

    Unmatched rows get null. Exact timestamp matches count. Ties resolve to the greatest ``values``
    in a backward join and the least in a forward join. Both inputs are read more than once.

    To avoid a range join, each key is bucketed by hour. Each bucket is searched independently over
    its distinct timestamps, seeded with the nearest match from a summary of the other buckets.
    The final join is salted on ``spread_by`` to distribute rows that share a timestamp.
    """
    nearest, order = {"backward": (F.max, asc), "forward": (F.min, desc_nulls_first)}[
        direction
    ]
    left = with_salt(left, spread_by)
    timeline = (
        right.select(*key, time_col, struct(time_col, *values).alias("mark"))
        .unionByName(left.select(*key, time_col, SALT), allowMissingColumns=True)
        .filter(col(time_col).isNotNull())
        .withColumn("_hour", time_bucket(col(time_col), SECONDS_PER_HOUR))
    )

    hourly = timeline.groupBy(*key, "_hour").agg(nearest("mark").alias("mark"))
    key_window = Window.partitionBy(*key).orderBy(order("_hour"))
    seeds = hourly.withColumn(
        "mark",
        nearest("mark").over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
    )

    by_time = timeline.groupBy(*key, "_hour", time_col, SALT).agg(
        nearest("mark").alias("mark")
    )
    # Seed rows have a null timestamp, so they sort first within their hour.
    hour_window = Window.partitionBy(*key, "_hour").orderBy(order(time_col))
    matches = (
        by_time.unionByName(
            seeds.filter(col("mark").isNotNull()), allowMissingColumns=True
        )
        .withColumn("mark", nearest("mark").over(hour_window))
        .drop("_hour")
    )
    return left.join(matches, [*key, time_col, SALT], "left").drop(SALT)
