"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, shiftright

# Each bucket covers 4,096 consecutive integers.
_BAND_BITS = 12


def exact_median(
    df: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute an integer column's median per key, averaging the middle two for an even count.

    Spark's built-in ``median`` holds a group's distinct values in memory. This counts the rows per
    value bucket, finds the one or two buckets containing the middle ranks, and sorts only those.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*key, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", shiftright(value_col, _BAND_BITS))
    )
    lower = floor((col("_all") + 1) / 2)
    upper = floor(col("_all") / 2) + 1

    def contains_rank(rank: Column) -> Column:
        return rank.between(col("_before") + 1, col("_before") + col("_rows"))

    key_window = Window.partitionBy(*key)
    buckets = counts.groupBy(*key, "_band").agg(F.sum("_rows").alias("_rows"))
    buckets = buckets.withColumns(
        {
            "_all": F.sum("_rows").over(key_window),
            "_before": F.sum("_rows").over(key_window.orderBy("_band")) - col("_rows"),
        }
    )
    median_buckets = buckets.filter(contains_rank(lower) | contains_rank(upper)).drop(
        "_rows"
    )

    bucket_window = Window.partitionBy(*key, "_band").orderBy(value_col)
    values = counts.join(median_buckets, [*key, "_band"]).withColumn(
        "_before", col("_before") + F.sum("_rows").over(bucket_window) - col("_rows")
    )
    return (
        values.filter(contains_rank(lower) | contains_rank(upper))
        .groupBy(*key)
        .agg(avg(value_col).alias(output_col))
    )
