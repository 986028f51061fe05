"""Top-k row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this form as a partial top-k before the shuffle (``WindowGroupLimit``): each map
    task emits at most ``limit`` rows per key, regardless of skew. Unlike ``min_by`` over a
    struct, it still lets unused columns be pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Nulls sort first in ascending order."""
    return top_per_key(df, key, order_by, 1, "_position").drop("_position")
