"""Look up a batch's keys in a large stored table without a full scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit


def range_pruned_semi_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` after filtering it to the key range of ``keys_df``.

    The range filter is pushed down to the scan. Stored files are sorted by key and IDs increase
    over time, so all but the recent row groups are skipped. ``keys_df`` is read twice.
    """
    bound_exprs = (
        array(F.min(name), F.max(name)).cast("array<string>") for name in key
    )
    for name, bounds in zip(key, keys_df.agg(*bound_exprs).first()):
        lower, upper = (lit(bound).cast(df.schema[name].dataType) for bound in bounds)
        df = df.filter(col(name).between(lower, upper))
    return df.join(keys_df, list(key), "left_semi")
