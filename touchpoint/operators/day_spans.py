"""Daily totals of measures that are active over a date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
)


def compute_daily_totals(
    df: DataFrame, key: Sequence[str], day: str, **measures: tuple[Column, Column]
) -> DataFrame:
    """Sum the active amounts for each key and calendar day.

    Each measure is an (amount, end date) pair, active from ``day`` through the end date inclusive.
    A range of any length becomes one start delta and one end delta. The deltas are aggregated per
    key and day before being sorted, accumulated and exploded into daily rows.
    """

    def build_delta(effective_date: Column, amounts: dict[str, Column]) -> Column:
        deltas = (
            amounts.get(name, lit(0)).cast("bigint").alias(name) for name in measures
        )
        return struct(effective_date.alias(day), *deltas)

    start_delta = build_delta(
        col(day), {name: amount for name, (amount, _) in measures.items()}
    )
    end_deltas = (
        build_delta(date_add(end_date, 1), {name: -amount})
        for name, (amount, end_date) in measures.items()
    )
    daily_deltas = (
        df.select(*key, inline(array(start_delta, *end_deltas)))
        .groupBy(*key, day)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    window = Window.partitionBy(*key).orderBy(day)
    running_totals = daily_deltas.withColumns(
        {
            "_until": date_sub(lead(day).over(window), 1),
            **{name: F.sum(name).over(window) for name in measures},
        }
    )
    return running_totals.select(
        *key, explode(sequence(day, "_until")).alias(day), *measures
    )
