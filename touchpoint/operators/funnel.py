"""Ordered funnels: count the steps each key completes in sequence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from touchpoint.functions.times import SECONDS_PER_HOUR, time_bucket


def steps_taken(
    events: DataFrame, key: Sequence[str], time_col: str, step_col: str, num_steps: int
) -> DataFrame:
    """Return one row per key with the number of completed funnel steps as ``steps_taken``.

    ``step_col`` ranges from 0 to ``num_steps - 1``. A step is completed by its earliest event at
    or after the completion of the previous step.

    Events are read once, with no joins. Each key and hour is reduced to a small transition table
    mapping steps completed before the hour to steps completed after it. These tables are then
    applied in order, so the work for a hot key is partitioned by hour.
    """
    step_flags = events.groupBy(*key, time_col).agg(
        *(
            bool_or(col(step_col) == step).alias(f"_has_{step}")
            for step in range(num_steps)
        )
    )
    step_flags = step_flags.withColumn(
        "_hour", time_bucket(col(time_col), SECONDS_PER_HOUR)
    )
    rest_of_hour = (
        Window.partitionBy(*key, "_hour")
        .orderBy(desc(time_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # _reach_n: steps completed by the end of the hour, given n completed before this timestamp.
    next_reach = lit(num_steps)
    for step in reversed(range(num_steps)):
        max_reach = F.max(when(col(f"_has_{step}"), next_reach).otherwise(step))
        step_flags = step_flags.withColumn(
            f"_reach_{step}", max_reach.over(rest_of_hour)
        )
        next_reach = col(f"_reach_{step}")

    transitions = array(
        *(F.max(f"_reach_{step}") for step in range(num_steps)), lit(num_steps)
    )
    hourly = step_flags.groupBy(*key, "_hour").agg(transitions.alias("reach"))
    completed_steps = aggregate(
        sort_array(collect_list(struct("_hour", "reach"))),
        lit(0),
        lambda acc, hour: hour["reach"][acc],
    )
    return hourly.groupBy(*key).agg(completed_steps.alias("steps_taken"))
