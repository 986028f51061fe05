"""Detect records corrected after their initial load, and audit stored models for missed changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    datediff,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from touchpoint.functions.numbers import billed_revenue
from touchpoint.lake import RUN_DELAY_DAYS, Dataset, Lake
from touchpoint.models.loading import LAST_RUN_DATE
from touchpoint.models.logins import FACT_LOGIN
from touchpoint.plans.backfill import backfill_all_logins
from touchpoint.scope import LOOKBACK_DAYS
from touchpoint.sources.raw import TOPUPS

_CORRECTABLE_COLUMNS = TOPUPS.schema.without("trans_id", "loaded_at").names


def find_corrections(extracts: DataFrame) -> DataFrame:
    """Return the top-ups whose latest extract differs from their first."""
    version = struct("loaded_at", *_CORRECTABLE_COLUMNS)
    topups = extracts.groupBy("trans_id").agg(
        min_by(version, "loaded_at").alias("first"),
        max_by(version, "loaded_at").alias("last"),
    )
    first, last = col("first"), col("last")
    changed_columns = (
        when(~first[name].eqNullSafe(last[name]), name) for name in _CORRECTABLE_COLUMNS
    )
    amount_delta = zeroifnull(last["topup_amount"]) - zeroifnull(first["topup_amount"])
    days_late = (
        datediff(last["loaded_at"].cast("date"), last["topup_date"]) - RUN_DELAY_DAYS
    )
    return topups.filter(
        first.dropFields("loaded_at") != last.dropFields("loaded_at")
    ).select(
        "trans_id",
        "last.game_code",
        "last.topup_date",
        last["loaded_at"].alias("corrected_at"),
        concat_ws(",", *changed_columns).alias("changed_columns"),
        billed_revenue(amount_delta).alias("revenue_change"),
        (days_late > LOOKBACK_DAYS).alias("beyond_lookback"),
    )


def audit_model(lake: Lake, model: Dataset) -> DataFrame:
    """Reconcile a stored model against what a full reload would produce, with counts per game."""
    key_columns = list(model.table.key)
    values = struct(*model.table.schema.without(*key_columns, LAST_RUN_DATE).names)
    joined = (
        model.table.read(lake.store)
        .select(*key_columns, values.alias("stored"))
        .join(
            lake.derive(model).select(*key_columns, values.alias("due")),
            key_columns,
            "full",
        )
    )
    stored, expected = col("stored"), col("due")
    return joined.groupBy("game_code").agg(
        count_if(stored == expected).alias("current_rows"),
        count_if(stored != expected).alias("outdated_rows"),
        count_if(stored.isNull()).alias("missing_rows"),
        count_if(expected.isNull()).alias("surplus_rows"),
    )


def topup_corrections(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """List corrected top-ups: changed columns, revenue impact, and if they missed the lookback."""
    return find_corrections(Lake.open(spark, source, store).raw(TOPUPS))


def login_refresh_audit(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count the login rows that daily refreshes left incorrect, to show when to reload a game.

    If the store has no login table yet, it is first backfilled as daily runs would have left it.
    """
    lake = Lake.open(spark, source, store)
    if not FACT_LOGIN.table.exists(lake.store):
        backfill_all_logins(lake)
    return audit_model(lake, FACT_LOGIN)
