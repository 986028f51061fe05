"""Predict which players active in the last two weeks will churn in the next two.

The model is trained at a cutoff 28 days before the data ends and scored at a cutoff 14 days before
it ends. No later data leaks into the scores, so the result also serves as a holdout evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, date_sub, datediff, lit, when

from touchpoint.analytics.activity import read_player_days
from touchpoint.functions.numbers import total
from touchpoint.lake import Lake
from touchpoint.learning.fitting import (
    fit_classifier,
    save_model,
    scaled,
    with_prediction,
)
from touchpoint.operators.columns import get_max_value
from touchpoint.operators.lineage import materialize

HORIZON_DAYS = 14


def churn_features() -> dict[str, Column]:
    """Return feature aggregations up to the cutoff. ``days_ago`` is relative to the cutoff."""
    days_ago = col("days_ago")
    is_past = days_ago >= 0
    logged_in = is_past & (col("logins") > 0)
    return {
        "days_since_login": scaled(F.min(when(logged_in, days_ago))),
        "days_since_first_login": scaled(F.max(when(logged_in, days_ago))),
        "active_days": scaled(count_if(logged_in)),
        **{
            f"active_days_of_{window_days}": scaled(
                count_if(logged_in & (days_ago < window_days))
            )
            for window_days in (3, 7, HORIZON_DAYS)
        },
        "past_logins": scaled(total(when(is_past, col("logins")))),
        "past_topups": scaled(total(when(is_past, col("transactions")))),
        "past_spend": scaled(total(when(is_past, col("revenue")))),
    }


def build_churn_examples(player_days: DataFrame, cutoff: Column) -> DataFrame:
    """Return one row per player active at ``cutoff``, with features and the churn label."""

    def has_login_between(min_days_ago: int, max_days_ago: int) -> Column:
        return bool_or(
            (col("logins") > 0) & col("days_ago").between(min_days_ago, max_days_ago)
        )

    by_player = player_days.withColumn("days_ago", datediff(cutoff, "day")).groupBy(
        "game_code", "account_id"
    )
    examples = by_player.agg(
        *(feature.alias(name) for name, feature in churn_features().items()),
        has_login_between(0, HORIZON_DAYS - 1).alias("is_active"),
        (~has_login_between(-HORIZON_DAYS, -1)).cast("int").alias("churned"),
    )
    return examples.filter("is_active")


def churn_prediction(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Predict each recently active player's probability of not logging in for the next 14 days."""
    lake = Lake.open(spark, source, store)
    player_days = materialize(read_player_days(lake).drop("regist_date", "first_topup"))
    last_day = lit(get_max_value(player_days.filter("logins > 0"), "day")).cast("date")
    training = materialize(
        build_churn_examples(player_days, date_sub(last_day, 2 * HORIZON_DAYS))
    )
    model = fit_classifier(training, list(churn_features()), col("churned"))
    save_model(lake.store, "churn", model)
    holdout = build_churn_examples(player_days, date_sub(last_day, HORIZON_DAYS))
    scored = with_prediction(holdout, model, "score")
    return scored.select("game_code", "account_id", "churned", "score")
