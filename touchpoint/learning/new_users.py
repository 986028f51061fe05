"""Predict a new user's payments over the next twelve days from their first three days.

Models are trained on users who registered at least 28 days before the data ends, and score users
who registered in the following two weeks. Their outcomes are known but excluded from training, so
each result also serves as a holdout evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, when

from touchpoint.analytics.activity import read_player_days
from touchpoint.functions.numbers import total
from touchpoint.lake import Lake
from touchpoint.learning.fitting import (
    fit_hurdle_model,
    fit_classifier,
    save_model,
    scaled,
    with_prediction,
)
from touchpoint.operators.columns import get_max_value
from touchpoint.operators.lineage import materialize

# Days are counted from the first login, which is day 0.
FEATURE_WINDOW_END_DAY = 2
OUTCOME_WINDOW_END_DAY = 14

NEW_USER_KEY = ("game_code", "account_id", "regist_date")


def _sum_over_days(column: str, start_day: int, end_day: int) -> Column:
    age_days = datediff("day", "regist_date")
    return total(when(age_days.between(start_day, end_day), col(column)))


def build_early_features() -> dict[str, Column]:
    """Return feature aggregations over a player's activity up to and including day 2."""
    has_paid = col("first_topup") <= date_add("regist_date", FEATURE_WINDOW_END_DAY)
    return {
        **{
            f"logins_on_day_{day}": scaled(_sum_over_days("logins", day, day))
            for day in range(FEATURE_WINDOW_END_DAY + 1)
        },
        "has_paid": F.max(when(has_paid, 1.0).otherwise(0.0)),
        "early_topups": scaled(
            _sum_over_days("transactions", 0, FEATURE_WINDOW_END_DAY)
        ),
        "early_spend": scaled(_sum_over_days("revenue", 0, FEATURE_WINDOW_END_DAY)),
    }


def build_new_user_features(player_days: DataFrame) -> DataFrame:
    """Build the saved models' input: features and outcomes for each player who has logged in."""
    outcome_window = (FEATURE_WINDOW_END_DAY + 1, OUTCOME_WINDOW_END_DAY)
    by_player = player_days.filter(col("regist_date").isNotNull()).groupBy(
        *NEW_USER_KEY
    )
    return by_player.agg(
        *(feature.alias(name) for name, feature in build_early_features().items()),
        _sum_over_days("revenue", 0, FEATURE_WINDOW_END_DAY).alias("early_revenue"),
        _sum_over_days("revenue", *outcome_window).alias("later_revenue"),
        (_sum_over_days("transactions", *outcome_window) > 0)
        .cast("int")
        .alias("paid_later"),
        F.max(when(col("logins") > 0, col("day"))).alias("last_login_date"),
    )


def _split_train_holdout(lake: Lake) -> tuple[DataFrame, DataFrame]:
    users = materialize(build_new_user_features(read_player_days(lake)))
    last_day = lit(get_max_value(users, "last_login_date")).cast("date")
    age_days = datediff(last_day, "regist_date")
    holdout = users.filter(
        age_days.between(OUTCOME_WINDOW_END_DAY, 2 * OUTCOME_WINDOW_END_DAY - 1)
    )
    return users.filter(age_days >= 2 * OUTCOME_WINDOW_END_DAY), holdout


def payer_propensity(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Predict each recent user's probability of paying on days 3 to 14, and save the model."""
    lake = Lake.open(spark, source, store)
    training, holdout = _split_train_holdout(lake)
    model = fit_classifier(training, list(build_early_features()), col("paid_later"))
    save_model(lake.store, "payer_propensity", model)
    return with_prediction(holdout, model, "score").select(
        *NEW_USER_KEY, "paid_later", "score"
    )


def early_revenue_forecast(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Predict each recent user's expected revenue on days 3 to 14, and save the model."""
    lake = Lake.open(spark, source, store)
    training, holdout = _split_train_holdout(lake)
    model = fit_hurdle_model(
        training, list(build_early_features()), col("later_revenue")
    )
    save_model(lake.store, "early_revenue", model)
    forecast = with_prediction(holdout, model, "predicted_revenue")
    return forecast.select(
        *NEW_USER_KEY, "early_revenue", "later_revenue", "predicted_revenue"
    )
