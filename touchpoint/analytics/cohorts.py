"""Cohort retention and lifetime value by registration date and media source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from touchpoint.functions.numbers import safe_divide, total
from touchpoint.lake import Lake
from touchpoint.models.loading import PLAYER_KEY
from touchpoint.models.logins import FACT_LOGIN
from touchpoint.models.revenue import FACT_TRANSACTION
from touchpoint.models.users import DIM_USER

RETENTION_AGES = (1, 3, 7, 14, 30)
LTV_AGES = (0, 3, 7, 14, 30)


def _aggregate_by_age(
    df: DataFrame,
    cohort_key: Sequence[str],
    metrics: dict[int, list[Column]],
    max_date: Column,
) -> DataFrame:
    """Aggregate all ages in one pass, then unpivot to one row per age each cohort has reached."""
    ages = (struct(lit(age).alias("day_n"), *exprs) for age, exprs in metrics.items())
    cohorts = df.groupBy(*cohort_key).agg(array(*ages).alias("ages"))
    return cohorts.select(*cohort_key, inline("ages")).filter(
        date_add("regist_date", col("day_n")) <= max_date
    )


def retention(
    users: DataFrame, logins: DataFrame, ages: Sequence[int] = RETENTION_AGES
) -> DataFrame:
    """Compute the share of each cohort that logs in exactly N days after registration."""
    # The collected set is bounded: at most one entry per player and calendar day.
    login_dates = logins.groupBy(*PLAYER_KEY).agg(
        collect_set("login_date").alias("days")
    )

    def is_retained(age: int) -> Column:
        return array_contains("days", date_add("regist_date", age))

    metrics = {
        n: [
            count("*").alias("cohort_users"),
            count_if(is_retained(n)).alias("retained_users"),
        ]
        for n in ages
    }
    cohorts = _aggregate_by_age(
        users.join(login_dates, list(PLAYER_KEY), "left"),
        ("game_code", "regist_date", "media_source"),
        metrics,
        logins.select(F.max("login_date")).scalar(),
    )
    return cohorts.withColumn(
        "retention_rate", safe_divide("retained_users", "cohort_users")
    )


def compute_lifetime_value(
    users: DataFrame, transactions: DataFrame, ages: Sequence[int] = LTV_AGES
) -> DataFrame:
    """Compute each cohort's cumulative revenue per user from registration through each age."""
    daily_revenue = transactions.groupBy(*PLAYER_KEY, "topup_date").agg(
        F.sum("revenue").alias("revenue")
    )
    cohort_key = ("game_code", "regist_date", "media_source", "campaign")
    age = datediff("topup_date", "regist_date")
    # A sum over no top-ups is null, which distinguishes non-payers from payers who net to 0.
    user_revenue = (
        users.join(daily_revenue, list(PLAYER_KEY), "left")
        .groupBy("account_id", *cohort_key)
        .agg(
            *(
                F.sum(when(age.between(0, n), col("revenue"))).alias(f"by_{n}")
                for n in ages
            )
        )
    )
    metrics = {
        n: [
            count("*").alias("cohort_users"),
            count(f"by_{n}").alias("payers"),
            total(f"by_{n}").alias("revenue"),
        ]
        for n in ages
    }
    cohorts = _aggregate_by_age(
        user_revenue,
        cohort_key,
        metrics,
        transactions.select(F.max("topup_date")).scalar(),
    )
    return cohorts.withColumn(
        "revenue_per_user", safe_divide("revenue", "cohort_users")
    )


def cohort_retention(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report day-N retention at fixed ages from 1 to 30 days, by registration date and source."""
    lake = Lake.open(spark, source, store).holding(FACT_LOGIN)
    return retention(lake.rows(DIM_USER), lake.rows(FACT_LOGIN))


def cohort_lifetime_value(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report day-N cumulative revenue per user by registration date, source and campaign."""
    lake = Lake.open(spark, source, store).holding(FACT_TRANSACTION)
    return compute_lifetime_value(lake.rows(DIM_USER), lake.rows(FACT_TRANSACTION))
