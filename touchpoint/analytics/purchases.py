"""In-app purchase analytics: order outcomes, billing reconciliation and level at purchase."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from touchpoint.events.app import APP_LEVEL, APP_PURCHASE, app_table, is_payment
from touchpoint.events.registrations import USER_KEY
from touchpoint.functions.labels import OS_TYPES, is_non_empty, is_valid_id
from touchpoint.functions.numbers import billed_revenue
from touchpoint.functions.times import seconds_between
from touchpoint.ingest.logs import TOPUP_LOG
from touchpoint.lake import Lake
from touchpoint.operators.asof import asof_join
from touchpoint.operators.lineage import materialize
from touchpoint.operators.ranking import first_per_key
from touchpoint.settings import APP_PLATFORMS

ORDER_KEY = ("game_code", "order_id")


def resolve_order_outcomes(purchase_events: DataFrame) -> DataFrame:
    """Return one row per order. Outcome precedence is paid, pending, failed, then abandoned."""

    def has_event_suffix(suffix: str) -> Column:
        return col("event_name").endswith(suffix)

    started_at = F.min(when(has_event_suffix("start_iap"), col("event_time")))
    paid_at = F.min(when(has_event_suffix("pay_success"), col("event_time")))
    had_failure = bool_or(has_event_suffix("pay_fail"))
    outcome = (
        when(bool_or(has_event_suffix("pay_success")), "paid")
        .when(bool_or(has_event_suffix("notyet_success")), "pending")
        .when(had_failure, "failed")
        .otherwise("abandoned")
    )
    orders = purchase_events.filter(is_non_empty("order_id")).groupBy(*ORDER_KEY)
    return orders.agg(
        outcome.alias("outcome"),
        started_at.alias("started_at"),
        paid_at.alias("paid_at"),
        seconds_between(started_at, paid_at).alias("seconds_to_pay"),
        had_failure.alias("had_failure"),
        F.max("package_id").alias("package_id"),
    )


def reconcile_billing(purchase_events: DataFrame, topups: DataFrame) -> DataFrame:
    """Reconcile tracked payments with billed mobile top-ups, joining order ID to transaction ID."""
    payments = purchase_events.filter(is_payment() & is_non_empty("order_id"))
    tracked = first_per_key(payments, ORDER_KEY, ["line_id"]).selectExpr(
        *ORDER_KEY, "line_id", "event_revenue AS tracked_revenue"
    )
    is_mobile = col("os_type").isin([OS_TYPES[platform] for platform in APP_PLATFORMS])
    billed = topups.filter(is_mobile & col("game_code").isNotNull()).select(
        "game_code",
        col("trans_id").cast("string").alias("order_id"),
        "trans_id",
        billed_revenue(col("topup_amount")).alias("billed_revenue"),
    )
    status = (
        when(col("trans_id").isNull(), "not_billed")
        .when(col("line_id").isNull(), "not_tracked")
        .when(col("tracked_revenue") == col("billed_revenue"), "matched")
        .otherwise("amount_differs")
    )
    return tracked.join(billed, list(ORDER_KEY), "full").select(
        *ORDER_KEY, "tracked_revenue", "billed_revenue", status.alias("status")
    )


def get_payments_with_level(
    purchase_events: DataFrame, level_events: DataFrame
) -> DataFrame:
    """As-of join each payment to the player's most recent level, with no lookback limit."""
    payments = purchase_events.filter(is_payment()).select(
        "line_id", *USER_KEY, "event_time", "package_id"
    )
    levels = level_events.select(
        *USER_KEY, "event_time", APP_LEVEL.number().alias("level")
    )
    # The as-of join reads its inputs repeatedly, so materialize them to parse payloads only once.
    events = materialize(
        payments.unionByName(levels, allowMissingColumns=True).filter(
            is_valid_id("user_id") & col("event_time").isNotNull()
        )
    )
    joined = asof_join(
        events.filter(col("line_id").isNotNull()),
        events.filter(col("level").isNotNull()),
        USER_KEY,
        "event_time",
        "backward",
        spread_by="line_id",
        values=["level"],
    )
    return joined.selectExpr(
        *payments.columns, "mark.level", "mark.event_time AS level_time"
    )


def purchase_order_outcomes(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each in-app order with its outcome and time to payment."""
    lake = Lake.open(spark, source, store)
    return resolve_order_outcomes(
        app_table(lake, APP_PURCHASE, "order_id", "package_id")
    )


def purchase_billing_reconciliation(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report whether each order was both tracked and billed, and whether the amounts match."""
    lake = Lake.open(spark, source, store)
    return reconcile_billing(
        app_table(lake, APP_PURCHASE, "order_id"), lake.rows(TOPUP_LOG)
    )


def level_at_purchase(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each in-app payment with the player's level at the time of purchase."""
    lake = Lake.open(spark, source, store)
    purchase_events = app_table(lake, APP_PURCHASE, "user_id", "package_id")
    return get_payments_with_level(
        purchase_events, app_table(lake, APP_LEVEL, "user_id")
    )
