"""Exchange rate lookup for converting billed revenue to USD."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
)

from touchpoint.operators.sizing import broadcast_if_small

BILLING_CURRENCY = "VND"


def with_usd_rate(df: DataFrame, date_col: str, rates: DataFrame) -> DataFrame:
    """Add ``usd_per_unit``, the billing currency's latest valid rate as of ``date_col``.

    Rates are forward-filled to one row per day, so the lookup is an equi-join on date.
    Dates before the first rate get null.
    """
    rate = col("usd_per_unit")
    is_valid = (
        (col("currency") == BILLING_CURRENCY) & (rate > 0) & (rate < float("inf"))
    )
    valid_rates = rates.filter(is_valid)
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    intervals = valid_rates.withColumn(
        "until", coalesce(date_sub(next_date, 1), "rate_date")
    )
    daily_rates = intervals.filter("rate_date <= until").select(
        explode(sequence("rate_date", "until")).alias("rate_date"), rate
    )
    max_rate_date = lit(valid_rates.agg(F.max("rate_date")).first()[0]).cast("date")
    keyed_df = df.withColumn("rate_date", least(date_col, max_rate_date))
    return keyed_df.join(broadcast_if_small(daily_rates), "rate_date", "left").drop(
        "rate_date"
    )
