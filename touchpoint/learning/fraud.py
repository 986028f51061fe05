"""Train an install fraud classifier on analysts' review verdicts.

The explicit rules in ``analytics.fraud`` can be presented to a partner as evidence. This model
instead learns weights for the same signals from review outcomes, and adds features too weak to
support a fraud claim: the all-time device count of the IP address, and campaign-level signal rates.
Its scores prioritise the review queue. Suspicious installs are reviewed more often than others
(selection bias), so the scores rank well but overestimate the overall fraud rate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64, zeroifnull

from touchpoint.analytics.fraud import (
    SIGNAL_WEIGHTS,
    build_fraud_evidence,
    fraud_signals,
)
from touchpoint.analytics.spend import CAMPAIGN_KEY
from touchpoint.events.installs import DEVICE
from touchpoint.functions.labels import ORGANIC
from touchpoint.lake import Lake
from touchpoint.learning.fitting import (
    fit_classifier,
    save_model,
    scaled,
    with_prediction,
)
from touchpoint.operators.lineage import materialize
from touchpoint.operators.ranking import first_per_key
from touchpoint.operators.sizing import broadcast_if_small
from touchpoint.sources.raw import APP_EVENTS, APP_INSTALLS, FRAUD_REVIEWS

# Pseudo-count of clean installs added to each campaign to smooth its signal rates.
PRIOR_INSTALLS = 10

_CAMPAIGN_SIGNALS = ("click_injection", "click_flooding", "no_play")
_FEATURES = (
    *SIGNAL_WEIGHTS,
    *(f"campaign_{name}" for name in _CAMPAIGN_SIGNALS),
    "is_paid",
    "address_history",
)


def get_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return the ``is_fraud`` label for each device whose latest review was conclusive."""
    latest_reviews = first_per_key(
        reviews, DEVICE, [desc("reviewed_at"), desc("review_id")]
    )
    conclusive_reviews = latest_reviews.filter(col("verdict").isin("fraud", "clean"))
    return conclusive_reviews.select(
        *DEVICE, (col("verdict") == "fraud").alias("is_fraud")
    )


def build_install_features(evidence: DataFrame) -> DataFrame:
    features = {
        name: zeroifnull(condition.cast("int"))
        for name, condition in fraud_signals().items()
    }
    features["is_paid"] = (col("media_source") != ORGANIC).cast("int")
    features["address_history"] = scaled(col("devices_ever_on_ip") - 1)
    installs = materialize(evidence.withColumns(features))
    smoothed_count = count("*") + PRIOR_INSTALLS
    rate_exprs = (
        (F.sum(name) / smoothed_count).alias(f"campaign_{name}")
        for name in _CAMPAIGN_SIGNALS
    )
    campaign_rates = materialize(installs.groupBy(*CAMPAIGN_KEY).agg(*rate_exprs))
    return installs.join(broadcast_if_small(campaign_rates), list(CAMPAIGN_KEY))


def predict_install_fraud(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each install's probability of a fraud verdict, with its label if it has one.

    The 20% of devices marked ``held_out`` are excluded from training and used for evaluation.
    """
    lake = Lake.open(spark, source, store)
    installs = build_install_features(
        build_fraud_evidence(lake.raw(APP_INSTALLS), lake.raw(APP_EVENTS))
    )
    labels = broadcast_if_small(materialize(get_fraud_labels(lake.raw(FRAUD_REVIEWS))))
    is_held_out = pmod(xxhash64(*DEVICE), lit(5)) == 0
    examples = installs.join(labels, list(DEVICE), "left").withColumn(
        "held_out", is_held_out
    )
    training = examples.filter("is_fraud IS NOT NULL AND NOT held_out")
    model = fit_classifier(training, _FEATURES, col("is_fraud"))
    save_model(lake.store, "install_fraud", model)
    return with_prediction(examples, model, "fraud_chance").select(
        "line_id",
        *CAMPAIGN_KEY,
        "device_id",
        "install_time",
        "fraud_chance",
        "is_fraud",
        "held_out",
    )
