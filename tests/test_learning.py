"""Tests for player models: scored population, holdout accuracy and data leakage."""

from datetime import timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.awkward import GAMES
from tests.support import (
    timestamp_at,
    day,
    get_reference_rows,
    read_source,
    collect_sorted_rows,
    sample,
    write_source,
)
from touchpoint import queries
from touchpoint.analytics.activity import read_player_days
from touchpoint.lake import Lake
from touchpoint.learning.fitting import load_latest_model, with_prediction
from touchpoint.learning.fraud import get_fraud_labels
from touchpoint.learning.new_users import build_new_user_features
from touchpoint.learning.segments import SEGMENT_CENTROIDS, FEATURE_COLUMNS
from touchpoint.sources.raw import FRAUD_REVIEWS

PLAYER_KEY = ["game_code", "account_id"]


@cache
def facts(source: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return logins and transactions with ``ago`` (days before the last login) and account ``age``."""
    logins = pd.DataFrame(get_reference_rows(source, "fact_login"))
    transactions = pd.DataFrame(get_reference_rows(source, "fact_transaction"))
    last_date = logins["login_date"].max()
    logins["ago"] = [
        (last_date - login_date).days for login_date in logins["login_date"]
    ]
    transactions["ago"] = [
        (last_date - topup_date).days for topup_date in transactions["topup_date"]
    ]
    joined_ago = logins.groupby(PLAYER_KEY)["ago"].max().rename("joined_ago")
    return tuple(
        df.join(joined_ago, on=PLAYER_KEY).eval("age = joined_ago - ago")
        for df in (logins, transactions)
    )


def players(df: pd.DataFrame) -> set[tuple]:
    return set(zip(df["game_code"], df["account_id"]))


def get_player_revenue(
    players_df: pd.DataFrame, transactions: pd.DataFrame
) -> list[int]:
    totals = transactions.groupby(PLAYER_KEY)["revenue"].sum()
    return totals.reindex(
        pd.MultiIndex.from_frame(players_df[PLAYER_KEY]), fill_value=0
    ).tolist()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(labels) - num_positives)


def log_loss(labels: pd.Series, scores) -> float:
    return -np.mean(np.where(labels == 1, np.log(scores), np.log(1 - scores)))


def test_payer_propensity(spark):
    logins, transactions = facts(sample("sf0.1"))
    scored = queries.payer_propensity(spark, sample("sf0.1")).toPandas()
    holdout_players = players(logins.query("14 <= joined_ago <= 27"))
    assert (
        players(scored) == holdout_players
        and len(scored) == len(holdout_players) >= 1000
    )
    assert players(scored.query("paid_later == 1")) == holdout_players & players(
        transactions.query("3 <= age <= 14")
    )
    labels = scored["paid_later"]
    assert roc_auc(labels, scored["score"]) >= 0.8
    assert log_loss(labels, scored["score"]) < log_loss(labels, labels.mean())


def test_early_revenue_forecast(spark):
    logins, transactions = facts(sample("sf0.1"))
    forecast = queries.early_revenue_forecast(spark, sample("sf0.1")).toPandas()
    assert players(forecast) == players(logins.query("14 <= joined_ago <= 27"))
    assert forecast["early_revenue"].tolist() == get_player_revenue(
        forecast, transactions.query("0 <= age <= 2")
    )
    assert forecast["later_revenue"].tolist() == get_player_revenue(
        forecast, transactions.query("3 <= age <= 14")
    )
    assert forecast["predicted_revenue"].between(0, np.inf, inclusive="left").all()
    ranked_revenue = forecast.sort_values("predicted_revenue")["later_revenue"].clip(
        0, 2_000_000
    )
    assert (
        ranked_revenue.tail(len(ranked_revenue) // 5).sum()
        >= 0.7 * ranked_revenue.sum()
    )
    assert (
        0.5 < forecast["predicted_revenue"].sum() / forecast["later_revenue"].sum() < 2
    )


def test_churn_prediction(spark):
    logins, _ = facts(sample("sf0.1"))
    scored = queries.churn_prediction(spark, sample("sf0.1")).toPandas()
    active_players = players(logins.query("14 <= ago <= 27"))
    assert (
        players(scored) == active_players and len(scored) == len(active_players) >= 1000
    )
    assert players(scored.query("churned == 1")) == active_players - players(
        logins.query("ago < 14")
    )
    labels = scored["churned"]
    assert roc_auc(labels, scored["score"]) >= 0.7
    assert log_loss(labels, scored["score"]) < log_loss(labels, labels.mean())


def test_player_segments(spark, store):
    logins, transactions = facts(sample("sf0.1"))
    segments = queries.player_segments(spark, sample("sf0.1"), store.path).toPandas()
    segments = segments.sort_values(PLAYER_KEY)
    assert (
        segments["active_days"].tolist()
        == logins.groupby(PLAYER_KEY)["ago"].nunique().tolist()
    )
    assert (
        segments["days_since_login"].tolist()
        == logins.groupby(PLAYER_KEY)["ago"].min().tolist()
    )
    assert segments["revenue"].tolist() == [
        max(revenue, 0) for revenue in get_player_revenue(segments, transactions)
    ]

    features = np.log1p(segments[list(FEATURE_COLUMNS)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments["segment"] == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments["segment"]).mean() >= 0.98
    assert ((features - centroids[segments["segment"]]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()

    stored = np.array(collect_sorted_rows(SEGMENT_CENTROIDS.read(store)))
    assert (
        stored[:, 1].tolist()
        == segments["segment"].value_counts().sort_index().tolist()
    )
    assert stored[:, 2:5] == pytest.approx(centroids)


@pytest.mark.parametrize(
    "name, column, hidden_days",
    [
        ("payer_propensity", "score", 12),
        ("early_revenue_forecast", "predicted_revenue", 12),
        ("churn_prediction", "score", 14),
    ],
)
def test_holdout_period_does_not_leak_into_scores(
    spark, tmp_path, name, column, hidden_days
):
    source = sample("sf0.01")
    logins = read_source(source, "account_logins")
    topups = read_source(source, "topups")
    last_date = max(row["login_date"] for row in logins)
    cutoff_date = last_date - timedelta(days=hidden_days)
    source_without_outcomes = write_source(
        tmp_path,
        games=read_source(source, "games"),
        account_logins=[
            row for row in logins if not cutoff_date < row["login_date"] < last_date
        ],
        topups=[row for row in topups if row["topup_date"] <= cutoff_date],
    )

    def compute_scores(source_dir: str) -> dict:
        rows = collect_sorted_rows(
            getattr(queries, name)(spark, source_dir), *PLAYER_KEY, column
        )
        return {row[:2]: row[2] for row in rows}

    assert compute_scores(source_without_outcomes) == pytest.approx(
        compute_scores(source), rel=1e-6
    )


def test_saved_model_reproduces_predictions(spark, awkward_source, store):
    forecast_df = queries.early_revenue_forecast(spark, awkward_source, store.path)
    features_df = build_new_user_features(
        read_player_days(Lake.open(spark, awkward_source))
    )
    rescored_df = with_prediction(
        features_df, load_latest_model(store, "early_revenue"), "predicted_revenue"
    )
    original = set(collect_sorted_rows(forecast_df, *PLAYER_KEY, "predicted_revenue"))
    assert original and original < set(
        collect_sorted_rows(rescored_df, *PLAYER_KEY, "predicted_revenue")
    )


@pytest.mark.parametrize("first_day", [0, 10], ids=["one outcome", "no training users"])
def test_prediction_is_constant_for_single_class_or_empty_training_set(
    spark, tmp_path, first_day
):
    logins = [
        dict(
            log_id=n,
            account_id=n,
            game_code="alpha",
            login_date=day(offset),
            loaded_at=timestamp_at(40),
        )
        for n, offset in enumerate([first_day, 10, 11, 30])
    ]
    source = write_source(tmp_path, games=GAMES, account_logins=logins)
    assert set(
        collect_sorted_rows(queries.payer_propensity(spark, source), "score")
    ) == {(0.0,)}
    assert set(
        collect_sorted_rows(
            queries.early_revenue_forecast(spark, source), "predicted_revenue"
        )
    ) == {(0.0,)}
    assert (
        len(set(collect_sorted_rows(queries.churn_prediction(spark, source), "score")))
        == 1
    )
    segments_df = queries.player_segments(spark, source)
    pairs = set(collect_sorted_rows(segments_df, "days_since_login", "segment"))
    assert (
        len(pairs)
        == len({days for days, _ in pairs})
        == len({segment for _, segment in pairs})
    )


def test_fraud_model_auc_on_holdout_devices(spark):
    scored = queries.install_fraud_prediction(spark, sample("sf0.1")).toPandas()
    assert scored["line_id"].is_unique and scored["fraud_chance"].between(0, 1).all()
    holdout = scored[scored["held_out"]].dropna(subset="is_fraud")
    assert len(holdout) > 400
    assert roc_auc(holdout["is_fraud"].astype(int), holdout["fraud_chance"]) > 0.85


def test_fraud_labels_use_latest_review_per_device(spark):
    verdicts = {
        "d": ["fraud", "clean"],
        "e": ["clean", "fraud"],
        "f": ["fraud", "inconclusive"],
    }
    rows = [
        (n, "a", device, timestamp_at(0), v)
        for device, history in verdicts.items()
        for n, v in enumerate(history)
    ]
    labels_df = get_fraud_labels(spark.createDataFrame(rows, FRAUD_REVIEWS.schema.ddl))
    assert collect_sorted_rows(labels_df) == [("a", "d", False), ("a", "e", True)]
