"""Cluster players into five segments by activity, recency and spend using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from touchpoint.analytics.activity import read_player_days
from touchpoint.lake import Lake
from touchpoint.operators.columns import get_max_value
from touchpoint.operators.lineage import materialize
from touchpoint.parallel import run_concurrently
from touchpoint.sources.partitioned_table import PartitionedTable
from touchpoint.sources.schema import Schema

NUM_SEGMENTS = 5
# K-means can converge to a poor local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 4

FEATURE_COLUMNS = ("active_days", "days_since_login", "revenue")
SCALED_FEATURE_COLUMNS = tuple(f"{feature}_z" for feature in FEATURE_COLUMNS)

SEGMENT_CENTROIDS = PartitionedTable(
    "summaries/player_segments",
    Schema("segment int, players bigint")
    + Schema(
        ", ".join(
            f"{name} double" for name in (*SCALED_FEATURE_COLUMNS, *FEATURE_COLUMNS)
        )
    ),
    ("segment",),
)


def build_player_features(player_days: DataFrame) -> DataFrame:
    login_day = when(col("logins") > 0, col("day"))
    players = player_days.groupBy("game_code", "account_id").agg(
        count(login_day).alias("active_days"),
        F.max(login_day).alias("last_login_date"),
        greatest(F.sum("revenue"), lit(0)).alias("revenue"),
    )
    players = materialize(players.filter(col("active_days") > 0))
    last_day = lit(get_max_value(players, "last_login_date")).cast("date")
    players = players.withColumn(
        "days_since_login", datediff(last_day, "last_login_date")
    )
    return players.select("game_code", "account_id", *FEATURE_COLUMNS)


def with_scaled_features(players: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed feature, or 0 if the feature is constant."""
    log_features = [log1p(feature) for feature in FEATURE_COLUMNS]
    stats = players.agg(
        *(struct(avg(column), stddev_pop(column)) for column in log_features)
    ).first()
    return players.withColumns(
        {
            name: (column - mean) / stddev if stddev else lit(0.0)
            for name, column, (mean, stddev) in zip(
                SCALED_FEATURE_COLUMNS, log_features, stats
            )
        }
    )


def with_segments(players: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add ``segment``. Feature vectors often repeat, so k-means runs on weighted distinct points."""
    if players.isEmpty():
        return players.withColumn("segment", lit(0))
    assembler = VectorAssembler(
        inputCols=list(SCALED_FEATURE_COLUMNS), outputCol="features"
    )
    weighted_points = assembler.transform(
        materialize(players.groupBy(*SCALED_FEATURE_COLUMNS).count())
    )
    make_kmeans = partial(
        KMeans, k=num_segments, weightCol="count", predictionCol="segment", maxIter=100
    )
    fit_tasks = (
        partial(make_kmeans(seed=seed).fit, weighted_points)
        for seed in range(KMEANS_RESTARTS)
    )
    best_model = min(
        run_concurrently(players.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(assembler.transform(players)).drop("features")


def compute_segment_centroids(players: DataFrame) -> DataFrame:
    """Return each segment's size and its centroid in both scaled and original feature units."""
    return players.groupBy("segment").agg(
        count("*").alias("players"),
        *(avg(name).alias(name) for name in SCALED_FEATURE_COLUMNS),
        *(expm1(avg(log1p(feature))).alias(feature) for feature in FEATURE_COLUMNS),
    )


def player_segments(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Assign each player to a segment, and save the segment centroids and sizes."""
    lake = Lake.open(spark, source, store)
    players = with_segments(
        with_scaled_features(build_player_features(read_player_days(lake)))
    )
    SEGMENT_CENTROIDS.replace(lake.store, compute_segment_centroids(players))
    return players.drop(*SCALED_FEATURE_COLUMNS)
