"""Find cliques in the cosine similarity graph without pairwise comparisons.

Angular distance satisfies the triangle inequality, so two vectors within half the threshold angle
of the same centroid share an edge. This holds for any centroid: the choice of centroids affects
only how many pairwise comparisons are saved, never correctness.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    col,
    collect_list,
    count,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from touchpoint.llm.corpus import materialize_lookup
from touchpoint.llm.tiles import BUCKET_KEY
from touchpoint.operators.lineage import materialize

# Well above the rounding error of cosine similarity, so no pair below the threshold is accepted.
_MARGIN = 1e-9


def find_cliques(
    hot_buckets: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return (key, clique) for vectors in groups with pairwise cosine above ``threshold``.

    ``hot_buckets`` (band, bucket, count, key) lists the members of oversized buckets, and
    ``vectors`` (key, embedding) their embeddings. Vectors are clustered by their largest bucket
    (``home``), with the mean direction as centroid. Each bucket's most common cluster is a
    candidate for its members, which join the largest candidate with a close enough centroid, if any.
    """
    largest_buckets = hot_buckets.groupBy("key").agg(
        F.max(struct("count", *BUCKET_KEY)).alias("fullest")
    )
    cluster_id = xxhash64("fullest", size("embedding"))
    embedding = col("embedding")
    clustered = vectors.join(largest_buckets, "key")
    clustered = materialize(
        clustered.select(
            "key", cluster_id.alias("home"), _normalize(embedding).alias("unit")
        )
    )

    cluster_counts = (
        hot_buckets.join(clustered, "key")
        .groupBy(*BUCKET_KEY, "home")
        .agg(count("*").alias("votes"))
    )
    top_clusters = cluster_counts.groupBy(*BUCKET_KEY).agg(
        F.max(struct("votes", "home"))["home"].alias("home")
    )
    candidates = (
        hot_buckets.join(materialize_lookup(top_clusters), BUCKET_KEY)
        .select("key", "home")
        .distinct()
    )
    candidates = candidates.join(clustered.drop("home"), "key").join(
        materialize_lookup(_compute_centroids(clustered)), "home"
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    matches = candidates.filter(
        _dot(col("unit"), col("centre")) >= half_angle_cosine + _MARGIN
    )
    return matches.groupBy("key").agg(
        F.max(struct("size", "home"))["home"].alias("clique")
    )


def max_abs_value(vector: Column) -> Column:
    """Return the largest absolute value, or NaN if present, since NaN sorts above infinity."""
    return greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))


def _compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return each cluster's ``size`` and unit centroid ``centre`` (null if the sum is zero)."""
    by_dimension = clustered.select(
        "home", posexplode("unit").alias("axis", "part")
    ).groupBy("home", "axis")
    dimension_sums = by_dimension.agg(
        F.sum("part").alias("part"), count("*").alias("size")
    )
    sum_vector = sort_array(collect_list(struct("axis", "part")))["part"]
    cluster_sums = dimension_sums.groupBy("home").agg(
        F.max("size").alias("size"), sum_vector.alias("total")
    )
    return cluster_sums.select("home", "size", _normalize(col("total")).alias("centre"))


def _normalize(vector: Column) -> Column:
    """L2-normalize a vector in double precision, scaling it down first to avoid overflow."""
    scaled = _divide_vector(vector, max_abs_value(vector))
    return _divide_vector(scaled, sqrt(_dot(scaled, scaled)))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    # Referencing the divisor inside the lambda would re-evaluate it for every element.
    divisors = array_repeat(divisor.cast("double"), size(vector))
    return zip_with(vector, divisors, lambda x, y: try_divide(x, y))


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if the vectors differ in length."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
