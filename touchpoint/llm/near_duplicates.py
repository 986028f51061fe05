"""Near-duplicate detection using the weighted Jaccard similarity of word shingle bags.

Exact duplicates are collapsed first. Each distinct text gets a BagMinHash signature (see
``bag_minhash``), and LSH banding assigns likely matches to the same buckets. Buckets are then
processed in two passes (see ``tiles``), and every edge is verified against the actual bags:

1. Compare each text only with the centre of each of its buckets: the member with the largest total
   bucket size. This is linear in the bucket size. An original shares more bands with its copies
   than they do with each other, so it becomes the centre of their group regardless of its id.
2. Compare the members outside a bucket's largest group with all other members. This preserves
   every edge that would merge two clusters and avoids pairwise comparisons within a large group.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    struct,
    xxhash64,
)

from touchpoint.llm.bag_minhash import (
    build_shingle_bag,
    compute_signatures,
    weighted_jaccard,
)
from touchpoint.llm.corpus import (
    materialize_lookup,
    text_bytes,
    text_size,
    unique_column_name,
)
from touchpoint.llm.tiles import (
    BLOCK_LOAD,
    BUCKET_KEY,
    NO_BAND,
    compare_in_tiles,
    assign_buckets,
    assign_tiles,
    find_spanning_pairs,
)
from touchpoint.llm.workers import make_text_udf
from touchpoint.operators.graph import connected_components_from_edges
from touchpoint.operators.lineage import materialize
from touchpoint.operators.ranking import first_per_key
from touchpoint.operators.sizing import broadcast_if_small

# Each text adds one load unit to its block, plus one per this many bytes.
_BYTES_PER_LOAD_UNIT = 32 << 10
# Reject pairs whose matching slot count is this many standard deviations below the threshold mean.
_PREFILTER_STD_DEVS = 5.5
# The two ids of an edge, and the number of edges in its tile.
_EDGE_COLUMNS = ["left", "right", "crowd"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate matching.

    The default banding has a false negative rate of 3 in a million at a similarity of 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5

    def sign(self, texts: list[str]) -> list[bytes]:
        bags = [build_shingle_bag(text, self.shingle_words) for text in texts]
        return [
            row.tobytes()
            for row in compute_signatures(bags, self.bands * self.band_slots)
        ]

    def decode(self, signatures: bytes) -> np.ndarray:
        return np.frombuffer(signatures, "<u2").reshape(-1, self.bands, self.band_slots)

    def is_likely(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        expected = self.threshold * self.bands * self.band_slots
        std_dev = np.sqrt(expected * (1 - self.threshold))
        matching_slots = (left == right).sum(axis=(2, 3), dtype=np.uint16)
        return matching_slots >= expected - _PREFILTER_STD_DEVS * std_dev

    def links(self, tile: pa.RecordBatch, pairs: np.ndarray) -> np.ndarray:
        get_bag = cache(
            lambda row: build_shingle_bag(
                tile["text"][row].as_py() or "", self.shingle_words
            )
        )

        def is_match(left: int, right: int) -> bool:
            return weighted_jaccard(get_bag(left), get_bag(right)) >= self.threshold

        ids = tile["id"].to_numpy()[find_spanning_pairs(pairs, is_match)]
        return np.column_stack([ids, np.full(len(ids), len(ids))])


def with_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Add ``class_id``, the minimum id in each connected component, and ``kept``, true for that id.

    Null text is treated as empty, and all blank texts form one cluster. A text shorter than one
    shingle only matches texts with the same words. Rows that share an id count as one document and
    belong to the same cluster. Rows with a null id are not compared; they have no cluster and are kept.
    """
    member_col = unique_column_name(docs, "member")
    cluster_col = unique_column_name(docs, "least")
    clusters = broadcast_if_small(
        _find_duplicate_clusters(docs, similarity, block_load).toDF(
            member_col, cluster_col
        )
    )
    output_columns = {
        "class_id": coalesce(cluster_col, "doc_id"),
        "kept": col(cluster_col).isNull(),
    }
    joined = docs.join(clusters, col("doc_id") == col(member_col), "left")
    return joined.withColumns(output_columns).drop(member_col, cluster_col)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Keep one row per cluster (see ``with_duplicate_clusters``) and all rows with a null id.

    If several rows share a cluster's minimum id, keep the one whose text sorts first.
    """
    duplicate_ids = _find_duplicate_clusters(docs, similarity, block_load).select(
        col("member").alias("doc_id")
    )
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    shared_ids = materialize_lookup(id_counts.filter("count > 1").select("doc_id"))
    deduplicated = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    if not shared_ids.isEmpty():
        first_rows = first_per_key(
            deduplicated.join(shared_ids, "doc_id", "left_semi"), ["doc_id"], ["text"]
        )
        deduplicated = deduplicated.join(shared_ids, "doc_id", "left_anti").union(
            first_rows
        )
    return deduplicated.to(docs.schema)


def _find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_load: int
) -> DataFrame:
    """Return ``member`` and ``component`` for every id except the minimum of each cluster."""
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text").filter(
        "id IS NOT NULL"
    )
    texts = texts.withColumn("key", xxhash64(text_bytes()))
    distinct, exact_edges = _deduplicate_exact(texts, similarity)
    members = _find_candidate_buckets(distinct, similarity.bands)
    candidate_keys = materialize_lookup(members.select("key").distinct())
    candidate_texts = materialize(
        first_per_key(texts.join(candidate_keys, "key", "left_semi"), ["key"], ["id"])
    )

    def find_edges(candidates: DataFrame, group: Column) -> DataFrame:
        tiles = _build_unresolved_tiles(
            candidates.withColumn("group", group), distinct, block_load
        )
        return compare_in_tiles(
            tiles, similarity, candidate_texts, similarity.links, _EDGE_COLUMNS
        )

    stars, buckets = _regroup_buckets(members)
    centre_edges = materialize(find_edges(stars, col("key") != col("bucket")))
    edges_by_member = centre_edges.groupBy(col("right").alias("id"))
    leaders = edges_by_member.agg(
        F.max(struct("crowd", "left"))["left"].alias("leader")
    )
    remaining_edges = find_edges(
        buckets.join(materialize_lookup(leaders), "id", "left"),
        coalesce("leader", "id"),
    )
    return connected_components_from_edges(
        centre_edges.union(remaining_edges).drop("crowd").union(exact_edges)
    )


def _deduplicate_exact(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct text's signature and minimum id, and edges from its exact duplicates."""
    signature = make_text_udf(texts.sparkSession, similarity.sign, "binary")("text")
    load = floor(text_size() / _BYTES_PER_LOAD_UNIT) + 1
    signatures = materialize(
        texts.select("id", "key", signature.alias("sketch"), load.alias("load"))
    )
    grouped = signatures.groupBy("key", "sketch", "load")
    distinct = materialize(
        grouped.agg(F.min("id").alias("id"), F.max("id").alias("last_id"))
    )

    # Include the signature hash in the join key to distinguish texts whose keys collide.
    join_keys = ["key", xxhash64("sketch").alias("check")]
    originals = distinct.filter("id < last_id").select(
        *join_keys, col("id").alias("original")
    )
    duplicates = signatures.select(*join_keys, "id").join(
        materialize_lookup(originals), ["key", "check"]
    )
    return distinct, duplicates.select("id", "original")


def _find_candidate_buckets(distinct: DataFrame, bands: int) -> DataFrame:
    """Return the members of non-singleton buckets, each with the total size of its buckets."""
    banded = assign_buckets(distinct, bands).select(*BUCKET_KEY, "id", "key", "load")
    shared_buckets = materialize_lookup(
        banded.groupBy(*BUCKET_KEY).count().filter("count > 1")
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("key"))
    return materialize(
        banded.join(shared_buckets, BUCKET_KEY).withColumn("reach", total_bucket_size)
    )


def _regroup_buckets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return star memberships for the first pass and bucket memberships for the second.

    A star is the union of the buckets that share a centre, identified by the centre's key. It
    replaces those buckets when they overlap enough that merging them yields fewer candidate pairs.
    """
    centres = members.groupBy(*BUCKET_KEY).agg(
        F.max(struct("reach", "key"))["key"].alias("centre")
    )
    with_centres = members.join(materialize_lookup(centres), BUCKET_KEY)
    stars = with_centres.groupBy("centre", "id", "key", "load").agg(
        F.sum("count").alias("met")
    )
    stars = materialize(stars).withColumns(
        {"band": lit(NO_BAND), "bucket": col("centre")}
    )
    star_sparsity = stars.groupBy("centre").agg(
        (count("*") > avg("met")).alias("is_loose")
    )
    sparse_centres = materialize_lookup(
        star_sparsity.filter("is_loose").select("centre")
    )
    columns = [*BUCKET_KEY, "id", "key", "load"]
    merged_buckets = stars.join(sparse_centres, "centre", "left_anti").select(columns)
    unmerged_buckets = with_centres.join(sparse_centres, "centre", "left_semi").select(
        columns
    )
    return stars, materialize(merged_buckets.union(unmerged_buckets))


def _build_unresolved_tiles(
    members: DataFrame, distinct: DataFrame, block_load: int
) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except those within its largest ``group``."""
    groups = members.groupBy(*BUCKET_KEY, "group").agg(F.sum("load").alias("load"))
    buckets = groups.groupBy(*BUCKET_KEY).agg(
        F.sum("load").alias("total"), F.max(struct("load", "group")).alias("largest")
    )
    unresolved = members.join(
        materialize_lookup(buckets.filter("largest.load < total")), BUCKET_KEY
    )
    with_signatures = unresolved.join(distinct.select("key", "sketch"), "key")
    in_largest_group = col("group") == col("largest.group")
    return assign_tiles(
        with_signatures, col("total"), col("largest.load"), in_largest_group, block_load
    )
