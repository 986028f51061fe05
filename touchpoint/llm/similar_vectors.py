"""Detect near-duplicate embeddings using binary codes, then verify by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is encoded (see ``binary_codes``) and
indexed in every Hamming table. Codes are compared within each table's buckets (see ``tiles``), and
only vectors with similar codes are fetched for verification. Each tile emits link counts and a
spanning forest rather than all matching pairs. Large groups of near-identical vectors are counted
in aggregate (see ``cliques``), and their members are only compared with non-members in a bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from touchpoint.llm.binary_codes import BinaryEncoder, fit_encoder, normalize_vectors
from touchpoint.llm.cliques import find_cliques, max_abs_value
from touchpoint.llm.corpus import materialize_lookup, unique_column_name
from touchpoint.llm.tiles import (
    BLOCK_LOAD,
    BUCKET_KEY,
    compare_in_tiles,
    assign_buckets,
    assign_tiles,
    find_spanning_pairs,
)
from touchpoint.llm.workers import Batches, map_batches
from touchpoint.operators.graph import connected_components_from_edges
from touchpoint.operators.lineage import materialize
from touchpoint.operators.sizing import broadcast_if_small

SAMPLE_VECTORS = 10_000

# Two independent hashes identify a vector by its content.
_CONTENT_KEY = ["key", "check"]
_MATCH_COLUMNS = [*_CONTENT_KEY, "links", "id", "partner"]


def with_vector_components(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    sample_vectors: int = SAMPLE_VECTORS,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Link rows of ``vectors_df`` (vec_id, embedding) with cosine similarity >= ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the minimum id in
    the connected component; and ``kept``, which is true for that id. The encoder is fitted on at
    most ``sample_vectors`` distinct vectors, targeting ``recall`` for pairs at the threshold and
    higher recall for more similar pairs.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have no id are
    never linked, nor are two vectors of different lengths. Duplicate rows link to each other, and
    rows with the same id belong to one component. Empty input returns an empty result.
    """
    content_hashes = [
        xxhash64(lit(name), "embedding").alias(name) for name in _CONTENT_KEY
    ]
    valid_df = vectors_df.filter(_is_valid_vector())
    valid_df = valid_df.select(
        *content_hashes, col("vec_id").cast("long").alias("id"), "embedding"
    )
    by_content = valid_df.groupBy(*_CONTENT_KEY, "embedding")
    distinct_df = materialize(
        by_content.agg(F.min("id").alias("id"), count("*").alias("rows"))
    )
    matches_df = materialize(
        _find_similar_vectors(
            distinct_df, threshold, recall, sample_vectors, block_load
        )
    )

    duplicates_df = distinct_df.filter("rows > 1").selectExpr(
        *_CONTENT_KEY, "id AS partner", "rows - 1 AS links"
    )
    duplicates_df = materialize_lookup(duplicates_df)
    duplicate_edges_df = valid_df.join(duplicates_df, _CONTENT_KEY).select(
        "id", "partner"
    )
    components_df = connected_components_from_edges(
        matches_df.select("id", "partner").union(duplicate_edges_df)
    )
    link_counts_df = matches_df.select(*_CONTENT_KEY, "links").union(
        duplicates_df.drop("partner")
    )
    totals_df = link_counts_df.groupBy(*_CONTENT_KEY).agg(F.sum("links"))

    temp_cols = [
        unique_column_name(vectors_df, name)
        for name in (*_CONTENT_KEY, "links", "member", "least")
    ]
    key, checksum, link_count, member_id, min_id = map(col, temp_cols)
    join_condition = (
        _is_valid_vector()
        & (content_hashes[0] == key)
        & (content_hashes[1] == checksum)
    )
    joined_df = vectors_df.join(
        materialize_lookup(totals_df.toDF(*temp_cols[:3])), join_condition, "left"
    ).join(
        broadcast_if_small(components_df.toDF(*temp_cols[3:])),
        col("vec_id") == member_id,
        "left",
    )
    output_cols = {
        "n_links": coalesce(link_count, lit(0)),
        "component_id": coalesce(min_id, "vec_id"),
        "kept": min_id.isNull(),
    }
    return joined_df.withColumns(output_cols).drop(*temp_cols)


def _is_valid_vector() -> Column:
    max_abs = max_abs_value(col("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return (
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _find_similar_vectors(
    distinct_df: DataFrame,
    threshold: float,
    recall: float,
    sample_vectors: int,
    block_load: int,
) -> DataFrame:
    """Return partial ``links`` counts per content key, along with (``id``, ``partner``) edges."""
    sample = (
        distinct_df.orderBy("key")
        .limit(sample_vectors)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    unit_vectors = _normalize_embeddings(sample) if len(sample) else np.ones((1, 1))
    coder = fit_encoder(unit_vectors, distinct_df.count(), threshold, recall)
    encoded_df = materialize(
        map_batches(
            distinct_df, partial(_encode_batches, coder), "key long, sketch binary"
        )
    )
    entries_df = assign_buckets(encoded_df, coder.tables).select(*BUCKET_KEY, "key")
    hot_buckets_df = materialize_lookup(
        entries_df.groupBy(*BUCKET_KEY).count().filter(col("count") > block_load)
    )
    hot_entries_df = materialize(entries_df.join(hot_buckets_df, BUCKET_KEY))
    cliques_df = materialize_lookup(
        find_cliques(hot_entries_df, distinct_df, threshold)
    )

    members_df = assign_buckets(
        encoded_df.join(cliques_df, "key", "left"), coder.tables
    )
    tiled_df = _build_unresolved_tiles(
        members_df, hot_entries_df.join(cliques_df, "key", "left"), block_load
    )
    contents_df = distinct_df.join(cliques_df, "key", "left")
    contents_df = contents_df.withColumn("clique", coalesce("clique", "key"))
    cross_clique_df = compare_in_tiles(
        tiled_df, coder, contents_df, partial(_rerank, threshold), _MATCH_COLUMNS
    )
    return cross_clique_df.union(
        _build_clique_links(distinct_df.join(cliques_df, "key"))
    )


def _build_unresolved_tiles(
    members_df: DataFrame, hot_entries_df: DataFrame, block_load: int
) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except pairs within its largest clique."""
    clique_sizes_df = hot_entries_df.groupBy(*BUCKET_KEY, "clique").agg(
        count("*").alias("load")
    )
    largest_clique = F.max(when(col("clique").isNotNull(), struct("load", "clique")))
    bucket_loads_df = clique_sizes_df.groupBy(*BUCKET_KEY).agg(
        F.sum("load").alias("total"), largest_clique.alias("largest")
    )
    bucket_load = coalesce("total", lit(block_load))
    resolved_load = coalesce("largest.load", lit(0))
    unresolved_df = members_df.join(
        materialize_lookup(bucket_loads_df), BUCKET_KEY, "left"
    ).filter(resolved_load < bucket_load)
    return assign_tiles(
        unresolved_df,
        bucket_load,
        resolved_load,
        col("clique") == col("largest.clique"),
        block_load,
    )


def _build_clique_links(members_df: DataFrame) -> DataFrame:
    """Count each clique member's links to other members' rows and add an edge to the minimum id."""
    aggregations = F.sum("rows").alias("total"), F.min("id").alias("partner")
    joined_df = members_df.join(
        materialize_lookup(members_df.groupBy("clique").agg(*aggregations)), "clique"
    )
    return joined_df.withColumn("links", col("total") - col("rows")).select(
        _MATCH_COLUMNS
    )


def _normalize_embeddings(embeddings: pa.Array, min_width: int = 0) -> np.ndarray:
    """Zero-pad embeddings to a common width and scale them to unit length."""
    lengths = embeddings.value_lengths().to_numpy()
    padded = np.zeros((len(lengths), max(lengths.max(), min_width)))
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return normalize_vectors(padded)


def _encode_batches(coder: BinaryEncoder, batches: Batches) -> Batches:
    width = len(coder.centre)
    for batch in filter(len, batches):
        codes = coder.encode(
            _normalize_embeddings(batch["embedding"], width)[:, :width]
        )
        yield pa.record_batch(
            {"key": batch["key"], "sketch": [code.tobytes() for code in codes]}
        )


def _rerank(threshold: float, tile: pa.RecordBatch, pairs: np.ndarray) -> np.ndarray:
    unit_vectors = _normalize_embeddings(tile["embedding"])
    lengths = tile["embedding"].value_lengths().to_numpy()
    (left, right), cliques = pairs.T, tile["clique"].to_numpy()
    is_eligible = (lengths[left] == lengths[right]) & (cliques[left] != cliques[right])
    pairs = pairs[
        is_eligible & ((unit_vectors @ unit_vectors.T)[left, right] >= threshold)
    ]
    keys, checksums, ids, row_counts = (
        tile[name].to_numpy() for name in (*_CONTENT_KEY, "id", "rows")
    )
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, pairs, row_counts[pairs[:, ::-1]])
    count_records = np.column_stack([keys, checksums, link_counts, ids, ids])[
        link_counts > 0
    ]
    src, dst = find_spanning_pairs(pairs[np.argsort(ids[pairs].min(axis=1))]).T
    edge_records = np.column_stack(
        [keys[src], checksums[src], np.zeros_like(src), ids[src], ids[dst]]
    )
    return np.concatenate([count_records, edge_records])
