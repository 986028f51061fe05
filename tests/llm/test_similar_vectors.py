import math

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    brute_force_components,
    with_conflicting_columns,
)
from touchpoint.llm import similar_vectors
from touchpoint.llm.binary_codes import fit_encoder, fit_rotation, normalize_vectors
from touchpoint.llm.cliques import find_cliques
from touchpoint.llm.similar_vectors import with_vector_components
from touchpoint.llm.tiles import compare_in_tiles

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_links(
    spark, vectors: np.ndarray, **options
) -> tuple[list, np.ndarray]:
    """Return the rows from ``with_vector_components`` and the brute-force adjacency matrix."""
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    unit_vectors = normalize_vectors(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return (
        with_vector_components(vectors_df, **options).orderBy("vec_id").collect(),
        adjacency,
    )


def test_learned_rotation_reduces_quantization_loss_and_balances_bits():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((2000, 16)) * np.linspace(0.1, 3, 16)
    rotation, (random_rotation, _) = fit_rotation(points, rng), np.linalg.qr(
        rng.random((16, 16))
    )

    def compute_loss(matrix: np.ndarray) -> float:
        return np.square(np.sign(points @ matrix) - points @ matrix).sum()

    assert rotation.T @ rotation == pytest.approx(np.eye(16))
    assert (
        compute_loss(rotation)
        < compute_loss(random_rotation)
        < compute_loss(np.eye(16))
    )

    unit_vectors = normalize_vectors(points + 5)
    encoder = fit_encoder(unit_vectors, len(unit_vectors), 0.99, 0.99)
    assert ((unit_vectors - encoder.centre) @ encoder.projection > 0).mean(
        0
    ) == pytest.approx(0.5, abs=0.1)


def test_bits_per_hash_table_increase_with_vector_count():
    unit_vectors = normalize_vectors(
        np.random.default_rng(1).standard_normal((500, 64))
    )
    encoders = [
        fit_encoder(unit_vectors, num_vectors, 0.95, 0.99)
        for num_vectors in (10**4, 10**9)
    ]
    assert [encoder.projection.shape[1] // encoder.tables for encoder in encoders] == [
        9,
        25,
    ]


@pytest.mark.parametrize("width, offset", [(64, 0), (64, 1.5), (300, 0)])
def test_recall_just_above_threshold(spark, width, offset):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_vectors(rng.standard_normal((400, width)) + offset)
    vectors = np.concatenate(
        [
            unit_vectors,
            rotate_vectors(unit_vectors, 0.9501, rng),
            rotate_vectors(unit_vectors, 0.9499, rng),
        ]
    )
    rows, adjacency = get_actual_and_expected_links(spark, vectors, sample_vectors=300)
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.98 * adjacency.sum()


def test_dense_cluster_duplicates_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_vectors(rng.standard_normal((100, 32)))
    chain = [unit_vectors[:1]]
    for _ in range(20):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    cluster = rotate_vectors(unit_vectors[[1] * 150], 0.995, rng)
    vectors = np.concatenate(
        [unit_vectors, *chain, cluster, cluster[[0] * 40], unit_vectors[[2, 2]] * 1e200]
    )
    rows, adjacency = get_actual_and_expected_links(
        spark, rng.permutation(vectors), block_load=40
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    expected = brute_force_components(len(rows), np.argwhere(adjacency).tolist())
    assert [(r.component_id, r.kept) for r in rows] == [
        (v, k == v) for k, v in expected.items()
    ]


def test_adjacent_clusters_with_outliers_match_brute_force(spark):
    rng = np.random.default_rng(4)
    first_centre = normalize_vectors(rng.standard_normal((1, 32)))
    centres = np.concatenate([first_centre, rotate_vectors(first_centre, 0.96, rng)])[
        [0, 0, 1] * 25
    ]
    vectors = np.concatenate(
        [rotate_vectors(centres, cosine, rng) for cosine in (0.999, 0.9874, 0.975)]
    )
    rows, adjacency = get_actual_and_expected_links(
        spark, vectors, recall=1.0, block_load=30
    )
    assert 0.5 < adjacency.mean() < 0.9
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []

    def count_and_compare(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return compare_in_tiles(tiled_df, *args)

    monkeypatch.setattr(similar_vectors, "compare_in_tiles", count_and_compare)
    cluster = rotate_vectors(
        normalize_vectors(np.ones((600, 32))), 0.995, np.random.default_rng(5)
    )
    rows, _ = get_actual_and_expected_links(spark, cluster, block_load=2)
    assert {(row.n_links, row.component_id) for row in rows} == {(599, 0)}
    assert tiled_row_counts == [0]


@pytest.mark.parametrize(
    "embeddings, members",
    [
        (
            [[1.0, 0.15], [1e200, -1.5e199], [1e-300, 0.0], [1.0, 0.17], [1.0, -0.17]],
            [0, 1, 2],
        ),
        ([[1.0, 0.0], [2.0, 0.0], [1.0, 0.0, 0.0]], [0, 1]),
        ([[1.0, 0.0], [-1.0, 0.0]], []),
    ],
    ids=["half the angle", "another length", "no direction"],
)
def test_clique_includes_only_vectors_near_its_centre(spark, embeddings, members):
    vectors_df = spark.createDataFrame(
        list(enumerate(embeddings)), VECTORS_SCHEMA
    ).toDF("key", "embedding")
    hot_buckets_df = vectors_df.selectExpr(
        "0 AS band", "0L AS bucket", "9 AS count", "key"
    )
    assert (
        sorted(
            row.key for row in find_cliques(hot_buckets_df, vectors_df, 0.95).collect()
        )
        == members
    )


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        *([1.0, v] for v in (None, math.nan, math.inf, -math.inf)),
    ]
    isolated_rows = [
        *enumerate(invalid_embeddings * 2),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [-1.0, 0.0]),
    ]
    linked_rows = [(30, [1.0, 0.0]), (30, [1.0, 0.0]), (31, [1e-300, 0.0])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(isolated_rows + linked_rows, VECTORS_SCHEMA)
    )
    rows = with_vector_components(vectors_df).collect()
    actual = {(row.vec_id, row.n_links, row.component_id, row.kept) for row in rows}
    singletons = {(vec_id, 0, vec_id, True) for vec_id, _ in isolated_rows}
    assert actual == singletons | {(30, 2, 30, True), (31, 2, 30, False)}
    assert len(rows) == vectors_df.count()
    assert_extra_columns_unchanged(rows)


def test_empty_table(spark):
    assert (
        with_vector_components(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )
