import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_by_id,
    make_corpus,
    brute_force_components,
    make_edge_case_corpus,
    generate_text,
)
from touchpoint.llm import near_duplicates
from touchpoint.llm.bag_minhash import (
    Bag,
    build_shingle_bag,
    compute_signatures,
    weighted_jaccard,
)
from touchpoint.llm.near_duplicates import drop_near_duplicates, with_duplicate_clusters
from touchpoint.llm.tiles import assign_tiles


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(first: Counter, second: Counter) -> float:
    return (first & second).total() / (first | second).total()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [2]),
        ([3, 1], [4, 1]),
        ([5, 6, 7], [7, 100, 1]),
        ([1000, 1], [1300, 9]),
        ([1] * 90, [1] * 99),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    bags = [
        Bag(
            np.arange(len(weights), dtype=np.uint64) + np.uint64(100 * trial),
            np.array(weights),
        )
        for trial in range(200)
        for weights in (first, second)
    ]
    signatures = compute_signatures(bags, 128)
    expected = weighted_jaccard(*bags[:2])
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(expected, abs=0.01)
    assert estimates.var() == pytest.approx(expected * (1 - expected) / 128, rel=0.35)


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [build_shingle_bag(generate_text(seed, 10**seed), 5) for seed in range(4)]
    assert compute_signatures(bags, 64).tolist() == [
        compute_signatures([bag], 64)[0].tolist() for bag in bags
    ]


def test_weighted_jaccard_counts_repeated_shingles():
    short_text = f"{generate_text(1, 40)} " * 2
    long_text = f"{generate_text(1, 40)} " * 6
    actual = weighted_jaccard(
        build_shingle_bag(short_text, 5), build_shingle_bag(long_text, 5)
    )
    assert actual == similarity(shingles(short_text), shingles(long_text)) < 0.4


@pytest.mark.parametrize("block_load", [256, 7])
def test_clusters_match_brute_force(spark, block_load):
    chain = [generate_text(1, 100)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 1))
    # These variants share many LSH buckets, but only some pairs meet the similarity threshold.
    variants = [
        apply_random_edits(generate_text(2, 70), seed, 1 + (seed % 8 > 0))
        for seed in range(90)
    ]
    texts = [
        *chain,
        *variants,
        *[generate_text(3, 50)] * 70,
        generate_text(3, 50).upper(),
        "a b",
        "A  b",
        "a b c",
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, 20)}" for seed in range(5, 25)
    ]
    random.Random(1).shuffle(texts)
    bags = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (left, right)
        for left, right in pairs
        if similarity(bags[left], bags[right]) >= 0.8
    ]
    clustered_df = with_duplicate_clusters(
        make_corpus(spark, texts), block_load=block_load
    )
    assert collect_by_id(clustered_df, "class_id") == brute_force_components(
        len(texts), edges
    )


def test_near_duplicates_cluster_with_original_in_first_round_regardless_of_id(
    spark, monkeypatch
):
    # Each variant is a near-duplicate of the original, but most are not near-duplicates of each other.
    texts = [
        *(apply_random_edits(generate_text(1, 60), seed, 1) for seed in range(300)),
        generate_text(1, 60),
    ]
    rows_per_round = []
    original_compare = near_duplicates.compare_in_tiles

    def count_and_compare(tiled_df, *args):
        rows_per_round.append(tiled_df.count())
        return original_compare(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", count_and_compare)
    assert set(
        collect_by_id(
            with_duplicate_clusters(make_corpus(spark, texts)), "class_id"
        ).values()
    ) == {0}
    # Each text has at most one centre per band, and no rows remain for pairwise comparison.
    assert (
        rows_per_round[0] <= near_duplicates.SimilarityConfig().bands * len(texts)
        and rows_per_round[1] == 0
    )


def test_large_resolved_cluster_is_split_across_tiles_without_pairwise_comparison(
    spark,
):
    members_df = spark.range(10_003).selectExpr(
        "0 AS band", "1L AS bucket", "xxhash64(id) AS key", "X'00' AS sketch", "id"
    )
    tiled_df = assign_tiles(
        members_df, lit(10_003), lit(10_000), col("id") >= 3, block_load=100
    )
    sizes = [size for _, size in tiled_df.groupBy("tile").count().collect()]
    assert max(sizes) < 150 and sum(sizes) < 11_000


def test_edge_case_rows(spark):
    docs_df = make_edge_case_corpus(spark)
    rows = with_duplicate_clusters(docs_df).collect()
    assert [(row.doc_id, row.class_id) for row in rows if not row.kept] == [(2, 1)]
    assert len(rows) == docs_df.count()
    assert_extra_columns_unchanged(rows)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter([None, None, 1, 3, 4, 5, 6, 7, -8])


def test_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
