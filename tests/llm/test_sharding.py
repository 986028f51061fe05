from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, when

from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_corpus,
    make_edge_case_corpus,
    get_physical_plan,
)
from touchpoint.llm.sharding import assign_shards, hilbert_index, write_shards


@pytest.fixture
def described(spark):
    """Return 6,000 skewed metadata rows, a third of which are identical in every dimension."""

    def make_skewed_column(salt: int, cardinality: int):
        return when(col("id") % 3 == 0, 1).otherwise(
            pmod(F.hash("id", lit(salt)), cardinality)
        )

    return spark.range(6000).select(
        col("id").alias("doc_id"),
        concat(lit("lang"), make_skewed_column(1, 8)).alias("lang"),
        concat(lit("source"), make_skewed_column(2, 30)).alias("source"),
        make_skewed_column(3, 9000).cast("long").alias("n_chars"),
    )


def assert_contiguous_curve_ranges(rows: list) -> Counter:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert [(r.shard, r.slot) for r in rows] == [
        (s, n) for s in counts for n in range(counts[s])
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    return counts


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    cells_df = spark.createDataFrame(list(product(range(1 << bits), repeat=dimensions)))
    indexed_df = cells_df.select(
        hilbert_index([cells_df[name] for name in cells_df.columns], bits), "*"
    )
    path = np.array(sorted(indexed_df.collect()))
    assert path[:, 0].tolist() == list(range(1 << dimensions * bits))
    assert set(np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1)) == {1}


def test_shard_row_counts_are_balanced_regardless_of_input_partitioning(described):
    sharded_df = assign_shards(described, 7)
    assert "SinglePartition" not in get_physical_plan(sharded_df)
    assert "Python" not in get_physical_plan(sharded_df)
    rows = sharded_df.collect()
    counts = assert_contiguous_curve_ranges(rows)
    assert sorted(counts) == list(range(7)) and set(counts.values()) == {857, 858}
    assert set(assign_shards(described.repartition(3), 7).collect()) == set(rows)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_quantile_bins_have_equal_row_counts_for_high_cardinality_column(spark, kind):
    docs_df = spark.range(6400).select(
        col("id").alias("doc_id"), col("id").cast(kind).alias("x")
    )
    rows = assign_shards(docs_df, dimensions=["x"]).collect()
    assert Counter(row.curve_index for row in rows) == dict.fromkeys(range(64), 100)


def test_bin_boundaries_match_exact_quantiles_with_duplicate_values(spark):
    values = sorted([*range(5000), *range(0, 5000, 7), *[2500] * 901])
    boundaries = np.quantile(values, np.arange(1, 64) / 64, method="inverted_cdf")
    docs_df = spark.createDataFrame(
        list(enumerate([None, *values])), "doc_id long, x long"
    )
    bin_by_value = {
        row.x: row.curve_index
        for row in assign_shards(docs_df, dimensions=["x"]).collect()
    }
    assert bin_by_value == {None: 0} | dict(
        zip(values, np.searchsorted(boundaries, values))
    )


def test_shard_sizes_are_balanced_within_max_row_size(described):
    rows = assign_shards(described, 5, size=col("n_chars")).collect()
    assert_contiguous_curve_ranges(rows)
    sizes = [
        sum(row.n_chars for row in rows if row.shard == shard) for shard in range(5)
    ]
    assert max(abs(size - np.mean(sizes)) for size in sizes) < 9000


def test_filter_on_any_dimension_skips_most_files(described, tmp_path):
    path = str(tmp_path / "shards")
    files = write_shards(assign_shards(described), path, rows_per_file=50).collect()
    assert sum(file.rows for file in files) == 6000
    for name, value in {"lang": "lang6", "source": "source7", "n_chars": 7000}.items():
        matching_files = [
            file
            for file in files
            if file[f"min_{name}"] <= value <= file[f"max_{name}"]
        ]
        assert 0 < len(matching_files) < len(files) / 3


def test_edge_case_rows(spark):
    rows = assign_shards(
        make_edge_case_corpus(spark).withColumn("slot", lit("replaced"))
    ).collect()
    assert sorted(assert_contiguous_curve_ranges(rows).values()) == [1] * 4 + [2] * 4
    assert_extra_columns_unchanged(rows)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    docs_df = make_corpus(spark, ["text"] * count).withColumn(
        "lang", lit(None).cast("string")
    )
    assert (
        list(assert_contiguous_curve_ranges(assign_shards(docs_df).collect()).values())
        == [1] * count
    )
