import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_corpus,
    make_edge_case_corpus,
    get_physical_plan,
)
from touchpoint.llm.mixing import (
    mix_sources,
    poisson_inverse_cdf,
    compute_repetition_rates,
)


def poisson_quantile(mean: float, probability: float) -> int:
    count, cdf = -1, 0.0
    while mean and cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return max(count, 0)


@pytest.fixture
def uneven(spark):
    """Return a skewed corpus of 9-byte documents: 9,000 web, 900 books and 100 with a null source."""
    source = when(col("id") < 9000, "web").when(col("id") < 9900, "books")
    columns = (
        col("id").alias("doc_id"),
        lit("some text").alias("text"),
        source.alias("source"),
    )
    return spark.range(10_000).select(*columns)


def test_poisson_inverse_cdf_matches_reference(spark):
    means = (0.0, 0.01, 1.0, 3.7, 80.0, 95.0, 2500.0)
    probabilities = (1e-9, 0.1, 0.5, 0.93, 0.999999)
    cases_df = spark.createDataFrame(
        [(m, u) for m in means for u in probabilities], "mean double, u double"
    )
    rows = cases_df.withColumn(
        "drawn", poisson_inverse_cdf(col("mean"), col("u"))
    ).collect()
    assert [row.drawn for row in rows] == [
        poisson_quantile(row.mean, row.u) for row in rows
    ]


def test_default_weights_are_square_roots_of_sizes(uneven):
    shares = dict(compute_repetition_rates(uneven).select("source", "share").collect())
    total_weight = 300 + math.sqrt(9000) + math.sqrt(1000)
    assert shares["web"] == pytest.approx(300 / total_weight)
    assert sum(shares.values()) == pytest.approx(1)


def test_poisson_sampling_matches_source_weights(uneven):
    rows = mix_sources(
        uneven, {"web": 1, "books": 2, None: 1, "absent": 5}, epochs=2
    ).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"web": 5000, "books": 10_000, None: 5000}, rel=0.05
    )
    copy_counts = Counter(row.doc_id for row in rows)
    book_copy_counts = np.array([copy_counts[doc_id] for doc_id in range(9000, 9900)])
    assert book_copy_counts.var() == pytest.approx(book_copy_counts.mean(), rel=0.15)
    assert {(r.doc_id, r.copy) for r in rows} == {
        (k, c) for k in copy_counts for c in range(copy_counts[k])
    }


def test_mix_is_shuffled_without_python_udfs_and_deterministic_per_seed(uneven):
    mixed_df = mix_sources(uneven)
    assert "Python" not in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.05
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 20
    assert set(mix_sources(uneven.repartition(3)).collect()) == set(rows)
    reseeded_rows = mix_sources(uneven, seed=1).collect()
    assert Counter(row.doc_id for row in reseeded_rows) != Counter(
        row.doc_id for row in rows
    )


def test_drops_unlisted_sources_and_rejects_negative_weights(uneven):
    rows = mix_sources(uneven, {"books": 1, "web": 0}).collect()
    assert {row.source for row in rows} == {"books"}
    with pytest.raises(ValueError, match="negative"):
        mix_sources(uneven, {"web": -1})


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark)
    rows = mix_sources(docs, exponent=1, epochs=12, size=lit(1)).collect()
    assert {tuple(row[name] for name in docs.columns) for row in rows} == set(
        docs.collect()
    )
    assert_extra_columns_unchanged(rows)


def test_handles_empty_table(spark):
    assert mix_sources(make_corpus(spark, [])).collect() == []
