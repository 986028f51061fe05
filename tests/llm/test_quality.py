import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from touchpoint.llm.ordinal import fit_ordinal_model
from touchpoint.llm.quality import (
    CLEAN,
    POOR,
    TOXIC,
    fit_quality_model,
    grades_from_labels,
    select_by_quality,
    with_quality,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_graded_text(seed: int, grade: int, num_words: int = 80) -> str:
    """Generate text of the given grade, using variants of the made-up word 'zorgle' as toxic terms."""
    text = generate_text(seed, num_words)
    text_by_grade = {
        TOXIC: f"{text} zorgle{generate_text(seed, 1)}",
        POOR: text.replace(" ", "### "),
    }
    return text_by_grade.get(grade, text)


@pytest.fixture(scope="module")
def rated(spark):
    docs_df = make_corpus(
        spark, [generate_graded_text(doc_id, doc_id % 3) for doc_id in range(150)]
    )
    return docs_df, spark.createDataFrame(
        [(doc_id, doc_id % 3) for doc_id in range(150)], RATINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(rated):
    return fit_quality_model(*rated)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, -1.5, 1.0]
    thresholds = [-1.0, 0.0, 1.5, 3.0]
    features = rng.random((6000, 3)) < 0.4
    latent = features @ weights + rng.logistic(size=len(features))
    ratings = 1 + np.searchsorted(thresholds, latent)
    fitted_model = fit_ordinal_model(
        list(map(np.flatnonzero, features)), ratings, penalty=0.1
    )
    assert fitted_model.grades.tolist() == [1, 2, 3, 4, 5]
    assert fitted_model.weights == pytest.approx(weights, abs=0.2)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.2)


def test_maps_labels_to_grades(spark):
    rows = [(0, 1, 0), (1, 0, 0), (2, 1, 1), (3, None, 1), (4, 1, None), (5, None, 0)]
    grades_df = grades_from_labels(
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    )
    assert collect_by_id(grades_df, "grade") == {
        0: CLEAN,
        1: POOR,
        2: TOXIC,
        3: TOXIC,
        4: None,
        5: None,
    }


def test_predicts_grades_for_unseen_texts(spark, model):
    docs_df = make_corpus(
        spark, [generate_graded_text(1000 + doc_id, doc_id % 3) for doc_id in range(60)]
    )
    rows = with_quality(docs_df, model).collect()
    assert [round(row.expected_grade) for row in rows] == [
        row.doc_id % 3 for row in rows
    ]
    assert [row.keep for row in rows] == [row.doc_id % 3 == CLEAN for row in rows]
    non_toxic_df = select_by_quality(docs_df, model, min_grade=POOR)
    assert {row.doc_id for row in non_toxic_df.collect()} == {
        doc_id for doc_id in range(60) if doc_id % 3
    }


def test_detects_single_toxic_word_at_end_of_long_text(spark, model):
    docs_df = make_corpus(
        spark, [generate_graded_text(7, grade, 50_000) for grade in (TOXIC, CLEAN)]
    )
    assert collect_by_id(with_quality(docs_df, model), "keep") == {0: False, 1: True}


def test_distinguishes_frequent_from_incidental_word_use(spark):
    def make_text(seed: int, occurrences: int, num_words: int = 80) -> str:
        return " ".join(
            f"{generate_text(seed * 10 + i, num_words // occurrences)} zorgle"
            for i in range(occurrences)
        )

    docs_df = make_corpus(
        spark, [make_text(doc_id, 1 + doc_id % 2 * 3) for doc_id in range(100)]
    )
    ratings = [(doc_id, TOXIC if doc_id % 2 else CLEAN) for doc_id in range(100)]
    fitted_model = fit_quality_model(
        docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA)
    )
    unseen_df = make_corpus(
        spark,
        [
            make_text(200, 1),
            make_text(201, 3),
            make_text(202, 3, 3000),
            make_text(203, 30, 3000),
        ],
    )
    assert collect_by_id(with_quality(unseen_df, fitted_model), "keep") == {
        0: True,
        1: False,
        2: True,
        3: False,
    }


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_example_features": 500}])
def test_training_sample_respects_size_limits(rated, bound):
    assert len(fit_quality_model(*rated, **bound).grades) == 1


def test_edge_case_rows_and_ratings(spark):
    docs_df = make_edge_case_corpus(spark)
    ratings = [
        (None, 2),
        (1, 0),
        (2, 1),
        (4, 2),
        (5, 2),
        (5, 0),
        (6, 2),
        (7, None),
        (99, 1),
    ]
    fitted_model = fit_quality_model(
        docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA)
    )
    assert fitted_model.grades.tolist() == [0, 2]
    rows = with_quality(docs_df, fitted_model).collect()
    empty_text_scores = [
        (r.expected_grade, r.tail_probability, r.keep) for r in rows if not r.text
    ]
    assert empty_text_scores == [(None, 0, False)] * 3
    assert [row.keep for row in rows if row.doc_id == 6] == [True, True]
    assert_extra_columns_unchanged(rows)


def test_empty_tables(spark, model):
    docs_df = make_corpus(spark, ["some text", None])
    untrained_model = fit_quality_model(
        docs_df, spark.createDataFrame([], RATINGS_SCHEMA)
    )
    assert collect_by_id(with_quality(docs_df, untrained_model), "keep") == {
        0: True,
        1: False,
    }
    assert with_quality(make_corpus(spark, []), model).collect() == []
