"""Text quality scoring with an ordinal regression model trained on rated examples.

The model (see ``ordinal``) has one weight per hashed feature (see ``text_features``), shared by all
grades. It is fitted on a bounded sample and broadcast, so scoring a corpus needs no shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when, xxhash64

from touchpoint.llm.corpus import unique_column_name
from touchpoint.llm.ordinal import OrdinalModel, fit_ordinal_model
from touchpoint.llm.text_features import text_features
from touchpoint.llm.workers import make_text_udf
from touchpoint.operators.lineage import materialize

TOXIC, POOR, CLEAN = 0, 1, 2

MAX_EXAMPLES = 16_000
MAX_EXAMPLE_FEATURES = 24_000_000

_PREDICTION_SCHEMA = "score double, expected double, tail double"


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a ``grade`` per ``doc_id``, null if undetermined."""
    is_non_toxic = col("toxic") == 0
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when(is_non_toxic & (col("quality") == 0), POOR)
        .when(is_non_toxic & (col("quality") == 1), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_features: int = MAX_EXAMPLE_FEATURES,
    penalty: float = 2.0,
) -> OrdinalModel:
    """Fit a model on the documents listed in ``ratings`` (doc_id, grade); higher grades are better.

    Documents are sampled by id hash. The sample is capped at ``max_examples`` untruncated texts
    and ``max_example_features`` features in total. Null grades and blank texts are excluded, and
    a document with multiple ratings gets the lowest grade.
    """
    sample_key = xxhash64("doc_id")
    ratings_by_doc = ratings.dropna(subset=["doc_id", "grade"]).groupBy("doc_id")
    sampled_ratings = (
        ratings_by_doc.agg(F.min("grade").alias("grade"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ratings), "doc_id")
        .filter(~_is_blank())
    )
    features_udf = make_text_udf(
        docs.sparkSession, lambda batch: list(map(text_features, batch)), "array<int>"
    )
    examples = texts.select(
        sample_key.alias("draw"), "grade", features_udf("text").alias("features")
    )
    examples = materialize(examples)

    sizes = (
        examples.select("draw", F.size("features"))
        .orderBy("draw")
        .take(max_examples + 1)
    )
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_example_features, "right"
    )
    if (cutoff := min(cutoff, max_examples)) < len(sizes):
        examples = examples.filter(col("draw") < sizes[cutoff]["draw"])
    sample = examples.toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    rows = [sample["features"][row].values.to_numpy() for row in order]
    return fit_ordinal_model(rows, sample["grade"].to_numpy()[order], penalty)


def with_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``quality_score``, ``expected_grade``, ``tail_probability`` and ``keep``.

    The tail probability is ``P(grade >= min_grade)``, where ``min_grade`` defaults to the model's
    highest grade. A text is kept if this is at least ``min_probability``.

    Null or blank texts have no score or grade and are not kept. A model trained on fewer than two
    grades cannot distinguish texts and keeps all non-blank ones by default. Each row is scored
    independently on its full text, so identical texts get identical results.
    """
    prediction_col = unique_column_name(docs, "verdict")
    prediction = col(prediction_col)
    output_columns = {
        "quality_score": prediction["score"],
        "expected_grade": prediction["expected"],
        "tail_probability": prediction["tail"],
        "keep": prediction["tail"] >= min_probability,
    }
    return (
        docs.withColumn(prediction_col, _predict_quality(docs, model, min_grade))
        .withColumns(output_columns)
        .drop(prediction_col)
    )


def select_by_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``with_quality`` would flag as ``keep``."""
    return docs.filter(
        _predict_quality(docs, model, min_grade)["tail"] >= min_probability
    )


def _predict_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int | None
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    grades = model.grades
    min_rank = (
        len(model.thresholds)
        if min_grade is None
        else np.searchsorted(grades, min_grade)
    )

    def predict_batch(texts: list[str]) -> list[tuple]:
        scores = broadcast_model.value.scores(list(map(text_features, texts)))
        tail_probs = broadcast_model.value.tails(scores)
        expected_grades = (
            -np.diff(tail_probs) @ grades if len(grades) else [None] * len(texts)
        )
        predictions = zip(texts, zip(scores, expected_grades, tail_probs[:, min_rank]))
        return [
            prediction if text.strip() else (None, None, 0.0)
            for text, prediction in predictions
        ]

    return make_text_udf(docs.sparkSession, predict_batch, _PREDICTION_SCHEMA)("text")


def _is_blank() -> Column:
    return ~col("text").rlike(r"\S")
