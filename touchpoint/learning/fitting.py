"""Fit, save and apply the Spark ML pipelines used for player predictions."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, log1p

from touchpoint.sources.folder import Folder

REGULARIZATION = 0.01


def scaled(amount: Column) -> Column:
    """Log-scale long-tailed counts and revenue so test accounts or top spenders cannot dominate."""
    return log1p(greatest(amount, lit(0)))


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a logistic regression on a binary label. A constant label gives a constant model."""
    assembler = _make_assembler(features)
    examples = assembler.transform(examples).select(
        "features", label.cast("double").alias("label")
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return PipelineModel(
            [assembler, _make_column_transformer("chance", f"DOUBLE({min_label or 0})")]
        )
    classifier = LogisticRegression(regParam=REGULARIZATION, tol=1e-4, predictionCol="")
    return PipelineModel([assembler, classifier.fit(examples)])


def fit_hurdle_model(
    examples: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a hurdle model for a zero-inflated, heavy-tailed amount.

    A classifier predicts the probability of a positive amount and a regression predicts its value.
    The regression is fitted on a log scale, and its predictions are clipped to the observed range
    and rescaled to sum to the training total.
    """
    classifier = fit_classifier(examples, features, label > 0)
    positives = _make_assembler(features).transform(examples.filter(label > 0))
    positives = positives.select(
        "features", label.alias("size"), log(label).alias("label")
    )
    min_label, max_label = positives.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return classifier
    if min_label == max_label:
        return PipelineModel(
            [
                *classifier.stages,
                _make_column_transformer("amount", f"exp({min_label}D)"),
            ]
        )
    regression = LinearRegression(
        regParam=REGULARIZATION, predictionCol="log_size"
    ).fit(positives)
    amount_expr = f"exp(least(greatest(log_size, {min_label}D), {max_label}D))"
    scale = (
        regression.transform(positives)
        .selectExpr(f"sum(size) / sum({amount_expr})")
        .first()[0]
    )
    return PipelineModel(
        [
            *classifier.stages,
            regression,
            _make_column_transformer("amount", f"{scale}D * {amount_expr}"),
        ]
    )


def with_prediction(
    df: DataFrame, model: PipelineModel, output_column: str
) -> DataFrame:
    """Add the predicted probability, or the expected amount if the model also predicts an amount."""
    predictions = model.transform(df)
    value = (
        col("chance")
        if "chance" in predictions.columns
        else vector_to_array("probability")[1]
    )
    if "amount" in predictions.columns:
        value *= col("amount")
    return predictions.select(*df.columns, value.alias(output_column))


def save_model(store: Folder, name: str, model: PipelineModel) -> None:
    """Save the model as a new timestamped version under ``name``."""
    model.save((store / "fitted" / name / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}").path)


def load_latest_model(store: Folder, name: str) -> PipelineModel:
    """Load the latest saved version of the named model."""
    folder = store / "fitted" / name
    versions = folder.names()
    if not versions:
        raise FileNotFoundError(f"no fitted model in {folder.path}")
    return PipelineModel.load((folder / versions[-1]).path)


def _make_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _make_column_transformer(output_column: str, expression: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS {output_column} FROM __THIS__"
    )
