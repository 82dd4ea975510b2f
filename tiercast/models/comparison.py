"""Comparing models on one split, and cross-validating one model."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.models.catalogue import MODELS, ModelSpec, fit_model, resolve_model_kind
from tiercast.models.examples import prepare_training_data
from tiercast.models.logistic import fit_group_models, predict_by_group
from tiercast.operators.evaluation import accuracy, classification_report, r_squared
from tiercast.operators.features import LABEL, TEST, split_bucket, train_rows
from tiercast.operators.joins import join_group_stats
from tiercast.runtime import run_concurrently, materialise


class ModelComparison(NamedTuple):
    """The fitted ``models`` by name, and their ``scores`` with a ``model_name`` column."""

    models: dict[str, PipelineModel]
    scores: DataFrame


def score_by_split(predicted: DataFrame, is_regression: bool = False) -> DataFrame:
    """Return ``metric``, ``n_rows`` and ``score`` per split. The metric is named: R² is no share of hits."""
    metric, evaluate = ("r2", r_squared) if is_regression else ("accuracy", accuracy)
    scores = evaluate(predicted, LABEL, "prediction", ["data_split"]).selectExpr(
        "data_split", f"{metric} AS score"
    )
    sizes = predicted.groupBy("data_split").agg(
        F.lit(metric).alias("metric"), F.count("*").alias("n_rows")
    )
    return sizes.join(scores, "data_split", "left")


def holdout_report(predicted: DataFrame) -> DataFrame:
    """Return the per-tier classification report of the test rows."""
    return classification_report(
        predicted.filter(f"data_split = '{TEST}'"), LABEL, "prediction"
    )


def compare_models(
    split: DataFrame, key: str, models: Mapping[str, ModelSpec | Estimator] = MODELS
) -> ModelComparison:
    """Fit all models side by side on the same train rows of ``split``, and score each on both splits."""
    examples = prepare_training_data(train_rows(split), key)

    def fit_and_score(name: str) -> tuple[PipelineModel, DataFrame]:
        kind = resolve_model_kind(models[name])
        model = fit_model(kind, examples)
        # Left lazy, the model would be copied into the scores' null filter, and run there once per use of its output.
        predicted = materialise(
            model.transform(split).select("data_split", LABEL, "prediction")
        )
        scores = score_by_split(predicted, kind.is_regression)
        return model, materialise(scores.select(F.lit(name).alias("model_name"), "*"))

    fitted, scores = zip(
        *run_concurrently(split.sparkSession, fit_and_score, models), strict=True
    )
    return ModelComparison(
        dict(zip(models, fitted, strict=True)), reduce(DataFrame.unionByName, scores)
    )


def cross_validate(
    labelled: DataFrame,
    key: str,
    model: str | ModelSpec | Estimator | None = None,
    folds: int = 5,
) -> DataFrame:
    """Add each row's ``fold``, the ``prediction`` of a classifier fitted on the other folds, and ``fold_accuracy``.

    Without a ``model`` it is a logistic regression, for which all folds share each pass over the rows.
    """
    folded = labelled.withColumn("fold", split_bucket(key) % folds)

    def predict_fold(fold: int) -> DataFrame:
        fitted = fit_model(
            model, prepare_training_data(folded.filter(f"fold != {fold}"), key)
        )
        return fitted.transform(folded.filter(f"fold = {fold}")).select(
            *folded.columns, "prediction"
        )

    if model is None:
        taught = folded.withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0, {folds - 1}), fold))")
        )
        predicted = predict_by_group(
            folded, fit_group_models(taught, ["fold"]), ["fold"]
        )
    else:
        predicted = reduce(
            DataFrame.unionByName,
            run_concurrently(labelled.sparkSession, predict_fold, range(folds)),
        )
    predicted = materialise(predicted)
    scores = accuracy(predicted, LABEL, "prediction", ["fold"]).selectExpr(
        "fold", "accuracy AS fold_accuracy"
    )
    return join_group_stats(predicted, scores, ["fold"])
