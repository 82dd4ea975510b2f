"""Evaluation metrics for previous models, computed from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators import evaluation
from tiercast.plans.inputs import table_path
from tiercast.sources.schemas import PAST_PREDICTIONS
from tiercast.sources.tables import read_table

_PER_MODEL_AND_SPLIT = ("model_name", "data_split")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's tier accuracy on the train and test splits."""
    return evaluation.accuracy(
        _read_past_predictions(spark, data_dir),
        "true_tier",
        "predicted_tier",
        _PER_MODEL_AND_SPLIT,
    )


def r_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regression model's R-squared against the true tier on the train and test splits."""
    return evaluation.r_squared(
        _read_past_predictions(spark, data_dir),
        "true_tier",
        "predicted_value",
        _PER_MODEL_AND_SPLIT,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's per-tier precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    return evaluation.classification_report(
        _read_past_predictions(spark, data_dir),
        "true_tier",
        "predicted_tier",
        _PER_MODEL_AND_SPLIT,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix of true versus predicted tiers."""
    return evaluation.confusion_matrix(
        _read_past_predictions(spark, data_dir),
        "true_tier",
        "predicted_tier",
        _PER_MODEL_AND_SPLIT,
    )


def _read_past_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "past_predictions"), PAST_PREDICTIONS)
