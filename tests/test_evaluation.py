"""Tests for model evaluation metrics."""

import pytest

from tests.support import assert_same_rows, to_sorted_rows
from tiercast.operators.evaluation import (
    accuracy,
    classification_report,
    confusion_matrix,
    r_squared,
)


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (None, 5), (5, None)]
    return spark.createDataFrame(rows, "label int, prediction int")


def test_accuracy_and_r_squared_skip_rows_with_nulls(predictions):
    assert_same_rows(accuracy(predictions, "label", "prediction"), [(6, 4, 2 / 3)])
    assert_same_rows(r_squared(predictions, "label", "prediction"), [(6, 2, 0.4)])


def test_r_squared_skips_non_finite_values_and_is_null_for_constant_label(spark):
    rows = [(1, 0.5), (1, 2.0), (0, float("nan")), (2, float("-inf"))]
    assert to_sorted_rows(
        r_squared(spark.createDataFrame(rows, "a int, b double"), "a", "b")
    ) == [(2, 1.25, None)]


def test_classification_report_returns_zero_for_undefined_metrics(predictions):
    assert_same_rows(
        classification_report(predictions, "label", "prediction"),
        [
            ("0", 1, 2 / 3, 0.8, 3),
            ("1", 0.5, 1, 2 / 3, 2),
            ("2", 0, 0, 0, 1),
            ("accuracy", 2 / 3, 2 / 3, 2 / 3, 6),
            ("macro", 0.5, 5 / 9, 22 / 45, 6),
            ("weighted", 2 / 3, 2 / 3, 28 / 45, 6),
        ],
    )


def test_confusion_matrix_is_square(predictions):
    cells = to_sorted_rows(confusion_matrix(predictions, "label", "prediction"))
    assert [count for _, _, count in cells] == [2, 1, 0, 0, 2, 0, 0, 1, 0]


def test_empty_predictions_return_empty_report_and_confusion_matrix(predictions):
    assert classification_report(predictions.limit(0), "label", "prediction").isEmpty()
    assert confusion_matrix(predictions.limit(0), "label", "prediction").isEmpty()
