"""Distributed Newton's method for linear models.

Each iteration is one pass over the data: tasks compute partial sums of the loss, gradient and Hessian,
and only those sums are shuffled. The method is invariant to feature scale and needs a few passes where
first-order optimisers need hundreds. Coefficients have one row per tier: the intercept, then a weight
per feature. The loss includes an L2 penalty of half the sum of squared weights.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame

from tiercast.runtime import register_modules_by_value

register_modules_by_value(__name__)

# Convergence tolerance: the smallest reduction in mean loss that justifies another pass over the data.
ROW_TOLERANCE = 1e-8


class Search(NamedTuple):
    """Optimiser state: the ``best`` coefficients so far, their ``loss``, the next ``step`` and its expected ``gain``."""

    best: np.ndarray
    loss: float
    step: np.ndarray
    gain: float

    @classmethod
    def starting_at(cls, initial: np.ndarray) -> "Search":
        """Create a state whose first trial coefficients are ``initial``."""
        return cls(initial, np.inf, np.zeros_like(initial), np.inf)

    def trial(self) -> np.ndarray:
        """Return the coefficients to evaluate in the next pass."""
        return self.best - self.step

    def advance(self, terms: np.ndarray) -> "Search":
        """Return the next state, halving the step if the loss increased.

        ``terms`` concatenates the loss, gradient and Hessian at the trial coefficients.
        """
        trial = self.trial()
        penalty_mask = np.tile(np.arange(trial.shape[1]) > 0, len(trial))
        (loss,), gradient, hessian = np.split(terms, [1, 1 + trial.size])
        loss += penalty_mask @ trial.ravel() ** 2 / 2
        if not np.isfinite(terms).all():
            raise ArithmeticError("The loss is not finite; are all features?")
        if loss > self.loss:
            return self._replace(step=self.step / 2, gain=self.gain / 2)
        penalised_gradient = gradient + penalty_mask * trial.ravel()
        step = _solve_with_scaling(
            hessian.reshape(trial.size, -1) + np.diag(penalty_mask), penalised_gradient
        )
        return Search(
            trial,
            loss,
            step.reshape(trial.shape),
            penalised_gradient @ step if loss < self.loss else 0.0,
        )


def minimise(
    compute_terms: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run Newton iterations until the expected loss reduction is at most ``tolerance``."""
    state = Search.starting_at(initial)
    while state.gain > tolerance:
        state = state.advance(compute_terms(state.trial()))
    return state.best


def sum_over_rows(
    rows: DataFrame,
    batch_terms: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    coefficients: np.ndarray,
) -> np.ndarray:
    """Evaluate ``batch_terms`` at ``coefficients`` and sum the results within, then across, partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sum(batch_terms(batch, coefficients) for batch in batches)
        if np.ndim(terms):
            yield pa.record_batch({"terms": [terms]})

    return np.array(
        rows.mapInArrow(sum_partition, "terms array<double>")
        .agg(elementwise_sum("terms"))
        .first()[0]
    )


def elementwise_sum(column: str) -> Column:
    """Aggregate a column of equal-length numeric arrays into their element-wise sum."""
    return vector_to_array(Summarizer.sum(array_to_vector(column)))


def _solve_with_scaling(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a possibly singular system by least squares with diagonal preconditioning.

    The unknowns can differ in scale by orders of magnitude, such as revenue and a score.
    """
    scale = np.sqrt(np.maximum(np.diag(matrix), 1))
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), vector / scale, rcond=1e-13)[0]
        / scale
    )
