"""Linear regression using MLlib, and support vector machines trained with a distributed Newton method."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tiercast.functions.sql_text import largest, sql_array
from tiercast.models.examples import Examples
from tiercast.models.losses import squared_hinge_loss
from tiercast.models.newton import ROW_TOLERANCE, minimise, sum_over_rows
from tiercast.models.stages import (
    FEATURES_COL,
    FourierFeatures,
    VectorsToArrays,
    build_assembler,
    build_projection,
    build_scaling_stages,
)
from tiercast.operators.rfm import CLUSTERS
from tiercast.runtime import materialise


def linear_regression(examples: Examples) -> PipelineModel:
    """Fit ordinary least squares on the tier number in a single pass over the data.

    The overall score is the sum of the three cluster columns, so dropping it leaves the fitted values
    unchanged and avoids perfect collinearity. If the normal equations are still singular, MLlib solves them
    iteratively without rescanning the data, so a tight tolerance is cheap.
    """
    collinear_features = (
        {"overall_score"} if set(CLUSTERS) <= set(examples.features) else set()
    )
    assembler = build_assembler(
        [name for name in examples.features if name not in collinear_features]
    )
    estimator = LinearRegression(
        solver="normal",
        maxIter=10_000,
        tol=1e-15,
        featuresCol=FEATURES_COL,
        predictionCol="_value",
    )
    output_stage = build_projection({"prediction": "_value"}, [FEATURES_COL, "_value"])
    return Pipeline(stages=[assembler, estimator, output_stage]).fit(examples.rows)


def linear_svm(examples: Examples, c: float = 1.0) -> PipelineModel:
    """Fit one-vs-rest linear SVMs with squared hinge loss on scaled features."""
    scaling_model = Pipeline(stages=build_scaling_stages(examples.features)).fit(
        examples.rows
    )
    return _fit_one_vs_rest(examples, scaling_model.stages, c)


def rbf_svm(
    examples: Examples, c: float = 1.0, frequencies: int = 64, seed: int = 0
) -> PipelineModel:
    """Fit one-vs-rest SVMs with an RBF kernel approximated by random Fourier features.

    An exact kernel SVM needs all pairs of rows. Using the cosines and sines of ``frequencies`` random
    projections reduces it to a linear SVM. Gamma is ``1 / (n_features * variance)``, where the variance
    is taken over the scaled feature values.
    """
    scaling_model = Pipeline(stages=build_scaling_stages(examples.features)).fit(
        examples.rows
    )
    total_variance = np.count_nonzero(scaling_model.stages[-1].std.toArray()) * (
        1 - 1 / examples.size
    )
    gamma = 1 / total_variance if total_variance else 1.0
    return _fit_one_vs_rest(
        examples, [*scaling_model.stages, FourierFeatures(gamma, frequencies, seed)], c
    )


def _fit_one_vs_rest(
    examples: Examples, feature_stages: list, c: float
) -> PipelineModel:
    """Fit one SVM per tier in shared passes over all rows. The model predicts the tier with the largest margin."""
    feature_stages = [*feature_stages, VectorsToArrays([FEATURES_COL])]
    train_df = materialise(
        PipelineModel(feature_stages)
        .transform(examples.rows)
        .select(FEATURES_COL, "label")
    )
    coefficients = fit_linear_svms(
        train_df, examples.tiers, c, ROW_TOLERANCE * c * examples.size
    )
    coefficients_sql = sql_array(
        sql_array(f"{value!r}D" for value in tier_coefficients)
        for tier_coefficients in coefficients.tolist()
    )
    products_sql = f"zip_with(_own, array(1D) || {FEATURES_COL}, (_weight, _value) -> _weight * _value)"
    margins_sql = f"transform({coefficients_sql}, _own -> aggregate({products_sql}, 0D, (_sum, _term) -> _sum + _term))"
    prediction_sql = f"{sql_array(examples.tiers)}[{largest('_margins')}]"
    output_stages = [
        build_projection({"_margins": margins_sql}),
        build_projection(
            {"prediction": prediction_sql}, ["_logs", FEATURES_COL, "_margins"]
        ),
    ]
    return PipelineModel([*feature_stages, *output_stages])


def fit_linear_svms(
    train_df: DataFrame, tiers: list[int], c: float, tolerance: float
) -> np.ndarray:
    """Return each tier's fitted intercept and weights. ``train_df`` holds a feature array followed by a label."""

    def compute_loss_terms(
        batch: pa.RecordBatch, coefficients: np.ndarray
    ) -> np.ndarray:
        points = batch[0].flatten().to_numpy().reshape(len(batch), -1)
        labels = batch[1].to_numpy()
        return c * squared_hinge_loss(points, labels[:, None] == tiers, coefficients)

    return minimise(
        partial(sum_over_rows, train_df, compute_loss_terms),
        np.zeros((len(tiers), 1 + len(train_df.first()[0]))),
        tolerance,
    )
