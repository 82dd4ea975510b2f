"""Shared pipeline stages. All of them support ML persistence."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.sql_text import signed_log, sql_array

FEATURES_COL = "_features"


class _ColumnConverter(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))


class VectorsToArrays(_ColumnConverter):
    """Convert vector columns to arrays so they can be indexed in SQL."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: vector_to_array(dataset[name]) for name in self.getInputCols()}
        )


class ArraysToVectors(_ColumnConverter):
    """Convert array columns to the vectors MLlib requires."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: array_to_vector(dataset[name]) for name in self.getInputCols()}
        )


class FourierFeatures(
    Transformer, HasSeed, DefaultParamsReadable, DefaultParamsWritable
):
    """Replace the feature vector with random Fourier features (Rahimi and Recht, 2007).

    Their dot products approximate a Gaussian kernel. The matrix product runs in NumPy on Arrow batches,
    several times faster than SQL's array functions.
    """

    gamma = Param(
        Params._dummy(),
        "gamma",
        "how fast the kernel falls with squared distance",
        TypeConverters.toFloat,
    )
    frequencies = Param(
        Params._dummy(),
        "frequencies",
        "the number of random projections",
        TypeConverters.toInt,
    )

    def __init__(self, gamma: float = 1.0, frequencies: int = 64, seed: int = 0):
        super().__init__()
        self._set(gamma=gamma, frequencies=frequencies, seed=seed)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        gamma, frequencies, seed = map(
            self.getOrDefault, (self.gamma, self.frequencies, self.seed)
        )

        @F.arrow_udf("array<double>")
        def to_fourier_features(vectors: pa.Array) -> pa.Array:
            points = vectors.flatten().to_numpy().reshape(len(vectors), -1)
            # RandomState, unlike the newer generators, is reproducible across NumPy versions.
            weights = np.random.RandomState(seed).normal(
                0, np.sqrt(2 * gamma), (points.shape[1], frequencies)
            )
            projections = points @ weights
            features = np.hstack([np.cos(projections), np.sin(projections)]) / np.sqrt(
                frequencies
            )
            return pa.ListArray.from_arrays(
                np.arange(len(points) + 1) * 2 * frequencies, features.ravel()
            )

        return dataset.withColumn(
            FEATURES_COL,
            array_to_vector(
                to_fourier_features(vector_to_array(dataset[FEATURES_COL]))
            ),
        )


def build_projection(
    expressions: Mapping[str, str], drop: Sequence[str] = ()
) -> SQLTransformer:
    """Return a stage that adds columns from named SQL expressions and drops intermediate columns."""
    passthrough_sql = (
        f"* EXCEPT ({', '.join(f'`{name}`' for name in drop)})" if drop else "*"
    )
    derived_sql = ", ".join(f"{expr} AS `{name}`" for name, expr in expressions.items())
    return SQLTransformer(
        statement=f"SELECT {passthrough_sql}, {derived_sql} FROM __THIS__"
    )


def build_assembler(columns: Sequence[str]) -> VectorAssembler:
    """Return a stage that assembles columns into the feature vector without scaling."""
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES_COL)


def build_scaling_stages(features: Sequence[str]) -> list:
    """Return stages that apply a signed log transform and standardise the result into the feature vector.

    Without the log transform, one very large account would dominate the standard deviation and make all others
    indistinguishable. The last stage is the scaler, and the caller must drop ``_logs``.
    """
    return [
        build_projection({"_logs": sql_array(map(signed_log, features))}),
        ArraysToVectors(["_logs"]),
        StandardScaler(inputCol="_logs", outputCol=FEATURES_COL, withMean=True),
    ]
