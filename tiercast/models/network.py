"""Multilayer perceptron classifier built on MLlib."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier

from tiercast.functions.sql_text import sql_array
from tiercast.models.examples import Examples
from tiercast.models.stages import FEATURES_COL, build_projection, build_scaling_stages
from tiercast.runtime import spread


def neural_network(
    examples: Examples, hidden_units: int = 100, max_iter: int = 200, seed: int = 0
) -> PipelineModel:
    """Fit a feed-forward network with one hidden layer of sigmoid units on scaled features.

    Each L-BFGS iteration is a full pass over the data. Training stops early once the loss converges.
    """
    estimator = MultilayerPerceptronClassifier(
        layers=[len(examples.features), hidden_units, len(examples.tiers)],
        maxIter=max_iter,
        tol=1e-4,
        seed=seed,
        featuresCol=FEATURES_COL,
        rawPredictionCol="",
        probabilityCol="",
        predictionCol="_position",
    )
    tiers_sql = sql_array(examples.tiers)
    train_df = examples.rows.selectExpr(
        *examples.features, f"array_position({tiers_sql}, label) - 1 AS label"
    )
    output_stage = build_projection(
        {"prediction": f"{tiers_sql}[int(_position)]"},
        ["_logs", FEATURES_COL, "_position"],
    )
    return Pipeline(
        stages=[*build_scaling_stages(examples.features), estimator, output_stage]
    ).fit(spread(train_df))
