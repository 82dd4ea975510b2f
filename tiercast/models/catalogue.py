"""Registry of the ten tier models, with a common entry point for fitting them."""

from collections.abc import Callable, Mapping
from functools import partial
from types import MappingProxyType
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.regression import Regressor

from tiercast.models.examples import Examples
from tiercast.models.linear import linear_regression, linear_svm, rbf_svm
from tiercast.models.logistic import logistic_regression
from tiercast.models.neighbours import knn_classifier
from tiercast.models.network import neural_network
from tiercast.models.stages import FEATURES_COL, build_assembler, build_projection
from tiercast.models.trees import boosted_trees, decision_tree, random_forest


class ModelSpec(NamedTuple):
    """A fit function and its capabilities. ``fit`` requires two or more tiers unless ``copes_with_one_tier`` is set."""

    fit: Callable[..., PipelineModel]
    is_regression: bool = False
    copes_with_one_tier: bool = False


MODELS: Mapping[str, ModelSpec] = MappingProxyType(
    {
        "boosted_tier_classifier": ModelSpec(partial(boosted_trees, max_depth=5)),
        "logistic_regression": ModelSpec(logistic_regression),
        "linear_regression": ModelSpec(linear_regression, is_regression=True),
        "knn_classifier": ModelSpec(knn_classifier, copes_with_one_tier=True),
        "decision_tree": ModelSpec(decision_tree),
        "linear_svm": ModelSpec(linear_svm),
        "rbf_svm": ModelSpec(rbf_svm),
        "neural_network": ModelSpec(neural_network),
        "random_forest": ModelSpec(random_forest),
        "gradient_boosting": ModelSpec(partial(boosted_trees, max_depth=3)),
    }
)

# MAIN_MODEL gets the per-tier report in a comparison; SAVED_MODEL is the model saved by default.
MAIN_MODEL = "boosted_tier_classifier"
SAVED_MODEL = "gradient_boosting"


def resolve_model_kind(model: str | ModelSpec | Estimator) -> ModelSpec:
    """Look up a model spec by name, or wrap an MLlib classifier or regressor to train on the unscaled features."""
    if isinstance(model, ModelSpec):
        return model
    if isinstance(model, Estimator):
        return ModelSpec(
            partial(_fit_estimator, model), is_regression=isinstance(model, Regressor)
        )
    if model not in MODELS:
        raise ValueError(f"Unknown model {model!r}; choose among {', '.join(MODELS)}.")
    return MODELS[model]


def fit_model(
    model: str | ModelSpec | Estimator, examples: Examples, **settings
) -> PipelineModel:
    """Fit a model. Single-tier training data yields a constant prediction, and empty data yields null."""
    spec = resolve_model_kind(model)
    if len(examples.tiers) > 1 or spec.copes_with_one_tier:
        return spec.fit(examples, **settings)
    tier_sql = f"int({examples.tiers[0] if examples.tiers else 'NULL'})"
    if spec.is_regression:
        return PipelineModel([build_projection({"prediction": f"double({tier_sql})"})])
    return PipelineModel(
        [
            build_projection(
                {
                    "probabilities": f"array_repeat(0D, {tier_sql}) || array(1D)",
                    "prediction": tier_sql,
                }
            )
        ]
    )


def _fit_estimator(estimator: Estimator, examples: Examples) -> PipelineModel:
    column_params = {
        "featuresCol": FEATURES_COL,
        "labelCol": "label",
        "predictionCol": "_answer",
    }
    configured_estimator = estimator.copy(
        {estimator.getParam(name): column for name, column in column_params.items()}
    )
    prediction_sql = "_answer" if isinstance(estimator, Regressor) else "int(_answer)"
    stages = [
        build_assembler(examples.features),
        configured_estimator,
        build_projection({"prediction": prediction_sql}, [FEATURES_COL, "_answer"]),
    ]
    return Pipeline(stages=stages).fit(examples.rows)
