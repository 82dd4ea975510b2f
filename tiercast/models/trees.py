"""Tree models: MLlib ensembles and an unpruned decision tree.

Trees only compare features with a few thresholds, so rows in the same bins are interchangeable.
Boosting makes one pass per tree level, hundreds in total. It therefore trains on deduplicated binned
rows weighted by their counts, so the training set size depends on the number of bins rather than
the number of customers.
"""

from math import inf
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.sql_text import largest, sql_array
from tiercast.models.examples import Examples, repartition_for_training
from tiercast.models.full_tree import fit_tree
from tiercast.models.stages import (
    FEATURES_COL,
    VectorsToArrays,
    build_assembler,
    build_projection,
)
from tiercast.operators.cells import count_values
from tiercast.operators.quantiles import weighted_quantiles
from tiercast.runtime import run_concurrently, materialise

_ROWS_PER_TASK = 50_000
# Bootstrap sampling is per partition, so the partition count must not depend on the number of cores.
_MIN_FOREST_TASKS = 8
_CLASSIFIER_COLUMN_PARAMS = {
    "featuresCol": FEATURES_COL,
    "rawPredictionCol": "",
    "probabilityCol": "",
    "predictionCol": "_tier",
}


class _BinnedFeatures(NamedTuple):
    rows: DataFrame
    stages: list
    columns: list[str]


def boosted_trees(
    examples: Examples,
    max_depth: int,
    trees: int = 100,
    learning_rate: float = 0.1,
    bins: int = 32,
) -> PipelineModel:
    """Fit gradient-boosted trees that predict a probability per tier.

    MLlib boosting is binary only. Tiers are ordinal, so one ensemble per tier except the highest estimates
    P(label > tier | label >= tier). Chaining these conditionals gives tier probabilities that sum to 1.
    """
    binned = _bin(examples, bins)
    train_df = (
        build_assembler(binned.columns)
        .transform(binned.rows)
        .select(FEATURES_COL, "label", "weight")
    )

    def fit_tier(tier: int) -> GBTClassificationModel:
        gbt = GBTClassifier(
            maxDepth=max_depth,
            maxIter=trees,
            stepSize=learning_rate,
            maxBins=bins + 1,
            seed=0,
        )
        gbt.setParams(featuresCol=FEATURES_COL, weightCol="weight", predictionCol="")
        binary_df = train_df.filter(f"label >= {tier}").withColumn(
            "label", F.expr(f"double(label > {tier})")
        )
        return (
            gbt.setRawPredictionCol("")
            .setProbabilityCol(f"_step_{tier}")
            .fit(binary_df)
        )

    ensembles = run_concurrently(train_df.sparkSession, fit_tier, examples.tiers[:-1])
    probability_cols = [ensemble.getProbabilityCol() for ensemble in ensembles]
    probability_exprs = ["0D"] * (examples.tiers[-1] + 1)
    for index, tier in enumerate(examples.tiers):
        lower_cols, current_cols = (
            probability_cols[:index],
            probability_cols[index : index + 1],
        )
        probability_exprs[tier] = " * ".join(
            [
                *(f"{col}[1]" for col in lower_cols),
                *(f"{col}[0]" for col in current_cols),
            ]
        )
    output_exprs = {
        "probabilities": sql_array(probability_exprs),
        "prediction": largest("probabilities"),
    }
    output_stages = [
        VectorsToArrays(probability_cols),
        build_projection(
            output_exprs, [*binned.columns, FEATURES_COL, *probability_cols]
        ),
    ]
    return PipelineModel(
        [*binned.stages, build_assembler(binned.columns), *ensembles, *output_stages]
    )


def decision_tree(
    examples: Examples,
    max_depth: int = 30,
    bins: int = 1024,
    branch_rows: int = _ROWS_PER_TASK,
) -> PipelineModel:
    """Fit an unpruned decision tree using Gini impurity and ``bins`` quantile bins per feature.

    Subtrees with at most ``branch_rows`` distinct binned rows are built in one task; this does not affect predictions.
    """
    binned = _bin(examples, bins)
    tree = fit_tree(binned.rows, binned.columns, examples.tiers, max_depth, branch_rows)
    return PipelineModel(
        [
            *binned.stages,
            tree,
            build_projection({"prediction": "_tier"}, [*binned.columns, "_tier"]),
        ]
    )


def random_forest(
    examples: Examples, trees: int = 100, max_depth: int = 10, seed: int = 0
) -> PipelineModel:
    """Fit a random forest, drawing bootstrap samples from the original rows rather than the binned ones."""
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
        **_CLASSIFIER_COLUMN_PARAMS,
    )
    output_stage = build_projection(
        {"prediction": "int(_tier)"}, [FEATURES_COL, "_tier"]
    )
    train_df = repartition_for_training(
        examples.rows, _ROWS_PER_TASK, _MIN_FOREST_TASKS
    )
    return Pipeline(
        stages=[build_assembler(examples.features), forest, output_stage]
    ).fit(train_df)


def _bin(examples: Examples, bins: int) -> _BinnedFeatures:
    """Bin the features and aggregate duplicates into weighted rows, ordered for reproducible training."""
    bin_cols = [f"_{name}_bin" for name in examples.features]
    edges = _compute_bin_edges(examples, bins)
    bucketizer = Bucketizer(
        inputCols=examples.features,
        outputCols=bin_cols,
        splitsArray=[[-inf, *edges[name], inf] for name in examples.features],
    )
    # Bucketizer marks its output as categorical, which trees would treat as unordered, and MLlib only estimates
    # whether a feature is ever 0. Reindexing the bins from 1 avoids both problems.
    reindexer = build_projection(
        {name: f"int(`{name}`) + 1" for name in bin_cols}, drop=bin_cols
    )
    binned_df = reindexer.transform(bucketizer.transform(examples.rows))
    counts = repartition_for_training(
        binned_df.groupBy(*bin_cols, "label").agg(F.expr("count(*) AS weight")),
        _ROWS_PER_TASK,
    )
    return _BinnedFeatures(counts, [bucketizer, reindexer], bin_cols)


def _compute_bin_edges(examples: Examples, bins: int) -> dict[str, list[float]]:
    """Cut each feature at its exact quantiles, or between all its values if they are a few whole numbers."""
    value_counts = materialise(count_values(examples.rows, examples.features))
    is_integer = {name: dtype.endswith("int") for name, dtype in examples.rows.dtypes}
    probabilities = [i / bins for i in range(bins + 1)]
    edges = {}
    for name, (min_value, *inner_edges, max_value) in weighted_quantiles(
        value_counts, ["measure"], probabilities
    ).collect():
        if is_integer[name] and 0 < max_value - min_value < bins:
            inner_edges = map(float, range(int(min_value) + 1, int(max_value) + 1))
        edges[name] = sorted(set(inner_edges))
    return edges
