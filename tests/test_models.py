"""Tests for the tier models: holdout accuracy, agreement with reference solutions, and persistence."""

from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, to_sorted_rows
from tiercast.models.bundle import ModelBundle, load_model, save_model
from tiercast.models.catalogue import MODELS, ModelSpec, fit_model
from tiercast.models.comparison import compare_models, cross_validate
from tiercast.models.examples import aggregate_to_grid, prepare_training_data
from tiercast.models.linear import fit_linear_svms
from tiercast.models.logistic import fit_group_models, predict_by_group
from tiercast.models.stages import FEATURES_COL, FourierFeatures
from tiercast.operators.features import (
    FEATURES,
    split_bucket,
    split_train_test,
    train_rows,
)
from tiercast.plans.inputs import build_customer_training_set
from tiercast.runtime import run_concurrently, materialise

ENSEMBLES = ("boosted_tier_classifier", "gradient_boosting", "random_forest")


@pytest.fixture(scope="module")
def separable(spark):
    """Return 1,000 customers whose tiers are perfectly separable by their features."""
    df = spark.range(1, 1001, numPartitions=2).selectExpr(
        "id",
        "int(id % 3) AS ltv_cluster",
        "250 - 100 * ltv_cluster + id % 10 AS recency",
        "1 + 10 * ltv_cluster + id % 10 % 3 AS frequency",
        "cast(100 + 1000 * ltv_cluster + 10 * (id % 10) AS decimal(38,7)) AS revenue",
        "3 * ltv_cluster AS overall_score",
        *(
            f"ltv_cluster AS {name}"
            for name in FEATURES
            if name.endswith(("_cluster", "_code"))
        ),
    )
    return split_train_test(df, "id")


@pytest.fixture(scope="module")
def comparison(separable):
    overrides = {
        name: MODELS[name]._replace(fit=partial(MODELS[name].fit, trees=5))
        for name in ENSEMBLES
    }
    return compare_models(
        separable,
        "id",
        {**MODELS, **overrides, "naive_bayes": NaiveBayes(modelType="gaussian")},
    )


@pytest.fixture(scope="module")
def sample(spark, medium_tables):
    split_df = materialise(
        split_train_test(
            build_customer_training_set(spark, medium_tables).table, "customer_id"
        )
    )
    return train_rows(split_df), prepare_training_data(
        train_rows(split_df), "customer_id"
    )


def accuracy(predicted, prediction=None):
    return np.mean(
        (predicted["prediction"] if prediction is None else prediction)
        == predicted["ltv_cluster"]
    )


def test_all_models_fit_separable_data(comparison):
    scores = comparison.scores.collect()
    assert {(row.model_name, row.data_split, row.n_rows) for row in scores} == {
        (name, *split)
        for name in [*MODELS, "naive_bayes"]
        for split in [("train", 943), ("test", 57)]
    }
    assert {row.model_name for row in scores if row.metric == "r2"} == {
        "linear_regression"
    }
    assert [row for row in scores if row.score < 0.95] == []


def test_compare_models_scores_each_row_once(spark, separable):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count_calls(tier):
        calls.add(1)
        return tier

    model = SimpleNamespace(
        transform=lambda df: df.withColumn("prediction", count_calls("ltv_cluster"))
    )
    scores = compare_models(
        separable, "id", {"counted": ModelSpec(lambda _: model)}
    ).scores
    assert to_sorted_rows(scores.select("data_split", "n_rows", "score")) == [
        ("test", 57, 1),
        ("train", 943, 1),
    ]
    assert calls.value == 1000


def test_models_drop_intermediate_columns(comparison, separable):
    for name in MODELS:
        added_columns = set(comparison.models[name].transform(separable).columns) - set(
            separable.columns
        )
        assert added_columns <= {
            "prediction",
            "probabilities",
            "voters",
            "farthest",
        }, name


def test_reloaded_models_preserve_predictions_and_skip_incomplete_rows(
    spark, comparison, separable, tmp_path
):
    centres = spark.createDataFrame(
        [("recency", 0, 1.5)], "measure string, cluster_id int, centre double"
    )
    unseen_df = separable.withColumn(
        "revenue", separable["revenue"] * (separable["id"] % 7)
    ).where("id <= 100")
    incomplete_df = unseen_df.replace(1, None, "frequency")

    def check_round_trip(name):
        model = comparison.models[name]
        model_dir = str(tmp_path / name)
        save_model(ModelBundle(name, model, list(FEATURES), centres), model_dir)
        loaded = load_model(spark, model_dir)
        assert (loaded.name, loaded.features, to_sorted_rows(loaded.centres)) == (
            name,
            list(FEATURES),
            to_sorted_rows(centres),
        )
        expected = model.transform(unseen_df).selectExpr(
            "id", "if(frequency = 1, NULL, prediction)"
        )
        assert_same_rows(
            loaded.predict(incomplete_df).select("id", "prediction"), expected
        )

    run_concurrently(spark, check_round_trip, MODELS)


@pytest.mark.parametrize(
    ("condition", "expected"), [("ltv_cluster = 2", 2), ("false", None)]
)
def test_single_class_or_empty_training_data_gives_constant_predictions(
    separable, condition, expected
):
    training_data = prepare_training_data(separable.where(condition), "id")
    for name in MODELS:
        assert to_sorted_rows(
            fit_model(name, training_data)
            .transform(separable)
            .select("prediction")
            .distinct()
        ) == [(expected,)]


@pytest.mark.parametrize("constant_features", [False, True])
def test_tier_missing_from_training_is_never_predicted(
    spark, separable, constant_features
):
    train_df = separable.where("ltv_cluster != 1 AND id < 8")
    if constant_features:
        train_df = train_df.selectExpr(
            "id", "ltv_cluster", *(f"1 AS {name}" for name in FEATURES)
        )
    training_data = prepare_training_data(train_df, "id")

    def get_distinct_predictions(name):
        model = fit_model(
            name, training_data, **({"trees": 2} if name in ENSEMBLES else {})
        )
        return {
            row.prediction
            for row in model.transform(separable).select("prediction").collect()
        }

    for name, predicted in zip(
        MODELS, run_concurrently(spark, get_distinct_predictions, MODELS), strict=True
    ):
        assert (
            np.isfinite(list(predicted)).all()
            if name == "linear_regression"
            else predicted <= {0, 2}
        ), name


def test_rejects_unknown_model(separable):
    with pytest.raises(ValueError, match="Unknown model 'crystal_ball'"):
        fit_model("crystal_ball", prepare_training_data(separable, "id"))


def test_linear_regression_matches_least_squares_with_collinear_features(sample):
    train_df, training_data = sample
    predicted = (
        fit_model("linear_regression", training_data).transform(train_df).toPandas()
    )
    design = np.column_stack(
        [np.ones(len(predicted)), predicted[list(FEATURES)].astype(float)]
    )
    expected = design @ np.linalg.lstsq(design, predicted["ltv_cluster"])[0]
    assert predicted["prediction"].to_numpy() == pytest.approx(expected, abs=1e-4)


def test_logistic_regression_minimises_log_loss(sample):
    train_df, training_data = sample
    predicted = (
        fit_model("logistic_regression", training_data).transform(train_df).toPandas()
    )
    probabilities = np.stack(predicted["probabilities"])
    labels = predicted["ltv_cluster"].to_numpy()
    min_loss = brute_force.softmax_log_loss(
        predicted[list(FEATURES)].to_numpy(float), labels
    )
    assert -np.log(
        probabilities[np.arange(len(labels)), labels]
    ).mean() == pytest.approx(min_loss, abs=1e-6)


def test_group_models_minimise_log_loss_per_group(sample):
    train_df = sample[0].withColumn("part", split_bucket("customer_id") % 3)
    train_pdf = train_df.toPandas()
    for model in fit_group_models(train_df.repartition(4), ["part"]).collect():
        group_pdf = train_pdf[train_pdf["part"] == model.part]
        features = group_pdf[model.features].to_numpy(float)
        labels = group_pdf["ltv_cluster"].to_numpy()
        logits = (
            np.column_stack([np.ones(len(group_pdf)), features])
            @ np.reshape(model.coefficients, (3, -1)).T
        )
        loss = np.mean(
            np.logaddexp.reduce(logits, axis=1)
            - logits[np.arange(len(group_pdf)), labels]
        )
        assert loss == pytest.approx(
            brute_force.softmax_log_loss(features, labels), abs=1e-5
        )


def test_linear_svms_minimise_squared_hinge_loss(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 3, 600)
    points = rng.normal(size=(600, 3)) + 1.5 * np.eye(3)[labels]
    df = spark.createDataFrame(
        list(zip(points.tolist(), labels.tolist(), strict=True)),
        "x array<double>, label int",
    )
    expected = [
        brute_force.squared_hinge_weights(points, np.where(labels == tier, 1, -1))
        for tier in range(3)
    ]
    assert fit_linear_svms(df, [0, 1, 2], c=1.0, tolerance=1e-9) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_grid_aggregation_preserves_totals_and_does_not_grow_with_duplicates(sample):
    _, training_data = sample
    duplicated_df = training_data.rows.selectExpr("*", "explode(sequence(1, 10))")
    grid, duplicated_grid = (
        aggregate_to_grid(df, FEATURES, ["label"])
        for df in (training_data.rows, duplicated_df)
    )
    assert grid.count() == duplicated_grid.count()
    totals = duplicated_grid.selectExpr("sum(weight)", "sum(weight * revenue)")
    assert_same_rows(
        totals, duplicated_df.selectExpr("count(*)", "double(sum(revenue))")
    )


def test_fourier_features_approximate_the_gaussian_kernel(spark):
    points = np.random.default_rng(1).normal(size=(20, 3))
    df = spark.createDataFrame(
        [(Vectors.dense(point),) for point in points], [FEATURES_COL]
    )
    mapped = np.array(
        [
            row[FEATURES_COL]
            for row in FourierFeatures(0.3, frequencies=5000).transform(df).collect()
        ]
    )
    kernel = np.exp(-0.3 * ((points[:, None] - points) ** 2).sum(axis=2))
    assert mapped @ mapped.T == pytest.approx(kernel, abs=0.05)


def test_gradient_boosting_meets_baseline_and_is_deterministic(sample):
    train_df, training_data = sample
    predicted = (
        fit_model("gradient_boosting", training_data, trees=10)
        .transform(train_df)
        .toPandas()
    )
    repartitioned_data = prepare_training_data(train_df.repartition(5), "customer_id")
    refit_predicted = (
        fit_model("gradient_boosting", repartitioned_data, trees=10)
        .transform(train_df)
        .toPandas()
    )
    probabilities = np.stack(predicted["probabilities"])
    assert (probabilities == np.stack(refit_predicted["probabilities"])).all()
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities.argmax(axis=1) == predicted["prediction"]).all()
    assert accuracy(predicted) >= accuracy(
        predicted, brute_force.predict_baseline(predicted, predicted)
    )


def test_decision_tree_training_accuracy_meets_baseline(sample):
    train_df, training_data = sample
    predicted = fit_model("decision_tree", training_data).transform(train_df).toPandas()
    assert accuracy(predicted) >= max(
        0.99, accuracy(predicted, brute_force.predict_baseline(predicted, predicted))
    )


def test_cross_validation_does_not_leak_labels(separable):
    features = (f"hash(id, {n}) AS {name}" for n, name in enumerate(FEATURES))
    noise_df = separable.selectExpr("id", "abs(hash(id)) % 3 AS ltv_cluster", *features)
    predicted = cross_validate(
        noise_df.where("id <= 300"), "id", "decision_tree", folds=3
    ).toPandas()
    assert sorted(predicted["id"]) == list(range(1, 301))
    assert accuracy(predicted) < 0.45
    for _, fold in predicted.groupby("fold"):
        assert fold["fold_accuracy"].to_numpy() == pytest.approx(accuracy(fold))


def test_single_pass_cross_validation_trains_on_other_folds_only(separable):
    assert accuracy(cross_validate(separable, "id").toPandas()) == 1
    fold_as_label = separable.withColumn("ltv_cluster", split_bucket("id") % 3)
    assert accuracy(cross_validate(fold_as_label, "id", folds=3).toPandas()) == 0


def test_load_model_defaults_to_latest_version(spark, separable, tmp_path):
    centres = spark.createDataFrame([], "measure string, cluster_id int, centre double")
    for tier in (2, 1):
        model = fit_model(
            "decision_tree",
            prepare_training_data(separable.where(f"ltv_cluster = {tier}"), "id"),
        )
        save_model(
            ModelBundle("decision_tree", model, list(FEATURES), centres), str(tmp_path)
        )
    assert (
        load_model(spark, str(tmp_path)).predict(separable).first().message
        == "LTV is 1"
    )


def test_group_models_are_trained_independently(separable):
    tiers = {
        "plain": "ltv_cluster",
        "reversed": "2 - ltv_cluster",
        "two": "ltv_cluster DIV 2 * 2",
        "": "1",
        "new": "0",
    }
    stack_args = ", ".join(f"'{market}', int({tier})" for market, tier in tiers.items())
    markets_df = separable.selectExpr(
        *FEATURES, "data_split", f"stack(5, {stack_args}) AS (market, ltv_cluster)"
    )
    models = fit_group_models(
        train_rows(markets_df).where("market != 'new'"), ["market"]
    )
    predicted = predict_by_group(markets_df, models, ["market"])
    outcomes = predicted.selectExpr("market", "prediction = ltv_cluster").distinct()
    assert to_sorted_rows(outcomes) == [
        ("", True),
        ("new", None),
        ("plain", True),
        ("reversed", True),
        ("two", True),
    ]
