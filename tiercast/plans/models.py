"""Lifetime value (LTV) tier prediction. Each model is fitted on the training split only and scores all rows."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.jobs import training
from tiercast.jobs.backtest import backtest_versions
from tiercast.models import comparison
from tiercast.models.catalogue import fit_model
from tiercast.models.examples import prepare_training_data
from tiercast.operators.features import LABEL, split_train_test, train_rows
from tiercast.operators.lifetime_value import TRAINING_COLUMNS
from tiercast.operators.rfm import CLUSTERS, DEFAULT_SETTINGS
from tiercast.plans.inputs import (
    BACKTEST_CUTOFFS,
    CUSTOMER,
    FEATURE_PERIOD,
    HOME_MARKET,
    LABEL_PERIOD,
    ORDER,
    build_customer_training_set,
    table_path,
)
from tiercast.runtime import scratch_folder

_CUSTOMER_COLUMNS = (CUSTOMER, "data_split", LABEL)
_TIERS = range(DEFAULT_SETTINGS.tiers)
_WITH_PROBABILITIES = (
    "prediction",
    *(
        f"nvl2(prediction, coalesce(get(probabilities, {tier}), 0D), NULL) AS p{tier}"
        for tier in _TIERS
    ),
)


def boosted_tier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers and class probabilities with the main classifier (100 boosted trees of depth 5)."""
    return _predictions(spark, data_dir, "boosted_tier_classifier", _WITH_PROBABILITIES)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with 100 boosted trees of depth 3, the model type used for the saved model."""
    return _predictions(spark, data_dir, "gradient_boosting")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers and class probabilities with multinomial logistic regression."""
    return _predictions(spark, data_dir, "logistic_regression", _WITH_PROBABILITIES)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tier number with ordinary least squares, without rounding or clipping."""
    return _predictions(spark, data_dir, "linear_regression")


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with exact k-nearest neighbours (k=5)."""
    return _predictions(spark, data_dir, "knn_classifier", ("prediction", "farthest"))


def approx_knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with approximate k-nearest neighbours (k=5), searching only the same feature-space tile."""
    return _predictions(
        spark,
        data_dir,
        "knn_classifier",
        ("voters", "prediction", "farthest"),
        exact=False,
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with a single fully grown decision tree."""
    return _predictions(spark, data_dir, "decision_tree")


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with linear support vector machines."""
    return _predictions(spark, data_dir, "linear_svm")


def rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with support vector machines using an RBF kernel approximation."""
    return _predictions(spark, data_dir, "rbf_svm")


def neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with a neural network that has one hidden layer of 100 units."""
    return _predictions(spark, data_dir, "neural_network")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tiers with a random forest of 100 trees."""
    return _predictions(spark, data_dir, "random_forest")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate logistic regression's accuracy on unseen customers using five-fold cross-validation."""
    predictions = comparison.cross_validate(
        build_customer_training_set(spark, data_dir).table, CUSTOMER
    )
    return predictions.select(CUSTOMER, "fold", LABEL, "prediction", "fold_accuracy")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all ten models on the same split and write their train and test metrics."""
    output_dir = scratch_folder(spark, "comparison")
    metrics = training.store_comparison(
        spark, table_path(data_dir), output_dir, CUSTOMER, LABEL_PERIOD, FEATURE_PERIOD
    )
    return metrics.withColumnRenamed("n_rows", "customers")


def predict_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the customer tier model, then reload it and write its predictions."""
    model_dir = scratch_folder(spark, "model")
    predictions = training.train_model(
        spark, table_path(data_dir), model_dir, CUSTOMER, LABEL_PERIOD, FEATURE_PERIOD
    )
    return predictions.select(*_CUSTOMER_COLUMNS, "prediction", "message")


def tier_models_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one classifier per market, and use it to score that market's customers."""
    source = table_path(data_dir)
    models_dir = scratch_folder(spark, "models")
    predictions = training.train_market_models(
        spark, source, models_dir, CUSTOMER, LABEL_PERIOD, FEATURE_PERIOD
    )
    return predictions.select("market", *_CUSTOMER_COLUMNS, "prediction")


def backtest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression at three cut-off dates; each version scores its own and later windows."""
    source = table_path(data_dir)
    output_dir = scratch_folder(spark, "backtest")
    predictions = backtest_versions(
        spark, source, f"{output_dir}/model", output_dir, CUSTOMER, BACKTEST_CUTOFFS
    )
    score_columns = (*CLUSTERS, "overall_score", "segment_code")
    return predictions.select(
        "model_cutoff",
        "cutoff",
        CUSTOMER,
        "data_split",
        *score_columns,
        LABEL,
        "prediction",
    )


def workbooks_to_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: ingest workbooks, assign segments and tiers, compare ten models and save one."""
    source = table_path(data_dir, "order_workbooks")
    output_dir = scratch_folder(spark, "analysis")
    predictions = training.analyse_workbooks(
        spark, source, output_dir, LABEL_PERIOD, HOME_MARKET
    )
    return predictions.select(ORDER, *TRAINING_COLUMNS, "data_split", "prediction")


def _predictions(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    answer: tuple[str, ...] = ("prediction",),
    **settings,
) -> DataFrame:
    split_df = split_train_test(
        build_customer_training_set(spark, data_dir).table, CUSTOMER
    )
    model = fit_model(
        model_name, prepare_training_data(train_rows(split_df), CUSTOMER), **settings
    )
    return model.transform(split_df).selectExpr(*_CUSTOMER_COLUMNS, *answer)
