"""Jobs that fit, compare and save tier models."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.functions.dates import Period
from tiercast.jobs.ingestion import read_workbooks
from tiercast.models.bundle import GroupModels, ModelBundle, load_model, save_model
from tiercast.models.catalogue import (
    MAIN_MODEL,
    SAVED_MODEL,
    fit_model,
    resolve_model_kind,
)
from tiercast.models.comparison import (
    ModelComparison,
    compare_models,
    holdout_report,
    score_by_split,
)
from tiercast.models.examples import prepare_training_data
from tiercast.models.logistic import fit_group_models
from tiercast.operators.cleaning import filter_market
from tiercast.operators.features import FEATURES, split_train_test, train_rows
from tiercast.operators.lifetime_value import ltv_training_set
from tiercast.operators.rfm import DEFAULT_SETTINGS, SegmentationResult, Settings
from tiercast.runtime import materialise
from tiercast.sources import workbooks
from tiercast.sources.tables import read_order_lines, write_result


def fit_and_save(
    training_set: SegmentationResult,
    key: str,
    model_name: str,
    model_folder: str,
    version_name: str | None = None,
) -> None:
    """Fit the named model on the train split and save it with the training set's cluster centres and settings."""
    training_data = prepare_training_data(
        train_rows(split_train_test(training_set.table, key)), key
    )
    model = fit_model(model_name, training_data)
    bundle = ModelBundle(
        model_name,
        model,
        training_data.features,
        training_set.centres,
        training_set.settings,
    )
    save_model(bundle, model_folder, version_name)


def train_model(
    spark: SparkSession,
    source: str,
    model_folder: str,
    key: str,
    label_period: Period,
    feature_period: Period | None = None,
    market: str | None = None,
    model_name: str = SAVED_MODEL,
    settings: Settings = DEFAULT_SETTINGS,
    model_version: str | None = None,
) -> DataFrame:
    """Train, save and reload a model, then write its ``predictions``, ``scores`` and (classifiers) ``test_report``."""
    is_regression = resolve_model_kind(model_name).is_regression
    order_lines = filter_market(read_order_lines(spark, source), market)
    training_set = ltv_training_set(
        order_lines, key, feature_period, label_period, settings=settings
    )
    fit_and_save(training_set, key, model_name, model_folder, model_version)
    predictions = load_model(spark, model_folder, model_version).predict(
        split_train_test(training_set.table, key)
    )
    saved_predictions = write_result(predictions, f"{model_folder}/predictions")
    write_result(
        score_by_split(saved_predictions, is_regression), f"{model_folder}/scores"
    )
    if not is_regression:
        write_result(holdout_report(saved_predictions), f"{model_folder}/test_report")
    return saved_predictions


def store_comparison(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    label_period: Period,
    feature_period: Period | None = None,
    market: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit all ten models on the same split and write their ``scores`` and the main classifier's ``test_report``."""
    order_lines = filter_market(read_order_lines(spark, source), market)
    split_df = split_train_test(
        ltv_training_set(
            order_lines, key, feature_period, label_period, settings=settings
        ).table,
        key,
    )
    return _compare_and_store(materialise(split_df), key, output).scores


def analyse_workbooks(
    spark: SparkSession,
    source: str,
    output: str,
    label_period: Period,
    market: str | None = None,
    xlsx_files: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the end-to-end analysis on the orders in the latest valid workbook for each path.

    Writes ``quarantine``, ``training_set``, ``scores``, ``test_report``, the ``model`` and the
    ``predictions`` of the reloaded model. Features are computed over the full history.
    """
    key = "order_id"
    parsed_df = materialise(
        workbooks.parse_workbooks(read_workbooks(spark, source, xlsx_files))
    )
    write_result(workbooks.get_quarantine_records(parsed_df), f"{output}/quarantine")
    order_lines = filter_market(workbooks.get_current_order_lines(parsed_df), market)
    training_set = ltv_training_set(
        order_lines, key, None, label_period, settings=settings
    )
    split_df = write_result(
        split_train_test(training_set.table, key), f"{output}/training_set"
    )
    model = _compare_and_store(split_df, key, output).models[SAVED_MODEL]
    save_model(
        ModelBundle(SAVED_MODEL, model, list(FEATURES), training_set.centres, settings),
        f"{output}/model",
    )
    return write_result(
        load_model(spark, f"{output}/model").predict(split_df), f"{output}/predictions"
    )


def train_market_models(
    spark: SparkSession,
    source: str,
    model_folder: str,
    key: str,
    label_period: Period,
    feature_period: Period | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    model_version: str | None = None,
) -> DataFrame:
    """Train a classifier per market, save each with its centres, and write the reloaded models' ``predictions``."""
    by = ["market"]
    training_set = ltv_training_set(
        read_order_lines(spark, source), key, feature_period, label_period, by, settings
    )
    split_df = materialise(split_train_test(training_set.table, key))
    models = fit_group_models(train_rows(split_df), by)
    GroupModels(
        by, models, training_set.centres.join(models, by, "left_semi"), settings
    ).save(model_folder, model_version)
    predictions = GroupModels.load(spark, model_folder, model_version).predict(split_df)
    return write_result(predictions, f"{model_folder}/predictions")


def _compare_and_store(split_df: DataFrame, key: str, output: str) -> ModelComparison:
    models, scores = compare_models(split_df, key)
    write_result(
        holdout_report(models[MAIN_MODEL].transform(split_df)), f"{output}/test_report"
    )
    return ModelComparison(models, write_result(scores, f"{output}/scores"))
