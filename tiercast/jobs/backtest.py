"""Measure tier model decay by training at several cutoff dates and scoring later windows."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.jobs.training import fit_and_save
from tiercast.models.bundle import load_model
from tiercast.models.catalogue import resolve_model_kind
from tiercast.operators.cleaning import filter_market
from tiercast.operators.evaluation import accuracy
from tiercast.operators.features import LABEL, split_train_test
from tiercast.operators.kmeans import cluster_columns
from tiercast.operators.lifetime_value import add_tiers, rolling_ltv_windows
from tiercast.operators.rfm import DEFAULT_SETTINGS, Settings
from tiercast.runtime import run_concurrently, materialise
from tiercast.sources.tables import read_order_lines, write_result


def backtest_versions(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    key: str,
    cutoffs: Sequence[date],
    model_name: str = "logistic_regression",
    market: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save one model version per cutoff date, then evaluate each on its own and all later windows.

    Each window has three months of features before the cutoff and six months of revenue starting at the cutoff.
    Each version is named after its cutoff and applies its own cluster centres to every window, including for
    ground-truth tiers. Writes ``backtest_predictions`` and ``backtest_accuracy`` (per version, window and split).
    """
    if resolve_model_kind(model_name).is_regression:
        raise ValueError(
            f"A backtest measures accuracy, so it needs a classifier and not {model_name}."
        )
    cutoffs = sorted(set(cutoffs))
    windows_df = materialise(
        rolling_ltv_windows(
            filter_market(read_order_lines(spark, source), market), key, cutoffs
        )
    )
    for cutoff in cutoffs:
        training_set = add_tiers(
            windows_df.filter(F.col("cutoff") == cutoff), key, settings=settings
        )
        fit_and_save(
            training_set, key, model_name, model_folder, version_name=cutoff.isoformat()
        )

    def score_windows(cutoff: date) -> DataFrame:
        bundle = load_model(spark, model_folder, cutoff.isoformat())
        (tier,) = cluster_columns(bundle.centres, ["ltv_revenue"]).values()
        eval_df = windows_df.filter(F.col("cutoff") >= cutoff).withColumns(
            {"model_cutoff": F.lit(cutoff), LABEL: tier}
        )
        return bundle.predict(bundle.add_features(split_train_test(eval_df, key))).drop(
            "message"
        )

    predictions_df = reduce(
        DataFrame.unionByName, run_concurrently(spark, score_windows, cutoffs)
    )
    predictions_df = write_result(predictions_df, f"{output}/backtest_predictions")
    accuracy_df = accuracy(
        predictions_df, LABEL, "prediction", ["model_cutoff", "cutoff", "data_split"]
    )
    write_result(accuracy_df, f"{output}/backtest_accuracy")
    return predictions_df
