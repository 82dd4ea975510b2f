"""Tests for the named model queries at full settings, against a baseline predicting each score's most common tier."""

import numpy as np
import pytest

from tests.brute_force import predict_baseline
from tests.support import assert_same_rows, run_sql
from tiercast.cli import main
from tiercast.models.bundle import load_model
from tiercast.operators.features import FEATURES
from tiercast.operators.rfm import CLUSTERS
from tiercast.plans import lifetime_value_sql, models, scoring, scoring_sql
from tiercast.plans.inputs import table_path
from tiercast.runtime import run_concurrently

# How far each classifier's accuracy may fall below the baseline, as (train, test).
MAX_ACCURACY_GAPS = {
    "boosted_tier_classifier": (0.05, 0.05),
    "gradient_boosting": (0.05, 0.05),
    "logistic_regression": (0.05, 0.05),
    "neural_network": (0.05, 0.05),
    "linear_svm": (0.06, 0.06),
    "rbf_svm": (0.06, 0.06),
    "random_forest": (0.06, 0.06),
    "decision_tree": (0, 0.15),
}
OTHER_MODEL_QUERIES = (
    "knn_classifier",
    "approx_knn_classifier",
    "linear_regression",
    "cross_validate",
)


def accuracy_gap(train, rows):
    """Return baseline accuracy minus model accuracy on ``rows``, with the baseline fitted on ``train``."""
    labels = rows["ltv_cluster"]
    return np.mean(predict_baseline(train, rows).fillna(0) == labels) - np.mean(
        rows["prediction"] == labels
    )


def get_train_rows(rows):
    return rows[rows["data_split"] == "train"]


@pytest.fixture(scope="module")
def predictions(spark, large_tables):
    """Return each query's predictions with features. Fits run concurrently because they mostly wait on small jobs."""
    names = [*MAX_ACCURACY_GAPS, *OTHER_MODEL_QUERIES]
    features = run_sql(large_tables, lifetime_value_sql.FEATURE_TABLE).to_pandas()
    results = run_concurrently(
        spark, lambda name: getattr(models, name)(spark, large_tables).toPandas(), names
    )
    merged = {
        name: features.merge(rows, validate="one_to_one")
        for name, rows in zip(names, results, strict=True)
    }
    assert {len(rows) for rows in merged.values()} == {len(features)}
    return merged


@pytest.mark.parametrize("name", MAX_ACCURACY_GAPS)
def test_classifier_is_within_baseline_tolerance_on_both_splits(predictions, name):
    rows = predictions[name]
    train = get_train_rows(predictions[name])
    assert set(rows["prediction"]) <= set(train["ltv_cluster"])
    assert rows.groupby(list(FEATURES))["prediction"].nunique().max() == 1
    for split, max_gap in zip(
        (train, rows.drop(train.index)), MAX_ACCURACY_GAPS[name], strict=True
    ):
        assert len(split) >= 500
        assert accuracy_gap(train, split) <= max_gap


def test_approximate_knn_closely_matches_exact_knn(predictions):
    exact = predictions["knn_classifier"]
    approx = predictions["approx_knn_classifier"]
    assert np.mean(approx["prediction"] == exact["prediction"]) >= 0.9
    assert (
        np.mean(
            (approx["voters"] == 5) & (approx["farthest"] <= 1.1 * exact["farthest"])
        )
        >= 0.9
    )


def test_least_squares_residuals_are_uncorrelated_with_features(predictions):
    train = get_train_rows(predictions["linear_regression"])
    residuals = train["ltv_cluster"] - train["prediction"]
    assert train[list(FEATURES)].astype(float).corrwith(residuals).abs().max() < 1e-6


def test_cross_validation_is_within_tolerance_of_out_of_fold_baseline(predictions):
    rows = predictions["cross_validate"]
    excess_errors = sum(
        len(fold) * accuracy_gap(rows.drop(fold.index), fold)
        for _, fold in rows.groupby("fold")
    )
    assert excess_errors <= 0.05 * len(rows)


def test_market_models_are_near_baseline_and_forecast_consistently(
    spark, large_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "scratch_folder", lambda *_: str(tmp_path))
    queries = (models.tier_models_per_market, scoring.forecast_tiers_per_market)
    predicted, forecasts = run_concurrently(
        spark, lambda query: query(spark, large_tables).toPandas(), queries
    )
    rows = (
        run_sql(large_tables, lifetime_value_sql.LTV_TRAINING_SET_PER_MARKET)
        .to_pandas()
        .merge(predicted)
    )
    large_markets = [
        market
        for _, market in get_train_rows(rows).groupby("market")
        if len(market) >= 500
    ]
    assert large_markets
    assert max(accuracy_gap(market, market) for market in large_markets) <= 0.05

    june_forecasts = forecasts[forecasts["as_of"] == scoring.FORECAST_DATES[0]]
    assert len(june_forecasts) == len(rows)
    assert len(june_forecasts.merge(rows)) == rows["prediction"].count()
    has_model = forecasts["market"].isin(get_train_rows(rows)["market"])
    assert (
        forecasts[[*CLUSTERS, "segment_code", "prediction"]]
        .notna()
        .eq(has_model, axis=0)
        .all(axis=None)
    )

    options = [
        "--source",
        table_path(large_tables),
        "--model-folder",
        str(tmp_path),
        "--output",
        str(tmp_path),
    ]
    for dates in (["2018-09-01", "2018-12-01"], ["2018-06-01", "2018-09-01"]):
        main(
            [
                "forecast-per-market",
                *options,
                "--key",
                "customer_id",
                "--dates",
                *dates,
            ],
            spark,
        )
    assert spark.read.parquet(str(tmp_path / "market_forecasts")).count() == len(
        forecasts
    )


def test_backtested_versions_are_saved_and_within_baseline_tolerance(
    spark, medium_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "scratch_folder", lambda *_: str(tmp_path))
    rows = models.backtest_model_versions(spark, medium_tables).toPandas()
    windows = run_sql(medium_tables, lifetime_value_sql.ROLLING_LTV_WINDOWS).to_pandas()
    for model_cutoff, version in rows.merge(windows).groupby("model_cutoff"):
        assert len(version) == (windows["cutoff"] >= model_cutoff).sum()
        train = get_train_rows(version[version["cutoff"] == model_cutoff])
        assert (
            max(accuracy_gap(train, window) for _, window in version.groupby("cutoff"))
            <= 0.05
        )
        centres = load_model(
            spark, str(tmp_path / "model"), model_cutoff.isoformat()
        ).centres.toPandas()
        tiers = (
            centres.query("measure == 'ltv_revenue'")
            .sort_values("cluster_id")["centre"]
            .to_numpy()
        )
        assert (
            np.abs(version[["ltv_revenue"]].to_numpy() - tiers).argmin(axis=1)
            == version["ltv_cluster"]
        ).all()
    latest = rows[rows["model_cutoff"] == rows["model_cutoff"].max()]
    assert len(
        latest.merge(
            run_sql(medium_tables, lifetime_value_sql.FEATURE_TABLE).to_pandas()
        )
    ) == len(latest)
    assert spark.read.parquet(str(tmp_path / "backtest_accuracy")).count() == 12


def test_scoring_queries_match_saved_model_predictions(
    spark, small_tables, tmp_path, monkeypatch
):
    # Reuse one saved model; otherwise each query would retrain it.
    monkeypatch.setattr(
        models, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    monkeypatch.setattr(scoring, "_saved_model", lambda *_: str(tmp_path / "model"))

    def run_queries(*queries):
        return run_concurrently(
            spark, lambda query: query(spark, small_tables).toArrow(), queries
        )

    predicted, scores, orders = run_queries(
        models.predict_ltv, models.compare_models, models.workbooks_to_saved_model
    )
    batch_result, stream_result, forecast = run_queries(
        scoring.score_request_table,
        scoring.score_request_stream,
        scoring.forecast_customer_tiers,
    )
    assert_same_rows(stream_result.drop("received_at"), batch_result)
    prediction_by_features = {}
    for rows in (
        run_sql(small_tables, lifetime_value_sql.FEATURE_TABLE)
        .to_pandas()
        .merge(predicted.to_pandas()),
        run_sql(small_tables, scoring_sql.ASSIGN_REQUEST_CLUSTERS)
        .to_pandas()
        .merge(batch_result.to_pandas()),
        forecast.to_pandas(),
    ):
        assert len(rows) == rows["prediction"].count() > 0
        for *features, prediction in rows[[*FEATURES, "prediction"]].itertuples(
            index=False
        ):
            assert (
                prediction_by_features.setdefault(tuple(features), prediction)
                == prediction
            )

    customers = get_train_rows(predicted.to_pandas())
    orders = get_train_rows(orders.to_pandas())
    scores = scores.to_pandas().set_index(["model_name", "data_split"])["score"]
    assert len(scores) == 20
    assert scores["gradient_boosting", "train"] == pytest.approx(
        customers.eval("prediction == ltv_cluster").mean()
    )
    assert orders.eval("prediction == ltv_cluster").mean() >= 0.9
