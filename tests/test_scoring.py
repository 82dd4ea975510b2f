"""Tests for training via the CLI and using the saved model for batch scoring, stream scoring and forecasts."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    assert_same_rows,
    list_data_files,
    run_stream_with_crash,
    to_sorted_rows,
    write_rows,
)
from tiercast.cli import main
from tiercast.functions.dates import Period
from tiercast.jobs.scoring import forecast_tiers, score_requests
from tiercast.models.bundle import load_model, save_model
from tiercast.models.stages import build_projection
from tiercast.plans.inputs import FEATURE_PERIOD, table_path
from tiercast.sources.schemas import SCORE_REQUESTS
from tiercast.streaming.requests import start_scoring, streamed_answers

RECEIVED_AT = datetime(2018, 12, 1)


@pytest.fixture(scope="module")
def model_folder(spark, small_tables, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    period_args = [
        "--feature-period",
        "2018-03-01/2018-06-01",
        "--label-period",
        "2018-06-01/2018-12-01",
    ]
    model_args = [
        "--model-name",
        "decision_tree",
        "--model-folder",
        model_dir,
        "--settings",
        "3,4,3/1,3/3",
    ]
    main(
        [
            "train",
            "--source",
            table_path(small_tables),
            "--key",
            "customer_id",
            *period_args,
            *model_args,
        ],
        spark,
    )
    return model_dir


@pytest.fixture(scope="module")
def predictions(spark, model_folder):
    return spark.read.parquet(f"{model_folder}/predictions")


@pytest.fixture(scope="module")
def posts(predictions):
    """Return a scoring request built from each training customer's features, plus two synthetic invalid requests."""
    rows = predictions.select(
        "customer_id", "recency", "frequency", "revenue", "segment_code"
    ).collect()
    valid_requests = [
        (key, RECEIVED_AT, f" {r}", f"+{f}", f"{revenue:f}", f"{code}\n")
        for key, r, f, revenue, code in rows
    ]
    return [
        (1, RECEIVED_AT, "soon", "1", "1", "1"),
        (2, RECEIVED_AT, "1", "1", "1", None),
        *valid_requests,
    ]


def test_training_writes_scores_and_test_report(spark, model_folder, predictions):
    accuracy_df = (
        predictions.selectExpr("data_split", "int(prediction = ltv_cluster) AS hit")
        .groupBy("data_split")
        .avg()
    )
    assert_same_rows(
        spark.read.parquet(f"{model_folder}/scores").select("data_split", "score"),
        accuracy_df,
    )
    report_df = spark.read.parquet(f"{model_folder}/test_report").filter(
        "entry = 'accuracy'"
    )
    assert_same_rows(
        report_df.selectExpr("'test'", "f1_score"),
        accuracy_df.filter("data_split = 'test'"),
    )
    assert predictions.filter(
        "message IS DISTINCT FROM 'LTV is ' || prediction"
    ).isEmpty()


def test_request_scoring_matches_training_predictions(
    spark, tmp_path, model_folder, predictions, posts
):
    source = write_rows(tmp_path / "posts.parquet", posts * 2, SCORE_REQUESTS)
    scored_df = score_requests(spark, source, model_folder, str(tmp_path)).drop(
        "received_at"
    )
    expected = to_sorted_rows(
        predictions.selectExpr("customer_id", "string(NULL)", "prediction", "message")
    )
    assert_same_rows(
        scored_df, [(1, "recency", None, None), (2, "segment", None, None), *expected]
    )


def test_stream_scoring_matches_batch_and_writes_exactly_once(
    spark, tmp_path, model_folder, posts
):
    batches = [posts[:50] * 2, posts[30:80], posts[70:] + posts[:5]]
    output = run_stream_with_crash(
        spark,
        start_scoring,
        tmp_path,
        batches,
        SCORE_REQUESTS,
        model_folder=model_folder,
    )
    batch_scored_df = score_requests(
        spark, str(tmp_path / "arrivals"), model_folder, str(tmp_path)
    )
    assert_same_rows(streamed_answers(spark, output), batch_scored_df)
    assert spark.read.parquet(
        *map(str, list_data_files(Path(output, "streamed_answers")))
    ).count() == len(posts)


def test_stream_stays_pinned_to_initial_model_version(spark, tmp_path, model_folder):
    source, model_dir, output, checkpoint = (
        str(tmp_path / name) for name in ("posts", "model", "output", "checkpoint")
    )
    bundle = load_model(spark, model_folder)
    for tier in (0, 2):
        save_model(
            bundle._replace(
                model=PipelineModel([build_projection({"prediction": str(tier)})])
            ),
            model_dir,
            f"always {tier}",
        )
        write_rows(
            tmp_path / "posts" / f"{tier}.parquet",
            [(tier, RECEIVED_AT, "1", "1", "1", "1")],
            SCORE_REQUESTS,
        )
        start_scoring(spark, source, model_dir, output, checkpoint).awaitTermination()
    assert to_sorted_rows(
        streamed_answers(spark, output).select("request_id", "prediction")
    ) == [(0, 0), (2, 0)]
    assert score_requests(spark, source, model_dir, output).first().prediction == 2
    assert (
        score_requests(spark, source, model_dir, output, "always 0").first().prediction
        == 0
    )
    with pytest.raises(ValueError, match="no model version 'always 1'"):
        load_model(spark, model_dir, "always 1")


def test_forecasts_are_upserted_and_a_rerun_writes_nothing(
    spark, tmp_path, small_tables, model_folder, predictions
):
    def forecast(period):
        return forecast_tiers(
            spark,
            table_path(small_tables),
            model_folder,
            str(tmp_path),
            "customer_id",
            period,
        )

    initial_df = forecast(FEATURE_PERIOD)
    assert_same_rows(initial_df, predictions.select(initial_df.columns))
    later_period = Period(date(2018, 9, 1), date(2018, 12, 1))
    merged_rows = to_sorted_rows(forecast(later_period))
    files_before = list_data_files(tmp_path)
    assert len({row[0] for row in merged_rows}) == len(merged_rows) > initial_df.count()
    assert (
        0 < len(set(merged_rows) & set(to_sorted_rows(initial_df))) < initial_df.count()
    )
    assert (to_sorted_rows(forecast(later_period)), list_data_files(tmp_path)) == (
        merged_rows,
        files_before,
    )
