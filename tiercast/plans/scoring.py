"""Score form requests and recent orders with the saved model.

To stay self-contained, each query first trains and saves the model it needs. Training is deterministic,
so they all use the same model as ``predict_ltv``. In production, train once and call ``jobs.scoring``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiercast.functions.dates import Period
from tiercast.jobs.scoring import forecast_market_tiers, forecast_tiers, score_requests
from tiercast.jobs.training import fit_and_save, train_market_models
from tiercast.models.bundle import load_centres
from tiercast.models.catalogue import SAVED_MODEL
from tiercast.operators import requests
from tiercast.operators.cleaning import filter_period
from tiercast.operators.features import FEATURES
from tiercast.operators.rfm import fit_centres, rfm_measures
from tiercast.plans.inputs import (
    CUSTOMER,
    FEATURE_PERIOD,
    LABEL_PERIOD,
    build_customer_training_set,
    order_lines,
    stream_path,
    table_path,
)
from tiercast.runtime import scratch_folder
from tiercast.sources.schemas import SCORE_REQUESTS
from tiercast.sources.tables import read_table, write_result
from tiercast.streaming.requests import start_scoring, streamed_answers

LATEST_QUARTER = Period(date(2018, 9, 1), date(2018, 12, 1))
FORECAST_DATES = (date(2018, 6, 1), date(2018, 9, 1), date(2018, 12, 1))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four string fields of each request and cast them to numeric types."""
    raw_requests = read_table(
        spark, table_path(data_dir, "score_requests"), SCORE_REQUESTS
    )
    return requests.parse_requests(raw_requests.drop("received_at"))


def assign_request_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight model features for each valid request, using the feature period's saved cluster centres."""
    measures = rfm_measures(
        filter_period(order_lines(spark, data_dir), FEATURE_PERIOD), CUSTOMER
    )
    centres_dir = scratch_folder(spark, "centres")
    write_result(fit_centres(measures), centres_dir)
    valid_requests = parse_requests(spark, data_dir).filter("error IS NULL")
    return requests.complete_features(
        valid_requests, load_centres(spark, centres_dir)
    ).select("request_id", *FEATURES)


def score_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score all requests with the saved model and write the responses; invalid requests get an error."""
    source = table_path(data_dir, "score_requests")
    output_dir = scratch_folder(spark, "answers")
    return score_requests(
        spark, source, _saved_model(spark, data_dir), output_dir
    ).drop("received_at")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request exactly once with a streaming query."""
    source = stream_path(data_dir, "score_requests")
    output_dir = scratch_folder(spark, "answers")
    start_scoring(
        spark,
        source,
        _saved_model(spark, data_dir),
        output_dir,
        f"{output_dir}/checkpoint",
    ).awaitTermination()
    return streamed_answers(spark, output_dir)


def forecast_customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved model to the latest three months and upsert each customer's tier into a forecast table."""
    model_dir = _saved_model(spark, data_dir)
    output_dir = scratch_folder(spark, "forecast")
    return forecast_tiers(
        spark, table_path(data_dir), model_dir, output_dir, CUSTOMER, LATEST_QUARTER
    )


def forecast_tiers_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each market's customers with that market's saved model for three consecutive quarters."""
    source = table_path(data_dir)
    models_dir = scratch_folder(spark, "models")
    output_dir = scratch_folder(spark, "forecast")
    train_market_models(
        spark, source, models_dir, CUSTOMER, LABEL_PERIOD, FEATURE_PERIOD
    )
    return forecast_market_tiers(
        spark, source, models_dir, output_dir, CUSTOMER, FORECAST_DATES
    ).drop("segment")


def _saved_model(spark: SparkSession, data_dir: str) -> str:
    model_dir = scratch_folder(spark, "model")
    fit_and_save(
        build_customer_training_set(spark, data_dir), CUSTOMER, SAVED_MODEL, model_dir
    )
    return model_dir
