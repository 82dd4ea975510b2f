"""Batch inference jobs that apply a saved model without refitting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiercast.functions.dates import Period
from tiercast.models.bundle import GroupModels, load_model
from tiercast.operators.cleaning import filter_period
from tiercast.operators.requests import complete_features, parse_requests
from tiercast.operators.rfm import SEGMENT_COLUMNS, rfm_measures
from tiercast.operators.trends import trailing_measures
from tiercast.runtime import materialise
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.schemas import SCORE_REQUESTS
from tiercast.sources.tables import (
    read_order_lines,
    read_table,
    replace_partitions,
    write_result,
)

RESPONSE_COLUMNS = ("request_id", "received_at", "error", "prediction", "message")
_FORECAST_COLUMNS = (*SEGMENT_COLUMNS, "segment_code", "prediction")


def score_requests(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    model_version: str | None = None,
) -> DataFrame:
    """Score a table of form requests and write ``answers``. Invalid requests get an error and no prediction."""
    bundle = load_model(spark, model_folder, model_version)
    requests_df = complete_features(
        parse_requests(read_table(spark, source, SCORE_REQUESTS)), bundle.centres
    )
    return write_result(
        bundle.predict(requests_df).select(*RESPONSE_COLUMNS), f"{output}/answers"
    )


def forecast_tiers(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    key: str,
    period: Period,
    model_version: str | None = None,
) -> DataFrame:
    """Predict the tier of each entity active in ``period`` and upsert it into ``forecasts``.

    Inactive entities keep their previous forecast. Only new or changed rows are written, so reruns are idempotent.
    """
    bundle = load_model(spark, model_folder, model_version)
    measures_df = rfm_measures(
        filter_period(read_order_lines(spark, source), period), key
    )
    predictions_df = bundle.predict(bundle.add_features(measures_df))
    forecasts_df = materialise(predictions_df.select(key, *_FORECAST_COLUMNS))
    table = KeyedTable(spark, f"{output}/forecasts", forecasts_df.schema, [key])
    changed_df = materialise(forecasts_df.subtract(table.lookup(forecasts_df)))
    if not changed_df.isEmpty():
        table.upsert(changed_df, version=(table.version() or 0) + 1)
    return table.read()


def forecast_market_tiers(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    key: str,
    dates: Sequence[date],
    model_version: str | None = None,
) -> DataFrame:
    """Use each market's saved model to predict tiers for its entities active in the three months before each date.

    ``market_forecasts`` is partitioned by date, and a rerun overwrites the partitions for ``dates``. Rows for
    markets without a model are kept, with null clusters and predictions.
    """
    models = GroupModels.load(spark, model_folder, model_version)
    measures_df = trailing_measures(
        read_order_lines(spark, source), key, dates, models.by
    )
    forecasts_df = models.predict(models.add_features(measures_df)).select(
        "as_of", *models.by, key, *_FORECAST_COLUMNS
    )
    return replace_partitions(
        forecasts_df, f"{output}/market_forecasts", "as_of", dates
    )
