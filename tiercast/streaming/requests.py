"""Score a stream of form submissions with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiercast.models.bundle import find_version, load_model
from tiercast.models.catalogue import resolve_model_kind
from tiercast.operators.requests import complete_features, parse_requests
from tiercast.runtime import materialise
from tiercast.sources.keyed_table import AppendOnlyTable, KeyedTable
from tiercast.sources.notes import exists, read_metadata, write_metadata
from tiercast.sources.schemas import SCORE_REQUESTS
from tiercast.streaming.files import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    read_stream,
    start_upserts,
)


def start_scoring(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    model_version: str | None = None,
) -> StreamingQuery:
    """Start a stream that scores requests and appends the results to ``streamed_answers``.

    Requests are deduplicated by ``request_id``, no matter how late a duplicate arrives.
    The model version is pinned when the checkpoint is created and reused across restarts.
    """
    version_path = f"{checkpoint}/model_version.json"
    if not exists(spark, version_path):
        write_metadata(
            spark,
            version_path,
            find_version(spark, model_folder, model_version).version,
        )
    bundle = load_model(spark, model_folder, read_metadata(spark, version_path))
    answered_requests = _get_answered_requests_table(spark, output)
    answers_table = _get_answers_table(
        answered_requests, output, resolve_model_kind(bundle.name).is_regression
    )

    def apply_batch(requests: DataFrame, version: int) -> None:
        parsed = materialise(parse_requests(requests))
        new_requests = materialise(
            parsed.join(
                answered_requests.lookup(parsed), answered_requests.keys, "left_anti"
            )
        )
        answers_table.append(
            bundle.predict(complete_features(new_requests, bundle.centres)), version
        )
        answered_requests.upsert(new_requests, version)

    return start_upserts(
        read_stream(spark, source, SCORE_REQUESTS, pace),
        answered_requests,
        apply_batch,
        checkpoint,
        pace,
    )


def streamed_answers(
    spark: SparkSession, output: str, is_regression: bool = False
) -> DataFrame:
    """Read the results written by ``start_scoring``. Predictions are doubles for regression models."""
    return _get_answers_table(
        _get_answered_requests_table(spark, output), output, is_regression
    ).read()


def _get_answered_requests_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/answered_requests", "request_id bigint", ["request_id"]
    )


def _get_answers_table(
    answered_requests: KeyedTable, output: str, is_regression: bool
) -> AppendOnlyTable:
    prediction_type = "double" if is_regression else "int"
    schema = f"request_id bigint, received_at timestamp_ntz, error string, prediction {prediction_type}, message string"
    return AppendOnlyTable(answered_requests, f"{output}/streamed_answers", schema)
