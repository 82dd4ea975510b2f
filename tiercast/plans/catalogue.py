"""Registry for looking up and running named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiercast.plans import (
    evaluation,
    incremental,
    ingestion,
    lifetime_value,
    models,
    profiling,
    scoring,
    segments,
    trends,
)
from tiercast.sources.tables import write_result

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ingestion,
        profiling,
        segments,
        lifetime_value,
        trends,
        models,
        evaluation,
        scoring,
        incremental,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def store_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a named query on the tables in ``data_dir`` and write the result to ``<output>/<name>``."""
    return write_result(QUERIES[name](spark, data_dir), f"{output}/{name}", file_format)
