"""Incrementally updated tables. Each query starts from an empty table and processes all available input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiercast.jobs.incremental import merge_loads
from tiercast.jobs.segmentation import store_centres
from tiercast.plans.inputs import (
    CUSTOMER,
    LABEL_PERIOD,
    order_lines,
    stream_path,
    table_path,
)
from tiercast.runtime import scratch_folder
from tiercast.streaming import order_lines as line_streams
from tiercast.streaming.segments import customer_segments, start_customer_segments
from tiercast.streaming.workbooks import start_workbook_upserts, read_workbook_lines

BACKFILL_BATCHES = 3
CENTRES_FITTED_ON = date(2018, 10, 1)


def upsert_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert totals per market and customer, backfilling in three batches by load time."""
    start, end = (
        order_lines(spark, data_dir)
        .selectExpr("min(loaded_at)", "max(loaded_at)")
        .first()
    )
    cutoffs = (
        [end - (end - start) * i / BACKFILL_BATCHES for i in range(BACKFILL_BATCHES)]
        if end
        else []
    )
    return merge_loads(
        spark,
        table_path(data_dir),
        scratch_folder(spark, "totals"),
        cutoffs,
        LABEL_PERIOD,
    )


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of order lines and append each line to the output table exactly once."""
    output = scratch_folder(spark, "stream")
    line_streams.start_cleaning(
        spark, stream_path(data_dir), output, f"{output}/checkpoint"
    ).awaitTermination()
    return line_streams.cleaned_lines(spark, output)


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each order's last purchase time, line count and revenue from a stream of order lines."""
    output = scratch_folder(spark, "stream")
    line_streams.start_order_totals(
        spark, stream_path(data_dir), output, f"{output}/checkpoint"
    ).awaitTermination()
    return line_streams.order_totals(spark, output)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update revenue per market and month from a stream, applying late-arriving lines to past months."""
    output = scratch_folder(spark, "stream")
    line_streams.start_monthly_revenue(
        spark, stream_path(data_dir), output, f"{output}/checkpoint"
    ).awaitTermination()
    return line_streams.monthly_revenue(spark, output)


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer segments from a stream, using centres fitted on lines loaded before October 2018."""
    output = scratch_folder(spark, "stream")
    store_centres(
        spark, table_path(data_dir), output, CUSTOMER, loaded_before=CENTRES_FITTED_ON
    )
    query = start_customer_segments(
        spark,
        stream_path(data_dir),
        f"{output}/centres",
        output,
        f"{output}/checkpoint",
    )
    query.awaitTermination()
    return customer_segments(spark, output)


def upsert_workbook_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order lines from a stream of workbooks; a corrected export replaces its previous version."""
    source = stream_path(data_dir, "order_workbooks")
    output = scratch_folder(spark, "stream")
    start_workbook_upserts(
        spark, source, output, f"{output}/checkpoint"
    ).awaitTermination()
    return read_workbook_lines(spark, output)
