"""Streaming jobs that incrementally update tables from incoming order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiercast.functions.money import MONEY_TYPE, total
from tiercast.operators.cleaning import clean_lines, filter_sales
from tiercast.operators.rfm import combined_totals, purchase_totals
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.schemas import LINE_COLUMNS, ORDER_LINES
from tiercast.sources.tables import read_table
from tiercast.streaming.files import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    create_stream_writer,
    read_stream,
    start_upserts,
)


def start_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append cleaned order lines to ``clean_lines`` exactly once; the file sink's log hides uncommitted batches."""
    writer = create_stream_writer(
        clean_lines(read_stream(spark, source, ORDER_LINES, pace)), checkpoint, pace
    )
    return (
        writer.format("parquet")
        .partitionBy("year_month")
        .start(f"{output}/clean_lines")
    )


def cleaned_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by ``start_cleaning``."""
    lines_df = read_table(
        spark,
        f"{output}/clean_lines",
        f"{ORDER_LINES}, line_revenue decimal(27,7), year_month int",
    )
    return lines_df.select(*LINE_COLUMNS, "loaded_at", "year_month", "line_revenue")


def start_order_totals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update each order's last purchase time, line count and revenue in ``order_totals``."""
    table = _get_order_totals_table(spark, output)

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        table.accumulate(
            batch_df.groupBy(*table.keys).agg(*purchase_totals()),
            combined_totals(),
            version,
        )

    stream_df = filter_sales(read_stream(spark, source, ORDER_LINES, pace), *table.keys)
    projected_df = stream_df.select(*table.keys, "created", "quantity", "unit_price")
    return start_upserts(projected_df, table, apply_batch, checkpoint, pace)


def order_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by ``start_order_totals``."""
    return _get_order_totals_table(spark, output).read()


def start_monthly_revenue(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain revenue per market and month in ``running_monthly_revenue``; late-arriving lines update past months."""
    table = _get_monthly_revenue_table(spark, output)
    agg_exprs = [
        F.sum("n_lines").alias("n_lines"),
        total("revenue").alias("revenue"),
        F.max("last_loaded").alias("last_loaded"),
    ]

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        table.accumulate(
            batch_df.groupBy(*table.keys).agg(*agg_exprs), agg_exprs, version
        )

    stream_df = clean_lines(
        read_stream(spark, source, ORDER_LINES, pace), "market", "created"
    )
    lines_df = stream_df.selectExpr(
        *table.keys,
        "1 AS n_lines",
        "line_revenue AS revenue",
        "loaded_at AS last_loaded",
    )
    return start_upserts(lines_df, table, apply_batch, checkpoint, pace)


def monthly_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by ``start_monthly_revenue``."""
    return _get_monthly_revenue_table(spark, output).read()


def _get_order_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"order_id bigint, last_purchase timestamp_ntz, frequency bigint, revenue {MONEY_TYPE}"
    return KeyedTable(spark, f"{output}/order_totals", schema, ["order_id"])


def _get_monthly_revenue_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"market string, year_month int, n_lines bigint, revenue {MONEY_TYPE}, last_loaded timestamp_ntz"
    return KeyedTable(
        spark, f"{output}/running_monthly_revenue", schema, ["market", "year_month"]
    )
