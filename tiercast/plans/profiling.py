"""Data profiling queries for exploring order lines before modelling."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.functions.dates import year_month
from tiercast.operators import distributions, profiling
from tiercast.operators.cleaning import clean_lines, drop_missing, filter_sales
from tiercast.plans.inputs import order_lines
from tiercast.sources.schemas import LINE_COLUMNS


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw order lines."""
    return profiling.null_counts(order_lines(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for quantity, price and month in the raw order lines."""
    lines = order_lines(spark, data_dir).withColumn("year_month", year_month("created"))
    summary = distributions.describe(lines, ["quantity", "unit_price", "year_month"])
    return summary.withColumnRenamed("measure", "column_name")


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile quantity, price and line revenue per market in a single pass, with approximate quartiles."""
    lines = clean_lines(order_lines(spark, data_dir))
    summary = distributions.describe_approximately(
        lines, ["quantity", "unit_price", "line_revenue"], ["market"]
    )
    return summary.withColumnRenamed("measure", "column_name")


def describe_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count, mode, minimum and maximum of order timestamps per market."""
    return profiling.describe_timestamp(
        filter_sales(order_lines(spark, data_dir)), "created", ["market"]
    )


def count_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct order and customer counts, and the latest purchase and month, for the cleaned lines."""
    return profiling.count_entities(filter_sales(order_lines(spark, data_dir)))


def approx_count_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts per market, by month and across all months (month 0)."""
    return profiling.estimate_entities(
        filter_sales(order_lines(spark, data_dir)), ["market"]
    )


def market_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all markets by their number of cleaned order lines."""
    counts = profiling.value_counts(
        filter_sales(order_lines(spark, data_dir)), "market"
    )
    return counts.selectExpr("market", "n_rows AS n_lines", "int(place) AS place")


def top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten markets by distinct order count."""
    top_df = profiling.top_values(
        filter_sales(order_lines(spark, data_dir)), "market", "order_id", n=10
    )
    return top_df.withColumnRenamed("entities", "orders")


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest raw order lines."""
    dated_lines = drop_missing(order_lines(spark, data_dir), "created").select(
        *LINE_COLUMNS
    )
    return profiling.preview(
        dated_lines,
        ["created", *(name for name in LINE_COLUMNS if name != "created")],
        n=5,
    )
