"""Queries for market, segment and customer trends over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiercast.functions.dates import Period
from tiercast.jobs.segmentation import store_monthly_report, store_snapshots
from tiercast.operators import trends
from tiercast.plans.inputs import CUSTOMER, FEATURE_PERIOD, order_lines, table_path
from tiercast.runtime import scratch_folder

SNAPSHOT_DATES = tuple(date(2018, month, 1) for month in range(1, 13))
FOLLOWING_QUARTER = Period(date(2018, 6, 1), date(2018, 9, 1))


def monthly_market_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write line, order and customer counts and revenue per market and month, partitioned by month."""
    return store_monthly_report(
        spark, table_path(data_dir), scratch_folder(spark, "report")
    )


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active customers and revenue share for each value segment."""
    monthly_revenue = trends.segment_monthly_revenue(
        order_lines(spark, data_dir), CUSTOMER
    )
    return monthly_revenue.withColumnRenamed("members", "customers")


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of each customer's RFM measures as of the start of every month in 2018."""
    return store_snapshots(
        spark,
        table_path(data_dir),
        scratch_folder(spark, "snapshots"),
        CUSTOMER,
        SNAPSHOT_DATES,
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments from the feature period to the following quarter."""
    transitions = trends.segment_migration(
        order_lines(spark, data_dir), CUSTOMER, FEATURE_PERIOD, FOLLOWING_QUARTER
    )
    return transitions.withColumnRenamed("members", "customers")
