"""Queries for RFM (recency, frequency and revenue) measures, clustering and value segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.jobs.segmentation import store_centres, store_segments
from tiercast.operators import distributions, elbow, repeat_purchase, rfm
from tiercast.operators.mllib_clusters import segment_stability
from tiercast.plans.inputs import (
    CUSTOMER,
    HOME_MARKET,
    OBSERVATION_END,
    ORDER,
    order_lines,
    table_path,
)
from tiercast.runtime import scratch_folder

_CLUSTER_COLUMNS = (
    "measure",
    "cluster_id",
    "centre",
    "members AS customers",
    "min_value",
    "max_value",
)


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's last purchase, recency, frequency (line and order counts) and revenue."""
    measures = rfm.rfm_measures(
        order_lines(spark, data_dir), CUSTOMER, count_orders=True
    )
    return measures.select(
        CUSTOMER, "last_purchase", "recency", "frequency", "orders", "revenue"
    )


def repeat_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's repeat purchases at daily granularity, as input for lifetime value models."""
    lines = order_lines(spark, data_dir)
    return repeat_purchase.repeat_purchase_summary(
        lines, CUSTOMER, OBSERVATION_END
    ).drop("period")


def repeat_purchase_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's repeat purchases by calendar month and by week."""
    lines = order_lines(spark, data_dir)
    return repeat_purchase.repeat_purchase_summary(
        lines, CUSTOMER, OBSERVATION_END, ["month", "week"]
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM score and write the resulting low-, mid- or high-value segment."""
    return store_segments(
        spark, table_path(data_dir), scratch_folder(spark, "segments"), CUSTOMER
    )


def rfm_segments_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write RFM segments for the home market, keyed by order instead of customer."""
    return store_segments(
        spark,
        table_path(data_dir),
        scratch_folder(spark, "segments"),
        ORDER,
        HOME_MARKET,
    )


def rfm_segments_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers using clusters fitted separately for each market."""
    return rfm.rfm_segments(order_lines(spark, data_dir), CUSTOMER, by=["market"]).table


def approx_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment orders across all markets with approximate grid-based clustering, which avoids shuffling their values."""
    return rfm.rfm_segments(order_lines(spark, data_dir), ORDER, exact=False).table


def mllib_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's deterministic segment, those from three random initialisations, and their agreement."""
    measures = rfm.rfm_measures(order_lines(spark, data_dir), CUSTOMER)
    return segment_stability(measures, CUSTOMER).select(
        CUSTOMER, *rfm.SEGMENT_COLUMNS, "seeded_segments", "agreement"
    )


def rfm_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit deterministic cluster centres per RFM measure, ranked worst to best, and save them for later scoring."""
    centres = store_centres(
        spark, table_path(data_dir), scratch_folder(spark, "centres"), CUSTOMER
    )
    return centres.selectExpr(*_CLUSTER_COLUMNS)


def kmeans_best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the best of ten k-means initialisations per measure to avoid a poor local optimum on skewed data."""
    measures = rfm.rfm_measures(order_lines(spark, data_dir), CUSTOMER)
    return rfm.fit_centres(measures, exact=False).selectExpr(*_CLUSTER_COLUMNS, "sse")


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's within-cluster sum of squares for one to nine clusters."""
    curve = elbow.elbow_curve(
        rfm.rfm_measures(order_lines(spark, data_dir), CUSTOMER), rfm.MEASURES
    )
    return curve.withColumnRenamed("n_values", "customers")


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the number of clusters for each measure using the elbow method."""
    return elbow.choose_cluster_count(elbow_curve(spark, data_dir))


def rfm_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each RFM measure, grouped by that measure's clusters."""
    segments = rfm.rfm_segments(order_lines(spark, data_dir), CUSTOMER).table
    return distributions.cluster_profile(segments, rfm.MEASURES).withColumnRenamed(
        "n_values", "customers"
    )


def overall_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean recency, frequency and revenue for each overall score."""
    segments = rfm.rfm_segments(order_lines(spark, data_dir), CUSTOMER).table
    means = distributions.group_means(
        segments, ["overall_score", "segment"], rfm.MEASURES
    )
    return means.withColumnRenamed("members", "customers")
