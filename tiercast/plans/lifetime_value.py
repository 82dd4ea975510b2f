"""Six-month lifetime value (LTV) distributions, tiers and training sets."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.functions.segments import HIGH_VALUE, LOW_VALUE, MID_VALUE
from tiercast.jobs.diagnostics import unpivot_metrics, store_diagnostics
from tiercast.jobs.segmentation import compare_settings, store_training_set
from tiercast.operators import correlation, distributions, features, lifetime_value
from tiercast.operators.cleaning import filter_period, filter_sales
from tiercast.operators.lifetime_value import NUMERIC_COLUMNS
from tiercast.operators.outliers import winsorize
from tiercast.operators.rfm import Settings
from tiercast.plans.inputs import (
    BACKTEST_CUTOFFS,
    CUSTOMER,
    FEATURE_PERIOD,
    HOME_MARKET,
    LABEL_PERIOD,
    ORDER,
    build_customer_training_set,
    order_lines,
    table_path,
)
from tiercast.runtime import materialise, scratch_folder

SEGMENT_INDICATORS = {
    "segment_low": LOW_VALUE,
    "segment_mid": MID_VALUE,
    "segment_high": HIGH_VALUE,
}
COMPARED_SETTINGS = (
    ("elbow", Settings(clusters=(3, 4, 3), mid=1, high=3, tiers=3)),
    ("coarse", Settings(clusters=(2, 2, 2), mid=0, high=1, tiers=2)),
    ("fine", Settings(clusters=(6, 5, 5), mid=4, high=6, tiers=5)),
)


def period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active customer's six-month revenue (uncapped LTV)."""
    return lifetime_value.period_revenue(
        order_lines(spark, data_dir), CUSTOMER, LABEL_PERIOD
    )


def winsorize_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap six-month revenue outliers at the upper IQR fence without dropping any customers."""
    return _capped_revenue(spark, data_dir, CUSTOMER, exact=True).select(
        CUSTOMER, "revenue", "cap", "ltv_revenue"
    )


def approx_winsorize_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap six-month revenue per order using approximate quartiles from a single-pass sketch."""
    return _capped_revenue(spark, data_dir, ORDER, exact=False).select(
        ORDER, "revenue", "q1", "q3", "ltv_revenue"
    )


def ltv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of six-month revenue, before and after capping."""
    return _rename_stage_columns(
        distributions.histogram(
            _raw_and_capped_revenue(spark, data_dir), ["raw", "capped"], bins=20
        )
    )


def ltv_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier counts for six-month revenue, before and after capping."""
    return _rename_stage_columns(
        distributions.box_stats(
            _raw_and_capped_revenue(spark, data_dir), ["raw", "capped"]
        )
    )


def ltv_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer training set: three months of features, labelled with the next six months' LTV tier."""
    output = scratch_folder(spark, "training")
    return store_training_set(
        spark, table_path(data_dir), output, CUSTOMER, LABEL_PERIOD, FEATURE_PERIOD
    )


def ltv_training_set_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the home market's order-level training set: full-history features, capped six-month revenue and tier."""
    output = scratch_folder(spark, "training")
    return store_training_set(
        spark, table_path(data_dir), output, ORDER, LABEL_PERIOD, market=HOME_MARKET
    )


def ltv_training_set_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set with clusters, revenue cap and tiers fitted separately for each market."""
    lines = order_lines(spark, data_dir)
    return lifetime_value.ltv_training_set(
        lines, CUSTOMER, FEATURE_PERIOD, LABEL_PERIOD, by=["market"]
    ).table


def rolling_ltv_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing three-month RFM measures and capped forward six-month revenue at three backtest cutoffs."""
    return lifetime_value.rolling_ltv_windows(
        order_lines(spark, data_dir), CUSTOMER, BACKTEST_CUTOFFS
    )


def ltv_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of capped six-month revenue per tier."""
    summary = distributions.describe(
        build_customer_training_set(spark, data_dir).table,
        ["ltv_revenue"],
        ["ltv_cluster"],
    )
    return summary.drop("measure").withColumnRenamed("n_values", "customers")


def segment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by segment, overall score and LTV bin, for a scatter plot of score against LTV."""
    points = lifetime_value.segment_scatter(
        build_customer_training_set(spark, data_dir).table
    )
    return points.withColumnRenamed("members", "customers")


def segment_tier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the value segment alone predicts the LTV tier, as a baseline for the models."""
    agreement = lifetime_value.segment_tier_agreement(
        build_customer_training_set(spark, data_dir).table
    )
    return agreement.withColumnRenamed("members", "customers")


def one_hot_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the training set's segment column so that all features are numeric."""
    training_set = build_customer_training_set(spark, data_dir).table
    return features.one_hot_encode(
        training_set.drop("segment_code"), "segment", SEGMENT_INDICATORS
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: each customer's train/test split, eight features and tier label."""
    split_df = features.split_train_test(
        build_customer_training_set(spark, data_dir).table, CUSTOMER
    )
    return split_df.select(CUSTOMER, "data_split", *features.FEATURES, features.LABEL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the training set's numeric columns."""
    return correlation.correlation_matrix(
        build_customer_training_set(spark, data_dir).table, NUMERIC_COLUMNS
    )


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns and the segment indicators by their correlation with the tier."""
    columns = [*NUMERIC_COLUMNS, *SEGMENT_INDICATORS]
    return correlation.label_correlations(
        one_hot_segments(spark, data_dir), columns, features.LABEL
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically hold out 5% of the training customers for testing."""
    sales = filter_period(
        filter_sales(order_lines(spark, data_dir), CUSTOMER), FEATURE_PERIOD
    )
    customers = (
        sales.select(CUSTOMER)
        .distinct()
        .withColumn("bucket", features.split_bucket(CUSTOMER))
    )
    return features.split_train_test(customers, CUSTOMER)


def compare_segment_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer segments and tiers under three segmentation settings for comparison."""
    source = table_path(data_dir)
    output = scratch_folder(spark, "settings")
    return compare_settings(
        spark, source, output, CUSTOMER, LABEL_PERIOD, COMPARED_SETTINGS, FEATURE_PERIOD
    )


def market_diagnostics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all diagnostics for the home market's orders and return their metrics; elbow SSE is approximate."""
    source = table_path(data_dir)
    output = scratch_folder(spark, "diagnostics")
    metrics = unpivot_metrics(
        store_diagnostics(
            spark, source, output, ORDER, LABEL_PERIOD, market=HOME_MARKET
        )
    )
    return metrics.replace("members", "customers", "figure").selectExpr(
        "* EXCEPT (value)",
        "if(figure = 'sse', NULL, value) AS value",
        "if(figure = 'sse', value, NULL) AS estimate",
    )


def _capped_revenue(
    spark: SparkSession, data_dir: str, key: str, exact: bool
) -> DataFrame:
    revenue = lifetime_value.period_revenue(
        order_lines(spark, data_dir), key, LABEL_PERIOD
    )
    return winsorize(
        materialise(revenue.select(key, "revenue")),
        "revenue",
        "ltv_revenue",
        exact=exact,
    )


def _raw_and_capped_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return winsorize_ltv(spark, data_dir).selectExpr(
        "revenue AS raw", "ltv_revenue AS capped"
    )


def _rename_stage_columns(stats: DataFrame) -> DataFrame:
    return stats.withColumnsRenamed({"measure": "stage", "n_values": "customers"})
