"""Jobs that write segments, cluster centres, training sets and trend reports."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.dates import Period, timestamp_ntz_literal
from tiercast.jobs.ingestion import load_export_files
from tiercast.operators import trends
from tiercast.operators.cleaning import filter_market, filter_period
from tiercast.operators.lifetime_value import (
    add_tiers,
    labelled_measures,
    ltv_training_set,
)
from tiercast.operators.rfm import (
    DEFAULT_SETTINGS,
    Settings,
    fit_centres,
    rfm_measures,
    rfm_segments,
)
from tiercast.runtime import run_concurrently
from tiercast.sources.tables import read_order_lines, replace_partitions, write_result


def store_segments(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    market: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Segment customers or orders for one market, or all markets combined, and write ``segments``."""
    segmentation = rfm_segments(
        filter_market(read_order_lines(spark, source), market), key, settings=settings
    )
    return write_result(segmentation.table, f"{output}/segments")


def segment_export_files(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    market: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load a directory of CSV and JSON Lines files; write ``export_lines``, ``export_quarantine`` and ``segments``."""
    load_export_files(spark, source, output)
    return store_segments(
        spark, f"{output}/export_lines", output, key, market, settings
    )


def store_centres(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    loaded_before: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit RFM cluster centres, optionally only on lines loaded before a given date, and write ``centres``."""
    lines_df = read_order_lines(spark, source)
    if loaded_before:
        lines_df = lines_df.filter(
            F.col("loaded_at") < timestamp_ntz_literal(loaded_before)
        )
    return write_result(
        fit_centres(rfm_measures(lines_df, key), settings=settings), f"{output}/centres"
    )


def store_training_set(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    label_period: Period,
    feature_period: Period | None = None,
    market: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Label the segmented entities with their lifetime value and tier, and write ``training_set``."""
    lines_df = filter_market(read_order_lines(spark, source), market)
    training_set = ltv_training_set(
        lines_df, key, feature_period, label_period, settings=settings
    )
    return write_result(training_set.table, f"{output}/training_set")


def compare_settings(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    label_period: Period,
    named_settings: Sequence[tuple[str, Settings]],
    feature_period: Period | None = None,
    market: str | None = None,
) -> DataFrame:
    """Build a training set for each named configuration from a single pass over the order lines.

    Writes ``setting_tables``, ``setting_centres`` and ``setting_thresholds``, each with the configuration
    name in the ``setting`` column.
    """
    if not 0 < len(named_settings) == len(dict(named_settings)):
        raise ValueError("Give one or more settings, each with a name of its own.")
    lines_df = filter_market(read_order_lines(spark, source), market)
    labelled_df = labelled_measures(lines_df, key, feature_period, label_period)

    def apply_settings(named_config: tuple[str, Settings]) -> list[DataFrame]:
        name, settings = named_config
        training_df, centres_df, _ = add_tiers(labelled_df, key, settings=settings)
        thresholds_df = spark.sql(
            f"SELECT {settings.mid} AS mid, {settings.high} AS high"
        )
        return [
            df.select(F.lit(name).alias("setting"), "*")
            for df in (training_df, centres_df, thresholds_df)
        ]

    dfs_by_output = zip(
        *run_concurrently(spark, apply_settings, named_settings), strict=True
    )
    training_sets_df, centres_df, thresholds_df = (
        reduce(DataFrame.unionByName, dfs) for dfs in dfs_by_output
    )
    write_result(centres_df, f"{output}/setting_centres")
    write_result(thresholds_df, f"{output}/setting_thresholds")
    return write_result(training_sets_df, f"{output}/setting_tables")


def store_monthly_report(
    spark: SparkSession, source: str, output: str, months: Period | None = None
) -> DataFrame:
    """Write monthly metrics per market to ``monthly_revenue``. With ``months``, overwrite only those partitions."""
    lines_df = read_order_lines(spark, source)
    if months:
        if (months.start.day, months.end.day) != (1, 1):
            raise ValueError(
                "The period must consist of whole months, or their stored figures would be cut short."
            )
        lines_df = filter_period(lines_df, months)
    report_df = trends.monthly_market_revenue(lines_df).hint("rebalance", "year_month")
    if months:
        return replace_partitions(
            report_df, f"{output}/monthly_revenue", "year_month", months.year_months()
        )
    return write_result(
        report_df, f"{output}/monthly_revenue", partition_by=["year_month"]
    )


def store_snapshots(
    spark: SparkSession, source: str, output: str, key: str, dates: Sequence[date]
) -> DataFrame:
    """Write RFM measures as of each date to ``snapshots``, overwriting only the partitions for those dates."""
    snapshots_df = trends.rfm_snapshots(read_order_lines(spark, source), key, dates)
    return replace_partitions(snapshots_df, f"{output}/snapshots", "as_of", dates)
