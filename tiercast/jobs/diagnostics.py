"""Diagnostic reports for evaluating a segmentation for any market, key and periods."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.dates import Period
from tiercast.operators import distributions
from tiercast.operators.cleaning import filter_market
from tiercast.operators.correlation import correlation_matrix
from tiercast.operators.elbow import elbow_curve
from tiercast.operators.lifetime_value import (
    NUMERIC_COLUMNS,
    add_tiers,
    labelled_measures,
    segment_scatter,
)
from tiercast.operators.rfm import DEFAULT_SETTINGS, MEASURES, Settings
from tiercast.runtime import run_concurrently
from tiercast.sources.tables import read_order_lines, write_result


class ReportSpec(NamedTuple):
    """A persisted report table and its key columns."""

    table: DataFrame
    keys: list[str]


def store_diagnostics(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    label_period: Period,
    feature_period: Period | None = None,
    market: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, ReportSpec]:
    """Write elbow curves, profiles, distributions, scatter counts and correlations, one table per report.

    Order lines are read once, and the eight reports run concurrently on one row per entity. The histogram
    and box plot statistics cover the training set entities that are active in the label period.
    """
    lines_df = filter_market(read_order_lines(spark, source), market)
    entities_df = labelled_measures(lines_df, key, feature_period, label_period)
    training_df = add_tiers(entities_df, key, settings=settings).table
    active_df = entities_df.filter("label_revenue IS NOT NULL").selectExpr(
        "label_revenue AS raw", "ltv_revenue AS capped"
    )

    def rename_to_stage(stats_df: DataFrame) -> DataFrame:
        return stats_df.withColumnRenamed("measure", "stage")

    def build_tier_profile() -> DataFrame:
        return distributions.describe(
            training_df, ["ltv_revenue"], ["ltv_cluster"]
        ).drop("measure")

    compute_score_means = partial(
        distributions.group_means, training_df, ["overall_score", "segment"], MEASURES
    )
    reports = {
        "elbow_curve": (partial(elbow_curve, training_df, MEASURES), ["measure", "k"]),
        "rfm_cluster_profile": (
            partial(distributions.cluster_profile, training_df, MEASURES),
            ["measure", "cluster_id"],
        ),
        "overall_score_means": (compute_score_means, ["overall_score"]),
        "ltv_histogram": (
            lambda: rename_to_stage(
                distributions.histogram(active_df, active_df.columns, 20)
            ),
            ["stage", "bin_no"],
        ),
        "ltv_box_stats": (
            lambda: rename_to_stage(
                distributions.box_stats(active_df, active_df.columns)
            ),
            ["stage"],
        ),
        "ltv_tier_profile": (build_tier_profile, ["ltv_cluster"]),
        "segment_scatter": (
            partial(segment_scatter, training_df),
            ["segment", "overall_score", "ltv_bin"],
        ),
        "correlation_matrix": (
            partial(correlation_matrix, training_df, NUMERIC_COLUMNS),
            ["column_a", "column_b"],
        ),
    }

    def write_report(name: str) -> ReportSpec:
        compute, keys = reports[name]
        return ReportSpec(
            write_result(
                compute().withColumnRenamed("n_values", "members"), f"{output}/{name}"
            ),
            keys,
        )

    return dict(
        zip(reports, run_concurrently(spark, write_report, reports), strict=True)
    )


def unpivot_metrics(reports: dict[str, ReportSpec]) -> DataFrame:
    """Unpivot all numeric report metrics into ``report``, ``item`` (the row key), ``figure`` and ``value``."""

    def unpivot_report(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        metric_columns = [
            column
            for column, dtype in df.dtypes
            if column not in keys and dtype != "string"
        ]
        row_key = F.concat_ws("|", *keys).alias("item")
        wide_df = df.select(
            F.lit(name).alias("report"),
            row_key,
            *(F.col(column).cast("double") for column in metric_columns),
        )
        return wide_df.unpivot(["report", "item"], metric_columns, "figure", "value")

    return reduce(
        DataFrame.unionByName,
        (unpivot_report(name, *report) for name, report in reports.items()),
    )
