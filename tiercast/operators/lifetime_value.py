"""Lifetime value (LTV): capped revenue over a label period, and the tiers used as prediction targets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.dates import Period, add_months, timestamp_ntz_literal
from tiercast.functions.money import line_revenue, total
from tiercast.operators.cleaning import filter_period, filter_sales
from tiercast.operators.kmeans import assign_clusters, fit_kmeans
from tiercast.operators.outliers import winsorize
from tiercast.operators.rfm import (
    DEFAULT_SETTINGS,
    LOWER_IS_BETTER,
    MEASURES,
    SCORE_COLUMNS,
    SEGMENT_COLUMNS,
    SegmentationResult,
    Settings,
    add_recency,
    add_segments,
    purchase_totals,
)
from tiercast.runtime import materialise

TRAINING_COLUMNS = (*SEGMENT_COLUMNS, "segment_code", "ltv_revenue", "ltv_cluster")
NUMERIC_COLUMNS = (*SCORE_COLUMNS, "ltv_revenue", "ltv_cluster")

# Upper limit and bin width of the LTV axis in the score vs. LTV scatter plot.
SCATTER_LIMIT, SCATTER_BAND = 3446, 100


def period_revenue(lines: DataFrame, key: str, period: Period) -> DataFrame:
    """Return ``n_lines`` and ``revenue`` for each entity active in ``period``, ignoring costs and discounting."""
    sales = filter_period(filter_sales(lines, key), period)
    return sales.groupBy(key).agg(
        F.count("*").alias("n_lines"), total(line_revenue()).alias("revenue")
    )


def ltv_training_set(
    lines: DataFrame,
    key: str,
    feature_period: Period | None,
    label_period: Period,
    by: Sequence[str] = (),
    settings: Settings = DEFAULT_SETTINGS,
) -> SegmentationResult:
    """Segment the entities active in ``feature_period`` and label them with their LTV and LTV tier.

    Without a feature period, the features span all history and leak the label, which is only suitable
    for descriptive analysis. To train a forecasting model, use a period before ``label_period``.
    The returned centres cover the three RFM measures and ``ltv_revenue``.
    """
    return add_tiers(
        labelled_measures(lines, key, feature_period, label_period, by),
        key,
        by,
        settings,
    )


def labelled_measures(
    lines: DataFrame,
    key: str,
    feature_period: Period | None,
    label_period: Period,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the unclustered RFM measures and ``ltv_revenue`` for entities active in ``feature_period``.

    ``label_revenue`` is the uncapped revenue, null for an entity that is inactive in the label period.
    """
    in_features = feature_period.contains() if feature_period else F.lit(True)
    in_label = label_period.contains()
    sales = filter_sales(lines, key, *by).filter(in_features | in_label)
    # Aggregate the features and label together to avoid a second scan and a join of two entity tables.
    label_revenue = F.when(
        F.bool_or(in_label), total(F.when(in_label, line_revenue()))
    ).alias("label_revenue")
    return _add_recency_and_ltv(
        sales.groupBy(*by, key).agg(*purchase_totals(in_features), label_revenue), by
    )


def add_tiers(
    labelled: DataFrame,
    key: str,
    by: Sequence[str] = (),
    settings: Settings = DEFAULT_SETTINGS,
) -> SegmentationResult:
    """Cluster the output of ``labelled_measures`` to build a training set with segments and tiers."""
    k_by_column = {
        **dict(zip(MEASURES, settings.clusters, strict=True)),
        "ltv_revenue": settings.tiers,
    }
    centres = fit_kmeans(labelled, k_by_column, by, LOWER_IS_BETTER)
    clustered = assign_clusters(labelled, centres, list(k_by_column), by)
    training = add_segments(clustered, settings).withColumnRenamed(
        "ltv_revenue_cluster", "ltv_cluster"
    )
    return SegmentationResult(
        training.select(*by, key, *TRAINING_COLUMNS), centres, settings
    )


def rolling_ltv_windows(
    lines: DataFrame,
    key: str,
    cutoffs: Sequence[date],
    feature_months: int = 3,
    label_months: int = 6,
) -> DataFrame:
    """Return the RFM measures before each cutoff date and the LTV after it.

    Order lines are scanned once and pre-aggregated into intervals between consecutive window bounds.
    The overlapping windows are then aggregated from those few rows per entity.
    """
    windows = {
        (add_months(day, -feature_months), day, add_months(day, label_months))
        for day in cutoffs
    }
    bounds = sorted({day for window in windows for day in window}, reverse=True)
    interval = F.coalesce(
        *(
            F.when(F.col("created") >= timestamp_ntz_literal(day), F.lit(day))
            for day in bounds[1:]
        )
    )
    stack_args = ", ".join(
        f"DATE '{day}'" for window in sorted(windows) for day in window
    )
    interval_totals = (
        filter_period(filter_sales(lines, key), Period(bounds[-1], bounds[0]))
        .groupBy(key, interval.alias("stretch"))
        .agg(*purchase_totals())
        .select(
            "*", F.expr(f"stack({len(windows)}, {stack_args}) AS (start, cutoff, end)")
        )
        .filter("stretch >= start AND stretch < end")
    )
    totals = interval_totals.groupBy("cutoff", key).agg(
        F.expr("max(last_purchase) FILTER (WHERE stretch < cutoff) AS last_purchase"),
        F.expr("sum(frequency) FILTER (WHERE stretch < cutoff) AS frequency"),
        F.expr("sum(revenue) FILTER (WHERE stretch < cutoff) AS revenue"),
        F.expr("sum(revenue) FILTER (WHERE stretch >= cutoff) AS label_revenue"),
    )
    return _add_recency_and_ltv(totals, ["cutoff"]).select(
        "cutoff", key, *MEASURES, "ltv_revenue"
    )


def _add_recency_and_ltv(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cap ``label_revenue`` (null if inactive) as ``ltv_revenue``, drop entities without features and add recency.

    Order matters: the cap is computed from all entities active in the label period, including those
    without features, before the nulls of inactive entities are filled with 0.
    """
    capped = winsorize(materialise(totals), "label_revenue", "ltv_revenue", by)
    return add_recency(
        capped.filter("last_purchase IS NOT NULL").fillna({"ltv_revenue": 0.0}), by
    )


def segment_scatter(
    training: DataFrame, limit: float = SCATTER_LIMIT, bin_width: float = SCATTER_BAND
) -> DataFrame:
    """Count ``members`` with LTV below ``limit`` by segment, overall score and LTV bin, for plotting at any scale."""
    ltv_bin = F.floor(F.col("ltv_revenue") / bin_width).alias("ltv_bin")
    below_limit = training.filter(F.col("ltv_revenue") < limit)
    return below_limit.groupBy("segment", "overall_score", ltv_bin).agg(
        F.count("*").alias("members")
    )


def segment_tier_agreement(training: DataFrame) -> DataFrame:
    """Cross-tabulate segments and tiers to show how well the segment alone predicts the tier."""
    crosstab = training.groupBy("segment", "segment_code", "ltv_cluster").agg(
        F.count("*").alias("members"), F.avg("ltv_revenue").alias("mean_ltv")
    )
    return crosstab.selectExpr(
        "segment",
        "ltv_cluster",
        "members",
        "members / sum(members) OVER (PARTITION BY segment) AS segment_share",
        "mean_ltv",
        "segment_code = ltv_cluster AS agrees",
    )
