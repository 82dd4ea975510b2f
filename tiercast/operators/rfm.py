"""Recency, frequency and revenue (RFM) measures, scores and value segments per entity.

An *entity* is one value of ``key``, such as a customer or an order. With ``by``, each group (e.g. a market)
is analysed independently within the same Spark jobs, with its own recency reference time and cluster centres.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.dates import elapsed_days, timestamp_ntz_literal
from tiercast.functions.money import line_revenue, total
from tiercast.functions.segments import encode_segment, overall_score, value_segment
from tiercast.operators.cleaning import filter_sales
from tiercast.operators.joins import join_group_stats
from tiercast.operators.kmeans import assign_clusters, fit_kmeans, search_kmeans
from tiercast.runtime import materialise

MEASURES = ("recency", "frequency", "revenue")
CLUSTERS = tuple(f"{measure}_cluster" for measure in MEASURES)
SCORE_COLUMNS = (
    "recency",
    "recency_cluster",
    "frequency",
    "frequency_cluster",
    "revenue",
    "revenue_cluster",
    "overall_score",
)
SEGMENT_COLUMNS = (*SCORE_COLUMNS, "segment")

# Lower recency is better, so its clusters are numbered in descending order of value.
LOWER_IS_BETTER = ("recency",)


@dataclass(frozen=True)
class Settings:
    """Segmentation parameters, chosen by inspecting the elbow curves.

    ``clusters`` is k for recency, frequency and revenue. Overall scores above ``mid`` are mid-value,
    and those above ``high`` are high-value. ``tiers`` is the number of lifetime value clusters.
    """

    clusters: tuple[int, int, int] = (4, 4, 4)
    mid: int = 2
    high: int = 4
    tiers: int = 3

    def __post_init__(self) -> None:
        if (
            len(self.clusters) != len(MEASURES)
            or min(*self.clusters, self.tiers) < 1
            or self.mid > self.high
        ):
            raise ValueError(
                f"Each measure needs a cluster, a tier is needed, and mid must not exceed high: {self}."
            )

    def __str__(self) -> str:
        return (
            f"{','.join(map(str, self.clusters))}/{self.mid},{self.high}/{self.tiers}"
        )

    @classmethod
    def parse(cls, text: str) -> "Settings":
        """Parse a ``clusters/thresholds/tiers`` string as produced by ``__str__``, e.g. ``4,4,4/2,4/3``."""
        if not (
            match := re.fullmatch(r"(\d+),(\d+),(\d+)/(-?\d+),(-?\d+)/(\d+)", text)
        ):
            raise ValueError(f"Settings must look like {cls()}, got {text!r}.")
        *clusters, mid, high, tiers = map(int, match.groups())
        return cls(tuple(clusters), mid, high, tiers)


DEFAULT_SETTINGS = Settings()


class SegmentationResult(NamedTuple):
    """Scored entities, with the cluster centres and settings needed to score new entities consistently."""

    table: DataFrame
    centres: DataFrame
    settings: Settings


def purchase_totals(condition: Column | None = None) -> list[Column]:
    """Return ``last_purchase``, ``frequency`` and ``revenue`` aggregates, optionally filtered by ``condition``.

    Frequency counts only lines with a non-null ``created`` timestamp; revenue also includes those without one.
    """
    created = F.col("created")
    revenue = line_revenue()
    if condition is not None:
        created = F.when(condition, created)
        revenue = F.when(condition, revenue)
    return [
        F.max(created).alias("last_purchase"),
        F.count(created).alias("frequency"),
        total(revenue).alias("revenue"),
    ]


def combined_totals() -> list[Column]:
    """Return aggregate expressions that merge partial ``purchase_totals`` results into overall totals."""
    return [
        F.expr("max(last_purchase) AS last_purchase"),
        F.expr("sum(frequency) AS frequency"),
        total("revenue").alias("revenue"),
    ]


def add_recency(
    totals: DataFrame, by: Sequence[str] = (), as_of: date | datetime | None = None
) -> DataFrame:
    """Add ``recency``: whole days from ``last_purchase`` to ``as_of`` (default: the group's latest purchase)."""
    if as_of is None:
        with_origin = join_group_stats(
            totals, totals.groupBy(*by).agg(F.max("last_purchase").alias("_origin")), by
        )
    else:
        with_origin = totals.withColumn("_origin", timestamp_ntz_literal(as_of))
    return with_origin.withColumn(
        "recency", elapsed_days(F.col("last_purchase"), F.col("_origin"))
    ).drop("_origin")


def rfm_measures(
    lines: DataFrame, key: str, by: Sequence[str] = (), count_orders: bool = False
) -> DataFrame:
    """Compute RFM measures for each entity with a timestamped line, using one scan and one shuffle.

    Partial aggregation before the shuffle handles skewed keys, such as an account with a third of all lines.
    ``count_orders`` adds ``orders``, the distinct order count, at the cost of a second shuffle.
    """
    agg_exprs = purchase_totals()
    if count_orders:
        agg_exprs.append(
            F.expr("count(DISTINCT nvl2(created, order_id, NULL)) AS orders")
        )
    totals = (
        filter_sales(lines, key, *by)
        .groupBy(*by, key)
        .agg(*agg_exprs)
        .filter("last_purchase IS NOT NULL")
    )
    return add_recency(materialise(totals), by)


def fit_centres(
    measures: DataFrame,
    by: Sequence[str] = (),
    settings: Settings = DEFAULT_SETTINGS,
    exact: bool = True,
) -> DataFrame:
    """Fit k-means to each measure and number the clusters from worst to best.

    If ``exact`` is false, use the best of ten runs on a grid to avoid shuffling the distinct values.
    """
    k_by_measure = dict(zip(MEASURES, settings.clusters, strict=True))
    if exact:
        return fit_kmeans(measures, k_by_measure, by, LOWER_IS_BETTER)
    candidates = search_kmeans(
        measures, MEASURES, sorted(set(settings.clusters)), by, LOWER_IS_BETTER
    )
    return candidates.filter(
        " OR ".join(
            f"(measure = '{measure}' AND k = {k})"
            for measure, k in k_by_measure.items()
        )
    )


def add_overall_score(clustered: DataFrame) -> DataFrame:
    """Add ``overall_score``, computed from the three RFM cluster columns."""
    return clustered.withColumn(
        "overall_score", overall_score(*(clustered[name] for name in CLUSTERS))
    )


def add_segments(
    clustered: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``overall_score``, ``segment`` and ``segment_code``, computed from the three RFM cluster columns."""
    segment = value_segment(F.col("overall_score"), settings.mid, settings.high)
    segmented = add_overall_score(clustered).withColumn("segment", segment)
    return segmented.withColumn("segment_code", encode_segment(F.col("segment")))


def score_measures(
    measures: DataFrame,
    centres: DataFrame,
    by: Sequence[str] = (),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign the clusters, overall score and segment using existing centres, without refitting."""
    return add_segments(assign_clusters(measures, centres, MEASURES, by), settings)


def rfm_segments(
    lines: DataFrame,
    key: str,
    by: Sequence[str] = (),
    settings: Settings = DEFAULT_SETTINGS,
    exact: bool = True,
) -> SegmentationResult:
    """Aggregate order lines to one row per entity with its RFM measures, clusters, overall score and segment."""
    measures = rfm_measures(lines, key, by)
    centres = fit_centres(measures, by, settings, exact)
    segments = score_measures(measures, centres, by, settings).select(
        *by, key, *SEGMENT_COLUMNS
    )
    return SegmentationResult(segments, centres, settings)
