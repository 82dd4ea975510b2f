"""Sensitivity of value segments to k-means initialisation.

MLlib's k-means is randomly initialised, and skewed measures have many local optima. Comparing its segments
across seeds with the deterministic ones from ``rfm`` shows which entities have a stable segment.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.operators.ranking import rank_clusters
from tiercast.operators.rfm import (
    CLUSTERS,
    DEFAULT_SETTINGS,
    LOWER_IS_BETTER,
    MEASURES,
    Settings,
    add_segments,
    fit_centres,
    score_measures,
)
from tiercast.runtime import run_concurrently, materialise


def segment_stability(
    measures: DataFrame,
    key: str,
    seeds: Sequence[int] = (0, 1, 2),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the output of ``rfm.rfm_measures`` deterministically and compare each ``segment`` with seeded MLlib runs.

    ``seeded_segments`` holds the segment from each seed, and ``agreement`` is the fraction that match ``segment``.
    """

    def segment_with_seed(seed: int) -> DataFrame:
        return mllib_segments(measures, settings, seed=seed).select(
            key, F.lit(seed).alias("seed"), "segment"
        )

    runs = reduce(
        DataFrame.unionByName,
        run_concurrently(measures.sparkSession, segment_with_seed, seeds),
    )
    segments_by_seed = F.sort_array(F.collect_list(F.struct("seed", "segment")))[
        "segment"
    ]
    seeded_segments = runs.groupBy(key).agg(segments_by_seed.alias("seeded_segments"))
    centres = fit_centres(measures, settings=settings)
    match_count = F.size(
        F.filter("seeded_segments", lambda segment: segment == F.col("segment"))
    )
    comparison = score_measures(measures, centres, settings=settings).join(
        seeded_segments, key
    )
    return comparison.withColumn("agreement", match_count / len(seeds))


def mllib_segments(
    measures: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    max_iter: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Add ranked clusters, the overall score and the segment from one MLlib run; results depend on partitioning."""
    ks = (
        {}
        if measures.isEmpty()
        else {
            name: k
            for name, k in zip(MEASURES, settings.clusters, strict=True)
            if k > 1
        }
    )
    vector_cols = {
        f"_{name}": array_to_vector(F.expr(f"array(double({name}))")) for name in ks
    }
    features = measures.withColumns(vector_cols)

    def fit_measure(name: str) -> KMeansModel:
        column_params = {"featuresCol": f"_{name}", "predictionCol": f"{name}_cluster"}
        return KMeans(k=ks[name], maxIter=max_iter, seed=seed, **column_params).fit(
            features
        )

    clustered = features
    for model in run_concurrently(measures.sparkSession, fit_measure, ks):
        clustered = model.transform(clustered)
    clustered = materialise(clustered.drop(*vector_cols))
    for name in ks:
        clustered = rank_clusters(
            clustered, f"{name}_cluster", name, ascending=name not in LOWER_IS_BETTER
        )
    default_clusters = {
        column: F.lit(0) for column in CLUSTERS if column not in clustered.columns
    }
    return add_segments(clustered.withColumns(default_clusters), settings)
