"""Tests for k-means against a brute-force reference that scans every value in every iteration."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_same_rows, to_sorted_rows
from tiercast.operators.cells import CELL_BUDGET_SETTING
from tiercast.operators.elbow import choose_cluster_count, elbow_curve
from tiercast.operators.joins import BROADCAST_SETTING
from tiercast.operators.kmeans import assign_clusters, fit_kmeans, search_kmeans
from tiercast.operators.mllib_clusters import mllib_segments, segment_stability
from tiercast.operators.rfm import Settings
from tiercast.operators.ranking import rank_clusters

METRIC_COLUMNS = ("centre", "members", "min_value", "max_value", "sse")
FOUR_GROUPS = [0, 1, 2, 10, 11, 12, 20, 21, 22, 30, 31, 32]

_random = np.random.default_rng(7)
DISTRIBUTIONS = {
    "long tail": np.r_[_random.lognormal(5, 1.2, 2500).round(4), 5e6],
    "both signs": _random.normal(0, 300, 1500).round(2),
    "a third are zero": np.r_[np.zeros(700), _random.exponential(50, 1400).round(3)],
    "narrow and far out": 1e6 + _random.random(1500).round(5),
    "whole numbers": _random.geometric(0.1, 2000).astype(float),
    "evenly spaced": np.arange(9.0),
    "empties a centre": np.array([0, 1, 2, 1000, 1001, 1002, 1003.0]),
    "three values": np.array([5, 5, 5.0000001, -1]),
    "constant": np.full(5, 0.1),
}


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame(
        pd.concat(
            pd.DataFrame({"shape": name, "x": x}) for name, x in DISTRIBUTIONS.items()
        )
    )


def column(spark, values):
    return spark.createDataFrame(
        [(None if value is None else float(value),) for value in values], "x double"
    )


def expected_clusters(k, max_iter=300):
    fits = {
        name: brute_force.lloyd_kmeans(values, k, max_iter)
        for name, values in DISTRIBUTIONS.items()
    }
    return [
        (name, n, *cluster[:-1])
        for name, clusters in fits.items()
        for n, cluster in enumerate(clusters)
    ]


def test_fits_four_clusters_in_ascending_and_descending_order(spark):
    df = column(spark, [*FOUR_GROUPS, None, "nan", "inf"]).selectExpr("x", "x AS y")
    clusters_df = fit_kmeans(df, {"x": 4, "y": 4}, descending=["y"]).select(
        "measure", "cluster_id", *METRIC_COLUMNS
    )
    ascending = [(10 * n + 1, 3, 10 * n, 10 * n + 2, 2) for n in range(4)]
    assert [row[2:] for row in to_sorted_rows(clusters_df)] == ascending + ascending[
        ::-1
    ]


@pytest.mark.parametrize(("k", "max_iter"), [(3, 300), (4, 300), (4, 2)])
def test_binned_and_raw_values_produce_identical_clusters(
    shapes, configure, k, max_iter
):
    def fit(df):
        clusters_df = fit_kmeans(df, {"x": k}, ["shape"], max_iter=max_iter)
        return to_sorted_rows(
            clusters_df.select("shape", "cluster_id", *METRIC_COLUMNS[:-1])
        )

    unbinned_clusters = fit(shapes)
    assert_same_rows(unbinned_clusters, expected_clusters(k, max_iter))
    configure(CELL_BUDGET_SETTING, 10)
    assert fit(shapes.repartition(5)) == unbinned_clusters


def test_fits_and_assigns_clusters_above_broadcast_threshold(shapes, configure):
    configure(CELL_BUDGET_SETTING, 2000)
    configure(BROADCAST_SETTING, 0)
    centres_df = fit_kmeans(shapes, {"x": 4}, ["shape"])
    assert_same_rows(
        centres_df.select("shape", "cluster_id", *METRIC_COLUMNS[:-1]),
        expected_clusters(4),
    )
    sizes_df = (
        assign_clusters(shapes, centres_df, ["x"], ["shape"])
        .groupBy("shape", "x_cluster")
        .count()
    )
    assert_same_rows(sizes_df, centres_df.select("shape", "cluster_id", "members"))


@pytest.mark.parametrize("by", [[], ["market"]])
def test_assigns_midpoint_to_lower_centre_and_outliers_to_nearest_centre(spark, by):
    def make_df(values):
        return column(spark, values).selectExpr("x", "x AS y", "'north' AS market")

    centres_df = fit_kmeans(
        make_df(FOUR_GROUPS), {"x": 4, "y": 4}, by, descending=["y"]
    )
    assigned_df = assign_clusters(
        make_df([-1e18, 6, 6.0000001, 1e18, None]), centres_df, ["x", "y"], by
    )
    expected = [
        (-1e18, 0, 3),
        (6, 0, 3),
        (6.0000001, 1, 2),
        (1e18, 3, 0),
        (None, None, None),
    ]
    assert_same_rows(assigned_df.select("x", "x_cluster", "y_cluster"), expected)


def test_all_null_input_produces_no_clusters(spark):
    centres_df = fit_kmeans(column(spark, [None]), {"x": 4})
    assert centres_df.isEmpty()
    assert to_sorted_rows(assign_clusters(column(spark, [1]), centres_df, ["x"])) == [
        (1, None)
    ]


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        fit_kmeans(column(spark, [1]), {"x": 0})


def test_restarts_reach_near_optimal_sse_with_exact_cluster_stats(shapes):
    results = search_kmeans(shapes, ["x"], [4], ["shape"]).toPandas()
    for name, values in DISTRIBUTIONS.items():
        clusters = results[results["shape"] == name]
        assert len(clusters) == min(4, len(set(values)))
        assert clusters["members"].sum() == len(values)
        assert (
            clusters["sse"].sum()
            <= 1.1 * brute_force.optimal_sse(values - values.mean(), 4) + 1e-9
        )
        for cluster in clusters.itertuples():
            members = values[
                (values >= cluster.min_value) & (values <= cluster.max_value)
            ]
            expected = (len(members), members.mean(), members.var() * len(members))
            assert (cluster.members, cluster.centre, cluster.sse) == pytest.approx(
                expected, rel=1e-7
            )


def test_elbow_curve_and_recommended_k(spark):
    curve_df = elbow_curve(
        column(spark, FOUR_GROUPS).selectExpr("x", "x % 2 AS two", "7 AS one"),
        ["x", "two", "one"],
    )
    sse = {(row.measure, row.k): (row.sse, row.total_ss) for row in curve_df.collect()}
    assert [sse["x", k] for k in (1, 2, 4)] == [(1508, 1508), (308, 1508), (8, 1508)]
    assert [sse["two", k][0] for k in range(1, 10)] == [pytest.approx(8 / 3), *[0] * 8]
    recommended_df = choose_cluster_count(curve_df).select(
        "measure", "recommended_k", "explained_share"
    )
    assert_same_rows(
        recommended_df, [("one", 1, 1), ("two", 2, 1), ("x", 4, 1500 / 1508)]
    )


def test_ranks_clusters_by_mean_and_breaks_ties_by_id(spark):
    df = spark.createDataFrame(
        [(7, 1), (7, 9), (3, 20), (8, 5), (None, 0)], "cluster int, x int"
    )
    assert to_sorted_rows(rank_clusters(df, "cluster", "x")) == [
        (0, 1),
        (0, 9),
        (1, 5),
        (2, 20),
        (None, 0),
    ]
    assert to_sorted_rows(rank_clusters(df, "cluster", "x", False)) == [
        (0, 20),
        (1, 1),
        (1, 9),
        (2, 5),
        (None, 0),
    ]


def test_mllib_finds_and_ranks_well_separated_clusters(spark):
    names = ("recency", "frequency", "revenue")
    rfm_df = spark.range(120).selectExpr(
        "id % 4 AS level", *(f"level * 10000 + id % 3 AS {name}" for name in names)
    )
    scores_df = mllib_segments(rfm_df).select(
        "level", *(f"{name}_cluster" for name in names), "segment"
    )
    expected = [
        (n, 3 - n, n, n, "High-Value" if n > 1 else "Mid-Value") for n in range(4)
    ]
    assert to_sorted_rows(scores_df.distinct()) == expected
    assert mllib_segments(rfm_df.limit(0)).isEmpty()


def test_segment_stability_detects_customers_sensitive_to_initialisation(spark):
    customers_df = spark.range(0, 90, numPartitions=1)
    rfm_df = customers_df.selectExpr(
        "id", "0 AS recency", "1 AS frequency", "id % 3 * 1000 + id / 9 AS revenue"
    )
    stability_df = segment_stability(
        rfm_df, "id", range(6), Settings(clusters=(1, 1, 2), mid=0, high=1)
    )
    low, *middle, high = to_sorted_rows(
        stability_df.selectExpr("id % 3", "agreement").distinct()
    )
    assert (low, high) == ((0, 1), (2, 1))
    assert all(0 < agreement < 1 for _, agreement in middle)
