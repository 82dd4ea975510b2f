"""Tests for quantiles, summary statistics, winsorization, histograms and correlations."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, to_sorted_rows
from tiercast.operators.cells import CELL_BUDGET_SETTING
from tiercast.operators.correlation import correlation_matrix, label_correlations
from tiercast.operators.distributions import box_stats, describe, histogram
from tiercast.operators.outliers import winsorize
from tiercast.operators.quantiles import quantiles


@pytest.fixture(scope="module")
def with_outlier(spark):
    return spark.createDataFrame(
        [(x,) for x in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None)], "x double"
    )


@pytest.mark.parametrize("budget", [100_000, 200])
def test_quantiles_are_exact_with_and_without_splitting_cells(spark, configure, budget):
    configure(CELL_BUDGET_SETTING, budget)
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.normal(0, 1e4, 5001),
        "one cell": 1e9 + rng.random(3000),
        "hot value": np.r_[np.full(1000, 2.5), rng.exponential(3, 2000)],
        "tiny": rng.random(50) * 1e-12,
        "pair": np.array([-1, 1e30]),
        "single": np.array([0.1]),
    }
    probabilities = [0, 0.1, 0.25, 0.5, 0.999, 1]
    df = spark.createDataFrame(
        pd.concat(pd.DataFrame({"name": name, "x": x}) for name, x in groups.items())
    )
    actual = {
        row["name"]: row.quantiles
        for row in quantiles(df, ["x"], probabilities, ["name"]).collect()
    }
    assert actual == {
        name: pytest.approx(np.quantile(x, probabilities), rel=1e-14, abs=0)
        for name, x in groups.items()
    }


def test_describe(with_outlier):
    df = with_outlier.selectExpr(
        "x", "x + 1e7 AS far", "if(x = 1, x, double('NaN')) AS one", "int(NULL) AS none"
    )
    std = np.std([1, 2, 3, 4, 5, 100], ddof=1)
    assert_same_rows(
        describe(df, df.columns),
        [
            ("x", 6, 115 / 6, std, 1, 2.25, 3.5, 4.75, 100),
            (
                "far",
                6,
                1e7 + 115 / 6,
                std,
                *(1e7 + x for x in (1, 2.25, 3.5, 4.75, 100)),
            ),
            ("one", 1, 1, None, 1, 1, 1, 1, 1),
            ("none", 0, *[None] * 7),
        ],
    )


def test_winsorize_caps_right_tail_and_preserves_all_rows(with_outlier):
    winsorized_df = winsorize(with_outlier, "x", "y")
    assert to_sorted_rows(winsorized_df.select("y", "cap")) == [
        (y, 8.5) for y in (1, 2, 3, 4, 5, 8.5, None)
    ]
    assert (
        winsorize(with_outlier.selectExpr("-x AS x"), "x", "y")
        .where("x != y")
        .isEmpty()
    )


def test_histogram_keeps_empty_bins_and_last_bin_is_right_inclusive(with_outlier):
    bins_df = histogram(
        with_outlier.selectExpr("x", "7 AS constant"), ["x", "constant"], bins=3
    )
    assert to_sorted_rows(bins_df) == [
        ("constant", 0, 7, 7, 7),
        ("x", 0, 1, 34, 5),
        ("x", 1, 34, 67, 0),
        ("x", 2, 67, 100, 1),
    ]


def test_histogram_counts_match_reported_bin_edges(spark):
    values = np.linspace(0.1, 0.7, 21)
    bins = to_sorted_rows(
        histogram(spark.createDataFrame(pd.DataFrame({"x": values})), ["x"])
    )
    for _, bin_index, lower, upper, count in bins:
        assert count == np.sum(
            (values >= lower) & ((values < upper) | (bin_index == 19))
        )


def test_box_stats_do_not_count_values_on_iqr_fence_as_outliers(with_outlier):
    df = with_outlier.selectExpr("x", "-x AS mirrored", "if(x > 8.5, 8.5, x) AS capped")
    assert to_sorted_rows(box_stats(df, df.columns)) == [
        ("capped", 6, 2.25, 3.5, 4.75, 1, 8.5, 0, 0),
        ("mirrored", 6, -4.75, -3.5, -2.25, -5, -1, 1, 0),
        ("x", 6, 2.25, 3.5, 4.75, 1, 5, 0, 1),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.normal(size=(200, 3)).cumsum(axis=1), columns=["a", "b", "c"]
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(
        constant=0.1, empty=np.nan, whole=pdf["c"] ** 3
    )
    corr = pdf.corr()
    expected = [
        (a, b, None if np.isnan(corr[a][b]) else corr[a][b]) for a in pdf for b in pdf
    ]
    assert_same_rows(
        correlation_matrix(spark.createDataFrame(pdf).repartition(7), list(pdf)),
        expected,
    )


def test_label_correlations_rank_by_signed_value_with_nulls_last(with_outlier):
    df = with_outlier.selectExpr(
        "x", "x / 3 AS scaled", "-x AS against", "1 AS constant"
    )
    expected = [
        ("scaled", 1, 1),
        ("x", 1, 2),
        ("against", -1, 3),
        ("constant", None, 4),
    ]
    assert_same_rows(label_correlations(df, df.columns, "x"), expected)
