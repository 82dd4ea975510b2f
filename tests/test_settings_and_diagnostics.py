"""Tests for cluster, threshold and tier settings, and the diagnostic reports used to tune them."""

import pytest

from tests import brute_force
from tests.support import assert_same_rows, to_sorted_rows, run_sql
from tiercast.cli import main
from tiercast.operators.rfm import MEASURES, Settings
from tiercast.plans import lifetime_value_sql, segments, segments_sql
from tiercast.plans.inputs import table_path
from tiercast.plans.lifetime_value import market_diagnostics_report

PERIOD_ARGS = [
    "--feature-period",
    "2018-03-01/2018-06-01",
    "--label-period",
    "2018-06-01/2018-12-01",
]


@pytest.fixture
def run(spark, small_tables, tmp_path):
    """Provide a function that runs a CLI job keyed by customer and returns a reader for its output tables."""

    def run_job(job, *options):
        path_args = ["--source", table_path(small_tables), "--output", str(tmp_path)]
        main([job, *path_args, "--key", "customer_id", *options], spark)
        return lambda table: spark.read.parquet(str(tmp_path / table))

    return run_job


@pytest.mark.parametrize(
    "text", ["4,4/2,4/3", "4,0,4/2,4/3", "4,4,4/5,4/3", "4,4,4/2,4/0"]
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError, match="must"):
        Settings.parse(text)


def test_high_value_segment_is_reachable_with_two_clusters(run):
    segments_df = run("segments", "--settings", "2,2,2/0,2/3")("segments")
    segment_by_score = dict(
        to_sorted_rows(segments_df.select("overall_score", "segment").distinct())
    )
    assert (segment_by_score[0], segment_by_score[1], segment_by_score[3]) == (
        "Low-Value",
        "Mid-Value",
        "High-Value",
    )


def test_compare_settings_writes_centres_and_thresholds(run):
    read_table = run(
        "compare-settings",
        *PERIOD_ARGS,
        "--named-settings",
        "few=1,2,3/0,1/2",
        "5,2,2/3,4/4"
    )
    assert to_sorted_rows(read_table("setting_thresholds")) == [
        ("5,2,2/3,4/4", 3, 4),
        ("few", 0, 1),
    ]
    assert to_sorted_rows(read_table("setting_centres").groupBy("setting").count()) == [
        ("5,2,2/3,4/4", 13),
        ("few", 8),
    ]
    assert to_sorted_rows(
        read_table("setting_tables").groupBy("setting").max("ltv_cluster")
    ) == [("5,2,2/3,4/4", 3), ("few", 1)]


def test_diagnostics_output_matches_reference_sql(run, small_tables):
    read_table = run("diagnostics", *PERIOD_ARGS)
    for name in ("ltv_tier_profile", "segment_scatter", "correlation_matrix"):
        assert_same_rows(
            read_table(name),
            run_sql(small_tables, getattr(lifetime_value_sql, name.upper())),
        )


def test_market_report_metrics_match_order_training_set(spark, small_tables):
    metrics = (
        market_diagnostics_report(spark, small_tables)
        .toPandas()
        .set_index(["report", "item", "figure"])
    )
    orders = run_sql(
        small_tables, lifetime_value_sql.LTV_TRAINING_SET_BY_ORDER
    ).to_pandas()
    values = metrics["value"].sort_index()
    measures = orders[list(MEASURES)].astype(float)
    assert values.index.is_unique
    counts = values.xs("customers", level="figure").groupby("report").sum()
    assert (
        counts["overall_score_means"]
        == counts["ltv_tier_profile"]
        == counts["elbow_curve"] / 27
        == len(orders)
    )
    nonzero_ltv = orders.query("ltv_revenue != 0")
    most_recent = orders.query("recency_cluster == 3")
    assert (
        2 * len(nonzero_ltv)
        <= counts["ltv_histogram"]
        == counts["ltv_box_stats"]
        < 2 * len(orders)
    )
    assert values["correlation_matrix", "recency|revenue", "r"] == pytest.approx(
        measures.corr()["recency"]["revenue"]
    )
    assert (
        values["rfm_cluster_profile", "recency|3", "median"]
        == most_recent["recency"].median()
    )
    assert values["ltv_histogram", "capped|19", "upper_bound"] == pytest.approx(
        orders["ltv_revenue"].max()
    )
    estimated = metrics.dropna(subset="estimate")
    assert (len(estimated), estimated["value"].count()) == (27, 0)


def test_elbow_curve_and_kmeans_restarts_have_bounded_sse(spark, small_tables):
    measures = run_sql(small_tables, segments_sql.RFM_MEASURES).to_pandas()
    curve = {
        (row.measure, row.k): row.sse
        for row in segments.elbow_curve(spark, small_tables).collect()
    }
    assert curve.keys() == {(measure, k) for measure in MEASURES for k in range(1, 10)}
    for (measure, k), sse in curve.items():
        quantile_init_sse = sum(
            cluster[-1]
            for cluster in brute_force.lloyd_kmeans(measures[measure], k, 1000)
        )
        assert (
            brute_force.optimal_sse(measures[measure], k) * (1 - 1e-9)
            <= sse
            <= 1.05 * quantile_init_sse
        )
    for measure, sse in to_sorted_rows(
        segments.kmeans_best_of_restarts(spark, small_tables)
        .groupBy("measure")
        .sum("sse")
    ):
        assert sse <= 1.15 * brute_force.optimal_sse(measures[measure], 4)
    recommended = segments.choose_cluster_count(spark, small_tables).collect()
    assert [row.sse for row in recommended] == pytest.approx(
        [curve[row[:2]] for row in recommended]
    )
    assert sorted(row.measure for row in recommended) == sorted(MEASURES)


def test_reports_agreement_between_random_init_and_deterministic_segments(
    spark, small_tables
):
    stability = segments.mllib_rfm_segments(spark, small_tables).toArrow()
    assert_same_rows(
        stability.drop(["seeded_segments", "agreement"]),
        run_sql(small_tables, segments_sql.RFM_SEGMENTS),
    )
    assert all(
        row["agreement"] == row["seeded_segments"].count(row["segment"]) / 3
        for row in stability.to_pylist()
    )
