"""Tests that approximate queries stay within their documented error bounds."""

from math import ceil, floor

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_order_line,
    to_sorted_rows,
    run_sql,
    write_rows,
)
from tiercast.operators.rfm import CLUSTERS, MEASURES
from tiercast.plans import lifetime_value, profiling, segments
from tiercast.plans.shared_sql import IN_LABEL_PERIOD, SALES, measures


def is_near_quantile(estimate, values, probability, rank_error):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(floor((probability - rank_error) * n), 1)
    max_rank = min(ceil((probability + rank_error) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_market_profiles(spark, medium_tables):
    sql = f"""
        SELECT market, name, list(v) FROM (
            UNPIVOT (SELECT market, COLUMNS(['quantity', 'unit_price', 'line_revenue'])::DOUBLE FROM {SALES})
            ON quantity, unit_price, line_revenue INTO NAME name VALUE v)
        WHERE market IS NOT NULL GROUP BY ALL"""
    exact = {
        (market, name): values
        for market, name, values in to_sorted_rows(run_sql(medium_tables, sql))
    }
    profiles = profiling.approx_describe_numeric(spark, medium_tables).collect()
    assert sorted(row[:2] for row in profiles) == sorted(exact)
    for row in profiles:
        values = exact[row[:2]]
        std = np.std(values, ddof=1) if len(values) > 1 else None
        expected_stats = (len(values), np.mean(values), std, min(values), max(values))
        assert (
            row.n_values,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ) == pytest.approx(expected_stats)
        for estimate, probability in [
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ]:
            assert is_near_quantile(estimate, values, probability, 0.001)


def test_distinct_counts(spark, medium_tables):
    sql = f"""
        SELECT market, coalesce(year_month, 0), count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM {SALES} WHERE market IS NOT NULL AND created IS NOT NULL GROUP BY market, ROLLUP (year_month)"""
    estimates = to_sorted_rows(profiling.approx_count_entities(spark, medium_tables))
    for estimate, exact in zip(
        estimates, to_sorted_rows(run_sql(medium_tables, sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03)


def test_sketches_handle_market_with_null_ids_and_prices(spark, tmp_path):
    write_rows(
        tmp_path / "order_lines.parquet",
        [make_order_line(None, None, "2018-04-01", quantity=2, price=None)],
    )
    counts_df = profiling.approx_count_entities(spark, str(tmp_path))
    assert to_sorted_rows(counts_df) == [
        ("north", 0, 1, 0, 0),
        ("north", 201804, 1, 0, 0),
    ]
    profile_df = profiling.approx_describe_numeric(spark, str(tmp_path))
    assert to_sorted_rows(profile_df) == [
        ("north", "quantity", 1, 2, None, 2, 2, 2, 2, 2)
    ]


def test_order_revenue_winsorization(spark, medium_tables):
    winsorized_df = lifetime_value.approx_winsorize_ltv(spark, medium_tables)
    exact = run_sql(
        medium_tables,
        f"SELECT entity, revenue FROM {measures('order_id', IN_LABEL_PERIOD)}",
    )
    assert_same_rows(winsorized_df.select("order_id", "revenue"), exact)
    pdf = winsorized_df.toPandas().astype({"revenue": float})
    [(q1, q3)] = pdf[["q1", "q3"]].drop_duplicates().to_numpy()
    assert is_near_quantile(q1, pdf["revenue"], 0.25, 0.001)
    assert is_near_quantile(q3, pdf["revenue"], 0.75, 0.001)
    assert (pdf["ltv_revenue"] == pdf["revenue"].clip(upper=q3 + 1.5 * (q3 - q1))).all()


def test_order_rfm_segments(spark, medium_tables):
    segments_df = segments.approx_rfm_segments(spark, medium_tables)
    exact = run_sql(
        medium_tables,
        f"SELECT entity, recency, frequency, revenue FROM {measures('order_id')}",
    )
    assert_same_rows(segments_df.select("order_id", *MEASURES), exact)
    pdf = segments_df.toPandas().astype({"revenue": float})
    assert (pdf["overall_score"] == pdf[list(CLUSTERS)].sum(axis=1)).all()
    for measure in MEASURES:
        clusters = (-pdf[measure] if measure == "recency" else pdf[measure]).groupby(
            pdf[f"{measure}_cluster"]
        )
        assert list(clusters.groups) == [0, 1, 2, 3]
        assert (clusters.max().to_numpy()[:-1] < clusters.min().to_numpy()[1:]).all()
        reference_sse = sum(
            cluster[-1] for cluster in brute_force.lloyd_kmeans(pdf[measure], 4)
        )
        assert (clusters.var(ddof=0) * clusters.size()).sum() <= 1.01 * reference_sse
