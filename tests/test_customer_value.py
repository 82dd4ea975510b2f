"""Tests for cleaning, RFM measures, lifetime value and trends on small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    make_order_line,
    create_order_lines_df,
    generate_order_lines,
    to_sorted_rows,
)
from tiercast.operators import profiling, trends
from tiercast.operators.cleaning import clean_lines, filter_market, label_periods
from tiercast.operators.features import one_hot_encode, split_bucket, split_train_test
from tiercast.operators.lifetime_value import ltv_training_set, period_revenue
from tiercast.operators.repeat_purchase import repeat_purchase_summary
from tiercast.operators.rfm import rfm_measures, rfm_segments
from tiercast.plans.inputs import FEATURE_PERIOD, LABEL_PERIOD

LINES = [
    make_order_line(1, 101, "2018-02-28 23:59:59", 2, 50),
    make_order_line(1, 102, "2018-03-01 00:00:00", 1, 50),
    make_order_line(1, 102, "2018-03-01 00:00:00", 0.5, 80),
    make_order_line(2, 103, "2018-05-31 23:59:59.999999", 3, 100),
    make_order_line(2, 104, "2018-06-01 00:00:00", 4, 100),
    make_order_line(2, 104, "2018-06-01 00:00:00", 4, 100),
    make_order_line(3, 105, "2018-11-30 23:00:00", 1, -20),
    make_order_line(1, 106, "2018-12-01 01:00:00", 10, 50),
    make_order_line(4, 107, "2018-12-05 00:00:00", 1, 10, product=None),
    make_order_line(4, 108, "2018-07-01 00:00:00", 0, 50),
    make_order_line(4, 109, "2018-07-01 00:00:00", -1, 50),
    make_order_line(4, 109, "2018-07-01 00:00:00", None, 50),
    make_order_line(4, 110, "2018-07-01 12:00:00", 2, None),
    make_order_line(5, 111, "2018-12-10 00:00:00", 1, 50, market="south"),
    make_order_line(6, 112, "2018-08-01 00:00:00", 1, 50, market="west "),
    make_order_line(6, 113, "2018-08-02 00:00:00", 1, 50, market="west"),
    make_order_line(3, 114, None, 1, 5),
    make_order_line(7, 115, None, 1, 5),
    make_order_line(None, None, "2018-12-24 00:00:00", 1, 5),
]


@pytest.fixture(scope="module")
def lines(spark):
    return create_order_lines_df(spark, LINES)


def test_cleaning_preserves_duplicates_and_is_idempotent(lines):
    cleaned_df = clean_lines(lines)
    assert cleaned_df.count() == len(LINES) - 4
    assert_same_rows(clean_lines(cleaned_df), cleaned_df)


def test_periods_are_half_open(lines):
    periods_df = label_periods(
        filter_market(clean_lines(lines), "north"),
        {"a": FEATURE_PERIOD, "b": LABEL_PERIOD},
    )
    expected = [
        ("a", 102),
        ("a", 102),
        ("a", 103),
        ("b", 104),
        ("b", 104),
        ("b", 105),
        ("b", 110),
    ]
    assert to_sorted_rows(periods_df.select("period", "order_id")) == expected


def test_market_names_use_exact_matching(lines):
    counts_df = profiling.value_counts(clean_lines(lines), "market")
    assert to_sorted_rows(counts_df) == [
        ("north", 12, 1),
        ("south", 1, 2),
        ("west", 1, 3),
        ("west ", 1, 4),
    ]


def test_recency_is_relative_to_latest_customer_purchase_in_market(lines):
    measures_df = rfm_measures(
        filter_market(lines, "north"), "customer_id", count_orders=True
    )
    assert to_sorted_rows(
        measures_df.select("customer_id", "recency", "frequency", "orders", "revenue")
    ) == [
        (1, 0, 4, 3, 690),
        (2, 183, 3, 2, 1100),
        (3, 0, 1, 1, -15),
        (4, 152, 1, 1, 0),
    ]


def test_period_revenue_may_be_zero_or_negative(lines):
    revenue_df = period_revenue(lines, "customer_id", LABEL_PERIOD)
    assert to_sorted_rows(revenue_df) == [
        (2, 2, 800),
        (3, 1, -20),
        (4, 1, 0),
        (6, 2, 100),
    ]


def test_repeat_purchase_summary_includes_entire_end_period(lines):
    summary_df = repeat_purchase_summary(
        lines, "customer_id", date(2018, 12, 1), ["day", "week", "month"]
    )
    assert to_sorted_rows(summary_df.filter("customer_id IN (1, 5, 6)")) == [
        ("day", 1, 2, 276, 276, 295),
        ("day", 6, 1, 1, 122, 50),
        ("month", 1, 2, 10, 10, 295),
        ("month", 5, 0, 0, 0, 0),
        ("month", 6, 0, 0, 4, 0),
        ("week", 1, 1, 39, 39, 500),
        ("week", 6, 0, 0, 17, 0),
    ]
    with pytest.raises(ValueError, match="Periods must be among"):
        repeat_purchase_summary(lines, "customer_id", date(2018, 12, 1), ["year"])


def test_ltv_cap_uses_all_active_customers_and_excludes_inactive(spark):
    revenue_by_customer = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 100}
    label_lines = [
        make_order_line(customer, created="2018-07-01", price=amount)
        for customer, amount in revenue_by_customer.items()
    ]
    feature_lines = [
        make_order_line(customer, created="2018-04-01") for customer in (1, 6, 7, 8, 9)
    ]
    lines_df = create_order_lines_df(spark, feature_lines + label_lines)
    training_set = ltv_training_set(
        lines_df, "customer_id", FEATURE_PERIOD, LABEL_PERIOD
    )
    labels_df = training_set.table.select("customer_id", "ltv_revenue", "ltv_cluster")
    assert to_sorted_rows(labels_df) == [
        (1, 1, 1),
        (6, 8.5, 2),
        (7, 0, 0),
        (8, 0, 0),
        (9, 0, 0),
    ]


def test_training_set_is_computed_independently_per_market(spark):
    lines_df = create_order_lines_df(
        spark, [*generate_order_lines(1500), make_order_line(99, market="one customer")]
    )
    all_markets_df = ltv_training_set(
        lines_df, "customer_id", FEATURE_PERIOD, LABEL_PERIOD, by=["market"]
    ).table
    single_market_df = ltv_training_set(
        filter_market(lines_df, ""), "customer_id", FEATURE_PERIOD, LABEL_PERIOD
    ).table
    assert_same_rows(filter_market(all_markets_df, "").drop("market"), single_market_df)
    expected_row = ("one customer", 99, 0, 0, 1, 0, 10, 0, 0, "Low-Value", 0, 0, 0)
    assert to_sorted_rows(filter_market(all_markets_df, "one customer")) == [
        expected_row
    ]


def test_segments_do_not_depend_on_row_order_or_partitioning(spark):
    rows = generate_order_lines(1500)
    baseline = rfm_segments(create_order_lines_df(spark, rows).coalesce(1), "order_id")
    reordered = rfm_segments(
        create_order_lines_df(spark, rows[::-1]).repartition(13), "order_id"
    )
    assert to_sorted_rows(baseline.table) == to_sorted_rows(reordered.table)
    assert to_sorted_rows(baseline.centres) == to_sorted_rows(reordered.centres)


def test_unknown_market_returns_empty_training_set(lines):
    assert ltv_training_set(
        filter_market(lines, "nowhere"), "order_id", None, LABEL_PERIOD
    ).table.isEmpty()


def test_snapshots_use_only_prior_lines_and_carry_forward_inactive_customers(lines):
    snapshot_dates = [date(2018, month, 1) for month in (2, 3, 4, 6, 7)]
    snapshots_df = trends.rfm_snapshots(lines, "customer_id", snapshot_dates)
    assert to_sorted_rows(
        snapshots_df.selectExpr(
            "customer_id", "month(as_of)", "recency", "frequency", "revenue"
        )
    ) == [
        (1, 3, 0, 1, 100),
        (1, 4, 31, 3, 190),
        (1, 6, 92, 3, 190),
        (1, 7, 122, 3, 190),
        (2, 6, 0, 1, 300),
        (2, 7, 30, 3, 1100),
    ]


def test_timestamp_mode_breaks_ties_by_earliest_value(lines):
    profile = profiling.describe_timestamp(clean_lines(lines), "created").first()
    assert profile[:4] == (13, 11, datetime(2018, 3, 1), 2)


def test_preview_sorts_nulls_last_and_numbers_duplicates_separately(spark):
    df = spark.createDataFrame(
        [(1, None), (1, 2), (1, 2), (3, 0), (None, 1)], "a int, b int"
    )
    assert to_sorted_rows(profiling.preview(df, ["a", "b"], n=2)) == [
        ("first", 1, 1, 2),
        ("first", 2, 1, 2),
        ("last", 1, None, 1),
        ("last", 2, 3, 0),
    ]
    assert profiling.preview(df, ["a", "b"], n=9).count() == 10


def test_train_test_split_depends_only_on_key(spark):
    ids_df = spark.range(1, 1001)
    assert [row[0] for row in ids_df.select(split_bucket("id")).head(5)] == [
        2510,
        7495,
        4832,
        1035,
        2472,
    ]
    assert (
        split_train_test(ids_df.repartition(7), "id")
        .filter("data_split = 'test'")
        .count()
        == 57
    )


def test_one_hot_encode_preserves_column_position_and_absent_categories(spark):
    df = spark.createDataFrame(
        [(1, "a", 5), (2, None, 6)], "id int, kind string, rest int"
    )
    encoded_df = one_hot_encode(df, "kind", {"is_a": "a", "is_b": "b"})
    assert encoded_df.columns == ["id", "is_a", "is_b", "rest"]
    assert to_sorted_rows(encoded_df) == [(1, 1, 0, 5), (2, 0, 0, 6)]
