"""Tests that incremental output is the same regardless of batch boundaries, restarts and replays."""

from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    list_data_files,
    run_stream_with_crash,
    make_order_line,
    get_physical_plan,
    generate_order_lines,
    to_sorted_rows,
    run_sql,
    write_rows,
)
from tests.workbook_builder import HEADER, workbook
from tiercast.jobs.incremental import merge_loads
from tiercast.jobs.segmentation import store_centres
from tiercast.plans import incremental_sql
from tiercast.plans.incremental import CENTRES_FITTED_ON, upsert_workbook_lines
from tiercast.plans.inputs import LABEL_PERIOD
from tiercast.sources.schemas import ORDER_WORKBOOKS
from tiercast.sources.tables import read_table
from tiercast.sources.workbooks import get_current_order_lines, parse_workbooks
from tiercast.streaming import order_lines
from tiercast.streaming.segments import customer_segments, start_customer_segments
from tiercast.streaming.workbooks import (
    start_workbook_upserts,
    read_workbook_lines,
    workbook_quarantine,
)

LINES = generate_order_lines(900)
MICRO_BATCHES = [LINES[:300], LINES[600:], [], LINES[300:600]]


@pytest.fixture
def tables(tmp_path):
    write_rows(tmp_path / "order_lines.parquet", LINES)
    return str(tmp_path)


@pytest.mark.parametrize(
    ("start", "read", "statement"),
    [
        (
            order_lines.start_cleaning,
            order_lines.cleaned_lines,
            incremental_sql.STREAM_CLEAN_LINES,
        ),
        (
            order_lines.start_order_totals,
            order_lines.order_totals,
            incremental_sql.STREAM_ORDER_TOTALS,
        ),
        (
            order_lines.start_monthly_revenue,
            order_lines.monthly_revenue,
            incremental_sql.STREAM_MONTHLY_REVENUE,
        ),
    ],
    ids=["cleaning", "order totals", "monthly revenue"],
)
def test_order_line_streams_match_sql_after_crash(
    spark, tmp_path, tables, start, read, statement
):
    output = run_stream_with_crash(spark, start, tmp_path, MICRO_BATCHES)
    assert_same_rows(read(spark, output), run_sql(tables, statement))


def test_inactive_customers_are_resegmented_as_recency_increases(
    spark, tmp_path, tables
):
    store_centres(
        spark, f"{tables}/order_lines.parquet", tables, "customer_id", CENTRES_FITTED_ON
    )
    undated = [row for row in LINES if not row[2]]
    dated = sorted((row for row in LINES if row[2]), key=lambda r: r[2])
    batches = [undated, dated[:300], dated[300:-5], dated[-5:]]
    output = run_stream_with_crash(
        spark, start_customer_segments, tmp_path, batches, centres=f"{tables}/centres"
    )
    assert_same_rows(
        customer_segments(spark, output),
        run_sql(tables, incremental_sql.STREAM_CUSTOMER_SEGMENTS),
    )


def test_stream_rejects_mismatched_table_and_checkpoint(spark, tmp_path):
    def run_stream(output, checkpoint):
        folders = (str(tmp_path / name) for name in ("arrivals", output, checkpoint))
        order_lines.start_order_totals(spark, *folders).awaitTermination()

    output = run_stream_with_crash(
        spark,
        order_lines.start_order_totals,
        tmp_path,
        [[make_order_line()], [make_order_line()]],
    )
    write_rows(tmp_path / "arrivals" / "next.parquet", [make_order_line()])
    with pytest.raises(ValueError, match="needs the checkpoint"):
        run_stream("output", "fresh checkpoint")
    with pytest.raises(StreamingQueryException, match="does not follow version None"):
        run_stream("fresh output", "checkpoint")
    run_stream("output", "checkpoint")
    assert to_sorted_rows(
        order_lines.order_totals(spark, output).select("frequency")
    ) == [(3,)]


@pytest.mark.parametrize("seed", [1, 2])
def test_workbook_upserts_handle_out_of_order_versions(spark, tmp_path, seed):
    valid = [1, 2, "2018-06-01", 3, 4, 5, "north"]
    invalid = ["draft"]

    def make_version(file_id, path, day, rows):
        return (
            file_id,
            path,
            datetime(2018, 1, day),
            None if rows is None else workbook([HEADER, *rows]),
        )

    files = [
        *[
            make_version(1, "a", 1, [valid] * 3),
            make_version(2, "a", 2, [invalid, valid]),
            make_version(3, "a", 3, None),
        ],
        *[make_version(4, "tied", 1, [valid] * 2), make_version(5, "tied", 1, [valid])],
        *[
            make_version(6, "emptied", 1, [valid]),
            make_version(7, "emptied", 3, []),
            make_version(8, "emptied", 2, [valid]),
        ],
    ]
    Random(seed).shuffle(files)
    output = run_stream_with_crash(
        spark,
        start_workbook_upserts,
        tmp_path,
        [files[:3], files[3:6], files[6:]],
        ORDER_WORKBOOKS,
    )
    assert [row[:3] for row in to_sorted_rows(read_workbook_lines(spark, output))] == [
        ("a", 3, 2),
        ("tied", 2, 5),
    ]
    plan_above_scan = get_physical_plan(read_workbook_lines(spark, output)).partition(
        "Scan parquet"
    )[0]
    assert not any(node in plan_above_scan for node in ("Window", "Sort", "Exchange"))
    expected_quarantine = [
        (2, "a", 2, "untypable_order_id"),
        (3, "a", None, "unreadable"),
    ]
    assert to_sorted_rows(workbook_quarantine(spark, output)) == expected_quarantine


def test_streamed_sample_workbooks_match_batch_result(spark, medium_tables):
    parsed = parse_workbooks(
        read_table(spark, f"{medium_tables}/order_workbooks.parquet", ORDER_WORKBOOKS)
    )
    assert_same_rows(
        upsert_workbook_lines(spark, medium_tables), get_current_order_lines(parsed)
    )


def test_merge_loads_is_resumable_and_idempotent(spark, tmp_path, tables):
    def run_merge(cutoffs):
        return merge_loads(
            spark, f"{tables}/order_lines.parquet", tables, cutoffs, LABEL_PERIOD
        )

    cutoffs = [LINES[200][-1], LINES[500][-1], LINES[-1][-1]]
    run_merge(cutoffs[:1])
    assert_same_rows(
        run_merge(cutoffs), run_sql(tables, incremental_sql.UPSERT_CUSTOMER_TOTALS)
    )
    files_before_retry = list_data_files(tmp_path)
    run_merge(cutoffs[1:])
    assert list_data_files(tmp_path) == files_before_retry
