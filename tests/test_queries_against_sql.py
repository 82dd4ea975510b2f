"""Tests that each named query matches its DuckDB reference SQL, where one exists."""

from importlib import import_module

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    generate_order_lines,
    run_sql,
    write_rows,
)
from tiercast.operators.cells import CELL_BUDGET_SETTING
from tiercast.operators.joins import BROADCAST_SETTING
from tiercast.plans.catalogue import QUERIES

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, small_tables, name):
    result = QUERIES[name](spark, small_tables)
    expected = run_sql(small_tables, STATEMENTS[name])
    assert result.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(result, expected)
    plan = get_physical_plan(result)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "name", ["ltv_training_set_per_market", "ltv_box_stats", "upsert_customer_totals"]
)
def test_matches_sql_on_large_table_code_paths(spark, tmp_path, configure, name):
    configure(CELL_BUDGET_SETTING, 20)
    configure(BROADCAST_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    write_rows(
        tmp_path / "order_lines.parquet", generate_order_lines(20_000, customers=3000)
    )
    assert_same_rows(
        QUERIES[name](spark, str(tmp_path)), run_sql(str(tmp_path), STATEMENTS[name])
    )


@pytest.mark.parametrize(
    "name",
    ["describe_numeric", "count_entities", "preview_lines", "correlation_matrix"],
)
def test_matches_sql_on_empty_table(spark, tmp_path, name):
    write_rows(tmp_path / "order_lines.parquet", [])
    assert_same_rows(
        QUERIES[name](spark, str(tmp_path)), run_sql(str(tmp_path), STATEMENTS[name])
    )


def test_streaming_query_reads_directory_of_part_files(spark, tmp_path):
    for part in range(3):
        write_rows(
            tmp_path / "order_lines.parquet" / f"part-{part}.parquet",
            generate_order_lines(100, seed=part),
        )
    name = "stream_monthly_revenue"
    assert_same_rows(
        QUERIES[name](spark, str(tmp_path)), run_sql(str(tmp_path), STATEMENTS[name])
    )
