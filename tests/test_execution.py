"""Tests for shared storage, join strategies, pushdown and the CLI."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    generate_order_lines,
    to_sorted_rows,
    run_sql,
    write_rows,
)
from tiercast.cli import JOBS, build_parser, main
from tiercast.operators.joins import BROADCAST_SETTING, join_group_stats
from tiercast.operators.ranking import number_rows
from tiercast.plans import (
    incremental_sql,
    ingestion,
    lifetime_value,
    lifetime_value_sql,
    profiling,
    profiling_sql,
    segments_sql,
)
from tiercast.plans.inputs import stream_path, table_path
from tiercast.runtime import CHECKPOINT_SETTING, scratch_folder, get_checkpoint_dir
from tiercast.streaming.order_lines import order_totals


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in scratch_folder(spark, "trial")
    assert scratch_folder(spark, "trial") != scratch_folder(spark, "trial")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_tables_survive_source_deletion_and_cache_eviction(
    spark, tmp_path
):
    source = tmp_path / "order_lines.parquet"
    write_rows(source, generate_order_lines(500))
    expected = run_sql(str(tmp_path), lifetime_value_sql.LTV_TRAINING_SET_PER_MARKET)
    training_df = lifetime_value.ltv_training_set_per_market(spark, str(tmp_path))
    source.unlink()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(training_df, expected)


def test_group_stats_join_mitigates_skew_above_broadcast_threshold(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS market", "id"
    )
    stats_df = spark.range(90).selectExpr("id AS market", "repeat('x', 100) AS note")
    broadcast_join_df = join_group_stats(skewed_df, stats_df, ["market"])
    configure(BROADCAST_SETTING, 9000)
    shuffle_join_df = join_group_stats(skewed_df, stats_df, ["market"])
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert_same_rows(shuffle_join_df, broadcast_join_df)
    assert (
        max(
            size
            for _, size in to_sorted_rows(
                shuffle_join_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 1300
    )


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(spark.range(5000).repartition(3), [F.desc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert to_sorted_rows(numbered_df) == [(n, 5000 - n) for n in range(5000)]
    assert number_rows(spark.range(0), ["id"]).isEmpty()


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_tables, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(lifetime_value.period_revenue(spark, small_tables))
    pushed_filters, read_schema = (
        re.search(f"{field}: (.*)", plan)[1]
        for field in ("PushedFilters", "ReadSchema")
    )
    for predicate in (
        "IsNotNull(product_id",
        "GreaterThan(quantity",
        "GreaterThanOrEqual(created",
        "LessThan(created",
    ):
        assert predicate in pushed_filters
    assert "market" not in read_schema
    assert "EqualTo(market,Karnovel)" in get_physical_plan(
        ingestion.split_periods(spark, small_tables)
    )


def test_preview_avoids_global_sort(spark, small_tables):
    plan = get_physical_plan(profiling.preview_lines(spark, small_tables))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("job", JOBS)
def test_cli_prints_help_for_every_job(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job, "--help"])
    assert re.search("--source|--data-dir", capsys.readouterr().out)


def test_cli_runs_batch_job(spark, small_tables, tmp_path):
    options = ["--output", str(tmp_path), "--key", "order_id", "--market", "Karnovel"]
    main(["segments", "--source", table_path(small_tables), *options], spark)
    output_df = spark.read.parquet(str(tmp_path / "segments"))
    assert_same_rows(
        output_df, run_sql(small_tables, segments_sql.RFM_SEGMENTS_BY_ORDER)
    )


def test_cli_runs_named_query(spark, small_tables, tmp_path):
    options = [
        "--data-dir",
        small_tables,
        "--output",
        str(tmp_path),
        "--file-format",
        "json",
    ]
    main(["query", "--name", "top_markets", *options], spark)
    assert_same_rows(
        spark.read.json(str(tmp_path / "top_markets")),
        run_sql(small_tables, profiling_sql.TOP_MARKETS),
    )


def test_cli_runs_streaming_job(spark, small_tables, tmp_path):
    options = [
        "--output",
        str(tmp_path),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
        "--max-files",
        "2",
    ]
    main(
        ["stream-order-totals", "--source", stream_path(small_tables), *options], spark
    )
    assert_same_rows(
        order_totals(spark, str(tmp_path)),
        run_sql(small_tables, incremental_sql.STREAM_ORDER_TOTALS),
    )
