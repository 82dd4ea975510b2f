"""Tests for reading, writing and upserting tables."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    list_data_files,
    make_order_line,
    create_order_lines_df,
    get_physical_plan,
    generate_order_lines,
    to_sorted_rows,
    run_sql,
    write_rows,
)
from tiercast.cli import main
from tiercast.functions.dates import Period
from tiercast.jobs.incremental import merge_loads
from tiercast.jobs.ingestion import (
    EXPORT_PARSERS,
    import_order_lines,
    store_clean_lines,
    store_market_slices,
)
from tiercast.jobs.segmentation import (
    store_monthly_report,
    store_segments,
    store_snapshots,
)
from tiercast.plans import incremental_sql, segments_sql
from tiercast.plans.inputs import LABEL_PERIOD, table_path
from tiercast.sources.keyed_table import AppendOnlyTable, KeyedTable
from tiercast.sources.schemas import EXPORT_NAMES, LINE_COLUMNS
from tiercast.sources.tables import (
    OPEN_FILES_SETTING,
    load_order_lines,
    read_order_lines,
    write_result,
)
from tiercast.sources.workbooks import parse_workbooks


@pytest.mark.parametrize("fmt", ["parquet", "orc", "csv", "json"])
def test_order_lines_round_trip_with_export_column_names(spark, tmp_path, fmt):
    edge_case = make_order_line(
        created="2018-03-11 02:30:00.000001", market=' Old "Town", Névrasse '
    )
    lines_df = (
        create_order_lines_df(spark, [*generate_order_lines(100), edge_case])
        .drop("loaded_at")
        .filter("market IS DISTINCT FROM ''")
    )
    stored_df = write_result(
        lines_df.withColumnsRenamed(EXPORT_NAMES), str(tmp_path / "lines"), fmt
    )
    assert_same_rows(stored_df, lines_df)
    imported_df = import_order_lines(spark, str(tmp_path / "lines"), str(tmp_path), fmt)
    assert_same_rows(
        imported_df.filter("loaded_at IS NOT NULL").drop("loaded_at"), lines_df
    )


def test_load_converts_nan_to_null_and_rejects_non_numeric_values(spark, tmp_path):
    rows = [(1, float("nan"), 0.1, "two")]
    source = write_rows(
        tmp_path / "in.parquet", rows, "id int, q double, p double, w string"
    )
    loaded_df = load_order_lines(
        spark, source, columns={"order_id": "id", "quantity": "q", "unit_price": "p"}
    )
    assert to_sorted_rows(loaded_df) == [
        (1, None, None, None, None, Decimal("0.1"), None)
    ]
    with pytest.raises(PySparkException, match="Unreadable quantity: two"):
        load_order_lines(spark, source, columns={"quantity": "w"}).collect()


def test_store_clean_lines_overwrites_only_target_table(spark, tmp_path):
    first = write_rows(
        tmp_path / "a.parquet",
        [make_order_line(created="2018-01-05"), make_order_line(created=None)],
    )
    second = write_rows(
        tmp_path / "b.parquet",
        [make_order_line(created="2018-02-05"), make_order_line(created=None)],
    )
    store_clean_lines(spark, first, str(tmp_path))
    assert to_sorted_rows(
        store_clean_lines(spark, second, str(tmp_path)).select("year_month")
    ) == [(201802,), (None,)]
    assert (tmp_path / "clean_lines" / "year_month=201802").is_dir()
    assert (tmp_path / "a.parquet").exists()


def test_overwriting_one_market_preserves_other_partitions(spark, tmp_path):
    markets = ["west", "west ", "WEST", "", "a/b=c", "note " * 400]
    before = write_rows(
        tmp_path / "a.parquet",
        [make_order_line(order=1, market=market) for market in markets],
    )
    after = write_rows(
        tmp_path / "b.parquet",
        [make_order_line(order=2, market=market) for market in markets],
    )
    store_market_slices(spark, before, str(tmp_path), markets)
    stored_df = store_market_slices(spark, after, str(tmp_path), ["west "])
    assert_same_rows(
        stored_df.select("market", "order_id"),
        [(market, 1 + (market == "west ")) for market in markets],
    )
    assert len(
        {
            path.parent.name.lower()
            for path in list_data_files(tmp_path / "market_slices")
        }
    ) == len(markets)


def test_overwriting_one_month_or_snapshot_preserves_other_partitions(spark, tmp_path):
    lines = [
        make_order_line(created="2018-01-05"),
        make_order_line(created="2018-02-05"),
    ]
    output = str(tmp_path)
    before = write_rows(tmp_path / "a.parquet", lines)
    after = write_rows(tmp_path / "b.parquet", lines * 3)
    february = Period(date(2018, 2, 1), date(2018, 3, 1))
    store_monthly_report(spark, before, output)
    report_df = store_monthly_report(spark, after, output, february)
    assert to_sorted_rows(report_df.select("year_month", "n_lines")) == [
        (201801, 1),
        (201802, 3),
    ]
    store_snapshots(
        spark, before, output, "customer_id", [february.start, february.end]
    )
    snapshots_df = store_snapshots(spark, after, output, "customer_id", [february.end])
    assert to_sorted_rows(snapshots_df.select("as_of", "frequency")) == [
        (february.start, 1),
        (february.end, 6),
    ]
    with pytest.raises(ValueError, match="whole months"):
        store_monthly_report(
            spark, after, output, Period(date(2018, 2, 1), date(2018, 2, 15))
        )


@pytest.mark.parametrize(
    ("store", "everything", "emptied"),
    [
        (store_market_slices, [["north", "south"]], [["north"]]),
        (store_monthly_report, [], [Period(date(2018, 1, 1), date(2018, 2, 1))]),
        (
            store_snapshots,
            ["order_id", [date(2018, 2, 1), date(2018, 3, 1)]],
            ["order_id", [date(2018, 2, 1)]],
        ),
    ],
)
def test_overwrite_clears_partition_with_no_remaining_rows(
    spark, tmp_path, store, everything, emptied
):
    unchanged_line = make_order_line(created="2018-02-05", market="south")
    output = tmp_path / "output"
    before = write_rows(
        tmp_path / "a.parquet", [make_order_line(created="2018-01-05"), unchanged_line]
    )
    corrected = write_rows(
        tmp_path / "b.parquet",
        [make_order_line(created="2018-01-05", quantity=0), unchanged_line],
    )
    assert store(spark, before, str(output), *everything).count() == 2
    files_before = list_data_files(output)
    assert store(spark, corrected, str(output), *emptied).count() == 1
    assert len(files_before & list_data_files(output)) == 1
    store(spark, before, str(output), *everything)
    assert store(spark, corrected, str(output), *everything).count() == 1


@pytest.mark.parametrize(
    ("command", "table", "stem"),
    [
        (["ingest-workbooks"], "order_workbooks", "workbook"),
        (["load-exports", "--export-format", "csv"], "export_records", "csv"),
        (["load-exports", "--export-format", "jsonl"], "export_records", "jsonl"),
    ],
)
def test_ingestion_quarantines_bad_rows_and_feeds_downstream_jobs(
    spark, small_tables, tmp_path, command, table, stem
):
    source = table_path(small_tables, table)
    output = str(tmp_path)
    lines_path = str(tmp_path / f"{stem}_lines")
    main(
        [*command, "--source", source, "--output", output, "--loaded-at", "2019-01-01"],
        spark,
    )
    parsed_rows = (
        EXPORT_PARSERS.get(stem, parse_workbooks)(spark.read.parquet(source))
        .toArrow()
        .to_pylist()
    )
    valid_rows = [
        row for row in parsed_rows if not row["reason"] and row.get("row_no", True)
    ]
    lines = [(*map(row.get, LINE_COLUMNS), datetime(2019, 1, 1)) for row in valid_rows]
    assert_same_rows(read_order_lines(spark, lines_path), lines)
    assert (
        len(pq.read_table(tmp_path / f"{stem}_quarantine"))
        == sum(bool(row["reason"]) for row in parsed_rows)
        > 0
    )
    write_rows(tmp_path / "order_lines.parquet", lines)
    assert_same_rows(
        store_segments(spark, lines_path, output, "customer_id"),
        run_sql(output, segments_sql.RFM_SEGMENTS),
    )
    totals_df = merge_loads(
        spark, lines_path, output, [datetime(2019, 1, 1)], LABEL_PERIOD
    )
    assert_same_rows(totals_df, run_sql(output, incremental_sql.UPSERT_CUSTOMER_TOTALS))


def test_merge_loads_raises_on_null_loaded_at(spark, tmp_path):
    source = write_rows(
        tmp_path / "a.parquet", [make_order_line(), (*make_order_line()[:-1], None)]
    )
    with pytest.raises(ValueError, match="without loaded_at"):
        merge_loads(spark, source, str(tmp_path), [datetime(2019, 1, 1)], LABEL_PERIOD)


class TestKeyedTable:
    SCHEMA = "name string, n bigint"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path), self.SCHEMA, ["name"], buckets=4)

    def rows(self, spark, *rows):
        return spark.createDataFrame(list(rows), self.SCHEMA)

    def test_upsert_replaces_rows_by_key_and_is_idempotent_per_version(
        self, spark, table
    ):
        assert (table.version(), to_sorted_rows(table.read())) == (None, [])
        table.upsert(self.rows(spark, ("a", 1), ("a", 2), ("b", 1)), 0)
        table.upsert(self.rows(spark, ("a", 3), ("c", 1)), 1)
        table.upsert(self.rows(spark, ("b", 9)), 1)
        table.upsert(self.rows(spark, ("b", 9)), 0)
        assert to_sorted_rows(table.read()) == [("a", 3), ("b", 1), ("c", 1)]
        assert to_sorted_rows(table.lookup(self.rows(spark, ("a", 0), ("z", 0)))) == [
            ("a", 3)
        ]

    def test_failed_write_is_not_committed_and_can_be_retried(self, spark, table):
        table.upsert(self.rows(spark, ("a", 1)), 0)
        failing_df = self.rows(spark, ("a", 2), ("b", 0)).selectExpr(
            "name", "if(n = 0, raise_error('lost'), n) AS n"
        )
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.upsert(failing_df, 1)
        assert (table.version(), to_sorted_rows(table.read())) == (0, [("a", 1)])
        table.upsert(self.rows(spark, ("a", 2)), 1)
        assert to_sorted_rows(table.read()) == [("a", 2)]

    def test_single_key_batch_reads_and_writes_one_bucket(self, spark, table, tmp_path):
        table.upsert(self.rows(spark, *((f"key {n}", n) for n in range(100))), 0)
        batch_df = self.rows(spark, ("key 7", 10))
        files_before = list_data_files(tmp_path)
        assert (len(files_before), len(table.lookup(batch_df).inputFiles())) == (4, 1)
        assert "Exchange" not in get_physical_plan(table.read())
        table.accumulate(batch_df, [F.sum("n").alias("n")], 1)
        assert [
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path) - files_before
        ] == [1]
        assert to_sorted_rows(table.read().selectExpr("count(*)", "sum(n)")) == [
            (100, 4960)
        ]

    def test_compacts_by_size_and_new_reader_sees_latest_commit(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["name"], buckets=1)
        table.upsert(self.rows(spark, *((f"key {n}", 0) for n in range(100))), 0)
        (largest_part,) = table.live_folders()
        for version in range(1, 7):
            table.upsert(
                self.rows(spark, ("key 0", version), (f"new {version}", 1)),
                version,
                note=f"note {version}",
            )
        reader = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["name"])
        assert (reader.version(), reader.note(), reader.live_folders()[0]) == (
            6,
            "note 6",
            largest_part,
        )
        assert len(reader.live_folders()) <= 3
        assert to_sorted_rows(reader.read().selectExpr("count(*)", "sum(n)")) == [
            (106, 12)
        ]

    def test_deletes_keys_unless_upserted_in_same_batch(self, spark, table):
        table.upsert(self.rows(spark, *((f"key {n}", n) for n in range(40))), 0)
        deletes_df = self.rows(spark, ("key 1", 0), ("key 2", 0), ("never there", 0))
        table.upsert(self.rows(spark, ("key 2", 7)), 1, deletes_df)
        assert (to_sorted_rows(table.lookup(deletes_df)), table.read().count()) == (
            [("key 2", 7)],
            39,
        )

    def test_appended_rows_are_visible_only_after_commit(self, spark, table, tmp_path):
        append_table = AppendOnlyTable(table, str(tmp_path / "appended"), self.SCHEMA)
        for attempt in range(2):
            append_table.append(self.rows(spark, ("a", attempt)), 0)
        assert to_sorted_rows(append_table.read()) == []
        table.upsert(self.rows(spark), 0)
        append_table.append(self.rows(spark, ("b", 0)), 1)
        assert to_sorted_rows(append_table.read()) == [("a", 1)]


@pytest.mark.parametrize("months", [12, 70])
def test_month_partitioned_write_avoids_sort(spark, tmp_path, months):
    days = (
        datetime(2010 + n % months // 12, 1 + n % months % 12, 1)
        for n in range(3 * months)
    )
    rows = [
        (n, 1, day, 7, Decimal(1), Decimal(2), "north", day)
        for n, day in enumerate(days)
    ]
    stored_df = store_clean_lines(
        spark, write_rows(tmp_path / "lines.parquet", rows), str(tmp_path)
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan
    assert "Sort" not in plan
    assert_same_rows(stored_df.select(*LINE_COLUMNS), [row[:7] for row in rows])
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
