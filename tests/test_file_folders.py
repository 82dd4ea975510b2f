"""Tests for jobs that ingest directories of export files. All malformed lines and files are synthetic."""

import json
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    generate_order_lines,
    to_sorted_rows,
    run_sql,
    write_rows,
)
from tests.workbook_builder import HEADER, workbook
from tiercast.cli import main
from tiercast.jobs.incremental import customer_totals
from tiercast.plans import segments_sql
from tiercast.plans.inputs import LABEL_PERIOD
from tiercast.sources.schemas import EXPORT_NAMES
from tiercast.sources.tables import read_order_lines
from tiercast.streaming.files import MicroBatchConfig
from tiercast.streaming.workbooks import start_watching_workbooks, workbook_quarantine


def test_export_job_writes_lines_quarantine_and_segments(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 6000)
    lines = [(*row[:6], row[6] or None, row[7]) for row in generate_order_lines(600)]
    text_rows = [
        ["" if value is None else str(value) for value in row[:7]] for row in lines
    ]
    csv = [",".join(HEADER), *map(",".join, text_rows[:400])]
    csv[300:300] = ['1,"unclosed', ""]
    jsonl = [
        *(
            json.dumps(dict(zip(EXPORT_NAMES.values(), row, strict=True)))
            for row in text_rows[400:]
        ),
        "{cut off",
    ]
    folder = tmp_path / "exports"
    (folder / "week 2+3").mkdir(parents=True)
    (folder / "a.csv").write_bytes(
        ("\r\n".join(csv[:350]) + "\r" + "\n".join(csv[350:]) + "\n").encode(
            "utf-8-sig"
        )
    )
    (folder / "week 2+3" / "b.jsonl").write_bytes("\n".join(jsonl).encode("utf-8-sig"))
    (folder / "notes.txt").write_text("\n".join(csv))

    options = [
        "--source",
        str(folder),
        "--output",
        str(tmp_path),
        "--key",
        "order_id",
        "--market",
        "Karnovel",
    ]
    for _ in range(2):
        main(["segment-export-files", *options], spark)
    output_df = read_order_lines(spark, str(tmp_path / "export_lines"))
    assert_same_rows(output_df.drop("loaded_at"), [row[:7] for row in lines])
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "export_quarantine"))) == [
        (f"file:{folder}/a.csv", 301, '1,"unclosed', "broken_quotes"),
        (f"file:{folder}/a.csv", 302, "", "wrong_field_count"),
        (
            f"file:{folder}/week 2+3/b.jsonl",
            len(jsonl),
            "{cut off",
            "not_a_json_object",
        ),
    ]
    write_rows(tmp_path / "order_lines.parquet", lines)
    expected = run_sql(str(tmp_path), segments_sql.RFM_SEGMENTS_BY_ORDER)
    assert_same_rows(spark.read.parquet(str(tmp_path / "segments")), expected)


def test_corrected_workbook_retracts_previous_version_from_totals(spark, tmp_path):
    def build_workbook(*sales):
        return workbook(
            [
                HEADER,
                *(
                    [1, customer, day, 7, 1, price, "north"]
                    for customer, day, price in sales
                ),
            ]
        )

    def ingest_files(files):
        for name, content in files.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_bytes(content)
        folders = {"--source": "in", "--output": "out", "--checkpoint": "checkpoint"}
        options = [
            arg
            for option, name in folders.items()
            for arg in (option, str(tmp_path / name))
        ]
        main(
            ["watch-workbooks", *options, "--label-period", "2018-06-01/2018-12-01"],
            spark,
        )
        return to_sorted_rows(
            customer_totals(spark, str(tmp_path / "out")).read().drop("market")
        )

    may = datetime(2018, 5, 1)
    july = datetime(2018, 7, 1)
    initial = {
        "shop a/20180801T000000_1.xlsx": build_workbook(
            (1, "2018-07-01", 10), (2, "2018-07-01", 20)
        ),
        "loose.xlsx": build_workbook(
            (1, "2018-05-01", 1), (1, "2018-05-01", 1), (1, "soon", 1)
        ),
    }
    assert ingest_files(initial) == [(1, july, 3, 12, 10), (2, july, 1, 20, 20)]
    corrected_totals = [(1, may, 2, 2, 0), (3, july, 1, 30, 30)]
    assert (
        ingest_files(
            {"shop a/20180801T000000.5_2.xlsx": build_workbook((3, "2018-07-01", 30))}
        )
        == corrected_totals
    )
    # Simulate a crash after the totals were written but before the batch was committed.
    for commit in (
        *tmp_path.glob("checkpoint/commits/*1*"),
        *tmp_path.glob("out/current_files/_commits/*2.json*"),
    ):
        commit.unlink()
    late = {
        "shop a/20180101T000000_3.xlsx": build_workbook((4, "2018-07-01", 40)),
        "shop a/20190101T000000_4.xlsx": b"",
    }
    assert ingest_files(late) == corrected_totals
    quarantine_df = workbook_quarantine(spark, str(tmp_path / "out")).select(
        "row_no", "reason"
    )
    assert to_sorted_rows(quarantine_df) == [
        (4, "untypable_created"),
        (None, "unreadable"),
    ]


def write_sales_workbooks(folder, names):
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            workbook([HEADER, [1, 1, "2018-07-01", 7, 1, 10, "north"]])
        )


def run_folder_stream(spark, source, output, **pace):
    query = start_watching_workbooks(
        spark,
        source,
        output,
        f"{output}/checkpoint",
        LABEL_PERIOD,
        MicroBatchConfig(**pace),
    )
    query.awaitTermination()
    return query, customer_totals(spark, output)


def test_mounted_folder_matches_spark_file_source_without_one_task_per_file(
    spark, tmp_path
):
    folder = tmp_path / "in"
    special_chars_dir = "week 2+3/100% \u00e9"
    ignored = [".hidden.xlsx", "_draft.xlsx", "_temporary/a.xlsx", "notes.txt"]
    write_sales_workbooks(
        folder,
        [
            *(f"{n}/20180801T000000_{n}.xlsx" for n in range(300)),
            f"{special_chars_dir}/a.xlsx",
            *ignored,
        ],
    )
    (folder / special_chars_dir / "empty.xlsx").touch()
    query, totals = run_folder_stream(spark, str(folder), str(tmp_path / "mounted"))
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < 300
    assert to_sorted_rows(totals.read().select("frequency", "revenue")) == [(301, 3010)]

    assert_same_rows(
        totals.read(),
        run_folder_stream(spark, f"{tmp_path}/{{in}}", str(tmp_path / "glob"))[
            1
        ].read(),
    )
    mounted_df, glob_df = (
        workbook_quarantine(spark, str(tmp_path / name)) for name in ("mounted", "glob")
    )
    assert mounted_df.count() == 1
    assert_same_rows(mounted_df, glob_df)


@pytest.mark.parametrize("pace", [{"max_files": 1}, {"max_bytes": 1}])
def test_mounted_folder_backlog_respects_micro_batch_limits(spark, tmp_path, pace):
    write_sales_workbooks(tmp_path / "in", ["a.xlsx", "b.xlsx"])
    _, totals = run_folder_stream(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), **pace
    )
    assert (totals.version(), to_sorted_rows(totals.read().select("frequency"))) == (
        1,
        [(2,)],
    )
