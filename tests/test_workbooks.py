"""Tests for workbook ingestion. All corrupt files used here are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    generate_order_lines,
    to_sorted_rows,
    write_rows,
)
from tests.workbook_builder import HEADER, RawCell, build_zip, workbook
from tiercast.jobs.ingestion import ingest_workbooks
from tiercast.plans import ingestion
from tiercast.sources.schemas import ORDER_WORKBOOKS
from tiercast.sources.workbooks import (
    get_current_order_lines,
    parse_workbooks,
    build_workbook_report,
)

NOON = datetime(2018, 6, 1, 12)
VALID_ROW = [1, 2, "2018-06-01 12:00:00", 3, 4, 5, "north"]
PARSED_ROW = (1, 2, NOON, 3, Decimal(4), Decimal(5), "north")


def uploads(*contents):
    return [(n, f"file-{n}.xlsx", NOON, content) for n, content in enumerate(contents)]


def ingest(spark, folder, *contents, strict=False):
    source = write_rows(folder / "in.parquet", uploads(*contents), ORDER_WORKBOOKS)
    return ingest_workbooks(spark, source, str(folder), strict)


@pytest.mark.parametrize("inline", [False, True])
def test_order_lines_round_trip_through_workbook(spark, tmp_path, inline):
    lines = [(*line[:6], line[6] or None) for line in generate_order_lines(300)]
    cells = [
        [value.isoformat() if isinstance(value, datetime) else value for value in line]
        for line in lines
    ]
    result = ingest(spark, tmp_path, workbook([HEADER, *cells], inline))
    assert_same_rows(
        result.lines, [(0, n, *line) for n, line in enumerate(lines, start=2)]
    )
    assert result.quarantine.isEmpty()


def test_headers_match_exactly_in_any_order_using_first_duplicate(spark, tmp_path):
    reordered = [
        [None] * 26 + HEADER[::-1] + ["group", "Created"],
        [None] * 26 + VALID_ROW[::-1] + ["south", "never"],
    ]
    no_customer = [[HEADER[0], *HEADER[2:]], None, [VALID_ROW[0], *VALID_ROW[2:]]]
    files = (
        workbook(reordered),
        workbook(no_customer),
        workbook([HEADER, VALID_ROW], addresses=False),
    )
    expected = [
        (0, 2, *PARSED_ROW),
        (1, 3, 1, None, *PARSED_ROW[2:]),
        (2, 2, *PARSED_ROW),
    ]
    assert to_sorted_rows(ingest(spark, tmp_path, *files).lines) == expected


def test_parses_cell_types_and_quarantines_invalid_values(spark, tmp_path):
    rich_text = RawCell(
        "inlineStr", "<is><r><t>no</t></r><r><t>rth</t></r><rPh><t>hint</t></rPh></is>"
    )
    rows = [
        HEADER,
        [
            RawCell("n", "<v>1.0E0</v>"),
            2.0,
            43252.4999999,
            " 3 ",
            RawCell("n", "<v>3.9999999999999996</v>"),
            4.99995,
            rich_text,
        ],
        [
            1,
            RawCell("e", "<v>#N/A</v>"),
            RawCell("d", "<v>2018-06-01T12:00:00</v>"),
            "NaN",
            -5e-4,
            RawCell("n", ""),
            12,
        ],
        [RawCell("str", "<f>A2</f><v>1</v>"), *VALID_ROW[1:]],
        [None, "", "NaN", " ", RawCell("e", "<v>#REF!</v>"), None, "", "only a remark"],
        [1.5, *VALID_ROW[1:]],
        [*VALID_ROW[:2], 1e12, *VALID_ROW[3:]],
        [*VALID_ROW[:4], RawCell("b", "<v>1</v>"), *VALID_ROW[5:]],
        [*VALID_ROW[:5], 1e10, VALID_ROW[6]],
    ]
    result = ingest(spark, tmp_path, workbook(rows))
    sparse_row = (1, None, NOON, None, Decimal("-0.001"), None, "12")
    assert to_sorted_rows(result.lines) == [
        (0, 2, *PARSED_ROW),
        (0, 3, *sparse_row),
        (0, 4, *PARSED_ROW),
    ]
    assert to_sorted_rows(result.quarantine.select("row_no", "reason")) == [
        (6, "untypable_order_id"),
        (7, "untypable_created"),
        (8, "untypable_quantity"),
        (9, "untypable_unit_price"),
    ]


def test_report_covers_every_file(spark):
    intact = workbook(
        [
            HEADER,
            VALID_ROW,
            [*VALID_ROW[:4], 0, *VALID_ROW[5:]],
            ["draft", *VALID_ROW[1:]],
        ]
    )
    unreadable = [
        None,
        b"",
        b"export failed",
        intact[:-40],
        build_zip({"a.txt": ""}),
        workbook([HEADER, VALID_ROW], tail="<"),
    ]
    incomplete = [
        workbook([HEADER[:-1], VALID_ROW]),
        workbook([None, HEADER, VALID_ROW]),
        workbook([]),
    ]
    files_df = spark.createDataFrame(
        uploads(intact, workbook([HEADER]), *unreadable, *incomplete), ORDER_WORKBOOKS
    )
    assert [
        row[2:]
        for row in to_sorted_rows(build_workbook_report(parse_workbooks(files_df)))
    ] == [
        ("ok", 2, 1, 1),
        ("ok", 0, 0, 0),
        *[("unreadable", 0, 0, 0)] * len(unreadable),
        *[("missing_columns", 0, 0, 0)] * len(incomplete),
    ]


def test_strict_mode_fails_only_on_invalid_timestamp(spark, tmp_path):
    non_fatal_workbook = workbook(
        [HEADER, VALID_ROW, ["draft", *VALID_ROW[1:]], [1, 2, None, *VALID_ROW[3:]]]
    )
    assert (
        ingest(
            spark, tmp_path / "a", non_fatal_workbook, None, strict=True
        ).lines.count()
        == 2
    )
    with pytest.raises(PySparkException, match="Unreadable time: 2018-02-30"):
        ingest(
            spark,
            tmp_path / "b",
            workbook([HEADER, [1, 2, "2018-02-30", *VALID_ROW[3:]]]),
            strict=True,
        )


def test_keeps_latest_valid_version_per_path(spark):
    def make_version(file_id, path, day, rows):
        return (file_id, path, datetime(2018, 1, day), rows and workbook(rows))

    files = [
        *[
            make_version(1, "a", 2, [HEADER, VALID_ROW]),
            make_version(2, "a", 1, [HEADER, VALID_ROW, VALID_ROW]),
            make_version(3, "a", 3, None),
        ],
        *[
            make_version(4, "A", 1, [HEADER, VALID_ROW]),
            make_version(5, "A", 1, [HEADER, None, VALID_ROW]),
        ],
        *[
            make_version(6, "emptied", 1, [HEADER, VALID_ROW]),
            make_version(7, "emptied", 2, [HEADER]),
        ],
    ]
    lines_df = get_current_order_lines(
        parse_workbooks(spark.createDataFrame(files, ORDER_WORKBOOKS))
    )
    assert to_sorted_rows(lines_df) == [
        ("A", 3, 5, *PARSED_ROW),
        ("a", 2, 1, *PARSED_ROW),
    ]


def test_ingests_xlsx_files_from_directory(spark, tmp_path):
    (tmp_path / "exports" / "office").mkdir(parents=True)
    (tmp_path / "exports" / "office" / "june.xlsx").write_bytes(
        workbook([HEADER, VALID_ROW])
    )
    (tmp_path / "exports" / "notes.txt").write_text("not an export")
    result = ingest_workbooks(
        spark, str(tmp_path / "exports"), str(tmp_path), xlsx_files=True
    )
    assert to_sorted_rows(result.lines.drop("file_id")) == [(2, *PARSED_ROW)]
    assert result.quarantine.isEmpty()


def test_sample_report_counts_match_ingested_rows(spark, medium_tables):
    report_df = ingestion.validate_workbooks(spark, medium_tables)
    counts_df = (
        ingestion.ingest_workbooks(spark, medium_tables).groupBy("file_id").count()
    )
    assert_same_rows(
        report_df.filter("good_rows > 0").select("file_id", "good_rows"), counts_df
    )
