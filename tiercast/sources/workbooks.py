"""Order lines from xlsx exports, read in parallel across files.

Tasks only extract string fields from each workbook. Casting, validation and file version selection
are DataFrame operations. A task holds at most one sheet in memory at a time, which the file format
limits to about a million rows.
"""

import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.parsing import normalize_file_uri
from tiercast.operators.cleaning import is_sale
from tiercast.runtime import register_modules_by_value, spread
from tiercast.sources import xlsx
from tiercast.sources.schemas import EXPORT_NAMES, LINE_COLUMNS
from tiercast.sources.text_lines import cast_lines

register_modules_by_value(__name__, xlsx.__name__)

OK = "ok"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
FILE_COLUMNS = ("file_id", "file_path", "modified_at")
QUARANTINE_COLUMNS = ("file_id", "file_path", "row_no", "reason")

_REQUIRED_HEADERS = frozenset(EXPORT_NAMES.values()) - {"customer_id"}
_EXCEL_EPOCH = datetime(1899, 12, 30)
_PLAIN_NUMBER = re.compile(r"-?[0-9]+(?:\.[0-9]*[1-9])?")
_DECIMAL_CONTEXT = Context(prec=60, Emin=-400, Emax=400)
_VERSION_PATH_PATTERN = r"^(.*)/([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?)_(-?[0-9]+)\.xlsx$"
_ROWS_PER_BATCH = 20_000
_UNPACKED_SCHEMA = "file_id bigint, file_path string, modified_at timestamp_ntz, status string, row_no int, fields array<string>"

SheetRow = tuple[int, list[str | None]]


def read_workbook_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.xlsx`` files under a folder or glob as a workbook table; see ``to_workbook_table``."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.xlsx", recursiveFileLookup=True)
        .load(path)
    )
    return to_workbook_table(files_df.withColumn("uri", F.col("_metadata.file_path")))


def to_workbook_table(files_df: DataFrame) -> DataFrame:
    """Convert file rows with ``uri``, ``modificationTime`` and ``content`` columns to a workbook table.

    A file named like ``20181231T235959_17.xlsx`` is upload 17 of the export identified by its folder, saved at
    that timestamp (fractional seconds are allowed). Any other file is a standalone export whose id is a hash of
    its path and modification time.
    """
    path = normalize_file_uri(F.col("uri"))
    folder, saved_at, upload_id = (
        F.regexp_extract(path, _VERSION_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    saved_at = F.regexp_replace(
        saved_at, r"^(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    ).try_cast("timestamp_ntz")
    upload_id = upload_id.try_cast("bigint")
    is_versioned = saved_at.isNotNull() & upload_id.isNotNull()
    return files_df.select(
        F.when(is_versioned, upload_id)
        .otherwise(F.xxhash64(path, "modificationTime"))
        .alias("file_id"),
        F.when(is_versioned, folder).otherwise(path).alias("file_path"),
        F.when(is_versioned, saved_at)
        .otherwise(F.col("modificationTime").cast("timestamp_ntz"))
        .alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )


def parse_workbooks(workbooks: DataFrame, strict: bool = False) -> DataFrame:
    """Return a parsed DataFrame with one row per sheet row, plus one per file with a null ``row_no``.

    The first sheet in tab order is read, with row 1 as its header. ``status`` indicates whether the file
    is valid, and is also the ``reason`` if it is not. Empty rows are skipped. With ``strict``, an
    unparseable ``created`` fails the job.
    """
    raw_df = spread(workbooks.select(*FILE_COLUMNS, "file_bytes")).mapInArrow(
        _unpack, _UNPACKED_SCHEMA
    )
    parsed_df = cast_lines(
        raw_df.withColumn("reason", F.nullif("status", F.lit(OK))),
        [*FILE_COLUMNS, "status", "row_no"],
        strict,
    )
    has_content = " OR ".join(
        f"{name} IS NOT NULL" for name in (*LINE_COLUMNS, "reason")
    )
    return parsed_df.filter(f"row_no IS NULL OR {has_content}")


def is_valid_row() -> Column:
    """Return a predicate matching the valid order lines in a parsed DataFrame."""
    return F.expr("row_no IS NOT NULL AND reason IS NULL")


def get_quarantine_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid files and rows with their rejection reasons."""
    return parsed_df.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def build_workbook_report(parsed_df: DataFrame) -> DataFrame:
    """Report each file's status and how many of its rows are valid, rejected and retained after cleaning."""
    return parsed_df.groupBy("file_id", "file_path", "status").agg(
        F.count_if(is_valid_row()).alias("good_rows"),
        F.count_if(F.expr("row_no IS NOT NULL AND reason IS NOT NULL")).alias(
            "bad_rows"
        ),
        F.count_if(is_valid_row() & is_sale()).alias("kept_rows"),
    )


def get_valid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files whose status is ``ok``, including those with no data rows."""
    return parsed_df.filter(F.isnull("row_no") & (F.col("status") == OK)).select(
        *FILE_COLUMNS
    )


def get_latest_file_versions(files_df: DataFrame) -> DataFrame:
    """Return the latest file for each path by ``modified_at``, breaking ties by the highest ``file_id``."""
    latest = F.max(F.struct("modified_at", "file_id"))
    return files_df.groupBy("file_path").agg(latest["file_id"].alias("file_id"))


def get_current_order_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of each path's latest valid file; a correction replaces the entire export."""
    latest_files_df = get_latest_file_versions(get_valid_files(parsed_df))
    lines_df = parsed_df.filter(is_valid_row()).join(
        latest_files_df, "file_id", "left_semi"
    )
    return lines_df.select("file_path", "row_no", "file_id", *LINE_COLUMNS)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_metadata = batch.select(FILE_COLUMNS)
        buffer = []
        for file_index, content in enumerate(batch.column("file_bytes")):
            status, rows = _read_workbook(content.as_py() or b"")
            buffer.append((file_index, status, None, None))
            buffer.extend(
                (file_index, status, row_no, fields) for row_no, fields in rows
            )
            if len(buffer) >= _ROWS_PER_BATCH or file_index == len(batch) - 1:
                yield _to_record_batch(file_metadata, buffer)
                buffer = []


def _to_record_batch(
    file_metadata: pa.RecordBatch, rows: list[tuple]
) -> pa.RecordBatch:
    file_indices, statuses, row_numbers, fields = zip(*rows, strict=True)
    return (
        file_metadata.take(pa.array(file_indices))
        .append_column("status", pa.array(statuses, pa.string()))
        .append_column("row_no", pa.array(row_numbers, pa.int32()))
        .append_column("fields", pa.array(fields, pa.list_(pa.string())))
    )


def _read_workbook(content: bytes) -> tuple[str, list[SheetRow]]:
    """Read the entire sheet before returning its status and rows, so a partially corrupt file produces no rows."""
    headers: dict[str, int] = {}
    columns: list[tuple[str, int | None]] = []
    rows = []
    try:
        for row_no, cells in xlsx.iter_first_sheet_rows(content):
            if not 0 < row_no < 2**31:
                return UNREADABLE, []
            if row_no == 1:
                headers = {
                    cells[column]: column for column in sorted(cells, reverse=True)
                }
                columns = [
                    (name, headers.get(header)) for name, header in EXPORT_NAMES.items()
                ]
            else:
                rows.append(
                    (
                        row_no,
                        [
                            _format_cell(name, cells.get(column))
                            for name, column in columns
                        ],
                    )
                )
    except xlsx.XLSX_READ_ERRORS:
        return UNREADABLE, []
    return (OK, rows) if _REQUIRED_HEADERS <= headers.keys() else (MISSING_COLUMNS, [])


def _format_cell(name: str, cell: str | None) -> str | None:
    """Format a numeric cell as in a text export, treating a numeric ``created`` as an Excel serial date."""
    if not isinstance(cell, xlsx.Number) or (
        name != "created" and _PLAIN_NUMBER.fullmatch(cell)
    ):
        return cell
    try:
        number = _DECIMAL_CONTEXT.create_decimal(cell.strip())
        if name == "created":
            return (
                _EXCEL_EPOCH
                + timedelta(
                    seconds=int((number * 86_400).to_integral_value(ROUND_HALF_UP))
                )
            ).isoformat()
        return format(_DECIMAL_CONTEXT.normalize(number), "f")
    except (ArithmeticError, ValueError):
        return cell
