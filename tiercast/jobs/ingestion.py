"""Jobs that parse exports into typed order lines and build cleaned tables from them."""

import hashlib
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.dates import timestamp_ntz_literal
from tiercast.operators.cleaning import clean_lines, filter_sales
from tiercast.runtime import materialise
from tiercast.sources import workbooks
from tiercast.sources.exports import (
    RECORD_COLUMNS,
    parse_csv_records,
    parse_json_records,
    read_export_files,
)
from tiercast.sources.schemas import (
    EXPORT_NAMES,
    EXPORT_RECORDS,
    LINE_COLUMNS,
    ORDER_WORKBOOKS,
)
from tiercast.sources.tables import (
    load_order_lines,
    read_order_lines,
    read_table,
    replace_partitions,
    write_result,
)
from tiercast.sources.text_lines import LoadResult

EXPORT_PARSERS = {"csv": parse_csv_records, "jsonl": parse_json_records}


def import_order_lines(
    spark: SparkSession, source: str, output: str, file_format: str
) -> DataFrame:
    """Import well-formed files with export column names into ``order_lines``, setting ``loaded_at`` to now."""
    lines_df = load_order_lines(spark, source, file_format, EXPORT_NAMES)
    return write_result(
        lines_df.withColumn("loaded_at", F.localtimestamp()), f"{output}/order_lines"
    )


def store_clean_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean the order lines and overwrite ``clean_lines``, partitioned by month."""
    lines_df = clean_lines(read_order_lines(spark, source).select(*LINE_COLUMNS))
    return write_result(lines_df, f"{output}/clean_lines", partition_by=["year_month"])


def store_market_slices(
    spark: SparkSession, source: str, output: str, markets: Sequence[str]
) -> DataFrame:
    """Write cleaned order lines to ``market_slices``, overwriting only the partitions of the given markets."""
    lines_df = filter_sales(read_order_lines(spark, source)).filter(
        F.col("market").isin(*markets)
    )
    folder_by_market = F.create_map(
        *(
            F.lit(text)
            for market in set(markets)
            for text in (market, _market_folder_name(market))
        )
    )
    slices_df = lines_df.select(
        *LINE_COLUMNS, folder_by_market[lines_df["market"]].alias("market_folder")
    )
    stored_df = replace_partitions(
        slices_df,
        f"{output}/market_slices",
        "market_folder",
        map(_market_folder_name, markets),
    )
    return stored_df.drop("market_folder")


def _market_folder_name(market: str) -> str:
    """Return a readable directory name. A hash suffix avoids filesystem collisions on case, spaces or Unicode form."""
    return f"{re.sub('[^A-Za-z0-9-]', '_', market)[:40]}-{hashlib.sha256(market.encode()).hexdigest()[:16]}"


def load_exports(
    spark: SparkSession,
    source: str,
    output: str,
    export_format: str,
    loaded_at: datetime | None = None,
) -> LoadResult:
    """Parse an export table's CSV or JSON Lines records and write ``<format>_lines`` and ``<format>_quarantine``."""
    parsed_df = EXPORT_PARSERS[export_format](read_table(spark, source, EXPORT_RECORDS))
    return _write_records(
        parsed_df, f"{output}/{export_format}", ["record_id"], RECORD_COLUMNS, loaded_at
    )


def load_export_files(
    spark: SparkSession, source: str, output: str, loaded_at: datetime | None = None
) -> LoadResult:
    """Parse a directory of ``.csv`` and ``.jsonl`` files and write ``export_lines`` and ``export_quarantine``."""
    records_df = read_export_files(spark, source)
    lineage_columns = ["file_name", "line_no"]
    parsed_df = parse_csv_records(records_df).unionByName(
        parse_json_records(records_df)
    )
    return _write_records(
        parsed_df,
        f"{output}/export",
        lineage_columns,
        [*lineage_columns, "body"],
        loaded_at,
    )


def read_workbooks(
    spark: SparkSession, source: str, xlsx_files: bool = False
) -> DataFrame:
    """Read a Parquet table of uploaded workbooks or, with ``xlsx_files``, a directory of ``.xlsx`` files."""
    return (
        workbooks.read_workbook_folder(spark, source)
        if xlsx_files
        else read_table(spark, source, ORDER_WORKBOOKS)
    )


def ingest_workbooks(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    xlsx_files: bool = False,
    loaded_at: datetime | None = None,
) -> LoadResult:
    """Parse all workbooks and write ``workbook_lines`` and ``workbook_quarantine``.

    With ``strict``, an unparseable timestamp fails the job.
    """
    parsed_df = workbooks.parse_workbooks(
        read_workbooks(spark, source, xlsx_files), strict
    )
    rows_df = parsed_df.filter("row_no IS NOT NULL OR reason IS NOT NULL").drop(
        "status", "modified_at"
    )
    return _write_valid_and_quarantine(
        rows_df,
        f"{output}/workbook",
        ["file_id", "row_no"],
        workbooks.QUARANTINE_COLUMNS,
        loaded_at,
    )


def _write_records(
    parsed_df: DataFrame,
    path_prefix: str,
    lineage_columns: Sequence[str],
    raw_columns: Sequence[str],
    loaded_at: datetime | None,
) -> LoadResult:
    compact_df = parsed_df.withColumn("body", F.expr("nvl2(reason, body, NULL)"))
    return _write_valid_and_quarantine(
        compact_df, path_prefix, lineage_columns, [*raw_columns, "reason"], loaded_at
    )


def _write_valid_and_quarantine(
    parsed_df: DataFrame,
    path_prefix: str,
    lineage_columns: Sequence[str],
    quarantine_columns: Sequence[str],
    loaded_at: datetime | None,
) -> LoadResult:
    """Parse once, then write valid rows as order lines with one load timestamp and quarantine invalid rows."""
    parsed_df = materialise(parsed_df)
    columns = [*lineage_columns, *LINE_COLUMNS]
    load_timestamp = (
        timestamp_ntz_literal(loaded_at) if loaded_at else F.localtimestamp()
    ).alias("loaded_at")
    return LoadResult(
        write_result(
            parsed_df.filter("reason IS NULL").select(*columns, load_timestamp),
            f"{path_prefix}_lines",
        ).select(columns),
        write_result(
            parsed_df.filter("reason IS NOT NULL").select(*quarantine_columns),
            f"{path_prefix}_quarantine",
        ),
    )
