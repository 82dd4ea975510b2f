"""Update order lines and totals from a stream of workbooks. A corrected export supersedes its earlier version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiercast.functions.dates import Period
from tiercast.jobs.incremental import (
    TOTALS_SCHEMA,
    combined_customer_totals,
    customer_aggregates,
    customer_totals,
)
from tiercast.operators.cleaning import filter_sales
from tiercast.operators.joins import broadcast_if_small
from tiercast.runtime import materialise
from tiercast.sources.keyed_table import AppendOnlyTable, KeyedTable
from tiercast.sources.schemas import LINE_SCHEMA, ORDER_WORKBOOKS
from tiercast.sources.workbooks import (
    FILE_COLUMNS,
    to_workbook_table,
    is_valid_row,
    get_latest_file_versions,
    parse_workbooks,
    get_quarantine_records,
    get_valid_files,
)
from tiercast.streaming.files import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    read_stream,
    start_file_upserts,
    start_upserts,
)

_CURRENT_FILES_SCHEMA = "file_path string, file_id bigint, modified_at timestamp_ntz"


def start_workbook_upserts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that ingests the latest valid workbook for each path, regardless of arrival order.

    A file's rows are appended to ``received_lines`` once. The small ``current_files`` table tracks active versions.
    """
    files_table = _get_current_files_table(spark, output)

    def apply_batch(workbooks: DataFrame, version: int) -> None:
        lines, new_files, _ = _ingest_workbook_batch(
            workbooks, files_table, output, version
        )
        _lines(files_table, output).append(lines, version)
        files_table.upsert(new_files, version)

    return start_upserts(
        read_stream(spark, source, ORDER_WORKBOOKS, pace),
        files_table,
        apply_batch,
        checkpoint,
        pace,
    )


def start_watching_workbooks(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    label_period: Period,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Watch a folder for ``.xlsx`` files and update ``customer_totals`` per market and customer.

    Each export has its own subfolder, with versions named by timestamp and upload number, such as
    ``20181231T235959_17.xlsx``. A newer valid version retracts the previous version's lines, so totals can
    decrease or be deleted. To support this, ``file_shares`` stores each export's contribution to each customer's
    totals. Files must be added atomically, for example by a move.
    """
    files_table = _get_current_files_table(spark, output)
    totals_table = customer_totals(spark, output)
    keys = totals_table.keys
    subtotals_table = KeyedTable(
        spark,
        f"{output}/file_shares",
        f"{TOTALS_SCHEMA}, file_path string",
        [*keys, "file_path"],
    )

    def apply_batch(files: DataFrame, version: int) -> None:
        lines, new_files, superseded_files = _ingest_workbook_batch(
            to_workbook_table(files), files_table, output, version
        )
        new_subtotals = materialise(
            filter_sales(lines, *keys)
            .groupBy(*subtotals_table.keys)
            .agg(*customer_aggregates(label_period))
        )
        retracted_keys = superseded_files.select("file_path", F.inline("customers"))
        subtotals_table.upsert(new_subtotals, version, removed=retracted_keys)
        affected_keys = materialise(
            new_subtotals.select(keys)
            .unionByName(retracted_keys.select(keys))
            .distinct()
        )
        totals_table.upsert(
            subtotals_table.lookup(affected_keys)
            .groupBy(keys)
            .agg(*combined_customer_totals()),
            version,
            affected_keys,
        )
        customers_by_file = new_subtotals.groupBy("file_path").agg(
            F.collect_list(F.struct(*keys)).alias("customers")
        )
        files_table.upsert(
            new_files.join(customers_by_file, "file_path", "left"), version
        )

    return start_file_upserts(
        source, "*.xlsx", files_table, apply_batch, checkpoint, pace
    )


def read_workbook_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the current order lines with their source path, row number and file ID."""
    files_table = _get_current_files_table(spark, output)
    lines = _lines(files_table, output).read()
    current_file_ids = files_table.read().select("file_id")
    return lines.join(
        broadcast_if_small(current_file_ids), "file_id", "left_semi"
    ).select(lines.columns)


def workbook_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined files and rows with their rejection reasons."""
    return _quarantine(_get_current_files_table(spark, output), output).read()


def _ingest_workbook_batch(
    workbooks: DataFrame, files_table: KeyedTable, output: str, version: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse a batch of workbooks and quarantine invalid files and rows.

    Return the valid lines of the files that become current, those files, and the files they supersede.
    """
    parsed = materialise(parse_workbooks(workbooks))
    _quarantine(files_table, output).append(get_quarantine_records(parsed), version)
    incoming_files = get_valid_files(parsed)
    join_keys = ["file_path", "file_id"]
    existing_files = materialise(files_table.lookup(incoming_files))
    latest_files = get_latest_file_versions(
        existing_files.select(*FILE_COLUMNS).unionByName(incoming_files)
    )
    new_files = materialise(incoming_files.join(latest_files, join_keys, "left_semi"))
    lines = parsed.filter(is_valid_row()).join(
        broadcast_if_small(new_files), join_keys, "left_semi"
    )
    return lines, new_files, existing_files.join(new_files, "file_path", "left_semi")


def _get_current_files_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"{_CURRENT_FILES_SCHEMA}, customers array<struct<customer_id: bigint, market: string>>"
    return KeyedTable(spark, f"{output}/current_files", schema, ["file_path"])


def _quarantine(files_table: KeyedTable, output: str) -> AppendOnlyTable:
    schema = "file_id bigint, file_path string, row_no int, reason string"
    return AppendOnlyTable(files_table, f"{output}/workbook_quarantine", schema)


def _lines(files_table: KeyedTable, output: str) -> AppendOnlyTable:
    schema = f"file_path string, row_no int, file_id bigint, {LINE_SCHEMA}"
    return AppendOnlyTable(files_table, f"{output}/received_lines", schema)
