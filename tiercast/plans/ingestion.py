"""Loading and cleaning order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.jobs import ingestion
from tiercast.operators.cleaning import clean_lines, filter_market, label_periods
from tiercast.plans.inputs import (
    FEATURE_PERIOD,
    HOME_MARKET,
    LABEL_PERIOD,
    MAIN_MARKETS,
    order_lines,
    table_path,
)
from tiercast.runtime import scratch_folder
from tiercast.sources.schemas import EXPORT_RECORDS
from tiercast.sources.tables import read_table
from tiercast.sources.text_lines import rejection_counts
from tiercast.sources.workbooks import parse_workbooks, build_workbook_report


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines with a product and a positive quantity, add month and revenue, and write partitioned by month."""
    return ingestion.store_clean_lines(
        spark, table_path(data_dir), scratch_folder(spark, "clean")
    )


def write_market_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned lines of the three main markets, partitioned by market for separate analysis."""
    return ingestion.store_market_slices(
        spark, table_path(data_dir), scratch_folder(spark, "markets"), MAIN_MARKETS
    )


def split_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the home market's cleaned lines into the feature period and the label period."""
    lines = filter_market(clean_lines(order_lines(spark, data_dir)), HOME_MARKET)
    return label_periods(
        lines, {"feature": FEATURE_PERIOD, "label": LABEL_PERIOD}
    ).select(
        "period",
        "order_id",
        "customer_id",
        "created",
        F.to_date("created").alias("order_date"),
        "line_revenue",
    )


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as typed order lines and quarantine malformed records."""
    source = table_path(data_dir, "export_records")
    return ingestion.load_exports(
        spark, source, scratch_folder(spark, "exports"), "csv"
    ).lines


def load_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON Lines exports as typed order lines and quarantine malformed records."""
    source = table_path(data_dir, "export_records")
    return ingestion.load_exports(
        spark, source, scratch_folder(spark, "exports"), "jsonl"
    ).lines


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploaded workbooks as typed order lines and quarantine invalid files and rows."""
    source = table_path(data_dir, "order_workbooks")
    return ingestion.ingest_workbooks(
        spark, source, scratch_folder(spark, "workbooks")
    ).lines


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook is valid and how many of its rows load and pass cleaning."""
    return build_workbook_report(_load_workbooks(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records and affected files by export format and reason, to guide upstream fixes."""
    records = read_table(spark, table_path(data_dir, "export_records"), EXPORT_RECORDS)
    summary = rejection_counts(_load_workbooks(spark, data_dir), "xlsx", "file_id")
    for export_format, parse in ingestion.EXPORT_PARSERS.items():
        summary = summary.unionByName(
            rejection_counts(parse(records), export_format, "file_name")
        )
    return summary


def _load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_workbooks(
        ingestion.read_workbooks(spark, table_path(data_dir, "order_workbooks"))
    )
