"""Casting order lines that arrive as text, and quarantining those that fail to cast.

Workbook, CSV and JSON records all reduce to seven string fields and share these rules. A *parsed*
DataFrame has the seven typed order-line columns and a rejection ``reason``, which is null for valid rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    has_value,
    parse_as,
    parse_timestamp,
)
from tiercast.sources.schemas import LINE_COLUMNS, LINE_TYPES


class LoadResult(NamedTuple):
    """The result of a load: typed order lines, and quarantined records with their rejection reasons."""

    lines: DataFrame
    quarantine: DataFrame


def cast_field(name: str, raw: Column, strict: bool = False) -> Column:
    """Cast a string to the type of the order-line column ``name``; ``market`` is returned unchanged."""
    if name == "market":
        return raw
    if name == "created":
        return parse_timestamp(raw, strict)
    data_type = LINE_TYPES[name]
    return parse_as(
        raw, INTEGER_PATTERN if data_type == "bigint" else DECIMAL_PATTERN, data_type
    )


def is_cast_failure(raw: Column, typed: Column) -> Column:
    """Return a predicate that is true for values that failed to cast, but not for missing values."""
    return F.isnull(typed) & has_value(raw)


def cast_lines(
    records_df: DataFrame, keep: Sequence[str], strict: bool = False
) -> DataFrame:
    """Build a parsed DataFrame from ``fields``, an array of seven strings in ``LINE_COLUMNS`` order.

    An existing ``reason`` is preserved; otherwise it names the first column that failed to cast.
    With ``strict``, an unparseable ``created`` fails the job.
    """
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(LINE_COLUMNS)
    }
    market = F.nullif(raw_fields.pop("market"), F.lit(""))
    typed_df = records_df.withColumns(
        {name: cast_field(name, raw, strict) for name, raw in raw_fields.items()}
    )
    errors = [
        F.when(is_cast_failure(raw, typed_df[name]), f"untypable_{name}")
        for name, raw in raw_fields.items()
    ]
    return typed_df.select(
        *keep,
        *raw_fields,
        market.alias("market"),
        F.coalesce("reason", *errors).alias("reason"),
    )


def rejection_counts(
    parsed_df: DataFrame, export_format: str, file_column: str
) -> DataFrame:
    """Count the ``rejections`` and their distinct source ``files`` per reason in a parsed DataFrame."""
    # A filter on the reason would be pushed down below the parser and rerun it for every field it references.
    counts_df = parsed_df.groupBy("reason").agg(
        F.count("reason").alias("rejections"),
        F.count_distinct(file_column).alias("files"),
    )
    return counts_df.filter("rejections > 0").select(
        F.lit(export_format).alias("export_format"), "*"
    )
