"""Incremental updates to customer totals, without reprocessing history."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.dates import Period, timestamp_ntz_literal
from tiercast.functions.money import MONEY_TYPE, line_revenue, total
from tiercast.operators.cleaning import filter_sales
from tiercast.operators.rfm import combined_totals, purchase_totals
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.tables import read_order_lines

_EPOCH = datetime(1970, 1, 1)
_ONE_MICROSECOND = timedelta(microseconds=1)
TOTALS_SCHEMA = (
    "market string, customer_id bigint, last_purchase timestamp_ntz, frequency bigint, "
    f"revenue {MONEY_TYPE}, label_revenue {MONEY_TYPE}"
)


def customer_totals(spark: SparkSession, output: str) -> KeyedTable:
    """Open the totals table, keyed by customer and market."""
    return KeyedTable(
        spark, f"{output}/customer_totals", TOTALS_SCHEMA, ["customer_id", "market"]
    )


def customer_aggregates(label_period: Period) -> list[Column]:
    """Return aggregate expressions that compute customer totals from order lines."""
    return [
        *purchase_totals(),
        total(F.when(label_period.contains(), line_revenue())).alias("label_revenue"),
    ]


def combined_customer_totals() -> list[Column]:
    """Return aggregate expressions that merge partial results of ``customer_aggregates``."""
    return [*combined_totals(), total("label_revenue").alias("label_revenue")]


def merge_loads(
    spark: SparkSession,
    source: str,
    output: str,
    loaded_until: Sequence[datetime],
    label_period: Period,
) -> DataFrame:
    """Merge order lines into ``customer_totals``, one batch per inclusive cutoff in ``loaded_until``.

    The table version is the high-water mark: the last applied cutoff, in epoch microseconds. Each batch
    starts after it, so applied batches are skipped, an interrupted run resumes at the first missing batch,
    and batch boundaries do not affect the result. All loads up to a cutoff must be complete before it is
    applied. A line with a null ``loaded_at`` cannot be assigned to a batch, so it fails the job.
    """
    table = customer_totals(spark, output)
    lines_df = filter_sales(read_order_lines(spark, source), *table.keys)
    if not lines_df.filter("loaded_at IS NULL").isEmpty():
        raise ValueError(f"{source} has lines without loaded_at.")
    for cutoff in sorted(loaded_until):
        current_version = table.version()
        batch_version = (cutoff - _EPOCH) // _ONE_MICROSECOND
        batch_df = lines_df.filter(F.col("loaded_at") <= timestamp_ntz_literal(cutoff))
        if current_version is not None:
            batch_df = batch_df.filter(
                F.col("loaded_at")
                > timestamp_ntz_literal(_EPOCH + current_version * _ONE_MICROSECOND)
            )
        batch_totals_df = batch_df.groupBy(*table.keys).agg(
            *customer_aggregates(label_period)
        )
        table.accumulate(batch_totals_df, combined_customer_totals(), batch_version)
    return table.read()
