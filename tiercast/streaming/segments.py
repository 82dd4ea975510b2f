"""Update customer value segments from a stream of order lines, using previously fitted cluster centres.

Every customer's recency increases whenever a later purchase arrives. Storing it would rewrite the whole
table on every batch, so the table stores ``last_purchase`` and recency is derived on read. A customer's row is
rewritten only when they have a new order line or move to another recency cluster. Customers who cross a cluster
boundary last purchased on a few known dates, and files are sorted by that date, so the scan skips most of the table.
"""

from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiercast.functions.dates import timestamp_ntz_literal
from tiercast.functions.money import MONEY_TYPE
from tiercast.models.bundle import load_centres
from tiercast.operators.cleaning import filter_sales
from tiercast.operators.kmeans import cluster_columns
from tiercast.operators.rfm import (
    DEFAULT_SETTINGS,
    MEASURES,
    SEGMENT_COLUMNS,
    Settings,
    add_recency,
    add_segments,
    combined_totals,
    purchase_totals,
)
from tiercast.runtime import materialise
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.schemas import ORDER_LINES
from tiercast.streaming.files import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    read_stream,
    start_upserts,
)

_KEY = "customer_id"
_SCHEMA = (
    f"{_KEY} bigint, last_purchase timestamp_ntz, last_day date, recency_cluster int, frequency bigint, "
    f"frequency_cluster int, revenue {MONEY_TYPE}, revenue_cluster int, overall_score int, segment string"
)


def start_customer_segments(
    spark: SparkSession,
    source: str,
    centres: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start a stream that upserts ``customer_segments`` using the saved ``centres`` and the ``settings`` thresholds."""
    table = _get_segments_table(spark, output)
    centres_df = load_centres(spark, centres)
    cluster_exprs = cluster_columns(centres_df, MEASURES)
    recency_centres = sorted(
        row.centre for row in centres_df.filter("measure = 'recency'").collect()
    )
    recency_thresholds = [
        timedelta(days=(lower + upper) // 2 + 1)
        for lower, upper in pairwise(recency_centres)
    ]

    def apply_batch(lines: DataFrame, version: int) -> None:
        batch_totals = materialise(lines.groupBy(_KEY).agg(*purchase_totals()))
        previous_as_of = _read_recency_reference_time(table)
        as_of = max(
            filter(
                None,
                [previous_as_of, batch_totals.agg(F.max("last_purchase")).first()[0]],
            ),
            default=None,
        )
        affected_keys = batch_totals.select(_KEY)
        if previous_as_of and previous_as_of < as_of:
            affected_keys = materialise(
                affected_keys.unionByName(
                    table.keys_where(
                        _crosses_recency_threshold(
                            recency_thresholds, previous_as_of, as_of
                        )
                    )
                )
            )
        totals = (
            table.lookup(affected_keys)
            .unionByName(
                batch_totals.withColumn("has_news", F.lit(True)),
                allowMissingColumns=True,
            )
            .groupBy(_KEY)
            .agg(
                *combined_totals(),
                F.expr("any(has_news) AS has_news"),
                F.expr("max(recency_cluster) AS earlier"),
            )
        )
        scored = add_segments(
            add_recency(totals, as_of=as_of).withColumns(cluster_exprs), settings
        )
        changed = scored.filter("has_news OR recency_cluster != earlier")
        changed = changed.withColumn("last_day", F.to_date("last_purchase"))
        table.upsert(changed, version, note=as_of and as_of.isoformat())

    stream = filter_sales(read_stream(spark, source, ORDER_LINES, pace), _KEY)
    return start_upserts(
        stream.select(_KEY, "created", "quantity", "unit_price"),
        table,
        apply_batch,
        checkpoint,
        pace,
    )


def customer_segments(spark: SparkSession, output: str) -> DataFrame:
    """Read the current segment and recency of each customer with a non-null ``last_purchase``."""
    table = _get_segments_table(spark, output)
    segments = table.read().filter("last_purchase IS NOT NULL")
    return add_recency(segments, as_of=_read_recency_reference_time(table)).select(
        _KEY, *SEGMENT_COLUMNS
    )


def _crosses_recency_threshold(
    thresholds: list[timedelta], previous_as_of: datetime, as_of: datetime
) -> Column:
    """Build a predicate matching customers whose recency reaches a threshold between the two reference times."""
    conditions = (
        F.col("last_day").between(
            (previous_as_of - threshold).date(), (as_of - threshold).date()
        )
        & F.col("last_purchase").between(
            timestamp_ntz_literal(previous_as_of - threshold),
            timestamp_ntz_literal(as_of - threshold),
        )
        for threshold in thresholds
    )
    return reduce(or_, conditions, F.lit(False))


def _read_recency_reference_time(table: KeyedTable) -> datetime | None:
    """Read the recency reference time from the metadata committed with each table version."""
    as_of_iso = table.note()
    return datetime.fromisoformat(as_of_iso) if as_of_iso else None


def _get_segments_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/customer_segments", _SCHEMA, [_KEY], sort_by=["last_day"]
    )
