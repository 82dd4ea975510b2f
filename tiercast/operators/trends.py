"""Market, segment and customer trends over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.dates import (
    Period,
    add_months,
    elapsed_days,
    timestamp_ntz_literal,
)
from tiercast.functions.money import total
from tiercast.functions.sql_text import sql_array
from tiercast.operators.cleaning import (
    clean_lines,
    filter_period,
    filter_sales,
    label_periods,
)
from tiercast.operators.rfm import (
    add_recency,
    combined_totals,
    fit_centres,
    purchase_totals,
    rfm_measures,
    score_measures,
)
from tiercast.runtime import materialise

INACTIVE = "Inactive"


def monthly_market_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate line count, distinct orders, distinct customers and revenue by market and creation month."""
    return (
        clean_lines(lines, "market", "created")
        .groupBy("market", "year_month")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(DISTINCT order_id) AS orders"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            total("line_revenue").alias("revenue"),
        )
    )


def segment_monthly_revenue(lines: DataFrame, key: str) -> DataFrame:
    """Compute active ``members``, line count, revenue and monthly revenue share by segment and month.

    Segments are based on each entity's full history. Lines are scanned once and pre-aggregated by entity and
    month to avoid join skew: even the largest account contributes at most one row per month.
    """
    monthly_totals = materialise(
        clean_lines(lines, key).groupBy(key, "year_month").agg(*purchase_totals())
    )
    totals = monthly_totals.groupBy(key).agg(*combined_totals())
    measures = add_recency(materialise(totals.filter("last_purchase IS NOT NULL")))
    segments = score_measures(measures, fit_centres(measures)).select(key, "segment")
    revenue_share_sql = "try_divide(double(revenue), double(sum(revenue) OVER (PARTITION BY year_month)))"
    return (
        monthly_totals.filter("year_month IS NOT NULL")
        .join(segments, key)
        .groupBy("segment", "year_month")
        .agg(
            F.count("*").alias("members"),
            F.sum("frequency").alias("n_lines"),
            total("revenue").alias("revenue"),
        )
        .withColumn("revenue_share", F.expr(revenue_share_sql))
    )


def rfm_snapshots(lines: DataFrame, key: str, dates: Sequence[date]) -> DataFrame:
    """Return point-in-time RFM measures per entity at the start of each date in ``dates``, labelled ``as_of``.

    Each line is aggregated only into the earliest snapshot that includes it. Running totals over those
    aggregates fill the later snapshots, so the scan cost does not grow with the number of dates.
    """
    date_literals = [f"DATE '{day.isoformat()}'" for day in sorted(set(dates))]
    when_clauses = " ".join(
        f"WHEN created < cast({day} AS timestamp_ntz) THEN {n}"
        for n, day in enumerate(date_literals, 1)
    )
    window = Window.partitionBy(key).orderBy("first_seen")
    snapshots = (
        filter_sales(lines, key)
        .filter(F.col("created") < timestamp_ntz_literal(max(dates)))
        .groupBy(key, F.expr(f"CASE {when_clauses} END AS first_seen"))
        .agg(*purchase_totals())
        .withColumns(
            {
                "frequency": F.sum("frequency").over(window),
                "revenue": F.sum("revenue").over(window),
                "replaced": F.lead("first_seen", 1, len(date_literals) + 1).over(
                    window
                ),
            }
        )
        .withColumn(
            "as_of",
            F.expr(
                f"explode(slice({sql_array(date_literals)}, first_seen, replaced - first_seen))"
            ),
        )
    )
    recency = elapsed_days(
        F.col("last_purchase"), F.expr("cast(as_of AS timestamp_ntz)")
    )
    return snapshots.select(
        "as_of", key, recency.alias("recency"), "frequency", "revenue"
    )


def trailing_measures(
    lines: DataFrame,
    key: str,
    dates: Sequence[date],
    by: Sequence[str] = (),
    months: int = 3,
) -> DataFrame:
    """Compute RFM measures over the ``months`` calendar months before each ``as_of`` date, in a single scan."""
    periods = {day: Period(add_months(day, -months), day) for day in dates}
    as_of_dates = F.array_compact(
        F.array(
            *(F.when(period.contains(), F.lit(day)) for day, period in periods.items())
        )
    )
    lookback_lines = filter_period(lines, Period(periods[min(dates)].start, max(dates)))
    return rfm_measures(
        lookback_lines.withColumn("as_of", F.explode(as_of_dates)), key, ["as_of", *by]
    )


def segment_migration(
    lines: DataFrame, key: str, from_period: Period, to_period: Period
) -> DataFrame:
    """Count ``members`` for each (``from_segment``, ``to_segment``) transition between two periods.

    Both periods are scored with the earlier period's centres, so transitions reflect changes in behaviour
    rather than shifted cluster boundaries. An entity with no lines in a period is "Inactive" for that period.
    """
    if to_period.start < from_period.end:
        raise ValueError("The later period must not start before the earlier one ends.")
    measures = rfm_measures(
        label_periods(lines, {"from": from_period, "to": to_period}), key, by=["period"]
    )
    segments = score_measures(measures, fit_centres(measures.filter("period = 'from'")))
    agg_exprs = (
        F.expr(
            f"coalesce(max(segment) FILTER (WHERE period = '{label}'), '{INACTIVE}') AS {label}_segment"
        )
        for label in ("from", "to")
    )
    return (
        segments.groupBy(key)
        .agg(*agg_exprs)
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("members"))
    )
