"""Repeat-purchase summary used as input to probabilistic lifetime value models (Fader et al., 2005)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.money import line_revenue, total
from tiercast.operators.cleaning import filter_sales

# SQL templates for a date's period index and the first day of the next period. Weeks start on Monday.
_PERIODS = {
    "day": ("unix_date({0})", "date_add({0}, 1)"),
    "week": ("floor((unix_date({0}) + 3) / 7)", "next_day({0}, 'Monday')"),
    "month": ("year({0}) * 12 + month({0})", "date_add(last_day({0}), 1)"),
}


def repeat_purchase_summary(
    lines: DataFrame, key: str, end_date: date, periods: Sequence[str] = ("day",)
) -> DataFrame:
    """Summarise each entity's active periods, up to and including the period containing ``end_date``.

    Returns one row per ``period`` granularity ("day", "week" or "month") and entity. ``frequency`` counts the
    active periods after the first and ``monetary_value`` is their mean revenue, or 0 if there are none.
    ``recency`` is the number of periods from the first active period to the last, and ``age`` is the number
    from the first active period to the end period.
    """
    if not periods or not set(periods) <= _PERIODS.keys():
        raise ValueError(
            f"Periods must be among {sorted(_PERIODS)}, got {list(periods)}."
        )
    end_date_sql = f"DATE '{end_date.isoformat()}'"
    stack_args, cutoff_filters = [], []
    for period in dict.fromkeys(periods):
        period_index, next_period_start = (
            template.format for template in _PERIODS[period]
        )
        stack_args.append(
            f"'{period}', bigint(({period_index(end_date_sql)}) - ({period_index('date(created)')}))"
        )
        cutoff_filters.append(
            f"created < cast({next_period_start(end_date_sql)} AS timestamp_ntz)"
        )
    active_periods = (
        filter_sales(lines, key)
        .filter(" OR ".join(cutoff_filters))
        .select(
            "*",
            F.expr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (period, periods_ago)"
            ),
        )
        .filter("periods_ago >= 0")
        .groupBy("period", key, "periods_ago")
        .agg(total(line_revenue()).alias("revenue"))
    )
    # Reduce precision so the difference fits in 38 digits; otherwise Spark would round off the last decimal place.
    repeat_revenue_sql = "cast(sum(revenue) AS decimal(37,7)) - cast(max_by(revenue, periods_ago) AS decimal(37,7))"
    return active_periods.groupBy("period", key).agg(
        F.expr("count(*) - 1 AS frequency"),
        F.expr("max(periods_ago) - min(periods_ago) AS recency"),
        F.expr("max(periods_ago) AS age"),
        F.expr(
            f"coalesce(try_divide(double({repeat_revenue_sql}), count(*) - 1), 0D) AS monetary_value"
        ),
    )
