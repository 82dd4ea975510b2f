"""Row filters and derived columns for order lines. All filters support Parquet predicate pushdown."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.dates import Period, year_month
from tiercast.functions.money import line_revenue


def is_sale() -> Column:
    """Return a predicate for valid sales: lines with a non-null product and a positive quantity."""
    return F.expr("product_id IS NOT NULL AND quantity > 0")


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``; unlike ``dropna``, this is pushed down to the scan."""
    return (
        df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
        if columns
        else df
    )


def filter_sales(lines: DataFrame, *required_cols: str) -> DataFrame:
    """Filter to valid sales with no nulls in ``required_cols``. Duplicates and anomalous prices are retained."""
    return drop_missing(lines.filter(is_sale()), *required_cols)


def clean_lines(lines: DataFrame, *required_cols: str) -> DataFrame:
    """Filter to valid sales and add ``year_month`` and ``line_revenue``. This operation is idempotent."""
    derived_cols = {"year_month": year_month("created"), "line_revenue": line_revenue()}
    return filter_sales(lines, *required_cols).withColumns(derived_cols)


def filter_market(lines: DataFrame, market: str | None) -> DataFrame:
    """Filter to ``market`` by exact match (case, whitespace and Unicode form), or return all lines for None."""
    return lines if market is None else lines.filter(F.col("market") == market)


def filter_period(lines: DataFrame, period: Period) -> DataFrame:
    """Filter to lines created in ``period``."""
    return lines.filter(period.contains())


def label_periods(lines: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Filter to lines created in any of ``periods`` and add the name of the first match as ``period``."""
    predicates = {name: period.contains() for name, period in periods.items()}
    period_label = F.coalesce(
        *(F.when(predicate, name) for name, predicate in predicates.items())
    )
    return lines.filter(reduce(or_, predicates.values())).withColumn(
        "period", period_label
    )
