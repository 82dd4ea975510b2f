"""Data profiling: null counts, value counts, time ranges and head/tail previews."""

from collections.abc import Callable, Sequence
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.dates import year_month
from tiercast.functions.sql_text import sql_array
from tiercast.operators.cleaning import drop_missing
from tiercast.operators.joins import constant
from tiercast.operators.ranking import number_rows, top_rows

# 2 ** 14 HyperLogLog registers keep a distinct count's standard error below 1%.
_SKETCH_LOG_SIZE = 14


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in every column in a single pass. Blank strings and zeros do not count as null."""
    counts_sql = sql_array(
        f"struct('{name}', count(*) - count(`{name}`), count(*))" for name in df.columns
    )
    counts = df.selectExpr(f"{counts_sql} AS counts")
    return counts.selectExpr("inline(counts) AS (column_name, null_rows, total_rows)")


def describe_timestamp(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return a timestamp column's count, distinct count, mode (earliest on ties), minimum and maximum."""
    times = (
        drop_missing(df, column, *by)
        .groupBy(*by, F.col(column).alias("time"))
        .agg(F.count("*").alias("n"))
    )
    # Aggregate to one row per count to break ties without sorting the timestamps.
    by_count = times.groupBy(*by, "n").agg(
        *map(F.expr, ["count(*) AS times", "min(time) AS low", "max(time) AS high"])
    )
    return by_count.groupBy(*by).agg(
        F.expr("coalesce(sum(n * times), 0) AS n_values"),
        F.expr("coalesce(sum(times), 0) AS distinct_values"),
        F.expr("max_by(low, n) AS commonest"),
        F.expr("max(n) AS commonest_lines"),
        F.expr(f"min(low) AS `first_{column}`"),
        F.expr(f"max(high) AS `last_{column}`"),
    )


def count_entities(lines: DataFrame) -> DataFrame:
    """Return exact counts of lines, distinct orders and distinct customers, plus the latest purchase and month."""
    counts = lines.selectExpr(
        "count(*) AS n_lines",
        "count(DISTINCT order_id) AS orders",
        "count(DISTINCT customer_id) AS customers",
        "max(created) AS last_purchase",
    )
    return counts.withColumn("last_year_month", year_month("last_purchase"))


def estimate_entities(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate distinct orders and customers per group and month, with an all-months rollup as ``year_month`` 0.

    Only HyperLogLog sketches are shuffled, and the monthly sketches are merged for the overall estimate.
    """
    id_cols = {"orders": "order_id", "customers": "customer_id"}
    sketches = (
        F.hll_sketch_agg(column, _SKETCH_LOG_SIZE).alias(name)
        for name, column in id_cols.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in id_cols
    )
    return (
        drop_missing(lines, "created", *by)
        .groupBy(*by, year_month("created").alias("month"))
        .agg(F.count("*").alias("n_lines"), *sketches)
        .withColumn("year_month", F.expr("explode(array(month, 0))"))
        .groupBy(*by, "year_month")
        .agg(F.sum("n_lines").alias("n_lines"), *estimates)
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value and rank them in ``place`` by descending count, breaking ties by value."""
    counts = drop_missing(df, column).groupBy(column).agg(F.count("*").alias("n_rows"))
    return number_rows(counts, [F.desc("n_rows"), column])


def top_values(df: DataFrame, column: str, key: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` values of ``column`` by distinct ``key`` count, breaking ties by value."""
    counts = (
        drop_missing(df, column, key)
        .groupBy(column)
        .agg(F.count_distinct(key).alias("entities"))
    )
    return top_rows(counts, [F.desc("entities"), column], n)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by ``order_by`` (nulls last), numbering each ``side`` from its own end.

    The leading sort column is scanned first to find each side's boundary value. Filtering on that
    value lets the full-row scan skip nearly all of the table.
    """
    sort_col = order_by[0]

    def take_side(
        name: str,
        sort_fn: Callable[[str], Column],
        compare: Callable[[Column, Column], Column],
    ) -> DataFrame:
        keys = df.select(sort_col).orderBy(sort_fn(sort_col)).head(n)
        rows = df
        if keys and keys[-1][0] is not None:
            rows = df.filter(
                F.isnull(sort_col)
                | compare(df[sort_col], constant(keys[-1][0], df.schema[sort_col]))
            )
        return top_rows(rows, list(map(sort_fn, order_by)), n).select(
            F.lit(name).alias("side"), "place", *df.columns
        )

    return take_side("first", F.asc_nulls_last, le).unionByName(
        take_side("last", F.desc_nulls_first, ge)
    )
