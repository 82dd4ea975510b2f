"""Distributions of numeric columns: summary statistics, histograms and box-plot figures.

Each function handles several columns in the same jobs and names them in ``measure``. Nulls, NaN and
infinite values are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.sql_text import sql_array
from tiercast.operators.cells import (
    WEIGHTED_MEAN,
    WEIGHTED_SSE,
    count_values,
    unpivot_values,
)
from tiercast.operators.cleaning import drop_missing
from tiercast.operators.joins import join_group_stats
from tiercast.operators.outliers import FENCE_FOLD
from tiercast.operators.quantiles import (
    QUARTILES,
    sketched_quantiles,
    weighted_quantiles,
)
from tiercast.runtime import materialise

STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")

_QUARTILE_NAMES = ("q1", "median", "q3")


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_values``, mean, sample standard deviation, extremes and exact quartiles, from one scan.

    Without groups, a column that has no values still gets its row.
    """
    series = [*by, "measure"]
    values = materialise(count_values(df, columns, by))
    moments = values.groupBy(*series).agg(
        F.expr("sum(weight) AS n_values"),
        F.expr(f"{WEIGHTED_MEAN} AS mean"),
        F.expr(f"sqrt(try_divide({WEIGHTED_SSE}, sum(weight) - 1)) AS std"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    summary = moments.join(
        _unpack_quartiles(weighted_quantiles(values, series, QUARTILES)), series
    )
    if not by:
        names = df.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(columns))).alias("measure")
        )
        summary = names.join(summary, "measure", "left").fillna({"n_values": 0})
    return summary.select(*series, "n_values", *STATISTICS)


def describe_approximately(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sketch_size: int = 4096,
) -> DataFrame:
    """Like ``describe`` in one aggregation, with quartiles within about 3 / ``sketch_size`` of their rank."""

    def figures(name: str) -> str:
        value = (
            f"if(abs(double(`{name}`)) < double('Infinity'), double(`{name}`), NULL)"
        )
        return (
            f"struct('{name}' AS measure, count({value}) AS n_values, avg({value}) AS mean, "
            f"stddev_samp({value}) AS std, min({value}) AS min_value, max({value}) AS max_value, "
            f"{sketched_quantiles(value, QUARTILES, sketch_size)} AS quantiles)"
        )

    wide = (
        drop_missing(df, *by)
        .groupBy(*by)
        .agg(F.expr(f"{sql_array(map(figures, columns))} AS figures"))
    )
    summary = _unpack_quartiles(
        wide.select(*by, F.inline("figures")).filter("n_values > 0")
    )
    return summary.select(*by, "measure", "n_values", *STATISTICS)


def cluster_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Describe each measure within each value of its ``<measure>_cluster`` column, given as ``cluster_id``."""
    rows = ", ".join(
        f"'{name}', `{name}_cluster`, double(`{name}`)" for name in measures
    )
    stacked = df.selectExpr(
        f"stack({len(measures)}, {rows}) AS (name, cluster_id, amount)"
    )
    return (
        describe(stacked, ["amount"], ["name", "cluster_id"])
        .drop("measure")
        .withColumnRenamed("name", "measure")
    )


def group_means(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Count each group's ``members`` and average ``columns`` as ``mean_<column>``."""
    means = (
        F.expr(f"try_divide(double(sum(`{name}`)), count(`{name}`)) AS `mean_{name}`")
        for name in columns
    )
    return df.groupBy(*by).agg(F.count("*").alias("members"), *means)


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Count ``n_values`` in ``bins`` bins of equal width from each column's minimum to its maximum.

    A bin includes its lower bound, the last one also the maximum. Empty bins stay; a constant column
    has one bin. ``df`` is read twice, so materialise it if it is costly.
    """
    values = unpivot_values(df, columns)
    ranges = materialise(
        values.groupBy("measure")
        .agg(F.expr("min(value) AS low"), F.expr("max(value) AS high"))
        .withColumn("last_bin", F.expr(f"if(low < high, {bins - 1}, 0)"))
    )
    bound = f"low + ({{}}) * (high - low) / {bins}".format
    # Dividing can be off by one on a bound, so the guess is checked against the bounds as reported.
    guess = f"int(coalesce(try_divide((value - low) * {bins}, high - low), 0))"
    checked = (
        f"guess - int(value < {bound('guess')}) + int(value >= {bound('guess + 1')})"
    )
    counts = (
        values.join(F.broadcast(ranges.limit(len(columns))), "measure")
        .withColumn("guess", F.expr(guess))
        .groupBy("measure", F.expr(f"least({checked}, last_bin) AS bin_no"))
        .agg(F.expr("count(*) AS n_values"))
    )
    every_bin = ranges.withColumn("bin_no", F.expr("explode(sequence(0, last_bin))"))
    return every_bin.join(counts, ["measure", "bin_no"], "left").selectExpr(
        "measure",
        "bin_no",
        f"{bound('bin_no')} AS lower_bound",
        f"if(bin_no = last_bin, high, {bound('bin_no + 1')}) AS upper_bound",
        "coalesce(n_values, 0) AS n_values",
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], fold: float = FENCE_FOLD
) -> DataFrame:
    """Return exact quartiles, whiskers at the outermost values within the fences, and the counts beyond them."""
    values = materialise(count_values(df, columns))
    quartiles = _unpack_quartiles(weighted_quantiles(values, ["measure"], QUARTILES))
    is_low = f"value < q1 - double({fold!r}) * (q3 - q1)"
    is_high = f"value > q3 + double({fold!r}) * (q3 - q1)"
    inside = f"FILTER (WHERE NOT ({is_low} OR {is_high}))"
    return (
        join_group_stats(values, quartiles, ["measure"])
        .groupBy("measure")
        .agg(
            F.expr("sum(weight) AS n_values"),
            *(F.expr(f"min({name}) AS {name}") for name in _QUARTILE_NAMES),
            F.expr(f"min(value) {inside} AS low_whisker"),
            F.expr(f"max(value) {inside} AS high_whisker"),
            F.expr(f"sum(if({is_low}, weight, 0)) AS low_outliers"),
            F.expr(f"sum(if({is_high}, weight, 0)) AS high_outliers"),
        )
    )


def _unpack_quartiles(df: DataFrame) -> DataFrame:
    named = {
        name: F.get("quantiles", position)
        for position, name in enumerate(_QUARTILE_NAMES)
    }
    return df.withColumns(named).drop("quantiles")
