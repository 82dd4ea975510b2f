"""Bounded-size histograms of numeric columns with adaptive refinement.

Exact quantiles and one-dimensional k-means depend only on the count and sum of the values below a
few cut points. Neither needs a full sort, just a histogram that is exact near those points.
A *series* is one measure within one group. Its values are summarised as *cells* (histogram buckets):
disjoint ranges from ``low`` to ``high`` with a ``distinct`` value count, a row count (``weight``),
an exact sum (``total``) and a sum of squared deviations from the mean (``scatter``).

The initial cells come from a fixed logarithmic grid, so their number is bounded by the value range
rather than the table size. Only cells that contain a cut point are split further.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.sql_text import signed_log
from tiercast.operators.cleaning import drop_missing
from tiercast.operators.joins import join_group_stats

CELL_BUDGET_SETTING = "spark.tiercast.cellBudget"
DEFAULT_CELL_BUDGET = 250_000

# Grid cells are 0.1% wide: about 21,000 cover 0 to a billion, and 132,000 cover any monetary amount.
_GRID_STEPS = 1024
_EXACT_WEIGHTED_VALUE = "cast(value * weight AS decimal(38,10))"
_EXACT_TOTAL = f"sum({_EXACT_WEIGHTED_VALUE})"
_QUICK_TOTAL = "cast(sum(value * weight) AS decimal(38,10))"

# Weighted aggregates. Spark has no weighted variance, and its online covariance algorithm avoids
# the catastrophic cancellation caused by subtracting two sums of squares.
WEIGHTED_MEAN = "sum(value * weight) / sum(weight)"
WEIGHTED_SSE = (
    "if(min(value) = max(value), 0D, greatest(0D, count(*) * "
    f"(covar_pop(value * weight, value) - {WEIGHTED_MEAN} * covar_pop(weight, value))))"
)


def get_cell_budget(df: DataFrame) -> int:
    """Return the maximum number of distinct values a series can have without being summarised."""
    return int(df.sparkSession.conf.get(CELL_BUDGET_SETTING, str(DEFAULT_CELL_BUDGET)))


def unpivot_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row of ``by``, ``measure`` and ``value`` per finite value, dropping null group keys."""
    stack_args = ", ".join(f"'{name}', double(`{name}`)" for name in columns)
    unpivoted_df = drop_missing(df, *by).select(
        *by, F.expr(f"stack({len(columns)}, {stack_args}) AS (measure, value)")
    )
    return unpivoted_df.filter("abs(value) < double('Infinity')")


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct value in each series, with its row count as ``weight``."""
    return (
        unpivot_values(df, columns, by)
        .groupBy(*by, "measure", "value")
        .agg(F.expr("count(*) AS weight"))
    )


def single_value_cells(
    value_counts: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Create one cell per distinct value."""
    stat_exprs = (
        "1L AS distinct",
        "weight",
        f"{_EXACT_WEIGHTED_VALUE} AS total",
        "0D AS scatter",
    )
    return value_counts.select(
        *series_keys, *map(F.expr, ("value AS low", "value AS high", *stat_exprs))
    )


def grid_cells(
    value_counts: DataFrame, series_keys: Sequence[str], exact: bool = True
) -> DataFrame:
    """Bucket each series on the logarithmic grid. ``exact=False`` sums totals as doubles, which is much faster."""
    return _aggregate_cells(
        value_counts,
        series_keys,
        _grid_step("value"),
        _EXACT_TOTAL if exact else _QUICK_TOTAL,
    )


def split_cells(
    value_counts: DataFrame,
    cells: DataFrame,
    series_keys: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Split each cell into ``parts`` equal-width cells, or one cell per value if ``distinct <= parts``.

    Only values inside these cells are shuffled, after partial aggregation. Child cells inherit the
    ``carry`` columns from their parent.
    """
    parent_exprs = (
        f"{_grid_step('low')} AS step",
        "low AS start",
        "high AS end",
        "distinct <= parts AS is_last",
        "parts",
    )
    parents = cells.select(*series_keys, *carry, *map(F.expr, parent_exprs))
    bucketed_df = value_counts.withColumn("step", F.expr(_grid_step("value")))
    matched_df = join_group_stats(
        bucketed_df, parents, [*series_keys, "step"], how="inner"
    ).filter("value BETWEEN start AND end")
    child_cell_sql = (
        "if(is_last, value, floor((value - start) / (end - start) * parts))"
    )
    return _aggregate_cells(
        matched_df, [*series_keys, *carry, "start"], child_cell_sql, _EXACT_TOTAL
    ).drop("start")


def _grid_step(column: str) -> str:
    return f"floor({signed_log(column)} * {_GRID_STEPS})"


def _aggregate_cells(
    value_counts: DataFrame, keys: Sequence[str], cell_sql: str, total_sql: str
) -> DataFrame:
    agg_exprs = (
        "min(value) AS low",
        "max(value) AS high",
        "if(min(value) = max(value), 1, count(*)) AS distinct",
        "sum(weight) AS weight",
        f"{total_sql} AS total",
        f"{WEIGHTED_SSE} AS scatter",
    )
    return (
        value_counts.groupBy(*keys, F.expr(f"{cell_sql} AS cell"))
        .agg(*map(F.expr, agg_exprs))
        .drop("cell")
    )
