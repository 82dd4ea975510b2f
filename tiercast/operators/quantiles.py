"""Exact, linearly interpolated quantiles for data of any size.

Spark's ``percentile`` keeps all distinct values of a group in one buffer, so it is used only when
the distinct count is small. Otherwise the target ranks are found by iteratively splitting the cells
that contain them, which takes two or three aggregations and no full sort.
"""

from collections.abc import Sequence
from itertools import batched
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.sql_text import sql_array
from tiercast.operators.cells import (
    get_cell_budget,
    count_values,
    grid_cells,
    split_cells,
    unpivot_values,
)
from tiercast.runtime import materialise

QUARTILES = (0.25, 0.5, 0.75)

# A KLL sketch (Karnin et al., 2016) of size k has a rank error within 3 / k at 99% confidence.
_SKETCH_SIZE = 16_384


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Return ``by``, ``measure`` and a ``quantiles`` array for each column and group that has values.

    The exact quantile is at position ``fraction * (n - 1)`` of the sorted values. With ``exact=False``,
    a mergeable sketch approximates the quantiles in a single pass.
    """
    series_keys = [*by, "measure"]
    if exact:
        return weighted_quantiles(
            materialise(count_values(df, columns, by)), series_keys, fractions
        )
    approx_quantiles = F.expr(
        f"{sketched_quantiles('value', fractions, _SKETCH_SIZE)} AS quantiles"
    )
    return unpivot_values(df, columns, by).groupBy(*series_keys).agg(approx_quantiles)


def sketched_quantiles(
    value_sql: str, fractions: Sequence[float], sketch_size: int
) -> str:
    """Return the SQL aggregate for approximate quantiles of a double; it is null if there are no values."""
    sketch = f"kll_sketch_agg_double({value_sql}, {sketch_size})"
    ranks = sql_array(f"double({fraction})" for fraction in fractions)
    return f"if(count({value_sql}) > 0, kll_sketch_get_quantile_double({sketch}, {ranks}), NULL)"


def weighted_quantiles(
    values: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return the exact ``quantiles`` of each series, given the materialised output of ``count_values``."""
    budget = get_cell_budget(values)
    if values.count() <= budget:
        return values.groupBy(*keys).agg(
            F.percentile("value", list(fractions), F.col("weight")).alias("quantiles")
        )
    positions = F.transform(F.expr(_double_array_sql(fractions)), _position)
    return (
        _find_quantile_cells(
            values, keys, fractions, parts=max(2, budget // len(fractions))
        )
        .groupBy(*keys, "n")
        .agg(F.collect_list(F.struct("before", "low")).alias("cells"))
        .select(*keys, F.transform(positions, _interpolate_quantile).alias("quantiles"))
    )


def _find_quantile_cells(
    values: DataFrame, keys: Sequence[str], fractions: Sequence[float], parts: int
) -> DataFrame:
    """Return up to two single-value cells bracketing each quantile, with the preceding row count in ``before``."""
    offset, weight = F.col("before"), F.col("weight")

    def filter_target_cells(cells: DataFrame) -> DataFrame:
        """Compute each cell's row offset from its parent's, and keep the cells that contain a target rank."""
        offset_in_parent = (
            F.sum(weight).over(Window.partitionBy(*keys, offset).orderBy("low"))
            - weight
        )
        with_offsets = cells.drop("total", "scatter").withColumn(
            "before", offset + offset_in_parent
        )
        return with_offsets.filter(_contains_quantile(fractions))

    rank_cols = {"n": F.sum(weight).over(Window.partitionBy(*keys)), "before": F.lit(0)}
    target_cells = materialise(
        filter_target_cells(grid_cells(values, keys).withColumns(rank_cols))
    )
    while not (coarse := target_cells.filter("low < high")).isEmpty():
        refined = split_cells(
            values,
            coarse.withColumn("parts", F.lit(parts)),
            keys,
            carry=list(rank_cols),
        )
        target_cells = materialise(
            target_cells.filter("low = high").unionByName(filter_target_cells(refined))
        )
    return target_cells


def _contains_quantile(fractions: Sequence[float]) -> Column:
    """Return whether a cell contains a target rank, pruning batches of sorted fractions by their endpoints."""
    offset, weight = F.col("before"), F.col("weight")

    def overlaps(first: Column, last: Column) -> Column:
        return (F.ceil(_position(last)) >= offset) & (
            F.floor(_position(first)) < offset + weight
        )

    batches = F.expr(
        sql_array(
            map(_double_array_sql, batched(sorted(fractions), isqrt(len(fractions))))
        )
    )
    return F.exists(
        batches,
        lambda qs: overlaps(qs[0], F.element_at(qs, -1))
        & F.exists(qs, lambda q: overlaps(q, q)),
    )


def _double_array_sql(fractions: Sequence[float]) -> str:
    return sql_array(f"{float(fraction)!r}D" for fraction in fractions)


def _position(fraction: Column) -> Column:
    return fraction * (F.col("n") - 1)


def _interpolate_quantile(position: Column) -> Column:
    lower_rank = F.floor(position)
    upper_rank = F.ceil(position)
    lower = _value_at_rank(lower_rank)
    upper = _value_at_rank(upper_rank)
    return F.when(lower == upper, lower).otherwise(
        (upper_rank - position) * lower + (position - lower_rank) * upper
    )


def _value_at_rank(rank: Column) -> Column:
    return F.array_max(F.filter("cells", lambda cell: cell["before"] <= rank))["low"]
