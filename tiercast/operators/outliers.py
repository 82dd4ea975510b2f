"""Outlier capping at the upper interquartile range (IQR) fence (Tukey, 1977)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.money import capped
from tiercast.operators.joins import join_group_stats
from tiercast.operators.quantiles import quantiles

# IQR multiplier that sets the distance from the quartiles to the fences.
FENCE_FOLD = 1.5


def winsorize(
    df: DataFrame,
    column: str,
    output: str,
    by: Sequence[str] = (),
    iqr_factor: float = FENCE_FOLD,
    exact: bool = True,
) -> DataFrame:
    """Add each group's ``q1``, ``q3`` and upper fence ``cap``, plus ``column`` capped at that fence as ``output``.

    No rows are dropped and the left tail is unchanged. Nulls are preserved and excluded from the quartiles.
    """
    fences = (
        quantiles(df, [column], (0.25, 0.75), by, exact)
        .select(*by, F.expr("quantiles[0] AS q1"), F.expr("quantiles[1] AS q3"))
        .withColumn("cap", F.expr(f"q3 + double({iqr_factor!r}) * (q3 - q1)"))
    )
    return join_group_stats(df, fences, by).withColumn(
        output, capped(F.col(column), F.col("cap"))
    )
