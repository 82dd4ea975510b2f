"""Pearson correlations over pairwise complete observations."""

from collections.abc import Collection, Sequence
from itertools import combinations_with_replacement, compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.sql_text import sql_array
from tiercast.operators.ranking import top_rows


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``r`` for every ordered pair ``column_a``, ``column_b``; it is null if either is constant."""
    upper_triangle = _compute_correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    symmetric_pairs_sql = "array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))"
    return upper_triangle.selectExpr(
        f"inline(array_distinct({symmetric_pairs_sql}))", "r"
    )


def label_correlations(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Rank ``columns`` by their signed correlation with ``label``, ignoring noise beyond nine decimals."""
    correlations = _compute_correlations(
        df, [(name, label) for name in columns]
    ).selectExpr("column_a AS column_name", "r")
    return top_rows(
        correlations, [F.round("r", 9).desc_nulls_last(), "column_name"], len(columns)
    )


def _compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Correlate all column pairs in one wide aggregation, which shuffles a single row per task.

    A first pass finds the columns with nulls. A column's standard deviation only needs recomputing
    when it is paired with one of those.
    """
    names = dict.fromkeys(name for pair in pairs for name in pair)
    numeric_df = df.selectExpr(
        *(f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in names)
    )
    null_counts = numeric_df.selectExpr(
        *(f"count_if(`{name}` IS NULL)" for name in names)
    ).first()
    cols_with_nulls = set(compress(names, null_counts))
    pair_exprs = (
        f"struct('{a}' AS column_a, '{b}' AS column_b, {_pearson_sql(a, b, cols_with_nulls)} AS r)"
        for a, b in pairs
    )
    correlations = numeric_df.selectExpr(
        f"{sql_array(pair_exprs)} AS found"
    ).selectExpr("inline(found)")
    return correlations.selectExpr(
        "column_a", "column_b", "if(abs(r) > 1, sign(r), r) AS r"
    )


def _pearson_sql(a: str, b: str, cols_with_nulls: Collection[str]) -> str:
    # The built-in corr fails on constant columns. A near-zero variance cannot identify them, so compare min and max.
    a_sql, b_sql = (
        f"nvl2(`{y}`, `{x}`, NULL)" if y in cols_with_nulls else f"`{x}`"
        for x, y in ((a, b), (b, a))
    )
    both_vary = f"min({a_sql}) < max({a_sql}) AND min({b_sql}) < max({b_sql})"
    r = (
        "1D"
        if a == b
        else f"try_divide(covar_pop(`{a}`, `{b}`), stddev_pop({a_sql}) * stddev_pop({b_sql}))"
    )
    return f"if({both_vary}, {r}, NULL)"
