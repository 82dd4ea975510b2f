"""Elbow method for selecting the number of clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiercast.operators.kmeans import search_kmeans


def elbow_curve(
    df: DataFrame, columns: Sequence[str], max_k: int = 9, max_iter: int = 1000
) -> DataFrame:
    """Return each column's within-cluster sum of squares, ``sse``, for k from 1 to ``max_k``.

    All columns and values of k share one aggregation of the table. ``total_ss`` is the ``sse`` at k = 1.
    """
    clusters = search_kmeans(df, columns, range(1, max_k + 1), max_iter=max_iter)
    curve = clusters.groupBy("measure", "k").agg(
        F.sum("members").alias("n_values"), F.sum("sse").alias("sse")
    )
    total_ss = F.min_by("sse", "k").over(Window.partitionBy("measure"))
    return curve.select("measure", "k", "n_values", total_ss.alias("total_ss"), "sse")


def choose_cluster_count(curve: DataFrame) -> DataFrame:
    """Recommend the k at the elbow of each measure's curve (Satopaa et al., 2011).

    The elbow is the point farthest below the line joining the curve's endpoints. The line starts at
    k = 2, because the first split of a skewed measure often just isolates one very large account and
    would dominate the curve. If any k has zero error, the smallest such k is selected instead.
    ``explained_share`` is the fraction of the total sum of squares explained by the recommended k.
    """
    measure_window = Window.partitionBy("measure")
    with_endpoints = curve.withColumns(
        {
            "start": F.max(F.expr("if(k = 2, sse, NULL)")).over(measure_window),
            "end": F.max_by("sse", "k").over(measure_window),
            "max_k": F.max("k").over(measure_window),
        }
    )
    distance_sql = (
        "start + (end - start) * coalesce(try_divide(k - 2, max_k - 2), 0) - sse"
    )
    score = F.expr(
        f"CASE WHEN sse = 0 THEN double('Infinity') WHEN k > 1 THEN {distance_sql} END"
    )
    ranked = with_endpoints.withColumn(
        "choice",
        F.row_number().over(measure_window.orderBy(score.desc_nulls_last(), "k")),
    )
    return ranked.filter("choice = 1").selectExpr(
        "measure",
        "k AS recommended_k",
        "sse",
        "coalesce(1 - try_divide(sse, total_ss), 1D) AS explained_share",
    )
